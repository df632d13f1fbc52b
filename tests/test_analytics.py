"""Jobs without one-query SQL, checked against brute force, bounds or held-out error."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pondreport.operators import accounts, quality
from pondreport.plans import log_views, sales_views
from pondreport.plans.inputs import load


def _duck(data_dir: str):
    con = duckdb.connect()
    for table in ("pond_log", "sales_details", "customer_list"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table)}.parquet')")
    return con


def test_approx_buyers_within_five_percent(spark, sf001):
    got = sales_views.approx_buyers_per_item(spark, sf001)
    exact = load(spark, sf001).sales.where(F.upper(F.btrim("item_no")).startswith("PRO") & F.col("ts").isNotNull()).groupBy(
        F.btrim("item_description").alias("item"), F.trunc("ts", "month").cast("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_code").alias("exact"))
    joined = got.join(exact, ["item", "month"], "full")
    assert joined.where(F.col("n_lines").isNull() | F.col("n").isNull()).count() == 0
    assert joined.where(F.col("n_lines") != F.col("n")).count() == 0
    assert joined.where(F.abs(F.col("est_codes") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_active_ponds_within_five_percent(spark, sf001):
    got = log_views.approx_active_ponds_per_month(spark, sf001)
    inputs = load(spark, sf001)
    rows = inputs.pond_log.where(F.col("ts").isNotNull()).join(
        inputs.dimension.select("customer", "farm", F.btrim("zone").alias("z")), ["customer", "farm"], "left"
    )
    exact = rows.groupBy(F.coalesce("z", F.lit("")).alias("zone"), F.trunc("ts", "month").cast("date").alias("month")).agg(
        F.count_distinct("customer", "farm", "pond").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    joined = got.join(exact, ["zone", "month"], "full")
    assert joined.where(F.col("n_rows").isNull() | F.col("n").isNull() | (F.col("n_rows") != F.col("n"))).count() == 0
    assert joined.where(F.abs(F.col("est_ponds") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def _rank_ok(values: list[float], p: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    if q not in values:
        return False
    lo = values.index(q) + 1
    hi = n - values[::-1].index(q)
    target = p * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n


def test_approx_quantity_quantiles_rank_error(spark, sf001):
    got = {r["item"]: r for r in sales_views.approx_quantity_quantiles_per_item(spark, sf001).collect()}
    lines = load(spark, sf001).sales.where(F.upper(F.btrim("item_no")).startswith("PRO"))
    per_item = lines.groupBy(F.btrim("item_description").alias("item")).agg(F.collect_list(F.col("quantity_value").cast("double")).alias("v"))
    for row in per_item.collect():
        r = got[row["item"]]
        assert r["n_lines"] == len(row["v"])
        assert _rank_ok(row["v"], 0.5, r["p50"]) and _rank_ok(row["v"], 0.95, r["p95"])


def test_approx_entry_lag_quantiles_rank_error(spark, sf001):
    from pondreport.operators.activity import with_entry_lag

    got = {r["month"]: r for r in log_views.approx_entry_lag_quantiles(spark, sf001).collect()}
    rows = with_entry_lag(load(spark, sf001).pond_log)
    per_month = rows.groupBy(F.trunc("ts", "month").cast("date").alias("month")).agg(F.collect_list("lag_days").alias("v"))
    for row in per_month.collect():
        r = got[row["month"]]
        assert r["n_rows"] == len(row["v"])
        assert _rank_ok(row["v"], 0.5, r["p50"]) and _rank_ok(row["v"], 0.95, r["p95"])


def _components(dim_rows) -> dict:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for customer, farm, code in dim_rows:
        node = (customer, farm)
        find(node)
        for link in ([("code", code)] if code else []) + ([("name", customer)] if customer else []):
            if link in by_link:
                parent[find(node)] = find(by_link[link])
            else:
                by_link[link] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_farm_code_groups_match_union_find(spark, sf001):
    dim = load(spark, sf001).dimension
    expected = _components([(r["customer"], r["farm"], r["customer_code"]) for r in dim.collect()])
    got = log_views.farm_code_groups(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r["group_customer"], r["group_farm"]) == expected[(r["customer"], r["farm"])]
        assert r["group_size"] == sum(1 for v in expected.values() if v == expected[(r["customer"], r["farm"])])


def test_farm_code_groups_chain(spark):
    # Invented farms: A-B share a code, B-C share a customer name, D stands alone.
    dim = spark.createDataFrame(
        [("Ann", "F1", "K1"), ("Bob", "F2", "K1"), ("Bob", "F3", ""), ("Dee", "F4", "K9"), ("", "F5", "")],
        "customer string, farm string, customer_code string",
    )
    got = {(r["customer"], r["farm"]): (r["group_customer"], r["group_farm"], r["group_size"], r["group_codes"]) for r in accounts.farm_code_groups(dim).collect()}
    assert got[("Bob", "F3")] == ("Ann", "F1", 3, 1)
    assert got[("Dee", "F4")] == ("Dee", "F4", 1, 1)
    assert got[("", "F5")] == ("", "F5", 1, 0)


def test_repeated_rows_with_nulls(spark):
    # Invented sheet rows: rows 1, 3 and 5 are the same submission, null included.
    raw = spark.createDataFrame(
        [(1, "A", None, "x"), (2, "A", "p", "x"), (3, "A", None, "x"), (4, "B", "p", "y"), (5, "A", None, "x"), (6, "B", "p", "y ")],
        "row_no long, customer string, pond string, note string",
    )
    got = [(r["first_row_no"], r["n_rows"], r["customer"]) for r in quality.repeated_rows(raw, ["customer"]).collect()]
    assert got == [(1, 3, "A")]


def test_duplicate_jobs_match_duckdb(spark, sf001):
    con = _duck(sf001)
    cols = [r[0] for r in con.execute("DESCRIBE pond_log").fetchall() if r[0] != "row_no"]
    n_log = con.execute(f"SELECT count(*) FROM (SELECT 1 FROM pond_log GROUP BY {', '.join(cols)} HAVING count(*) > 1)").fetchone()[0]
    assert log_views.duplicate_log_submissions(spark, sf001).count() == n_log
    cols = [r[0] for r in con.execute("DESCRIBE sales_details").fetchall() if r[0] != "row_no"]
    n_sales = con.execute(f"SELECT count(*) FROM (SELECT 1 FROM sales_details GROUP BY {', '.join(cols)} HAVING count(*) > 1)").fetchone()[0]
    assert sales_views.duplicate_sales_lines(spark, sf001).count() == n_sales


def test_feed_conversion_by_hand(spark):
    from pondreport.operators.activity import pond_feed_conversion
    from pondreport.operators.cleaning import conform_pond_log

    # Invented log: one pond, two cycles.  Cycle 1: feed 10/day from Jan 1 to Jan 4,
    # 20/day from Jan 4 (two rows that day, the later one counts) to the full harvest
    # on Jan 6 (counted once, 30/day), 500 kg harvested.  Cycle 2: one row, no harvest.
    cols = ["row_no", "customer", "farm", "pond", "date", "feed_per_day", "harvest_type", "harvest_kg", "harvest_type_2", "harvest_kg_2"]
    rows = [
        (1, "C", "F", "1", "2024-01-01", "10", "", "", "", ""),
        (2, "C", "F", "1", "2024-01-04", "15", "", "", "", ""),
        (3, "C", "F", "1", "2024-01-04", "20", "partial", "100", "partial", "n/a"),
        (4, "C", "F", "1", "2024-01-06", "30", "Full", "1,000", "", ""),
        (5, "C", "F", "1", "2024-01-09", "5 kg", "", "", "", ""),
        (6, "C", "F", "1", "bad", "99", "", "", "", ""),
    ]
    log = conform_pond_log(spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in cols)))
    got = {r["cycle_no"]: (r["feed_kg"], r["harvest_kg"], r["fcr"]) for r in pond_feed_conversion(log).collect()}
    assert got[1] == (10 * 3 + 20 * 2 + 30 * 1, 1100.0, 100 / 1100)
    assert got[2] == (5.0, 0.0, None)


def test_code_spelling_candidates(spark):
    from pondreport.operators.quality import code_spelling_candidates

    # Invented codes: '1804' and ' c001804' mean C001804; '77' matches nothing; 'C9' is exact.
    sales = spark.createDataFrame(
        [("PRO-1", "1804", 2), ("PRO-1", " c001804", 3), ("PRO-2", "77", 1), ("PRO-2", "C9", 5), ("FEED-1", "1804", 9)],
        "item_no string, customer_code string, q int",
    ).selectExpr("item_no", "customer_code", "CAST(q AS DECIMAL(28,6)) AS quantity_value")
    dim = spark.createDataFrame([("C001804",), ("C9",), ("",)], "customer_code string")
    got = {(r["customer_code"], r["candidate_code"]): (r["n_candidates"], r["n_lines"], float(r["quantity"])) for r in code_spelling_candidates(sales, dim).collect()}
    assert got == {("1804", "C001804"): (1, 1, 2.0), (" c001804", "C001804"): (1, 1, 3.0)}
