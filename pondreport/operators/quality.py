"""Data-quality views over the sheets: quarantines, repeated entries and key variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import cells_digest, is_blank_or_nan, is_readable_quantity, strip
from pondreport.operators.ponds import FARM_KEY
from pondreport.operators.sales import is_probiotic


def log_quarantine(log: DataFrame) -> DataFrame:
    """Visible log rows that cannot be dated records: 'undated' first, else 'blank_key'."""
    blank_key = (strip("customer") == "") | (strip("farm") == "") | (strip("pond") == "")
    reason = F.when(F.col("ts").isNull(), F.lit("undated")).when(blank_key, F.lit("blank_key"))
    flagged = log.select("row_no", "customer", "farm", "pond", "date", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def sales_quarantine(sales: DataFrame) -> DataFrame:
    """Sales lines with an unreadable date ('bad_date') or, failing that, quantity ('bad_quantity').

    A blank quantity is not quarantined; such lines still load with quantity 0.
    """
    q = F.col("quantity")
    bad_qty = (strip(q) != "") & ~is_readable_quantity(q)
    reason = F.when(F.col("ts").isNull(), F.lit("bad_date")).when(bad_qty, F.lit("bad_quantity"))
    flagged = sales.select("row_no", "date", "quantity", "item_no", "customer_code", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def repeated_rows(raw: DataFrame, shown: list[str], key: str = "row_no") -> DataFrame:
    """Groups of raw rows equal in every column except ``key`` (null equals null).

    One row per group of at least two: the smallest ``key`` as ``first_row_no``,
    the group size and the ``shown`` columns.  All other text is compared by its
    digest, so that only a short row is shuffled for each group of copies in a task.
    """
    columns = [c for c in raw.columns if c != key]
    texts = [c for c, kind in raw.dtypes if kind == "string" and c not in (key, *shown)]
    agg = raw.groupBy(*[c for c in columns if c not in texts], cells_digest(texts).alias("_texts")).agg(F.min(key).alias("first_row_no"), F.count(F.lit(1)).alias("n_rows"))
    cells = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in shown]
    return agg.where(F.col("n_rows") >= 2).select("first_row_no", "n_rows", *cells)


def key_spelling_variants(log: DataFrame, dimension: DataFrame) -> DataFrame:
    """Raw log farm keys whose normal form (lower-cased, stripped) is shared with another raw key."""
    keys = log.groupBy(*FARM_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = keys.withColumns({"norm_customer": F.lower(strip("customer")), "norm_farm": F.lower(strip("farm"))})
    by_norm = Window.partitionBy("norm_customer", "norm_farm")
    keys = keys.withColumn("n_variants", F.count(F.lit(1)).over(by_norm)).where(F.col("n_variants") > 1)
    listed = dimension.select(*FARM_KEY, F.lit(True).alias("_listed"))
    joined = keys.join(listed, FARM_KEY, "left")
    return joined.select(
        *FARM_KEY, "norm_customer", "norm_farm", "n_variants", "n_rows",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
    )


def item_description_variants(sales: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Probiotic descriptions that differ from another only by case or padding,
    or that more than one item number carries."""
    lines = sales.where(is_probiotic(prefix)).select("item_description", F.upper(strip("item_no")).alias("item_key"))
    per_pair = lines.groupBy("item_description", "item_key").agg(F.count(F.lit(1)).alias("n"))
    per_desc = per_pair.groupBy("item_description").agg(
        F.count(F.lit(1)).alias("n_item_nos"), F.sum("n").alias("n_lines")
    ).withColumn("norm_item", F.lower(strip("item_description")))
    per_desc = per_desc.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy("norm_item")))
    keep = (F.col("n_variants") > 1) | (F.col("n_item_nos") > 1)
    return per_desc.where(keep).select("item_description", "norm_item", "n_variants", "n_item_nos", F.col("n_lines").cast("long"))


def log_zone_mismatch(log: DataFrame, dimension: DataFrame) -> DataFrame:
    """Farms whose most common log zone differs from their customer-list zone."""
    rows = log.select(*FARM_KEY, strip("zone").alias("log_zone"))
    per_zone = rows.groupBy(*FARM_KEY, "log_zone").agg(F.count(F.lit(1)).alias("n"))
    qualifying = ~is_blank_or_nan("log_zone")
    per_farm = per_zone.groupBy(*FARM_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.min(F.when(qualifying, F.struct((-F.col("n")).alias("neg"), F.col("log_zone").alias("z")))).alias("_top"),
        F.count_if(qualifying).alias("n_log_zones"),
    ).where(F.col("_top").isNotNull())
    listed = dimension.select(*FARM_KEY, strip("zone").alias("list_zone"))
    joined = per_farm.join(listed, FARM_KEY, "left").withColumn("list_zone", F.coalesce("list_zone", F.lit("")))
    out = joined.select(*FARM_KEY, F.col("_top.z").alias("log_zone"), "list_zone", F.col("n_rows").cast("long"), "n_log_zones")
    return out.where(F.col("log_zone") != F.col("list_zone"))


def normal_code(c: str) -> Column:
    """A customer code compared loosely: stripped, upper-cased, and bare digits written as
    'C' plus six zero-padded digits ('1804' -> 'C001804')."""
    text = F.upper(strip(c))
    return F.when(text.rlike(r"^\d{1,6}$"), F.concat(F.lit("C"), F.lpad(text, 6, "0"))).otherwise(text)


def code_spelling_candidates(sales: DataFrame, dimension: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Sales codes that match no listed code exactly but do after loose comparison.

    Per raw code of the probiotic lines (any date): the listed codes it most
    likely means, how many there are, and the lines and quantity the report
    cannot show because of the spelling.  Both sides are reduced to distinct
    codes before the equi-join on the loose form.
    """
    lines = sales.where(is_probiotic(prefix) & (F.col("customer_code") != ""))
    per_code = lines.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity_value").cast("decimal(38,6)").alias("quantity")
    )
    listed = dimension.where(F.col("customer_code") != "").select(F.col("customer_code").alias("listed_code")).distinct()
    unmatched = per_code.join(listed, per_code["customer_code"] == listed["listed_code"], "left_anti")
    loose = listed.withColumn("_norm", normal_code("listed_code"))
    candidates = unmatched.withColumn("_norm", normal_code("customer_code")).join(loose, "_norm")
    counted = candidates.withColumn("n_candidates", F.count(F.lit(1)).over(Window.partitionBy("customer_code")))
    return counted.select("customer_code", F.col("listed_code").alias("candidate_code"), "n_candidates", "n_lines", "quantity")
