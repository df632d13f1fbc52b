"""Properties: parsers agree with plain-Python references; the report ignores file layout and hidden rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
import tempfile

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pondreport.functions import WHITESPACE, parse_quantity, parse_sheet_timestamp, strip
from pondreport.plans import report
from tests.fixtures import GOLDEN_PARAMS, Sheets

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

DECIMAL_RE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
ISO_RE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):([0-5]\d):([0-5]\d))?")
US_RE = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):([0-5]\d):([0-5]\d))?")


def py_quantity(text):
    if text is None:
        return decimal.Decimal(0)
    s = text.strip().replace(",", "")
    if not DECIMAL_RE.fullmatch(s):
        return decimal.Decimal(0)
    context = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP, Emax=10**6, Emin=-(10**6))
    try:
        value = context.quantize(decimal.Decimal(s), decimal.Decimal("0.000001"))
    except decimal.InvalidOperation:
        return decimal.Decimal(0)
    return decimal.Decimal(0) if abs(value) >= decimal.Decimal(10) ** 22 else value


def py_timestamp(text):
    if text is None:
        return None
    for regex, order in ((ISO_RE, (0, 1, 2)), (US_RE, (2, 0, 1))):
        m = regex.fullmatch(text)
        if m:
            parts = m.groups()
            y, mo, d = (int(parts[i]) for i in order)
            h, mi, se = (int(p) if p else 0 for p in parts[3:])
            try:
                return dt.datetime(y, mo, d, h, mi, se)
            except ValueError:
                return None
    return None


numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=8, min_value=-10**12, max_value=10**12).map(str),
    st.integers(-10**25, 10**25).map(str),
    st.sampled_from(["n/a", "", " 7 ", "1,200", "5d", "inf", "nan", "1e3", "-2.5", "12 kg", ".5", "5.", "+4", "1.2345675", "2.0000005", "-2.0000005"]),
    st.text(alphabet="0123456789.,eE+- kgd", max_size=8),
)
dates = st.one_of(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)).flatmap(
        lambda d: st.sampled_from([
            f"{d.year}-{d.month}-{d.day}", f"{d.year}-{d.month:02d}-{d.day:02d} {d.hour}:{d.minute:02d}:{d.second:02d}",
            f"{d.month}/{d.day}/{d.year}", f"{d.month}/{d.day}/{d.year} {d.hour:02d}:{d.minute:02d}:{d.second:02d}",
            f"{d.day:02d}/{d.month:02d}/{d.year}", f"{d.year}-{d.month:02d}-{d.day:02d}T00:00:00",
        ])
    ),
    st.sampled_from(["2023-02-30", "2024-02-29", "2023-02-29", "2023-13-01", "2023-01-01 24:00:00", "", "bad", " 2023-01-01"]),
    st.text(alphabet="0123456789-/: ", max_size=12),
)


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=6).map(lambda s: " 　\t" + s + " \n"), min_size=20, max_size=40))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_each_white_space_character_is_stripped_from_either_end(spark):
    """Cells are made up: visible ends skip the trimming, every other end must still be trimmed."""
    texts = [t for w in WHITESPACE for t in (w, f"{w}a b", f"a b{w}", f"{w}!~{w}", f"é{w}", f"a{w}b")] + ["", "~", "\x7f a", "a \x00", "é ", " 鱼"]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == [*(t.strip() for t in texts), None]


@SETTINGS
@given(st.lists(st.one_of(st.none(), numbers), min_size=20, max_size=60))
def test_quantity_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_quantity("s")).collect()]
    assert got == [py_quantity(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), dates), min_size=20, max_size=60))
def test_sheet_dates_match_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_sheet_timestamp("s")).collect()]
    assert got == [py_timestamp(t) for t in texts]


def _csv(spark, folder):
    out = tempfile.mkdtemp(prefix="prop-csv-")
    path = report.build_report(spark, folder, **GOLDEN_PARAMS).write_csv(out)
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def test_report_ignores_file_layout(spark):
    sheets = Sheets()
    single = sheets.write()
    split = tempfile.mkdtemp(prefix="split-sheets-")
    for name in ("pond_log", "sales_details", "customer_list"):
        table = pq.read_table(os.path.join(single, f"{name}.parquet"))
        os.makedirs(os.path.join(split, f"{name}.parquet"))
        for i in range(3):
            part = table.take([j for j in range(table.num_rows) if j % 3 == (2 - i)])
            pq.write_table(part, os.path.join(split, f"{name}.parquet", f"part-{i}.parquet"))
    assert _csv(spark, split) == _csv(spark, single)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["Ash", "Birch", "Fir", "Elm"]), st.sampled_from(["A1", "B1", "F1", "E1"]),
                          st.sampled_from(["1", "2"]), st.sampled_from(["Full", "partial", "", "not full"]),
                          st.sampled_from([("yes", ""), (" TRUE ", ""), ("1", ""), ("", "H"), ("", " h ")])), min_size=1, max_size=5))
def test_hidden_and_deleted_rows_change_nothing(spark, extra):
    baseline = _csv(spark, Sheets().write())
    sheets = Sheets()
    for i, (customer, farm, pond, kind, (deleted, hidden)) in enumerate(extra):
        sheets.log.append([100 + i, customer, farm, pond, "2024-06-01", kind, "", deleted, hidden])
    assert _csv(spark, sheets.write()) == baseline


def test_total_is_sum_of_cells(spark, sf001):
    long = report.zone_sales_report(spark, sf001)
    bad = long.groupBy("zone", "customer", "farm").agg(F.sum("quantity").alias("s"), F.first("total").alias("t")).where(F.abs(F.col("s") - F.col("t")) > 1e-6)
    assert bad.count() == 0


def test_long_and_wide_forms_agree(spark, sf001):
    run = report.build_report(spark, sf001)
    wide = run.wide().collect()
    long = {(r["customer"], r["farm"], r["item_pos"]): r["quantity"] for r in run.long().collect()}
    labels = run.item_labels
    assert len(wide) * len(labels) == len(long)
    for row in wide:
        for pos, _ in enumerate(labels, start=1):
            assert row[3 + pos] == long[(row["Customer Name"], row["Farm Name with Code"], pos)]


def test_enrichment_never_adds_farms(spark, sf001):
    from pondreport.plans.inputs import load

    inputs = load(spark, sf001)
    assert inputs.running.count() == inputs.farm_summary.where("is_running").count()


def test_wide_form_writes_with_case_duplicate_labels(spark, sf001):
    run = report.build_report(spark, sf001)
    wide = run.wide()
    lowered = [c.lower() for c in wide.columns]
    assert len(lowered) == len(set(lowered))
    out = tempfile.mkdtemp(prefix="wide-")
    wide.write.mode("overwrite").parquet(out + "/t")
    assert spark.read.parquet(out + "/t").count() == wide.count()
