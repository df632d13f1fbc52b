"""The flagship zone sales report and everything derived from one report run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.functions import strip as strip_col
from pondreport.operators import checks, csv_lines, report, sales
from pondreport.plans.inputs import SheetInputs, load
from pondreport.session import fresh_run_dir, materialize
from pondreport.sources import export

LONG_SCHEMA = "zone string, zone_pos int, customer string, farm string, item_pos int, item string, quantity double, total double"


@dataclass
class ZoneReport:
    """One run of the report: parameters, resolved range and lazy result frames.

    Building it checks the inputs first (missing customer columns and sales
    without any valid date are errors, as is a reversed or out-of-range
    period); a sheet without sales lines gives an empty report.  With
    ``sales_only`` the customer list is not opened, for uses that need no farms.
    """

    inputs: SheetInputs
    start: dt.date | None
    end: dt.date | None
    prefix: str = sales.DEFAULT_PREFIX
    zones: list[str] | None = None
    whole_end_day: bool = False
    trim_items: bool = False
    empty: bool = False

    @classmethod
    def build(
        cls,
        inputs: SheetInputs,
        start: dt.date | str | None = None,
        end: dt.date | str | None = None,
        prefix: str = sales.DEFAULT_PREFIX,
        zones: list[str] | None = None,
        whole_end_day: bool = False,
        trim_items: bool = False,
        sales_only: bool = False,
    ) -> "ZoneReport":
        if not sales_only and not inputs.ingested:
            checks.raise_for_missing_customer_columns(inputs.raw_customers)
        bounds = sales.SalesBounds.of(inputs.sales)
        if bounds.n_lines == 0:
            return cls(inputs, None, None, prefix, zones, whole_end_day, trim_items, empty=True)
        start_d, end_d = bounds.resolve(start, end)
        return cls(inputs, start_d, end_d, prefix, zones, whole_end_day, trim_items)

    @cached_property
    def lines(self) -> DataFrame:
        """In-range probiotic sales lines (none when the sheet has no lines)."""
        if self.empty:
            day = dt.date.min
            return sales.probiotic_sales_in_range(self.inputs.sales, day, day, self.prefix).where(F.lit(False))
        return sales.probiotic_sales_in_range(self.inputs.sales, self.start, self.end, self.prefix, self.whole_end_day)

    @cached_property
    def sums(self) -> DataFrame:
        """Per (code, description) sums of the in-range lines, computed once per run."""
        return materialize(sales.code_item_sums(self.lines))

    @cached_property
    def quantities(self) -> DataFrame:
        return sales.quantity_by_code_item(self.sums, self.trim_items)

    @cached_property
    def items(self) -> DataFrame:
        return materialize(sales.item_columns(self.sums))

    @cached_property
    def running(self) -> DataFrame:
        """Running farms with zone and code, computed once per run."""
        return materialize(self.inputs.running)

    @cached_property
    def item_labels(self) -> list[tuple[str, str]]:
        """(item, label) pairs in item order; only the wide forms need them, as column names."""
        return [(r["item"], r["label"]) for r in self.items.orderBy("item_pos").collect()]

    @cached_property
    def farms(self) -> DataFrame:
        return report.reported_farms(self.running, self.zones)

    @cached_property
    def rows(self) -> DataFrame:
        """One row per reported farm with its code's quantities and total; empty without items."""
        per_code = report.code_quantities(self.quantities, self.items)
        return materialize(report.farm_rows(self.farms, per_code, self.items).where(self.items.exists()))

    def long(self) -> DataFrame:
        if self.empty:
            return self.inputs.spark.createDataFrame([], LONG_SCHEMA)
        return report.zone_sales_report_long(self.rows, self.items)

    def wide(self, numeric: bool = True) -> DataFrame:
        if self.empty:
            return self.inputs.spark.createDataFrame([], "zone string, zone_pos int, `Customer Name` string, `Farm Name with Code` string, Total double")
        return report.zone_sales_report_wide(self.rows, self.item_labels, numeric)

    def totals(self) -> DataFrame:
        if self.empty:
            return self.inputs.spark.createDataFrame([], "zone string, zone_pos int, n_farms bigint, sum_total double, n_zero bigint")
        return report.zone_totals(self.rows)

    def csv_lines(self) -> DataFrame:
        if self.empty:
            return self.inputs.spark.createDataFrame([], "line_no bigint, line string")
        return csv_lines.sectioned_lines(self.rows, self.items, self.start, self.end)

    def export_file_name(self) -> str:
        return f"zone_sales_{self.start.isoformat()}_to_{self.end.isoformat()}.csv"

    def write_csv(self, folder: str, numbered_lines: DataFrame | None = None) -> str | None:
        """Write the sectioned CSV as ``folder/zone_sales_<start>_to_<end>.csv``; nothing when empty.

        Already numbered lines are reused when given; otherwise the lines are
        only sorted by section, never numbered.
        """
        if self.is_empty():
            return None
        if numbered_lines is not None:
            return export.write_text_file(numbered_lines, folder, self.export_file_name())
        lines = csv_lines.ordered_lines(self.rows, self.items, self.start, self.end)
        return export.write_text_file(lines, folder, self.export_file_name(), ["section", "kind", "customer", "farm"])

    def is_empty(self) -> bool:
        """True when the report has no rows (no sales, no running farm, no matching sale or no zone)."""
        return self.empty or self.rows.isEmpty()

    def write_zone_csv(self, path: str) -> None:
        """Each zone's table as its own CSV folder (``zone=<name>``); nothing when empty."""
        if self.is_empty():
            return
        export.write_zone_csv(csv_lines.zone_table_rows(self.rows, self.item_labels), path)


def build_report(spark: SparkSession, data_dir: str, **params) -> ZoneReport:
    fmt = params.pop("fmt", "parquet")
    return ZoneReport.build(load(spark, data_dir, fmt), **params)


def zone_sales_report(spark: SparkSession, data_dir: str, export_dir: str | None = None, **params) -> DataFrame:
    """The flagship report in long form, after checking inputs and writing the sectioned CSV.

    ``export_dir`` defaults to an ``exports`` folder under the session's
    shared checkpoint root.
    """
    run = build_report(spark, data_dir, **params)
    run.write_csv(export_dir or fresh_run_dir(spark, "exports"))
    return run.long()


def zone_sales_report_wide(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """One row per reported farm, one column per probiotic item label, then Total."""
    return build_report(spark, data_dir, **params).wide()


def sectioned_csv_export(spark: SparkSession, data_dir: str, export_dir: str | None = None, **params) -> DataFrame:
    """The numbered lines of the downloadable CSV; also writes them as one file named with both dates."""
    run = build_report(spark, data_dir, **params)
    lines = run.csv_lines()
    run.write_csv(export_dir or fresh_run_dir(spark, "exports"), lines)
    return lines


def zone_csv_export(spark: SparkSession, data_dir: str, export_dir: str | None = None, **params) -> DataFrame:
    """Write every zone's table as CSV split by zone, and return the rows written."""
    run = build_report(spark, data_dir, **params)
    run.write_zone_csv(export_dir or fresh_run_dir(spark, "zone_tables"))
    if run.empty:
        return run.wide()
    return csv_lines.zone_table_rows(run.rows, run.item_labels)


def zone_report_totals(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per reported zone: farms, the sum of their report totals and farms with total 0."""
    return build_report(spark, data_dir, **params).totals()


def farms_per_zone(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Running farms shown in each reported zone, including those that bought nothing."""
    return build_report(spark, data_dir, **params).totals().select("zone", "zone_pos", "n_farms")


def input_checks(spark: SparkSession, data_dir: str, start=None, end=None, prefix: str = sales.DEFAULT_PREFIX, fmt: str = "parquet") -> DataFrame:
    """The five conditions that stop the report, each with its observed value."""
    inputs = load(spark, data_dir, fmt)
    return checks.input_checks(inputs.raw_customers, inputs.sales, inputs.farm_summary, start, end, prefix)


def running_farms_without_probiotics(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Reported farms with a zero total, and when their code last bought a probiotic."""
    run = build_report(spark, data_dir, **params)
    if run.empty:
        return spark.createDataFrame([], "zone string, customer string, farm string, customer_code string, last_probiotic_ts timestamp_ntz")
    zero = run.rows.where(F.col("total") == 0).select("zone", "customer", "farm", "customer_code")
    cutoff = F.lit(run.end + dt.timedelta(days=1)).cast("timestamp_ntz")
    last = (
        run.inputs.sales.where(sales.is_probiotic(run.prefix) & (F.col("ts") < cutoff) & (F.col("customer_code") != ""))
        .groupBy("customer_code").agg(F.max("ts").alias("last_probiotic_ts"))
    )
    return zero.join(last, "customer_code", "left").select("zone", "customer", "farm", "customer_code", "last_probiotic_ts")


def zone_report_period_comparison(
    spark: SparkSession,
    data_dir: str,
    a_start=None, a_end=None, b_start=None, b_end=None,
    prefix: str = sales.DEFAULT_PREFIX,
    zones: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Each reported farm's probiotic total in two ranges side by side, with the change.

    Without explicit ranges the sales period is split at its midpoint: range
    a is the first half and range b the second.
    """
    inputs = load(spark, data_dir, fmt)
    checks.raise_for_missing_customer_columns(inputs.raw_customers)
    bounds = sales.SalesBounds.of(inputs.sales)
    if bounds.n_lines == 0:
        return spark.createDataFrame([], "zone string, customer string, farm string, total_a double, total_b double, change double")
    if bounds.n_dated == 0:
        raise ValueError("no valid dates found in the sales date column")
    mid = bounds.data_start + dt.timedelta(days=(bounds.data_end - bounds.data_start).days // 2)
    a = (sales.as_date(a_start) or bounds.data_start, sales.as_date(a_end) or mid)
    b = (sales.as_date(b_start) or mid + dt.timedelta(days=1), sales.as_date(b_end) or bounds.data_end)
    lines = inputs.sales.where(
        sales.is_probiotic(prefix) & (F.col("customer_code") != "") & (F.col("item_description") == strip_col("item_description"))
    )
    per_code = lines.groupBy("customer_code").agg(
        F.sum(F.when(sales.range_filter(*a), F.col("quantity_value"))).alias("qa"),
        F.sum(F.when(sales.range_filter(*b), F.col("quantity_value"))).alias("qb"),
    )
    farms = report.reported_farms(materialize(inputs.running), zones)
    joined = farms.join(per_code, "customer_code", "left")
    zero = F.lit(0).cast("decimal(38,6)")
    ta, tb = F.coalesce("qa", zero), F.coalesce("qb", zero)
    return joined.select(
        "zone", "customer", "farm", ta.cast("double").alias("total_a"), tb.cast("double").alias("total_b"),
        (tb - ta).cast("double").alias("change"),
    )


def unmatched_probiotic_sales(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """In-range probiotic sales that no running farm shows, per raw customer code, with the reason.

    'blank_code' for '', 'farm_not_running' when a listed farm carries the
    code but does not run, else 'unknown_code' (padding or another spelling
    makes a code unknown).
    """
    run = build_report(spark, data_dir, **params)
    if run.empty:
        return spark.createDataFrame([], "customer_code string, reason string, n_lines bigint, quantity decimal(38,6)")
    per_code = run.sums.groupBy("customer_code").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.sum("quantity").cast("decimal(38,6)").alias("quantity")
    )
    running_codes = run.running.where(F.col("customer_code") != "").select("customer_code").distinct()
    listed_codes = run.inputs.dimension.where(F.col("customer_code") != "").select("customer_code").distinct().withColumn("_listed", F.lit(True))
    lost = per_code.join(running_codes, "customer_code", "left_anti").join(listed_codes, "customer_code", "left")
    reason = (
        F.when(F.col("customer_code") == "", F.lit("blank_code"))
        .when(F.col("_listed"), F.lit("farm_not_running"))
        .otherwise(F.lit("unknown_code"))
    )
    return lost.select("customer_code", reason.alias("reason"), "n_lines", "quantity")


def zone_item_totals(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Per reported zone and item: the quantity shown across the zone's farms and how many bought it.

    This is the column total the display leaves out.  Like the report, a
    code shared by several farms counts once per farm.
    """
    run = build_report(spark, data_dir, **params)
    if run.empty:
        return spark.createDataFrame([], "zone string, zone_pos int, item_pos int, item string, quantity double, n_buying_farms bigint")
    return report.zone_item_totals(run.farms, run.quantities, run.items)


def probiotic_use_per_open_pond(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Each reported farm's probiotic total divided by its ponds still in culture.

    Ponds in culture are those not fully harvested; a running farm has at
    least one, so the ratio is always defined.  It puts large and small farms
    on one scale when comparing dosing.
    """
    run = build_report(spark, data_dir, **params)
    if run.empty:
        return spark.createDataFrame([], "zone string, customer string, farm string, total double, open_ponds bigint, quantity_per_open_pond double")
    open_ponds = run.inputs.farm_summary.select("customer", "farm", (F.col("n_ponds") - F.col("n_full")).alias("open_ponds"))
    rows = run.rows.select("zone", "customer", "farm", F.col("total").cast("double").alias("total"))
    joined = rows.join(open_ponds, ["customer", "farm"])
    return joined.select("zone", "customer", "farm", "total", "open_ponds", (F.col("total") / F.col("open_ponds")).alias("quantity_per_open_pond"))
