"""Sales jobs: the report range, the probiotic lines it consumes, catalogues and buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.operators import accounts, activity, approx, attribution, habits, purchasing, quality
from pondreport.operators import sales as sales_ops
from pondreport.plans.inputs import load
from pondreport.plans.report import build_report
from pondreport.session import fresh_run_dir, materialize


def report_date_range(spark: SparkSession, data_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """The sales data's own date bounds and the resolved report range (one row)."""
    return sales_ops.report_date_range(load(spark, data_dir, fmt).sales, start, end)


def probiotic_sales_in_range(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The probiotic sales lines inside the report range, with typed quantity."""
    run = build_report(spark, data_dir, sales_only=True, **params)
    return run.lines


def quantity_by_code_item(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Summed in-range probiotic quantity per raw customer code and raw description."""
    run = build_report(spark, data_dir, sales_only=True, **params)
    return run.quantities.select("customer_code", "item_description", F.col("quantity").cast("decimal(38,6)"), "n_lines")


def probiotic_item_columns(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The report's item columns in order of first sheet row, with safe labels."""
    return build_report(spark, data_dir, sales_only=True, **params).items


def item_number_catalog(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Item numbers as sold: descriptions, sale period, lines and quantity."""
    return activity.item_number_catalog(load(spark, data_dir, fmt).sales)


def customer_code_activity(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per raw customer code: buying period, lines, probiotic quantity and listed farms."""
    inputs = load(spark, data_dir, fmt)
    return activity.customer_code_activity(inputs.sales, inputs.dimension)


def top_buyers_per_item(spark: SparkSession, data_dir: str, n: int = 5, **params) -> DataFrame:
    """For each probiotic item in the report range, the codes that bought the most."""
    return activity.top_buyers_per_item(build_report(spark, data_dir, sales_only=True, **params).lines, n)


def farm_monthly_probiotic_quantity(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Monthly probiotic quantity per listed farm through its customer code."""
    inputs = load(spark, data_dir, fmt)
    return activity.farm_monthly_probiotic_quantity(inputs.sales, inputs.dimension)


def item_description_variants(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Probiotic descriptions that differ only by case or padding, or that several item numbers share."""
    return quality.item_description_variants(load(spark, data_dir, fmt).sales)


def duplicate_sales_lines(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sales lines entered more than once (equal in every column but the sheet row)."""
    raw = load(spark, data_dir, fmt).raw_sales
    return quality.repeated_rows(raw, ["date", "item_no", "customer_code", "quantity", "doc_no"])


def approx_buyers_per_item(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Estimated distinct buying codes per probiotic item and month."""
    return approx.approx_buyers_per_item(load(spark, data_dir, fmt).sales)


def approx_quantity_quantiles_per_item(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Approximate median and 95th percentile of line quantity per probiotic item."""
    return approx.approx_quantity_quantiles_per_item(load(spark, data_dir, fmt).sales)


def code_spelling_candidates(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sales codes that miss every listed code only by padding, case or bare digits, with what they lose."""
    inputs = load(spark, data_dir, fmt)
    return quality.code_spelling_candidates(inputs.sales, inputs.dimension)


def receivables_ageing(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Value of unsettled sales per customer code and age, to chase overdue accounts."""
    return purchasing.receivables_ageing(load(spark, data_dir, fmt).sales)


def overdue_reorders(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Call list: probiotics a running farm's code buys regularly but has not reordered for unusually long."""
    inputs = load(spark, data_dir, fmt)
    return purchasing.overdue_reorders(inputs.sales, inputs.running)


def items_bought_together(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Probiotic items that the same codes buy in the same month, against chance."""
    return purchasing.items_bought_together(load(spark, data_dir, fmt).sales)


def probiotic_adoption_by_zone_month(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Running farms per month and zone, and how many of them bought probiotics."""
    inputs = load(spark, data_dir, fmt)
    return purchasing.probiotic_adoption_by_zone_month(inputs.pond_log, inputs.sales, inputs.dimension)


def probiotic_exposure_per_observation(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """How recently and how much probiotic the farm had bought at each pond observation."""
    inputs = load(spark, data_dir, fmt)
    return purchasing.probiotic_exposure(inputs.pond_log, inputs.sales, inputs.dimension)


def sales_by_code_history(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Probiotic sales credited to the farms that had the customer code on the day of the sale.

    Entries of the history without a readable date are set aside in ``<output_dir>/undated_changes``.
    """
    inputs = load(spark, data_dir, fmt)
    target = (output_dir or fresh_run_dir(spark, "sales_by_code_history")).rstrip("/")
    inputs.customer_changes.where("ts is null").write.mode("errorifexists").parquet(f"{target}/undated_changes")
    return attribution.sales_by_code_history(inputs.sales, inputs.customer_changes)


def shared_code_split(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Purchases of each customer code split over its farms by ponds in use, so that they add up."""
    inputs = load(spark, data_dir, fmt)
    return attribution.shared_code_split(inputs.pond_log, inputs.sales, inputs.dimension)


def buying_level_breaks(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """When customer codes began to buy lastingly more or less probiotic."""
    return habits.buying_level_breaks(load(spark, data_dir, fmt).cycle_sales)


def purchase_sequences(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Probiotic items that many customers buy one after another."""
    return habits.purchase_sequences(load(spark, data_dir, fmt).cycle_sales)


def next_item_offers(spark: SparkSession, data_dir: str, output_dir: str | None = None, test_days: int = 90, fmt: str = "parquet") -> DataFrame:
    """Offers learned from all but the last ``test_days`` days, and whether they were bought in these.

    The offers for the time to come, learned from all purchases, go to ``<output_dir>/offers``.
    """
    bought = materialize(habits.purchase_days(load(spark, data_dir, fmt).cycle_sales))
    target = (output_dir or fresh_run_dir(spark, "next_item_offers")).rstrip("/")
    habits.next_item_offers(bought).write.mode("errorifexists").parquet(f"{target}/offers")
    dated = bought.withColumn("held_out", F.date_diff(bought.select(F.max("day")).scalar(), "day") < test_days)
    offers = habits.next_item_offers(dated.where("not held_out").drop("held_out"))
    later = dated.where("held_out").select("customer_code", "item", F.lit(True).alias("bought")).distinct()
    return offers.join(later, ["customer_code", "item"], "left").select("customer_code", "offer_rank", "item", F.coalesce("bought", F.lit(False)).alias("bought"))


def account_briefs(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """What a salesperson should know before calling an account, also written as one JSON document per
    account to ``<output_dir>/briefs``."""
    inputs = load(spark, data_dir, fmt)
    briefs = materialize(accounts.account_briefs(inputs.running, inputs.pond_status, inputs.sales))
    target = (output_dir or fresh_run_dir(spark, "account_briefs")).rstrip("/")
    briefs.write.mode("errorifexists").json(f"{target}/briefs")
    return briefs
