"""Alerts about silent ponds and visits after deliveries, kept current while the sheets grow.

Each micro-batch stores what its rows add as facts, one row per key and time, and brings the result
table in line with all facts so far.  Only rows of the result that changed are written, so an alert is
raised once, and is corrected or withdrawn if a row that was saved earlier arrives later.  A replayed
batch finds its facts stored and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.operators import alerts, cleaning
from pondreport.operators.ponds import FARM_KEY, POND_KEY
from pondreport.operators.sales import filter_item_prefix
from pondreport.plans.inputs import load
from pondreport.session import materialize
from pondreport.sources.sheets import sheet_path
from pondreport.streaming.batch_table import BatchTable
from pondreport.streaming.jobs import run_available, run_root, stream_sheet
from pondreport.streaming.sheet_sync import SyncedTable

ALERTS = "customer string, farm string, pond string, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz, status string"
FOLLOWUPS = "customer string, farm string, customer_code string, sale_date date, visit_date date, days int"


def _keep_current(rows: DataFrame, root: str, key: list[str], schema: str, facts_of: Callable[[DataFrame], DataFrame], result_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run the stream ``rows`` over everything available and return the result table."""
    spark, facts, result = rows.sparkSession, BatchTable(f"{root}/facts"), SyncedTable(f"{root}/result", key)

    def write(batch: DataFrame, batch_id: int) -> None:
        facts.write(facts_of(batch), batch_id)
        known = facts.read(spark).where(F.col("batch_id") <= batch_id).drop("batch_id")
        result.sync(materialize(result_of(known)))

    run_available(rows.writeStream.foreachBatch(write), f"{root}/checkpoint")
    names = [part.split()[0] for part in schema.split(", ")]
    return result.table(spark).select(*names) if result.committed(spark) else spark.createDataFrame([], schema)


def silent_pond_alerts_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, fmt: str = "parquet", max_files_per_trigger: int | None = None, silence: int = alerts.SILENCE_DAYS
) -> DataFrame:
    """Alerts for ponds in culture for which nothing was saved for more than ``silence`` days.

    The clock is the newest time of saving seen so far.  What each batch changed is kept in
    ``<run_dir>/result``.
    """
    log = cleaning.conform_pond_log(stream_sheet(spark, sheet_path(data_dir, "pond_log", fmt), fmt, max_files_per_trigger))
    root = run_root(spark, run_dir, "silent_pond_alerts_stream")
    return _keep_current(log, root, [*POND_KEY, "silent_since"], ALERTS, alerts.saved_moments, lambda facts: alerts.silent_ponds(facts, silence))


def delivery_followup_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, fmt: str = "parquet", max_files_per_trigger: int | None = None, days: int = alerts.FOLLOWUP_DAYS
) -> DataFrame:
    """Whether each farm was visited within ``days`` days of each probiotic purchase of its code.

    Sales and log rows arrive in one stream, in any order; the customer list is read once per run.
    """
    stream = lambda sheet: stream_sheet(spark, sheet_path(data_dir, sheet, fmt), fmt, max_files_per_trigger)
    log, sales = cleaning.conform_pond_log(stream("pond_log")), cleaning.conform_sales(stream("sales"))
    day, nothing = F.to_date("ts").alias("day"), F.lit(None).cast("string")
    visits = log.where("ts is not null").select(*FARM_KEY, nothing.alias("customer_code"), day)
    sold = filter_item_prefix(sales).where("ts is not null and quantity_value > 0").select(*[nothing.alias(c) for c in FARM_KEY], "customer_code", day)
    dimension = load(spark, data_dir, fmt).dimension

    def result_of(facts: DataFrame) -> DataFrame:
        sold, visited = facts.where("customer_code is not null"), facts.where("customer_code is null")
        return alerts.delivery_followups(sold.select("customer_code", "day"), visited.select(*FARM_KEY, "day"), dimension, days)

    root = run_root(spark, run_dir, "delivery_followup_stream")
    return _keep_current(visits.unionByName(sold), root, [*FARM_KEY, "sale_date"], FOLLOWUPS, DataFrame.distinct, result_of)
