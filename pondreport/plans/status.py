"""Pond and farm status jobs: snapshot, history, running farms and their zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.functions import FULL_STATUS, strip
from pondreport.operators import dimension as dim_ops
from pondreport.operators import ponds, report
from pondreport.plans.inputs import load

LATEST_RECORD_COLUMNS = ["doc", "density", "abw", "feed_per_day", "water_color", "harvest_type", "harvest_type_2", "technician", "remark"]


def farm_dimension(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per farm key from its first customer-list row."""
    return load(spark, data_dir, fmt).dimension


def pond_status_snapshot(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Current status of every pond with a dated visible record."""
    return load(spark, data_dir, fmt).pond_status


def farm_pond_summary(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Per farm: ponds with a status, counts per status and whether it still runs."""
    return load(spark, data_dir, fmt).farm_summary


def running_farms_enriched(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Running farms with the zone and customer code of their first customer-list row."""
    return load(spark, data_dir, fmt).running


def latest_pond_record(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The whole latest dated visible observation of each pond."""
    return ponds.latest_pond_record(load(spark, data_dir, fmt).pond_log, LATEST_RECORD_COLUMNS)


def pond_status_as_of(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Pond statuses as they stood at the end of ``as_of`` (default: the last observation date)."""
    log = load(spark, data_dir, fmt).pond_log
    day = F.lit(as_of).cast("date") if as_of is not None else log.select(F.max("ts").cast("date")).scalar()
    return ponds.pond_status(log, day).select(*ponds.POND_KEY, "latest_row_no", "status")


def pond_status_changes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Each pond's status transitions, replaying its dated visible rows in order."""
    return ponds.pond_status_changes(load(spark, data_dir, fmt).pond_log)


def pond_cycles(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Culture cycles of each pond, each ending at a full-harvest record."""
    return ponds.pond_cycles(load(spark, data_dir, fmt).pond_log)


def monthly_running_farm_count(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Month-end counts of ponds by status and of running farms over the whole history."""
    return ponds.monthly_status_counts(load(spark, data_dir, fmt).pond_log)


def stale_running_ponds(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, stale_days: int = 14, fmt: str = "parquet") -> DataFrame:
    """Ponds still in culture on running farms whose latest record is older than ``stale_days``."""
    inputs = load(spark, data_dir, fmt)
    day = F.lit(as_of).cast("date") if as_of is not None else inputs.pond_log.select(F.max("ts").cast("date")).scalar()
    running = inputs.farm_summary.where("is_running").select(*ponds.FARM_KEY)
    open_ponds = inputs.pond_status.where(F.col("status") != FULL_STATUS).join(running, ponds.FARM_KEY, "left_semi")
    days = F.datediff(day, F.col("latest_ts").cast("date")).cast("long")
    return open_ponds.select(*ponds.POND_KEY, "status", "latest_ts", days.alias("days_since")).where(F.col("days_since") > stale_days)


def pond_status_by_zone(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ponds per status and customer-list zone, over all farms with a status."""
    inputs = load(spark, data_dir, fmt)
    zones = inputs.dimension.select(*ponds.FARM_KEY, strip("zone").alias("_zone"))
    placed = inputs.pond_status.join(zones, ponds.FARM_KEY, "left").withColumn("zone", F.coalesce("_zone", F.lit("")))
    per_farm = placed.groupBy("zone", "status", *ponds.FARM_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_farm.groupBy("zone", "status").agg(F.sum("n").cast("long").alias("n_ponds"), F.count(F.lit(1)).alias("n_farms"))


def distinct_zones(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The zones the report shows by default, in code-point order, with their running farms."""
    running = load(spark, data_dir, fmt).running
    zones = report.report_zones(running)
    counts = running.groupBy(F.col("report_zone").alias("zone")).agg(F.count(F.lit(1)).alias("n_farms"))
    return zones.join(counts, "zone").select("zone_pos", "zone", "n_farms")


def shared_customer_codes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Customer codes carried by more than one running farm."""
    return dim_ops.shared_customer_codes(load(spark, data_dir, fmt).running)


def unreported_running_farms(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Running farms the default report leaves out, with the reason."""
    return dim_ops.unreported_running_farms(load(spark, data_dir, fmt).running)
