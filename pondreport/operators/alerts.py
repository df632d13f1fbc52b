"""Ponds that nobody logs any more, and visits that follow a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import FULL_STATUS, classify_status, parse_saved_at
from pondreport.operators.ponds import FARM_KEY, POND_KEY, with_harvest_flags

SILENCE_DAYS = 14
FOLLOWUP_DAYS = 14


def saved_moments(log: DataFrame) -> DataFrame:
    """Per pond and time of saving: the latest dated record saved then, and whether any was partial.

    Both merge with max and logical or, so moments from any split of the log can be put together.
    """
    rows = with_harvest_flags(log).withColumn("saved_at", parse_saved_at("timestamp")).where("saved_at is not null")
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "row_no", "effective_type")))
    return rows.groupBy(*POND_KEY, "saved_at").agg(latest.alias("latest"), F.bool_or("partial").alias("has_partial"))


def silent_ponds(moments: DataFrame, days: int = SILENCE_DAYS) -> DataFrame:
    """Each time after which nothing was saved for a pond in culture for more than ``days`` days.

    A pond without later rows is silent if the newest row of all ponds is that much later.  Its
    status is the one it had then; fully harvested ponds and those without a dated row raise no alert.
    """
    moments = moments.groupBy(*POND_KEY, "saved_at").agg(F.max("latest").alias("latest"), F.bool_or("has_partial").alias("has_partial"))
    clock = moments.select(F.max("saved_at")).scalar()
    own = Window.partitionBy(*POND_KEY).orderBy("saved_at")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    alert_at = F.col("saved_at") + F.make_interval(days=F.lit(days))
    rows = moments.select(
        *POND_KEY, F.col("saved_at").alias("silent_since"), alert_at.alias("alert_at"), F.lead("saved_at").over(own).alias("resumed_at"),
        F.max("latest").over(so_far).alias("latest"), F.bool_or("has_partial").over(so_far).alias("has_partial"),
    ).withColumn("clock", clock)
    silent = rows.where((F.coalesce("resumed_at", "clock") > F.col("alert_at")) & F.col("latest").isNotNull())
    status = classify_status("latest.effective_type", "has_partial")
    return silent.withColumn("status", status).where(F.col("status") != FULL_STATUS).select(*POND_KEY, "silent_since", "alert_at", "resumed_at", "status")


def delivery_followups(sold: DataFrame, visited: DataFrame, dimension: DataFrame, days: int = FOLLOWUP_DAYS) -> DataFrame:
    """For every day a farm's code bought probiotics: the first visit from then on, up to ``days`` days later.

    Sales and visits of a farm are sorted together by day, so no sale is compared with each visit.
    """
    coded = dimension.where("customer_code != ''").select(*FARM_KEY, "customer_code")
    sales = sold.distinct().join(coded, "customer_code").select(*FARM_KEY, "customer_code", "day", F.lit(None).cast("date").alias("visit"))
    visits = visited.select(*FARM_KEY, F.lit(None).cast("string").alias("customer_code"), "day", F.col("day").alias("visit"))
    # Ties are part of the frame: a visit on the day of the sale counts.
    from_then_on = Window.partitionBy(*FARM_KEY).orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sales.unionByName(visits).withColumn("next", F.min("visit").over(from_then_on)).where("customer_code is not null")
    gap = F.date_diff("next", "day")
    return rows.select(*FARM_KEY, "customer_code", F.col("day").alias("sale_date"), F.when(gap <= days, F.col("next")).alias("visit_date"), F.when(gap <= days, gap).alias("days"))
