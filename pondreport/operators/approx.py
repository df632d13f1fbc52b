"""Approximate distinct counts and quantiles with stated error bounds.

Both sketches are fixed-size per group and merge map-side, so a hot group
never grows a task's memory with the data:

* ``approx_count_distinct`` is HyperLogLog++; at ``rsd=0.01`` the relative
  error stays well inside 5%, and small groups are counted exactly.
* ``percentile_approx`` returns values that occur in the data; with
  ``accuracy`` 10,000 the rank error is at most 0.01% of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.functions import strip
from pondreport.operators.activity import month_of, with_entry_lag
from pondreport.operators.ponds import FARM_KEY
from pondreport.operators.sales import is_probiotic

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_buyers_per_item(sales: DataFrame, prefix: str = "PRO", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per probiotic item and month: exact lines and estimated distinct customer codes."""
    lines = sales.where(is_probiotic(prefix) & F.col("ts").isNotNull())
    return lines.groupBy(strip("item_description").alias("item"), month_of("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("customer_code", rsd).cast("double").alias("est_codes"),
    )


def approx_quantity_quantiles_per_item(sales: DataFrame, prefix: str = "PRO", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per probiotic item: exact lines and approximate median and 95th percentile of line quantity."""
    lines = sales.where(is_probiotic(prefix)).select(
        strip("item_description").alias("item"), F.col("quantity_value").cast("double").alias("q")
    )
    agg = lines.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_lines"), F.percentile_approx("q", [0.5, 0.95], accuracy).alias("_p")
    )
    return agg.select("item", "n_lines", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_active_ponds_per_month(log: DataFrame, dimension: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per customer-list zone and month: exact rows and estimated distinct ponds observed.

    Ponds are estimated per farm and month first.  A pond belongs to one farm, so the
    estimates of a zone's farms add up, and only farm months join the customer list.
    """
    farms = log.where(F.col("ts").isNotNull()).groupBy(*FARM_KEY, month_of("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("pond", rsd).alias("ponds")
    )
    zones = dimension.select(*FARM_KEY, strip("zone").alias("_zone"))
    joined = farms.join(zones, FARM_KEY, "left").withColumn("zone", F.coalesce("_zone", F.lit("")))
    return joined.groupBy("zone", "month").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("ponds").cast("double").alias("est_ponds")
    )


def approx_entry_lag_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of observation: exact rows and approximate median and 95th percentile of entry lag."""
    rows = with_entry_lag(log)
    agg = rows.groupBy(month_of("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.percentile_approx("lag_days", [0.5, 0.95], accuracy).alias("_p")
    )
    return agg.select("month", "n_rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))
