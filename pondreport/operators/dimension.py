"""The farm dimension from the customer list, and the running farms enriched by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.functions import is_blank_or_nan, strip
from pondreport.operators.ponds import FARM_KEY


def farm_dimension(customers: DataFrame) -> DataFrame:
    """One row per farm key, taken whole from its first customer-list row.

    The first row (smallest ``row_no``) wins even when its zone or code is
    blank and a later row has one.  ``min`` over a struct led by ``row_no``
    picks it inside a partial aggregation, so duplicates never meet in one task.
    """
    first = F.min(F.struct("row_no", "zone", "customer_code", "code_source"))
    agg = customers.groupBy(*FARM_KEY).agg(first.alias("_f"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        *FARM_KEY,
        F.col("_f.zone").alias("zone"),
        F.col("_f.customer_code").alias("customer_code"),
        F.col("_f.code_source").alias("code_source"),
        F.col("_f.row_no").alias("first_row_no"),
        "n_rows",
    )


def running_farms_enriched(summary: DataFrame, dimension: DataFrame) -> DataFrame:
    """Running farms with the zone and customer code of their dimension row.

    A left join on the exact farm key (no trimming or case folding): every
    running farm appears once, with zone and code '' when it is not listed.
    The log's own zone column plays no part.
    """
    running = summary.where(F.col("is_running")).select(*FARM_KEY)
    dim = dimension.select(*FARM_KEY, "zone", "customer_code", F.lit(True).alias("_listed"))
    joined = running.join(dim, FARM_KEY, "left")
    return joined.select(
        *FARM_KEY,
        F.coalesce("zone", F.lit("")).alias("zone"),
        strip(F.coalesce("zone", F.lit(""))).alias("report_zone"),
        F.coalesce("customer_code", F.lit("")).alias("customer_code"),
        F.coalesce("_listed", F.lit(False)).alias("listed"),
    )


def usable_zone(report_zone: str = "report_zone"):
    """A zone the report can show: not '' and not 'nan' in any case."""
    return ~is_blank_or_nan(report_zone)


def dimension_conflicts(customers: DataFrame) -> DataFrame:
    """Farm keys listed more than once whose rows disagree on zone or customer code."""
    agg = customers.groupBy(*FARM_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("zone").alias("n_zones"),
        F.count_distinct("customer_code").alias("n_codes"),
        F.min(F.struct("row_no", "zone", "customer_code")).alias("_f"),
    )
    return agg.where((F.col("n_rows") >= 2) & ((F.col("n_zones") > 1) | (F.col("n_codes") > 1))).select(
        *FARM_KEY, "n_rows", "n_zones", "n_codes",
        F.col("_f.zone").alias("first_zone"), F.col("_f.customer_code").alias("first_code"),
    )


def shared_customer_codes(running: DataFrame) -> DataFrame:
    """Non-blank codes carried by at least two running farms; the report repeats their purchases."""
    coded = running.where(F.col("customer_code") != "")
    agg = coded.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_farms"),
        F.count_distinct("customer").alias("n_customers"),
        F.count_distinct("report_zone").alias("n_zones"),
    )
    return agg.where(F.col("n_farms") >= 2)


def unreported_running_farms(running: DataFrame) -> DataFrame:
    """Running farms without a usable zone, when some other running farm has one.

    When no running farm has a usable zone the report shows all of them under
    'All Farms', so nothing is left out and the result is empty.
    """
    any_usable = running.where(usable_zone()).exists()
    left_out = running.where(~usable_zone() & any_usable)
    reason = F.when(F.col("listed"), F.lit("blank_zone")).otherwise(F.lit("not_listed"))
    return left_out.select(*FARM_KEY, "zone", reason.alias("reason"))
