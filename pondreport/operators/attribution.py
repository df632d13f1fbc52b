"""Credit sales to farms: by the code a farm had on the day, and split over farms that share a code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import is_blank_or_nan, strip
from pondreport.operators.ponds import FARM_KEY
from pondreport.operators.sales import filter_item_prefix

NO_END = "9999-12-31"


def farm_states(changes: DataFrame) -> DataFrame:
    """Zone and code of each farm with the days (``since`` up to, not including, ``until``) they held.

    Of several entries for one day the one entered last counts; entries without a date never do.
    """
    dated = changes.where("ts is not null").groupBy(*FARM_KEY, F.to_date("ts").alias("since"))
    entries = dated.agg(F.max(F.struct("row_no", "zone", "customer_code")).alias("entry"))
    until = F.lead("since", 1, NO_END).over(Window.partitionBy(*FARM_KEY).orderBy("since"))
    return entries.select(*FARM_KEY, strip("entry.zone").alias("zone"), strip("entry.customer_code").alias("customer_code"), "since", until.cast("date").alias("until"))


def sales_by_code_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Probiotic sales of each farm, by the zone and customer code that it had on the day of the sale.

    Sales are summed per code and day before they meet the farms, so a code with a large share of all
    lines comes to one row a day.  Farms that share a code each get the full quantity.
    """
    lines = filter_item_prefix(sales).where("ts is not null").groupBy("customer_code", F.to_date("ts").alias("day"))
    daily = lines.agg(F.sum("quantity_value").alias("quantity"), F.count(F.lit(1)).alias("n_lines"))
    states = farm_states(changes).where(~is_blank_or_nan("customer_code"))
    held = daily.join(states, "customer_code").where((F.col("day") >= F.col("since")) & (F.col("day") < F.col("until")))
    return held.groupBy(*FARM_KEY, "zone", "customer_code").agg(
        F.sum("quantity").cast("decimal(38,6)").alias("quantity"),
        F.sum("n_lines").alias("n_lines"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def shared_code_split(log: DataFrame, sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """What each code bought, item by item, split over its farms by the ponds they had in use that month.

    A pond is in use in a month if the log has a dated row of it.  Without any such pond the code's
    farms get equal parts.  The parts add up to ``code_quantity``, the sum over the code's lines.
    """
    month = F.trunc("ts", "month").alias("month")
    farms = dimension.where("customer_code != ''").select(*FARM_KEY, "customer_code")
    dated = log.where("ts is not null")
    ponds = dated.groupBy(*FARM_KEY, month).agg(F.count_distinct("pond").alias("ponds")).join(farms, FARM_KEY)
    by_code = farms.groupBy("customer_code").agg(F.count(F.lit(1)).alias("farms"))
    by_month = ponds.groupBy("customer_code", "month").agg(F.sum("ponds").alias("all_ponds"))
    lines = filter_item_prefix(sales).where("ts is not null").groupBy("customer_code", strip("item_description").alias("item"), month)
    bought = lines.agg(F.sum("quantity_value").alias("bought")).join(by_code, "customer_code").join(by_month, ["customer_code", "month"], "left")
    each = bought.join(farms, "customer_code").join(ponds.drop("customer_code"), [*FARM_KEY, "month"], "left")
    equal = 1 / F.col("farms")
    part = F.when(F.col("all_ponds").isNull(), equal).otherwise(F.coalesce("ponds", F.lit(0)) / F.col("all_ponds"))
    return each.groupBy(*FARM_KEY, "item", "customer_code").agg(
        F.sum(F.col("bought").cast("double") * part).alias("quantity"), F.sum("bought").cast("decimal(38,6)").alias("code_quantity")
    )
