"""What customers buy, owe and stop buying, and how purchases meet the ponds they treat.

Sales lines are always reduced to one row per code, item and day (or month) before any
window or join, so the rows of a busy customer code are collapsed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import parse_quantity, strip
from pondreport.operators.activity import month_of
from pondreport.operators.cleaning import pad_missing_columns
from pondreport.operators.ponds import FARM_KEY, running_farm_months
from pondreport.operators.sales import is_probiotic

MONEY = "decimal(38,6)"
MIN_PURCHASE_DAYS = 4
OVERDUE_FACTOR = 2
EXPOSURE_DAYS = 30


def probiotic_purchases(sales: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Dated probiotic lines with a positive quantity, with the stripped description as ``item``."""
    lines = sales.where(is_probiotic(prefix) & F.col("ts").isNotNull() & (F.col("quantity_value") > 0))
    return lines.select("customer_code", strip("item_description").alias("item"), "ts", "quantity_value")


def _sum_where(condition: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast(MONEY)


def receivables_ageing(sales: DataFrame) -> DataFrame:
    """Value of lines not marked settled, per stripped customer code and age in days.

    Age counts from the line's date to the latest date on the sheet.  The sheet does not say
    how much of a partly settled line is paid, so such lines count in full and are also
    summed on their own.
    """
    sales = pad_missing_columns(sales, ["settle", "sales_amt"])
    latest = sales.select(F.max("ts").cast("date")).scalar()
    settle = F.lower(strip("settle"))
    lines = sales.where(settle != "yes").select(
        strip("customer_code").alias("customer_code"),
        parse_quantity("sales_amt").alias("amount"),
        F.datediff(latest, F.col("ts").cast("date")).alias("age"),
        (settle == "partial").alias("partial"),
    )
    age = F.col("age")
    return lines.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_open"),
        _sum_where(age <= 30, "amount").alias("amount_0_30"),
        _sum_where(age.between(31, 60), "amount").alias("amount_31_60"),
        _sum_where(age.between(61, 90), "amount").alias("amount_61_90"),
        _sum_where(age > 90, "amount").alias("amount_over_90"),
        _sum_where(age.isNull(), "amount").alias("amount_undated"),
        _sum_where(F.col("partial"), "amount").alias("amount_partial"),
    )


def overdue_reorders(sales: DataFrame, running: DataFrame) -> DataFrame:
    """Items that a running farm's code buys regularly and has not bought for unusually long.

    An item is overdue when the days since its last purchase exceed twice the median gap
    between its purchase days; at least four purchase days are needed to call it regular.
    """
    farms = running.where(F.col("customer_code") != "").groupBy("customer_code").agg(F.count(F.lit(1)).alias("n_farms"))
    days = probiotic_purchases(sales).select("customer_code", "item", F.col("ts").cast("date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("customer_code", "item").orderBy("day"))
    series = days.withColumn("gap", F.datediff("day", before)).groupBy("customer_code", "item").agg(
        F.count(F.lit(1)).alias("n_days"), F.max("day").alias("last_date"), F.median("gap").alias("usual_gap")
    )
    data_end = sales.select(F.max("ts").cast("date")).scalar()
    series = series.where(F.col("n_days") >= MIN_PURCHASE_DAYS).withColumn("days_since", F.datediff(data_end, F.col("last_date")).cast("long"))
    overdue = series.where(F.col("days_since") > OVERDUE_FACTOR * F.col("usual_gap"))
    return overdue.join(farms, "customer_code").select("customer_code", "item", "n_days", "last_date", "usual_gap", "days_since", "n_farms")


def items_bought_together(sales: DataFrame) -> DataFrame:
    """Ordered pairs of probiotic items that one customer code bought in the same month.

    A basket is the set of items of one code and month.  Equal baskets are counted first and
    only then paired, so work follows the number of different baskets, each of which holds
    no more items than the catalogue.  ``lift`` above 1 means more often than by chance.
    """
    lines = probiotic_purchases(sales).where(strip("customer_code") != "")
    baskets = lines.groupBy("customer_code", month_of("ts").alias("month")).agg(F.array_sort(F.collect_set("item")).alias("items"))
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = kinds.select(F.sum("n")).scalar()
    single = kinds.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    pairs = kinds.select("items", "n", F.explode("items").alias("item_a")).select("item_a", F.explode("items").alias("item_b"), "n")
    pairs = pairs.where(F.col("item_a") != F.col("item_b")).groupBy("item_a", "item_b").agg(F.sum("n").alias("n_both"))
    counted = pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a").join(
        single.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b"
    )
    by_chance = F.col("n_a").cast("double") * F.col("n_b")
    return counted.select(
        "item_a", "item_b", "n_both", "n_a", "n_b",
        (F.col("n_both") / F.col("n_a")).alias("confidence"),
        (F.col("n_both").cast("double") * n_baskets / by_chance).alias("lift"),
    )


def probiotic_adoption_by_zone_month(log: DataFrame, sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per month and customer-list zone: running farms, how many bought probiotics, and how much.

    Farms that share a customer code all count as buying, but the code's quantity counts
    once per zone.
    """
    listed = dimension.select(*FARM_KEY, strip("zone").alias("zone"), "customer_code")
    farms = running_farm_months(log).join(listed, FARM_KEY, "left").na.fill("", ["zone", "customer_code"])
    codes = farms.groupBy("month", "zone", "customer_code").agg(F.count(F.lit(1)).alias("n"))
    bought = probiotic_purchases(sales).where(F.col("customer_code") != "").groupBy(month_of("ts").alias("month"), "customer_code").agg(
        F.sum("quantity_value").alias("bought")
    )
    return codes.join(bought, ["month", "customer_code"], "left").groupBy("month", "zone").agg(
        F.sum("n").alias("n_farms"),
        F.coalesce(F.sum(F.when(F.col("bought").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_buying"),
        F.coalesce(F.sum("bought"), F.lit(0)).cast(MONEY).alias("quantity"),
    )


def probiotic_exposure(log: DataFrame, sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each dated observation, the farm's latest probiotic purchase and its last 30 days of purchases.

    Purchases and observations are first reduced to one row per customer code and date.  The
    windows run over these dates, and the observations then look up their own date.
    """
    codes = dimension.where(F.col("customer_code") != "").select(*FARM_KEY, "customer_code")
    rows = log.where(F.col("ts").isNotNull()).select("row_no", *FARM_KEY, F.col("ts").cast("date").alias("obs_date"))
    rows = rows.join(codes, FARM_KEY).select("row_no", "customer_code", "obs_date")
    bought = probiotic_purchases(sales).groupBy("customer_code", F.col("ts").cast("date").alias("obs_date")).agg(
        F.sum("quantity_value").alias("quantity"), F.collect_set("item").alias("items"), F.lit(True).alias("purchase")
    )
    dates = rows.select("customer_code", "obs_date").distinct().join(bought, ["customer_code", "obs_date"], "full")
    by_day = Window.partitionBy("customer_code").orderBy(F.unix_date("obs_date"))
    recent = by_day.rangeBetween(1 - EXPOSURE_DAYS, 0)
    seen = dates.select(
        "customer_code", "obs_date",
        F.max(F.when(F.col("purchase"), F.col("obs_date"))).over(by_day).alias("last_purchase"),
        F.coalesce(F.sum("quantity").over(recent), F.lit(0)).cast(MONEY).alias("quantity_30d"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items").over(recent)))).cast("long").alias("n_items_30d"),
    )
    return rows.join(seen, ["customer_code", "obs_date"]).select(
        "row_no", "customer_code", "obs_date", "last_purchase",
        F.datediff("obs_date", "last_purchase").cast("long").alias("days_since"),
        "quantity_30d", "n_items_30d",
    )
