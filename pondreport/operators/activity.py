"""Operational views of the log and the sales sheet: harvests, growth, entry lag, catalogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import parse_saved_at, parse_sheet_timestamp, read_decimal, strip
from pondreport.functions.parse import decimal_of
from pondreport.operators.ponds import FARM_KEY, POND_KEY, rows_with_cycle
from pondreport.operators.sales import is_probiotic

SECONDS_PER_DAY = 86400.0


def month_of(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c, "month").cast("date")


def harvest_entries(log: DataFrame) -> DataFrame:
    """Both harvest entries of each visible row as separate rows (entry k exists
    when its stripped type is not blank), with the parsed harvest month and kg."""
    entries = F.array(
        F.struct(F.col("harvest_type").alias("type"), F.col("harvest_date").alias("date"), F.col("harvest_kg").alias("kg")),
        F.struct(F.col("harvest_type_2").alias("type"), F.col("harvest_date_2").alias("date"), F.col("harvest_kg_2").alias("kg")),
    )
    rows = log.select(*FARM_KEY, F.explode(entries).alias("e")).where(strip("e.type") != "")
    return rows.select(
        *FARM_KEY,
        F.col("e.type").alias("type"),
        month_of(parse_sheet_timestamp("e.date")).alias("month"),
        read_decimal("e.kg").alias("kg"),
    )


def harvest_yield_by_farm_month(log: DataFrame) -> DataFrame:
    """Harvested kilograms per farm and harvest month from both entries; undated entries skipped."""
    entries = harvest_entries(log).where(F.col("month").isNotNull())
    return entries.groupBy(*FARM_KEY, "month").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.lower(strip("type")).contains("full")).alias("n_full"),
        F.coalesce(F.sum("kg"), F.lit(0)).cast("double").alias("kg_total"),
        F.count_if(F.col("kg").isNull()).alias("n_unreadable"),
    )


def _plain_decimal(c: str) -> Column:
    return decimal_of(strip(c), "decimal(38,9)").cast("double")


def pond_growth_rate(log: DataFrame) -> DataFrame:
    """Least-squares slope of average body weight on days of culture, per pond.

    ``regr_slope`` is an algebraic aggregate (sums of x, y, xy, x^2), so a
    pond with very many points is still combined map-side.
    """
    points = log.select(*POND_KEY, _plain_decimal("doc").alias("x"), _plain_decimal("abw").alias("y"))
    points = points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("y") > 0))
    agg = points.groupBy(*POND_KEY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("y").alias("mean_abw"),
        F.regr_slope("y", "x").alias("_slope"),
        F.var_pop("x").alias("_var"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_slope"))
    return agg.select(*POND_KEY, "n_points", "mean_abw", slope.alias("slope"))


def with_entry_lag(log: DataFrame) -> DataFrame:
    """Visible dated rows with a readable save time, with ``saved_at`` and ``lag_days``."""
    rows = log.withColumn("saved_at", parse_saved_at("timestamp")).where(F.col("ts").isNotNull() & F.col("saved_at").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.col("ts"), F.col("saved_at"))
    return rows.withColumn("lag_seconds", seconds).withColumn("lag_days", F.col("lag_seconds") / F.lit(SECONDS_PER_DAY))


def log_entry_lag(log: DataFrame, late_days: float = 7.0) -> DataFrame:
    """Per technician: rows, late rows (lag over ``late_days``), max and mean lag, rows saved early."""
    rows = with_entry_lag(log)
    return rows.groupBy("technician").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") > late_days).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.count_if(F.col("lag_seconds") < 0).alias("n_negative"),
    )


def technician_monthly_activity(log: DataFrame) -> DataFrame:
    """Per technician and month: rows, distinct ponds, distinct farms and harvest rows.

    Distinct counts are taken by aggregating pond, then farm, then month, so
    each level shrinks the data instead of expanding it.
    """
    rows = log.where(F.col("ts").isNotNull()).select(
        "technician", month_of("ts").alias("month"), *POND_KEY,
        ((strip("harvest_type") != "") | (strip("harvest_type_2") != "")).alias("harvest"),
    )
    per_pond = rows.groupBy("technician", "month", *POND_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("harvest").alias("h")
    )
    per_farm = per_pond.groupBy("technician", "month", *FARM_KEY).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("p"), F.sum("h").alias("h")
    )
    return per_farm.groupBy("technician", "month").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("p").cast("long").alias("n_ponds"),
        F.count(F.lit(1)).alias("n_farms"),
        F.sum("h").cast("long").alias("n_harvest_rows"),
    )


def late_rows(log: DataFrame, max_lag_days: float = 7.0) -> DataFrame:
    """Rows saved more than ``max_lag_days`` after the observation they record."""
    rows = with_entry_lag(log).where(F.col("lag_seconds") > F.lit(max_lag_days * SECONDS_PER_DAY))
    return rows.select(
        "row_no", "customer", "farm", "pond", "ts", "saved_at",
        F.floor(F.col("lag_seconds") / F.lit(SECONDS_PER_DAY)).cast("long").alias("lag_days"), "technician",
    )


def item_number_catalog(sales: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Per item number as sold (stripped, upper-cased): descriptions, period, lines and quantity."""
    lines = sales.withColumn("item_key", F.upper(strip("item_no")))
    per_desc = lines.groupBy("item_key", "item_description").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.sum("quantity_value").alias("q")
    )
    agg = per_desc.groupBy("item_key").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_descriptions"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("item_description").alias("d")))["d"].alias("main_description"),
        F.min("lo").cast("date").alias("first_date"),
        F.max("hi").cast("date").alias("last_date"),
        F.sum("q").cast("decimal(38,6)").alias("quantity"),
    )
    return agg.select(
        "item_key", F.col("item_key").startswith(prefix).alias("is_probiotic"), "n_lines", "n_descriptions",
        "main_description", "first_date", "last_date", "quantity",
    )


def customer_code_activity(sales: DataFrame, dimension: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Per raw customer code: period, lines, probiotic lines and quantity, and listed farms carrying it."""
    probiotic = is_probiotic(prefix)
    agg = sales.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(probiotic).alias("n_probiotic_lines"),
        F.sum(F.when(probiotic, F.col("quantity_value")).otherwise(F.lit(0))).cast("decimal(38,6)").alias("probiotic_quantity"),
        F.min("ts").cast("date").alias("first_date"),
        F.max("ts").cast("date").alias("last_date"),
    )
    farms = dimension.where(F.col("customer_code") != "").groupBy("customer_code").agg(F.count(F.lit(1)).alias("_n"))
    joined = agg.join(farms, "customer_code", "left")
    return joined.select(
        "customer_code", "n_lines", "n_probiotic_lines", "probiotic_quantity", "first_date", "last_date",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_farms"),
    )


def top_buyers_per_item(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customer codes that bought most of each item (ties by code).

    Lines are summed per (item, code) first; the ranking window then runs
    over those sums, and Spark plans the top-n as a group limit.
    """
    per_code = lines.where(F.col("customer_code") != "").groupBy("item", "customer_code").agg(
        F.sum("quantity_value").alias("quantity")
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("quantity"), F.asc("customer_code")))
    ranked = per_code.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    return ranked.select("item", "rank", "customer_code", F.col("quantity").cast("decimal(38,6)"))


def farm_monthly_probiotic_quantity(sales: DataFrame, dimension: DataFrame, prefix: str = "PRO") -> DataFrame:
    """Monthly probiotic quantity per listed farm through its customer code.

    Sales are aggregated per (code, month) before meeting the farms, so a
    code shared by many farms is joined once per month, not once per line.
    """
    lines = sales.where(is_probiotic(prefix) & F.col("ts").isNotNull()).select(
        "customer_code", month_of("ts").alias("month"), strip("item_description").alias("item"), "quantity_value"
    )
    per_item = lines.groupBy("customer_code", "month", "item").agg(
        F.sum("quantity_value").alias("q"), F.count(F.lit(1)).alias("n")
    )
    per_code = per_item.groupBy("customer_code", "month").agg(
        F.sum("q").cast("decimal(38,6)").alias("quantity"), F.sum("n").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("n_items")
    )
    farms = dimension.where(F.col("customer_code") != "").select(*FARM_KEY, "customer_code")
    return farms.join(per_code, "customer_code").select(*FARM_KEY, "month", "quantity", "n_lines", "n_items")


def pond_feed_conversion(log: DataFrame) -> DataFrame:
    """Feed given against kilograms harvested, per pond culture cycle.

    Within a cycle the daily feed rate is the ``feed_per_day`` of the day's
    last dated row (its leading number), and it holds until the next
    observed day of the cycle; the last observed day counts once.  Harvested
    kilograms are the readable kilograms of both harvest entries on the
    cycle's rows.  ``fcr`` is feed over harvest, null without a harvest.
    The day window runs over one row per observed day of a cycle.
    """
    rows = rows_with_cycle(log).withColumns({
        "_feed": F.regexp_extract(F.regexp_replace(strip("feed_per_day"), ",", ""), r"^\d+(\.\d*)?", 0),
        "_kg": F.coalesce(read_decimal("harvest_kg"), F.lit(0)) * (strip("harvest_type") != "").cast("int")
        + F.coalesce(read_decimal("harvest_kg_2"), F.lit(0)) * (strip("harvest_type_2") != "").cast("int"),
    })
    cycle = [*POND_KEY, "cycle_no"]
    per_day = rows.groupBy(*cycle, "_day").agg(
        F.max(F.struct("ts", "row_no", F.nullif("_feed", F.lit("")).cast("double").alias("rate")))["rate"].alias("rate"),
        F.sum("_kg").alias("kg"),
    )
    following = F.lead("_day").over(Window.partitionBy(*cycle).orderBy("_day"))
    per_day = per_day.withColumn("days", F.coalesce(F.datediff(following, "_day"), F.lit(1)))
    agg = per_day.groupBy(*cycle).agg(
        F.min("_day").alias("start_date"),
        F.max("_day").alias("end_date"),
        F.sum(F.coalesce("rate", F.lit(0.0)) * F.col("days")).alias("feed_kg"),
        F.sum("kg").cast("double").alias("harvest_kg"),
    )
    fcr = F.when(F.col("harvest_kg") > 0, F.col("feed_kg") / F.col("harvest_kg"))
    return agg.select(*cycle, "start_date", "end_date", "feed_kg", "harvest_kg", fcr.alias("fcr"))
