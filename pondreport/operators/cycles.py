"""Whole culture cycles: how long ponds stay in culture, what they yield, and what to expect next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import effective_harvest_type, parse_quantity, read_decimal, strip
from pondreport.operators.ponds import POND_KEY, rows_with_cycle
from pondreport.operators.sales import filter_item_prefix
from pondreport.session import materialize, store

CYCLE_COLUMNS = [*POND_KEY, "row_no", "ts", "harvest_type", "harvest_type_2", "harvest_kg", "harvest_kg_2", "species_culture", "area"]


def without_repeats(raw: DataFrame) -> DataFrame:
    """The first of all rows that are equal in every column but ``row_no``."""
    return raw.groupBy(*[c for c in raw.columns if c != "row_no"]).agg(F.min("row_no").alias("row_no"))


def cycle_summary(log: DataFrame) -> DataFrame:
    """Per pond and culture cycle: its dates, length in days, whether a full harvest ended it, the
    species (lower-cased) and area of its first row, and the kilograms harvested."""
    kilograms = parse_quantity("harvest_kg") + parse_quantity("harvest_kg_2")
    # Rows are read for each pond's days and again one by one: conform them once.
    agg = rows_with_cycle(store(log.select(*CYCLE_COLUMNS))).groupBy(*POND_KEY, "cycle_no").agg(
        F.min(F.struct("ts", "row_no", "species_culture", "area")).alias("first"),
        F.max(F.struct("ts", "row_no", "_ends")).alias("last"),
        F.sum(kilograms).alias("harvested_kg"),
    )
    start, end = F.to_date("first.ts"), F.to_date("last.ts")
    return agg.select(
        *POND_KEY, "cycle_no", start.alias("start_date"), end.alias("end_date"), F.date_diff(end, start).alias("days"),
        (F.col("last._ends") == 1).alias("ended_full"), F.lower(strip("first.species_culture")).alias("species"),
        parse_quantity("first.area").alias("area"), "harvested_kg",
    )


def time_to_harvest(cycles: DataFrame) -> DataFrame:
    """Share of cycles still in culture after each number of days on which some were harvested.

    Cycles that no full harvest ended count for as long as they are known to have lasted
    (the Kaplan-Meier estimate), so open ponds don't make cycles look shorter than they are.
    """
    per_day = cycles.where("days > 0").groupBy("species", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended_full").alias("n_harvested"))
    later = Window.partitionBy("species").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    known = per_day.withColumn("n_at_risk", F.sum("n").over(later)).where("n_harvested > 0")
    earlier = Window.partitionBy("species").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.product(1 - F.col("n_harvested") / F.col("n_at_risk")).over(earlier)
    return known.select("species", "days", "n_at_risk", "n_harvested", kept.alias("share_in_culture"))


def bought_within(cycles: DataFrame, bought: DataFrame, days: int) -> DataFrame:
    """Add ``treated``: whether the cycle's ``customer_code`` bought on its ``start_date`` or the ``days`` - 1 days after.

    Time is cut into blocks of ``days`` days, so these days lie in the block of the start and the next one.
    Of each block, the last and the first ``day`` of a purchase tell all.
    """
    block = lambda day: F.floor(F.unix_date(day) / days)
    per_block = bought.groupBy("customer_code", block("day").alias("block")).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    none = F.lit(None).cast("date")
    own = per_block.select("customer_code", "block", "last", none.alias("next_first"))
    following = per_block.select("customer_code", (F.col("block") - 1).alias("block"), none.alias("last"), F.col("first").alias("next_first"))
    near = own.unionByName(following).groupBy("customer_code", "block").agg(F.max("last").alias("last"), F.min("next_first").alias("next_first"))
    treated = (F.col("last") >= F.col("start_date")) | (F.col("next_first") < F.date_add("start_date", days))
    joined = cycles.withColumn("block", block("start_date")).join(near, ["customer_code", "block"], "left")
    return joined.withColumn("treated", F.coalesce(treated, F.lit(False))).drop("block", "last", "next_first")


def probiotic_yield_effect(cycles: DataFrame, sales: DataFrame, dimension: DataFrame, days: int = 30) -> DataFrame:
    """Mean yield per area of harvested cycles whose farm's code bought probiotics in their first
    ``days`` days, next to that of like cycles without.

    Like cycles have the same species and quarter of stocking.  Each such group without purchases
    counts as often as it has cycles with them, so that both means are over the same seasons.
    """
    coded = dimension.where("customer_code != ''").select("customer", "farm", "customer_code")
    done = cycles.where((F.col("days") >= days) & F.col("ended_full") & (F.col("area") > 0)).join(coded, ["customer", "farm"])
    bought = filter_item_prefix(sales).where("ts is not null and quantity_value > 0").select("customer_code", F.to_date("ts").alias("day"))
    treated = bought_within(done, bought, days)
    yields = F.col("harvested_kg").cast("double") / F.col("area").cast("double")
    is_treated = F.col("treated")
    strata = treated.groupBy("species", F.trunc("start_date", "quarter").alias("quarter")).agg(
        F.count_if(is_treated).alias("n_treated"), F.count_if(~is_treated).alias("n_untreated"),
        F.sum(F.when(is_treated, yields)).alias("with_sum"), F.avg(F.when(~is_treated, yields)).alias("without"),
    )
    both = strata.where("n_treated > 0 and n_untreated > 0").groupBy("species")
    return both.agg(
        F.sum("n_treated").alias("n_treated"), F.sum("n_untreated").alias("n_untreated"),
        (F.sum("with_sum") / F.sum("n_treated")).alias("yield_treated"),
        (F.sum(F.col("without") * F.col("n_treated")) / F.sum("n_treated")).alias("yield_untreated"),
    )


def _stock_by_month(log: DataFrame) -> DataFrame:
    """What was known of each pond in culture at the start of each month, up to the month after the last.

    ``age``: days of culture by then, ``silent``: days since its last row, ``stock_kg``: animals alive
    times their weight, by the latest readings; ``actual_kg``: the harvest in that month.
    """
    def latest(value: str | Column) -> Column:
        value = read_decimal(value).cast("double") if isinstance(value, str) else value
        return F.max(F.when(value.isNotNull(), F.struct("ts", "row_no", value.alias("value"))))

    readings = {"doc": latest("doc"), "abw": latest("abw"), "alive": latest("survival_qty"), "type": latest(effective_harvest_type())}
    kilograms = parse_quantity("harvest_kg") + parse_quantity("harvest_kg_2")
    dated = log.where("ts is not null").withColumn("month", F.trunc("ts", "month"))
    monthly = materialize(dated.groupBy(*POND_KEY, "month").agg(*[c.alias(n) for n, c in readings.items()], F.sum(kilograms).cast("double").alias("kg")))
    by_month = Window.partitionBy(*POND_KEY).orderBy("month")
    # The latest reading has the greatest time, so a running maximum carries it on.
    known = monthly.withColumns({n: F.max(n).over(by_month) for n in readings} | {"next": F.lead("month").over(by_month)})
    known = known.withColumn("last", monthly.select(F.max("month")).scalar()).where(~F.col("type.value").contains("full"))
    until = F.coalesce("next", F.add_months("last", 1))
    months = known.withColumn("month", F.explode(F.sequence(F.add_months("month", 1), until, F.expr("INTERVAL 1 MONTH"))))
    harvested = monthly.select(*POND_KEY, "month", F.col("kg").alias("actual_kg"))
    return months.join(harvested, [*POND_KEY, "month"], "left").select(
        *POND_KEY, "month", "last",
        (F.col("doc.value") + F.date_diff("month", "doc.ts")).alias("age"),
        F.date_diff("month", "type.ts").alias("silent"),
        F.greatest(F.coalesce(F.col("alive.value") * F.col("abw.value") / 1000, F.lit(0.0)), F.lit(0.0)).alias("stock_kg"),
        F.coalesce("actual_kg", F.lit(0.0)).alias("actual_kg"),
    )


def harvest_forecast(log: DataFrame, months: int = 6) -> DataFrame:
    """Kilograms each pond in culture will yield in a month, for the last ``months`` months and the next.

    Ponds of like age that were logged about as recently yielded a certain share of their stock's weight
    in earlier months; the forecast is that share of the pond's own stock.  Each month is forecast from
    the months before it alone.
    """
    age, silent = F.least(F.floor(F.coalesce("age", F.lit(-1)) / 7), F.lit(30)), F.when(F.col("silent") <= 10, 0).when(F.col("silent") <= 30, 1).otherwise(2)
    stock = _stock_by_month(log).withColumns({"age_group": age, "silent_group": silent})
    groups = ["age_group", "silent_group"]
    past = stock.groupBy(*groups, F.col("month").alias("past")).agg(F.sum("actual_kg").alias("kg"), F.sum("stock_kg").alias("of_kg"))
    asked = stock.where(F.col("month") > F.add_months("last", -months))
    shares = asked.select(*groups, "month").distinct().join(past, groups).where("past < month").groupBy(*groups, "month").agg((F.sum("kg") / F.nullif(F.sum("of_kg"), F.lit(0.0))).alias("share"))
    expected = F.greatest(F.coalesce(F.col("share") * F.col("stock_kg"), F.lit(0.0)), F.lit(0.0))
    return asked.join(shares, [*groups, "month"], "left").select("month", *POND_KEY, "actual_kg", expected.alias("predicted_kg"), (F.col("month") > F.col("last")).alias("ahead"))
