"""Buying habits: lasting changes of how much a customer buys, the order in which items are bought, and
what customers with like habits buy."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import strip
from pondreport.operators.sales import filter_item_prefix
from pondreport.session import materialize


def _coded_lines(sales: DataFrame) -> DataFrame:
    return filter_item_prefix(sales).where(F.col("ts").isNotNull() & (strip("customer_code") != ""))


def segments(values: list[float]) -> list[int]:
    """Where to cut a series so that each part is level: the places at which a new part begins.

    Minimises the squared distances from the parts' means plus 3 ln(n) v for each cut, where v is half
    the mean squared step between neighbours.  Equal sums prefer fewer, then earlier cuts.
    """
    n = len(values)
    if n < 2:
        return []
    penalty = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    middle = sum(values) / n
    sums, squares = [0.0], [0.0]
    for x in values:
        sums.append(sums[-1] + x - middle)
        squares.append(squares[-1] + (x - middle) ** 2)
    nothing = 1e-10 * squares[-1]  # a difference that rounding alone can make
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, n + 1):
        found = None
        for start in range(end):
            before, cuts = best[start]
            cost = before + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cuts = [*cuts, start] if start else []
            if found is None or cost < found[0] - nothing or cost <= found[0] + nothing and (len(cuts), cuts) < (len(found[1]), found[1]):
                found = (cost, cuts)
        best.append(found)
    return best[n][1]


def buying_level_breaks(sales: DataFrame) -> DataFrame:
    """The spans of months over which each customer code bought about as much probiotic a month.

    Months without a purchase count as 0, from the code's first month to the last month of all sales.
    A code's series has one number a month, however many lines it has.
    """
    number = lambda ts: F.year(ts) * 12 + F.month(ts) - 1
    lines = _coded_lines(sales)
    monthly = lines.groupBy("customer_code", number("ts").alias("month")).agg(F.sum("quantity_value").cast("double").alias("quantity"))
    series = monthly.groupBy("customer_code").agg(F.collect_list("month").alias("months"), F.collect_list("quantity").alias("quantities"))
    series = series.withColumn("last", lines.select(number(F.max("ts"))).scalar())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_day = lambda month: dt.date(month // 12, month % 12 + 1, 1)
        for batch in batches:
            out = []
            for code, months, quantities, last in batch.itertuples(index=False):
                start, bought = int(min(months)), dict(zip(months, quantities))
                values = [float(bought.get(m, 0)) for m in range(start, last + 1)]
                edges = [0, *segments(values), len(values)]
                for k, (a, b) in enumerate(zip(edges, edges[1:]), 1):
                    out.append((code, k, first_day(start + a), first_day(start + b - 1), math.fsum(values[a:b]) / (b - a)))
            yield pd.DataFrame(out, columns=["customer_code", "segment_no", "first_month", "last_month", "mean_quantity"])

    return series.mapInPandas(cut, "customer_code string, segment_no int, first_month date, last_month date, mean_quantity double")


def purchase_days(sales: DataFrame) -> DataFrame:
    """The days on which each customer code bought each probiotic item; returns don't count."""
    bought = _coded_lines(sales).where("quantity_value > 0")
    return bought.select("customer_code", strip("item_description").alias("item"), F.to_date("ts").alias("day")).distinct()


# Of the items that codes bought lately, so many are scored by one task; each has as many likely offers as there are items.
SCORED_BY_A_TASK = 20_000


def next_item_offers(bought: DataFrame, offers: int = 5, recent_days: int = 120) -> DataFrame:
    """The items each code has never bought but probably will, best first.

    Items are alike if many codes bought both, compared with how many bought either.  An item scores by
    its likeness to what the code bought in the last ``recent_days`` days of all purchases.  Codes with
    too few such items are offered the most popular ones.  ``bought`` is as from :func:`purchase_days`.
    """
    owned = materialize(bought.groupBy("customer_code", "item").agg(F.max("day").alias("day")))
    buyers = materialize(owned.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")))
    sized = owned.select("customer_code", "item").join(buyers, "item")
    other = sized.select("customer_code", F.col("item").alias("offer"), F.col("buyers").alias("offer_buyers"))
    pairs = sized.join(other, "customer_code").where("item != offer").groupBy("item", "offer", "buyers", "offer_buyers").agg(F.count(F.lit(1)).alias("both"))
    alike = pairs.select("item", "offer", (F.col("both") / F.sqrt(F.col("buyers") * F.col("offer_buyers"))).alias("score"))
    recent = owned.withColumn("last", bought.select(F.max("day")).scalar()).where(F.date_diff("last", "day") < recent_days)
    # Likeness has a row per two items, however many customers there are, so it can go to every task.
    tasks = -(-owned.count() // SCORED_BY_A_TASK) or 1
    scored = recent.repartition(tasks, "customer_code").join(F.broadcast(alike), "item").groupBy("customer_code", F.col("offer").alias("item")).agg(F.sum("score").alias("score"))
    # One array as long as the list of items.
    popular = buyers.select(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("buyers")).alias("n"), "item"))), lambda x: x["item"]).alias("items"))
    own = owned.groupBy("customer_code").agg(F.collect_list("item").alias("own")).withColumn("popular", popular.scalar())
    fallback = own.select("customer_code", F.explode(F.slice(F.array_except("popular", "own"), 1, offers)).alias("item"), F.lit(0.0).alias("score"))
    new = scored.join(owned.select("customer_code", "item"), ["customer_code", "item"], "left_anti").unionByName(fallback)
    new = new.groupBy("customer_code", "item").agg(F.round(F.sum("score"), 9).alias("score")).join(buyers, "item")
    best = Window.partitionBy("customer_code").orderBy(F.desc("score"), F.desc("buyers"), "item")
    return new.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= offers).select("customer_code", "offer_rank", "item")


def followed_by(ends: DataFrame, next_items: DataFrame, within: int = 14) -> DataFrame:
    """Each code's sequences (``items``), longer by an item bought 1 to ``within`` days after one of their ``days``.

    Both sides have one row per code and sequence or item, with all its days, and so has the result.  With a
    column ``followers``, only these items may follow.
    """
    soon = F.array_distinct(F.flatten(F.transform("days", lambda day: F.sequence(F.date_add(day, 1), F.date_add(day, within)))))
    pairs = ends.withColumn("soon", soon).drop("days").join(next_items.withColumnRenamed("days", "next_days"), "customer_code")
    if "followers" in ends.columns:
        pairs = pairs.where(F.array_contains("followers", F.col("item")))
    longer = pairs.select("customer_code", F.concat("items", F.array("item")).alias("items"), F.array_intersect("soon", "next_days").alias("days"))
    return longer.where(F.size("days") > 0)


def purchase_sequences(sales: DataFrame, share: float = 0.02, least: int = 5, within: int = 14) -> DataFrame:
    """Items that at least ``share`` of all codes (and ``least``) bought one after another.

    Each item follows the one before by 1 to ``within`` days.  Sequences grow item by item: every round
    keeps, in one row per code and frequent sequence, the days on which the code completed it, and looks
    which items the code bought soon after.  However much a code buys, it has a row per sequence, not per
    purchase.  A sequence can only be frequent if it also is without its first item.
    """
    bought = materialize(purchase_days(sales).groupBy("customer_code", "item").agg(F.collect_list("day").alias("days")))
    needed = max(least, math.ceil(round(share * bought.select("customer_code").distinct().count(), 6)))
    count = lambda ends: ends.groupBy("items").agg(F.count(F.lit(1)).alias("n_codes")).where(F.col("n_codes") >= needed)
    ends = bought.select("customer_code", F.array("item").alias("items"), "days")
    frequent = materialize(count(ends))
    next_items = bought.join(frequent.select(F.col("items")[0].alias("item")), "item", "left_semi").select("customer_code", "item", "days")
    next_items = materialize(next_items)
    start, rest = F.slice("items", F.lit(1), F.size("items") - 1), F.slice("items", F.lit(2), F.size("items"))
    found = []
    while not frequent.isEmpty():
        open_ends = frequent.select("items")
        if found:  # every frequent item may follow a single one
            followers = frequent.groupBy(start.alias("rest")).agg(F.collect_list(F.element_at("items", -1)).alias("followers"))
            open_ends = frequent.select("items", rest.alias("rest")).join(followers, "rest").drop("rest")
        ends = materialize(followed_by(ends.join(open_ends, "items"), next_items, within))
        before = frequent.select(F.col("items").alias("start"), F.col("n_codes").alias("n_start"))
        frequent = materialize(count(ends))
        found.append(frequent.withColumn("start", start).join(before, "start").select("items", "n_codes", (F.col("n_codes") / F.col("n_start")).alias("confidence")))
    out = found[0] if found else count(ends).withColumn("confidence", F.lit(1.0))
    for more in found[1:]:
        out = out.unionByName(more)
    return out
