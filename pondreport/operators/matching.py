"""Find the listed farm that a mistyped farm key probably means."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.functions import strip
from pondreport.operators.ponds import FARM_KEY

MOST_EDITS = 2


def _compared(name: str) -> Column:
    """Case and padding are no typing errors."""
    return F.lower(strip(name))


def _shared_parts(customer: Column, farm: Column) -> Column:
    """Hashes of which two names pairs have at least one in common if they are at most two edits apart.

    Each name of the shorter length of a pair is cut in two halves.  Two edits leave at least two of
    the four halves as they are, at the start or the end of the other name.  A name may be the longer
    one of its pair by up to two letters, so its halves are also taken for names shorter than itself.
    """
    keys = []
    for less_customer, less_farm in ((0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0)):
        halves, sizes = [], []
        for name, less in ((customer, less_customer), (farm, less_farm)):
            size = F.length(name) - less
            first = F.floor(size / 2).cast("int")
            halves += [F.substring(name, F.lit(1), first), F.right(name, size - first)]
            sizes.append(size)
        for a, b in combinations(range(4), 2):
            key = F.xxhash64(F.lit(4 * a + b), *sizes, halves[a], halves[b])
            keys.append(F.when((sizes[0] >= 0) & (sizes[1] >= 0), key))
    return F.array_compact(F.array_distinct(F.array(*keys)))


def misspelt_farm_keys(logs: list[DataFrame], dimension: DataFrame) -> DataFrame:
    """Unlisted farm keys of the logs next to each listed key at most two typing errors away.

    ``n_edits`` adds up the letters to insert, delete or replace in both names; ``is_best`` marks the
    one listed key that is nearer than all others.  Keys meet where two halves of their names are
    equal, so no log key is compared with the whole customer list.
    """
    rows = logs[0].select(*FARM_KEY)
    for log in logs[1:]:
        rows = rows.unionByName(log.select(*FARM_KEY))
    unlisted = rows.groupBy(*FARM_KEY).agg(F.count(F.lit(1)).alias("n_rows")).join(dimension.select(*FARM_KEY), FARM_KEY, "left_anti")
    names = [_compared(c).alias(f"_{c}") for c in FARM_KEY]
    keyed = unlisted.select("*", *names).withColumn("_part", F.explode(_shared_parts(F.col("_customer"), F.col("_farm"))))
    listed = dimension.select(*[F.col(c).alias(f"listed_{c}") for c in FARM_KEY])
    listed = listed.select("*", *[_compared(f"listed_{c}").alias(f"_other_{c}") for c in FARM_KEY])
    listed = listed.withColumn("_part", F.explode(_shared_parts(F.col("_other_customer"), F.col("_other_farm"))))
    edits = [F.levenshtein(f"_{c}", f"_other_{c}", MOST_EDITS) for c in FARM_KEY]  # -1 beyond the limit
    near = (
        keyed.join(listed, "_part")
        .withColumns({"_a": edits[0], "_b": edits[1]})
        .where((F.col("_a") >= 0) & (F.col("_b") >= 0) & (F.col("_a") + F.col("_b") <= MOST_EDITS))
        .select(*FARM_KEY, "listed_customer", "listed_farm", (F.col("_a") + F.col("_b")).alias("n_edits"), "n_rows")
        .distinct()
    )
    own = Window.partitionBy(*FARM_KEY)
    nearest = near.withColumn("_least", F.min("n_edits").over(own))
    alone = F.count_if(F.col("n_edits") == F.col("_least")).over(own) == 1
    best = (F.col("n_edits") == F.col("_least")) & alone
    return nearest.select(*FARM_KEY, "listed_customer", "listed_farm", "n_edits", best.alias("is_best"), "n_rows")
