"""Distributed row numbering in a global sort order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pondreport.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_number") -> DataFrame:
    """Add a 1-based, gap-free ``name`` following a global sort by ``order``.

    A window without a partition would pull every row into one task.  Here the
    rows are range-partitioned by the sort, each row gets its position inside
    its sorted partition, and a prefix sum over the per-partition counts (one
    row per partition, so its broadcast is bounded by the partition count)
    turns that into a global number.  The sorted rows are checkpointed to the
    shared folder first, so partition contents cannot change between the two
    reads, even after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = ranked.checkpoint(eager=True)
    part = F.shiftright("_mid", _PARTITION_SHIFT)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ranked.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return joined.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_mid", "_part", "_offset")
