"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.session import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the least node of its component) of every node with an edge.

    Alternates two steps until nothing changes: each node's larger neighbours, then its
    smaller ones, are linked to the least node in its neighbourhood.  The number of rounds
    grows with the logarithm of the longest path, and no round adds edges.  Edges of a node
    to itself and null ends are left out.
    """
    a, b = F.col(left), F.col(right)
    current = materialize(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).distinct())
    before = None
    while (now := _digest(current)) != before:
        before = now
        both = current.unionByName(current.select(F.col("least").alias("node"), F.col("node").alias("least")))
        centre = both.groupBy("node").agg(F.least("node", F.min("least")).alias("centre"))
        large = both.where(F.col("least") > F.col("node")).join(centre, "node").select(F.col("least").alias("node"), F.col("centre").alias("least"))
        large = materialize(large.distinct())
        centre = large.groupBy("node").agg(F.min("least").alias("centre"))
        small = large.join(centre, "node").where(F.col("least") != F.col("centre")).select(F.col("least").alias("node"), F.col("centre").alias("least"))
        current = materialize(small.unionByName(centre.withColumnRenamed("centre", "least")).distinct())
    roots = current.select(F.col("least").alias("node")).distinct()
    return current.withColumnRenamed("least", "component").unionByName(roots.withColumn("component", F.col("node")))
