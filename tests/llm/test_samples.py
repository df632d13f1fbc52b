"""Samples hold the documents with the least hashes, repeated rows or not."""

from __future__ import annotations

from pyspark.sql import functions as F

from pondreport.llm.language import labelled_sample
from pondreport.llm.samples import sample_ids


def test_sample_is_that_of_a_full_sort(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    repeated = ids.union(spark.range(30_000).select(F.lit(7)))
    for size in (1, 50, 700, 30_000):
        expected = {r.doc_id for r in ids.orderBy(F.xxhash64("doc_id")).limit(size).collect()}
        assert {r.doc_id for r in sample_ids(repeated, size).collect()} == expected
    assert sample_ids(ids.limit(0), 5).count() == 0


def test_each_language_has_its_share(spark):
    rare = F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 7 == 0, F.lit(None)).otherwise("common")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), rare.alias("lang"))
    assert {r.lang: r["count"] for r in labelled_sample(docs, 60).groupBy("lang").count().collect()} == {"rare": 20, "common": 60}
