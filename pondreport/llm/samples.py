"""Bounded samples of documents, chosen by a hash of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def may_be_among_first(size: int, ids: Column | str) -> Column:
    """Whether a row can be one of the ``size`` with the least ``xxhash64(doc_id)``, out of about ``ids`` documents.

    True for a little over twice ``size`` documents, whatever their number, so that the sort
    which picks the sample stays small.
    """
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return place * (F.col(ids) if isinstance(ids, str) else ids) <= 2 * size + 100


def sample_ids(docs: DataFrame, size: int) -> DataFrame:
    """The doc_id of ``size`` documents; of all if there are fewer."""
    ids = docs.select(F.approx_count_distinct("doc_id")).scalar()
    near = docs.select("doc_id").where(may_be_among_first(size, ids)).distinct()
    return near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
