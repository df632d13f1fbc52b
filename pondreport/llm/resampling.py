"""Quality selection by importance resampling with hashed n-gram models.

Words and pairs of words are hashed into ``BUCKETS`` cells.  One generative model holds how
often each cell occurs in the raw corpus (all documents), another in the target (a bounded,
labelled sample of good documents).  A document's importance is the log-likelihood ratio of
its n-grams under target and raw model.  Adding independent Gumbel noise and keeping the k
largest values draws k documents without replacement in proportion to their importance.

k follows the input: the share of good documents among all labelled ones, times the number
of documents.  The k-th largest value is found by counting ever finer ranges of values, so
no global sort or list of documents is needed.

A null or word-less text has importance 1 (log 0).  Without labels every document stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import WordBlock, mix, per_doc, window_hashes, word_blocks
from pondreport.session import materialize

BUCKETS = 1 << 15
TARGET_DOCUMENTS = 20_000
_RANGES = 1 << 12


def _cells(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all words and word pairs, and the position of the word at which each ends."""
    pairs = window_hashes(block.hashes, 2)
    ends = np.ones(len(pairs) + 1, bool)
    ends[block.docs[:-1][block.docs[:-1] < len(ends)]] = False  # no pair spans two documents
    second = np.flatnonzero(ends[1:]) + 1 if len(pairs) else np.zeros(0, np.int64)
    cells = np.concatenate([mix(block.hashes), pairs[second - 1]]) % np.uint64(BUCKETS)
    return cells.astype(np.int64), np.concatenate([np.arange(len(block.hashes)), second])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each cell occurs in all texts and in those with ``target`` true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in word_blocks(batch.column(0)):
                cells, at = _cells(block)
                chosen = np.repeat(good[block.first : block.first + len(block.docs) - 1], np.diff(block.docs))
                raw += np.bincount(cells, minlength=BUCKETS)
                target += np.bincount(cells[chosen[at]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["cell", "raw", "target"])

    counted = docs.select("text", "target").mapInArrow(count, "cell bigint, raw bigint, target bigint")
    return counted.groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log P(cell | target) - log P(cell | raw); 0 everywhere without a target text."""
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in counts.collect():
        raw[row.cell], target[row.cell] = row.raw, row.target
    if not target.sum():
        return np.zeros(BUCKETS)
    overall = (raw + 1) / (raw.sum() + BUCKETS)
    # The target model is smoothed towards the raw one, so a rare cell says little.
    return np.log((target + 20 * BUCKETS * overall / 100) / (target.sum() + 20 * BUCKETS / 100)) - np.log(overall)


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, number of n-grams and log importance of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
            for block in word_blocks(batch.column(1)):
                cells, at = _cells(block)
                logs.append(per_doc(np.bincount(at, shared.value[cells], len(block.hashes)), block.docs))
                sizes.append(per_doc(np.bincount(at, minlength=len(block.hashes)), block.docs))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(logs))], ["doc_id", "n_grams", "log_importance"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, n_grams bigint, log_importance double")


def gumbel(seed: int) -> Column:
    """Standard Gumbel noise that depends on the document only, so a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, exactly: counts ranges of values and looks into the one it is in."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / _RANGES
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_RANGES - 1))
        inside = values.where(F.col(column).between(low, high)).groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(inside.collect(), key=lambda r: -r.place):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 17, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """Log importance of every document and whether it is drawn.

    ``labels``: doc_id, quality (1: good).  At most ``target_documents`` good documents,
    chosen by a hash of their id, make up the target model.

    The share of good labels says how many documents are drawn.  Rows that repeat a document are drawn
    or left together and count as one; so do rows without doc_id.  Equal keys at the limit are all drawn.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    chosen = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents).withColumn("target", F.lit(True))
    marked = docs.join(F.broadcast(chosen), "doc_id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))
    scored = materialize(importance(docs, log_ratios(count_ngrams(marked))).withColumn("key", F.col("log_importance") + gumbel(seed)))
    share = labels.agg(F.avg(F.when(F.col("quality") == 1, 1.0).when(F.col("quality").isNotNull(), 0.0))).first()[0]
    keys = materialize(scored.groupBy("doc_id").agg(F.max("key").alias("key")))
    k = round((1.0 if share is None else share) * keys.count())
    least = kth_largest(keys, "key", k) if k else float("inf")
    drawn = keys.select(F.col("doc_id").alias("drawn_id"), (F.col("key") >= least).alias("selected"))
    return scored.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id"))).select("doc_id", "n_grams", "log_importance", "selected")
