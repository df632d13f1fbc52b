"""Similarity join of texts on word n-grams with banded MinHash signatures.

A text is the set of its runs of five consecutive words (a text of fewer words is one
run); two texts are linked if the Jaccard similarity of their sets is at least 0.8.

* Texts with equal sets are one class from the start, however many copies there are.
* Every set gets a signature for each tree, which is a band of minima.  Texts meet where all
  minima of a band are equal.  All bands have the greatest length at which a pair at the
  threshold is found with the target recall.
* Texts that meet are compared exactly, in blocks of bounded size.  A pair that meets
  in several trees is counted in one.  A block returns each text's number of links and a
  spanning forest of them, never the pairs, so the output stays linear in a group's size.

The result has one row per document: ``class_id``, the least doc_id of all documents that
links connect with it, and ``n_links``, the number of other documents with a linked or
equal text.  A null text or one without words has no set: it is alone, without links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import WordBlock, mix, window_hashes, word_blocks
from pondreport.operators.components import connected_components
from pondreport.session import materialize

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8
TREES = 16
LONGEST_PREFIX = 12
TARGET_RECALL = 0.998
COMPARED_AT_ONCE = 256


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """The longest signature prefix at which a pair at the threshold meets in some tree
    with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingle_sets(block: WordBlock, words: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each document of a block."""
    windows = window_hashes(block.hashes, words)
    for low, high in zip(block.docs[:-1].tolist(), block.docs[1:].tolist()):
        if high - low >= words:
            yield np.unique(windows[low : high - words + 1])
        else:
            yield mix(window_hashes(block.hashes[low:high], high - low)) if high > low else windows[:0]


def _signatures(sets: list[np.ndarray], trees: int, prefix: int) -> np.ndarray:
    """One label per non-empty set and tree: the hash of its band of ``prefix`` minima."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = np.random.default_rng(11).integers(1, 2**63, (trees, prefix, 2), dtype=np.uint64) | np.uint64(1)
    labels = np.empty((len(sets), trees), np.uint64)
    for tree in range(trees):
        label = np.full(len(sets), tree, np.uint64)
        for flip, factor in seeds[tree]:
            label = mix(label * np.uint64(31) + np.minimum.reduceat((values ^ flip) * factor, starts))
        labels[:, tree] = label
    return labels


def _sign(docs: DataFrame, words: int, trees: int, prefix: int) -> DataFrame:
    """doc_id, ``shape`` (digest of the shingle set) and its label in each tree."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes: list = []
            labels: list = []
            for block in word_blocks(batch.column(1)):
                sets = list(shingle_sets(block, words))
                full = [s for s in sets if len(s)]
                signed = iter(_signatures(full, trees, prefix).astype(np.int64) if full else ())
                shapes += [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
                labels += [next(signed) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes, pa.binary()), pa.array(labels, pa.list_(pa.int64()))], ["doc_id", "shape", "labels"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, shape binary, labels array<bigint>")


def _with_shingles(found: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by its shingles; drops rows whose text is not the one looked for."""
    kept = ["shape", "first_id", "copies", "buckets"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for block in word_blocks(batch.column("text")) for s in shingle_sets(block, words)]
            batch = batch.select(kept).append_column("shingles", pa.array(sets, pa.binary()))
            yield batch.filter(pa.array([hashlib.md5(s).digest() == shape for s, shape in zip(sets, batch.column("shape").to_pylist())], pa.bool_()))

    return found.select(*kept, "text").mapInArrow(cut, "shape binary, first_id bigint, copies bigint, buckets array<struct<label:bigint,n:bigint>>, shingles binary")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    _, cell, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = count[cell] > 1
    column = (np.cumsum(count > 1) - 1)[cell[shared]]
    owner, out = owner[shared], np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        low, high = np.searchsorted(column, [first, first + 2048])
        block = np.zeros((len(sets), 2048), np.float32)
        block[owner[low:high], column[low:high] - first] = 1
        out += block @ block.T
    return out


def _links(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the texts of one block: per text, their number and one that leads to the rest."""
    group = group.drop_duplicates("shape").sort_values("shape")
    label, crossing = group["label"].iloc[0], group["first"].iloc[0] != group["second"].iloc[0]
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array(list(map(len, sets)))
    common = common_counts(sets)
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(linked, False)
    if crossing:
        side = group["part"].to_numpy()
        linked &= side[:, None] != side
    # Pairs that also meet under a smaller label are counted there.
    smaller = [[b for b in own if b < label] for own in group["met"]]
    names = {b: k for k, b in enumerate({b for own in smaller for b in own})}
    if names:
        member = np.zeros((len(sets), len(names)), np.float32)
        for row, own in enumerate(smaller):
            member[row, [names[b] for b in own]] = 1
        linked &= member @ member.T == 0
    root = np.arange(len(sets))
    while True:
        near = np.where(linked, root, len(sets)).min(axis=1, initial=len(sets))
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            break
        root = new
    shapes, ids = group["shape"].to_numpy(), group["first_id"].to_numpy()
    out = pd.DataFrame({"first_id": ids, "shape": shapes, "to_id": ids[root], "to_shape": shapes[root], "links": (linked @ group["copies"].to_numpy()).astype("int64")})
    return out[linked.any(axis=1)]


def near_duplicates(docs: DataFrame, words: int = WORDS_PER_SHINGLE, threshold: float = THRESHOLD, trees: int = TREES, recall: float = TARGET_RECALL, block: int = COMPARED_AT_ONCE) -> DataFrame:
    """doc_id, class_id and n_links of every document (``docs``: doc_id, text)."""
    signed = materialize(_sign(docs, words, trees, prefix_length(threshold, trees, recall)))
    texts = materialize(signed.where("shape is not null").groupBy("shape").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("labels").alias("labels")))
    meeting = texts.select("shape", "first_id", "copies", F.explode("labels").alias("label"))
    buckets = meeting.groupBy("label").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("shape")).alias("x"), F.bit_xor(F.xxhash64("shape", F.lit(1))).alias("y")).where("n > 1")
    # Close texts meet in most trees; trees in which the same texts meet are compared once.
    buckets = buckets.groupBy("n", "x", "y").agg(F.min("label").alias("label")).select("label", "n")
    candidates = meeting.join(buckets, "label").groupBy("shape", "first_id", "copies").agg(F.collect_list(F.struct("label", "n")).alias("buckets"))
    found = candidates.join(docs.select(F.col("doc_id").alias("first_id"), "text"), "first_id")
    parts = F.ceil(F.col("bucket.n") / block).cast("int")
    own = F.pmod(F.xxhash64("shape", F.lit(2)), F.col("parts")).cast("int")
    blocks = (
        _with_shingles(found, words)
        .select("shape", "first_id", "copies", "shingles", F.col("buckets.label").alias("met"), F.explode("buckets").alias("bucket"))
        .withColumn("parts", parts)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shape", "first_id", "copies", "shingles", "met", F.col("bucket.label").alias("label"), "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"))
    )
    compare = lambda group: _links(group, threshold)
    links = materialize(blocks.groupBy("label", "first", "second").applyInPandas(compare, "first_id bigint, shape binary, to_id bigint, to_shape binary, links bigint"))
    # A text is named by its least doc_id first, so the least name of a component holds the class id.
    names = links.select(F.struct("first_id", "shape").alias("text"), F.struct(F.col("to_id").alias("first_id"), F.col("to_shape").alias("shape")).alias("leads_to"))
    components = connected_components(names, "text", "leads_to").select("node.shape", F.col("component.first_id").alias("class_id"))
    counted = links.groupBy("shape").agg(F.sum("links").alias("links"))
    known = texts.select("shape", "first_id", "copies").join(components, "shape", "left").join(counted, "shape", "left")
    classes = known.where("copies > 1 or links is not null").select("shape", F.coalesce("class_id", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "shape").join(classes, "shape", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))


def one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """The document with the least doc_id of each class, all columns kept.

    Rows that repeat a doc_id and its text stay once.
    """
    classes = near_duplicates(docs, **settings)
    first = materialize(classes.where("doc_id <=> class_id").groupBy("doc_id").agg(F.count("*").alias("rows")))
    once = docs.join(first.where("rows = 1").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.join(first.where("rows > 1").select("doc_id"), "doc_id", "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"])).unionByName(docs.where("doc_id is null"))
