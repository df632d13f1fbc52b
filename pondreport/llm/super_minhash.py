"""Near-duplicate documents by SuperMinHash signatures, exact checks and union-find.

A text is the set of its runs of three consecutive words (a text of fewer words is one run).  Texts
whose sets have a Jaccard similarity of at least 0.85 are linked; linked documents, directly or over
others, form a component, of which the least doc_id is kept.

* **Signature.**  Every element draws a random permutation of the signature's places and offers a
  random fraction plus k to the k-th place of it; each place keeps the least offer.  An element so
  never offers two like values, which makes estimates less variable than with independent minima.
  Once every place holds an offer of round k, later rounds cannot win and are left out.
* **Candidates.**  Texts meet where a band of their signatures is equal.  Equal sets are one text
  from the start, however many copies there are.
* **Checks.**  Every text is first compared with the least one it meets in each band, so that a
  large group of copies costs one comparison each.  Only where texts of different components still
  meet are these compared with all others there.  Comparisons run in blocks of bounded size on the
  full sets; each block passes on a spanning forest of its links, found by union-find.

A null text or one without words has no set and is linked with nothing.  Rows that share a doc_id are
one document: links of each of their texts count.  Rows without doc_id stay alone and are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import TOKENS, WordBlock, mix, window_hashes, word_blocks
from pondreport.operators.components import connected_components
from pondreport.session import materialize

WORDS_PER_SHINGLE = 3
# Shared elements per hundred elements of both sets together.
THRESHOLD = 85
BANDS = 16
ROWS_PER_BAND = 5
COMPARED_AT_ONCE = 256
# Normalised bytes of words: everything but ASCII white space, A-Z lower-cased.
_FOLDED = TOKENS.copy()
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_NOTHING = np.uint64(2**64 - 1)
_STRIDE = 0x9E3779B97F4A7C15


def shingle_sets(block: WordBlock, words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each document of a block."""
    windows = window_hashes(block.hashes, words)
    for low, high in zip(block.docs[:-1].tolist(), block.docs[1:].tolist()):
        few = high - low < words
        yield np.unique(window_hashes(block.hashes[low:high], max(1, high - low)) if few else windows[low : high - words + 1])


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of each non-empty set: per place, the round in the upper half of
    the number and a random fraction in the lower."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    element = np.concatenate(sets)
    least = np.full(len(sets) * places, _NOTHING)
    order = None  # the permutation that each element still in play has drawn so far
    for step in range(places):
        random = mix(element + np.uint64((step + 1) * _STRIDE % 2**64))
        chosen = step + ((random >> np.uint64(32)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            place = chosen
        else:
            row = np.arange(len(order))
            place = order[row, chosen].astype(np.int64)
            order[row, chosen] = order[:, step]
        offer = (np.uint64(step) << np.uint64(32)) | (random & np.uint64(0xFFFFFFFF))
        np.minimum.at(least, owner * places + place, offer)
        # A set is done when its greatest minimum is from this round or before.
        done = (least.reshape(-1, places) != _NOTHING).all(axis=1)
        going = ~done[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.int16), (int(going.sum()), 1))
            order[np.arange(len(order)), chosen[going]] = 0
        else:
            order = order[going]
        owner, element = owner[going], element[going]
    return least.reshape(-1, places)


def _sign(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, ``shape`` (digest of the set), ``n_shingles`` and the labels of the signature's bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes: list = []
            sizes: list = []
            labels: list = []
            for block in word_blocks(batch.column(1), _FOLDED):
                sets = list(shingle_sets(block, words))
                full = [s for s in sets if len(s)]
                signed = iter(_band_labels(signatures(full, bands * rows), bands).astype(np.int64) if full else ())
                shapes += [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets]
                sizes += map(len, sets)
                labels += [next(signed) if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array(shapes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(labels, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shape", "n_shingles", "labels"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, shape binary, n_shingles bigint, labels array<bigint>")


def _band_labels(signed: np.ndarray, bands: int) -> np.ndarray:
    parts = signed.reshape(len(signed), bands, -1)
    label = np.tile(np.arange(bands, dtype=np.uint64), (len(signed), 1))
    for k in range(parts.shape[2]):
        label = mix(label * np.uint64(31) + parts[:, :, k])
    return label


def _met_sets(meeting: DataFrame, texts: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """node, mark and the set (``shingles``) of every text that meets another."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for block in word_blocks(batch.column("text"), _FOLDED) for s in shingle_sets(block, words)]
            # A doc_id may have further texts; only the one looked for counts.
            same = [hashlib.md5(s).digest() == shape for s, shape in zip(sets, batch.column("shape").to_pylist())]
            yield batch.select(["node", "mark"]).append_column("shingles", pa.array(sets, pa.binary())).filter(pa.array(same, pa.bool_()))

    wanted = texts.select("node", "mark", "shape").join(meeting.select("node", "mark").distinct(), ["node", "mark"], "left_semi")
    read = wanted.join(docs.select(F.col("doc_id").alias("node"), "text"), "node")
    return read.select("node", "mark", "shape", "text").mapInArrow(cut, "node bigint, mark bigint, shingles binary").dropDuplicates(["node", "mark"])


def _shared(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each of ``ones`` with each of ``others``."""
    out = np.zeros((len(ones), len(others)), np.int64)
    known = np.unique(np.concatenate(ones))
    owner = np.repeat(np.arange(len(ones)), list(map(len, ones)))
    cell = np.searchsorted(known, np.concatenate(ones))
    order = np.argsort(cell, kind="stable")
    owner, first = owner[order], np.searchsorted(cell[order], np.arange(len(known) + 1))
    for k, other in enumerate(others):
        at = np.searchsorted(known, other)
        at = at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == other)]
        sizes = first[at + 1] - first[at]
        places = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - first[at], sizes)
        out[:, k] = np.bincount(owner[places], minlength=len(ones))
    return out


def _forest(ones: np.ndarray, others: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links that connect the same documents as all ``linked`` pairs do."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    links = []
    for i, k in zip(*np.nonzero(linked)):
        a, b = root(int(ones[i])), root(int(others[k]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((max(a, b), min(a, b)))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compare(uses: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links between the texts that ask and the texts that answer in each block (``label``, ``one``, ``other``).

    Texts of the same ``component`` are not compared.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, nodes, known = (group[c].to_numpy() for c in ("asks", "node", "component"))
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        ones, others = [s for s, a in zip(sets, asks) if a], [s for s, a in zip(sets, asks) if not a]
        if not ones or not others:
            return _forest(nodes, nodes, np.zeros((0, 0)))
        common = _shared(ones, others)
        together = np.array(list(map(len, ones)))[:, None] + np.array(list(map(len, others))) - common
        linked = (100 * common >= threshold * together) & (known[asks][:, None] != known[~asks])
        return _forest(nodes[asks], nodes[~asks], linked)

    return uses.join(sets, ["node", "mark"]).groupBy("label", "one", "other").applyInPandas(compare, "a bigint, b bigint")


def _to_least(meeting: DataFrame, block: int) -> DataFrame:
    """Blocks in which each text asks the least one it meets in each band.

    A text that many others ask answers in several blocks.
    """
    asking = materialize(meeting.where("mark != centre.mark").select("node", "mark", "centre").distinct())
    parts = asking.groupBy("centre").agg(F.ceil(F.count("*") / block).alias("parts"))
    own = F.pmod(F.xxhash64("mark"), F.col("parts"))
    label = [F.col("centre.node").alias("label"), F.col("centre.mark").alias("one")]
    ones = asking.join(parts, "centre").select("node", "mark", *label, own.alias("other"), F.lit(True).alias("asks"), F.lit(1).alias("component"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    others = parts.select("centre.node", "centre.mark", *label, each.alias("other"), F.lit(False).alias("asks"), F.lit(0).alias("component"))
    return ones.unionByName(others)


def _between(meeting: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """Blocks for the texts of different components that meet in some band.

    The texts outside a band's largest component ask all others there; those inside only answer.
    """
    known = meeting.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = known.groupBy("label", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("mark")).alias("x"))
    largest = F.max(F.struct("n", "component")).alias("largest")
    bands = sizes.groupBy("label").agg(F.count("*").alias("components"), largest, F.sum("n").alias("n"), F.bit_xor("x").alias("x")).where("components > 1")
    # Close texts meet in most bands; bands in which the same texts meet are compared once.
    bands = bands.groupBy("n", "x").agg(F.min(F.struct("label", "largest")).alias("band"))
    parts = lambda n: F.ceil(n / block).cast("int")
    inside, outside = parts(F.col("band.largest.n")), parts(F.col("n") - F.col("band.largest.n"))
    bands = bands.select("band.label", F.col("band.largest.component").alias("largest"), inside.alias("inside"), outside.alias("outside"))
    rows = known.join(bands, "label").withColumn("free", F.col("component") != F.col("largest"))
    place = F.xxhash64("mark")
    own = F.when(F.col("free"), F.pmod(place, F.col("outside"))).otherwise(F.col("outside") + F.pmod(place, F.col("inside"))).cast("int")
    rows = rows.withColumn("own", own)
    # Parts 0 to outside - 1 ask, each of them itself and all later ones.
    ask = rows.where("free").withColumn("partner", F.explode(F.expr("sequence(own, outside + inside - 1)")))
    answer = rows.withColumn("partner", F.explode(F.expr("sequence(0, least(own, outside - 1))")))
    block_of = lambda rows, one, other, asks: rows.select("node", "mark", "label", F.col(one).alias("one"), F.col(other).alias("other"), F.lit(asks).alias("asks"), "component")
    return block_of(ask, "own", "partner", True).unionByName(block_of(answer, "partner", "own", False))


def _links(signed: DataFrame, texts: DataFrame, docs: DataFrame, words: int, threshold: int, block: int) -> DataFrame:
    """Enough links (a, b) to connect all documents that links connect."""
    bands = texts.select("node", "mark", F.explode("labels").alias("label"))
    crowded = bands.groupBy("label").agg(F.min(F.struct("node", "mark")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    meeting = materialize(bands.join(crowded, "label").select("node", "mark", "label", "centre"))
    sets = materialize(_met_sets(meeting, texts, docs, words))
    near = materialize(_compare(_to_least(meeting, block), sets, threshold))
    far = _compare(_between(meeting, connected_components(near, "a", "b"), block), sets, threshold)
    # A document with several rows connects the copies of each.
    several = signed.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    same = signed.join(several, "doc_id", "left_semi").join(texts, "shape").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    return near.unionByName(far).unionByName(same)


def duplicate_components(docs: DataFrame, words: int = WORDS_PER_SHINGLE, threshold: int = THRESHOLD, bands: int = BANDS, rows: int = ROWS_PER_BAND, block: int = COMPARED_AT_ONCE) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document (``docs``: doc_id, text)."""
    signed = materialize(_sign(docs, words, bands, rows))
    named = signed.where("shape is not null and doc_id is not null")
    texts = named.groupBy("shape").agg(F.min("doc_id").alias("node"), F.any_value("labels").alias("labels"))
    texts = materialize(texts.withColumn("mark", F.xxhash64("shape")))
    components = connected_components(_links(signed, texts, docs, words, threshold, block), "a", "b")
    known = signed.join(texts.select("shape", F.col("node").alias("first")), "shape", "left")
    known = known.withColumn("node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
    component = F.coalesce("component", "node")
    return known.join(components, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
