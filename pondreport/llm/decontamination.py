"""Find passages of benchmark texts in documents with a Wu-Manber multi-pattern search.

Texts are sequences of words (see ``textblocks.WORDS``).  The patterns are all
windows of ``window`` consecutive words of the benchmark items; an item with fewer
words is one shorter pattern.  The search works on word hashes:

* blocks of up to three words index a *shift table*, which tells how many positions
  can be skipped because no pattern has that block any nearer to its end;
* where the shift is zero, the hash of the whole window selects a bucket of patterns;
* the words themselves are then compared, so a reported occurrence is certain.

Results are defined for odd rows: a null or word-less text has no words and no hits;
an item without words has no pattern; repeated documents each get their own row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import WordBlock, keep_rows, mix, window_hashes, word_blocks

# Benchmark texts are sent to every task in groups of at most this many characters;
# a larger benchmark takes one search of the documents per group.
GROUP_CHARS = 8 << 20
_LANE_WORDS = 256
_SPAN = pa.struct([("from", pa.int64()), ("to", pa.int64())])


def _words_of(block: WordBlock, first: int, last: int) -> tuple[bytes, ...]:
    """The normalised words first..last (inclusive)."""
    text = block.data[block.starts[first] : block.ends[last]].tobytes()
    return tuple(w for w in text.split(b"\0") if w)


class PatternTable:
    """Shift table and buckets for patterns of one length.

    ``first`` holds the first word of each pattern in ``texts``, the words of all items.
    Patterns are kept as positions in these texts, some 30 bytes each.
    """

    def __init__(self, length: int, texts: WordBlock, first: np.ndarray):
        self.length, self.block, self.texts = length, min(3, length), texts
        blocks = self._blocks(texts.hashes)
        self.mask = np.uint64((1 << min(max(12, (32 * len(first)).bit_length()), 24)) - 1)
        self.shift = np.full(int(self.mask) + 1, length - self.block + 1, np.int16)
        for end in range(length, self.block - 1, -1):
            cells = (blocks[first + end - self.block] & self.mask).astype(np.int64)
            self.shift[cells] = np.minimum(self.shift[cells], length - end)
        # A bucket is a run of equal keys.
        keys = self._windows(texts.hashes)[first]
        order = np.argsort(keys, kind="stable")
        self.keys, self.first = keys[order], first[order]
        self.items = np.searchsorted(texts.docs, self.first, "right") - 1

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        return window_hashes(hashes, self.block)

    def _windows(self, hashes: np.ndarray) -> np.ndarray:
        return mix(window_hashes(hashes, self.length))

    def search(self, block: WordBlock) -> Iterator[tuple[int, set[int]]]:
        """(index of the last word, items) of every occurrence of a pattern."""
        low, high = block.docs[:-1] + self.length - 1, block.docs[1:]
        lanes = np.maximum(0, -(-(high - low) // _LANE_WORDS))
        if not lanes.sum():
            return
        # Each lane looks for occurrences that end in its own stretch of words.
        step = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(low, lanes) + step * _LANE_WORDS
        stop = np.minimum(at + _LANE_WORDS, np.repeat(high, lanes))
        blocks = self._blocks(block.hashes) & self.mask
        found = []
        while len(at):
            shift = self.shift[blocks[at - self.block + 1].astype(np.int64)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            alive = at < stop
            at, stop = at[alive], stop[alive]
        ends = np.concatenate(found)
        if not len(ends):
            return
        windows = block.hashes[ends[:, None] + np.arange(1 - self.length, 1)]
        keys = self._windows(windows.ravel())[:: self.length]
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        match = low < high
        for end, bucket in zip(ends[match].tolist(), zip(low[match].tolist(), high[match].tolist())):
            words = _words_of(block, end - self.length + 1, end)
            same = [k for k in range(*bucket) if _words_of(self.texts, self.first[k], self.first[k] + self.length - 1) == words]
            if same:
                yield end, set(self.items[same].tolist())


def build_tables(texts: pa.Array, window: int) -> list[PatternTable]:
    """Pattern tables, one per pattern length, over the rows of ``texts``."""
    tables = []
    for block in word_blocks(texts, limit=max(1, texts.nbytes)):
        item = block.doc_of_word()
        length = np.minimum(np.diff(block.docs), window)[item]
        whole = np.arange(len(item)) + length <= block.docs[1:][item]
        tables += [PatternTable(int(n), block, np.flatnonzero(whole & (length == n))) for n in np.unique(length)]
    return tables


def _merged(ends: list[tuple[int, int]]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for start, end in sorted(ends):
        if spans and start <= spans[-1]["to"]:
            spans[-1]["to"] = max(spans[-1]["to"], end)
        else:
            spans.append({"from": start, "to": end})
    return spans


def _benchmark_groups(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """(item_id, text) of the benchmark in groups of bounded size; at least one group."""
    group: list[tuple[str, str]] = []
    chars = 0
    for row in benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if group and chars + len(row[1]) > GROUP_CHARS:
            yield group
            group, chars = [], 0
        group.append(tuple(row))
        chars += len(row[1])
    yield group


def _shared_tables(docs: DataFrame, group: list[tuple[str, str]], window: int) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(build_tables(pa.array([t for _, t in group], pa.large_string()), window))


def _search_group(docs: DataFrame, group: list[tuple[str, str]], window: int) -> DataFrame:
    names, tables = [i for i, _ in group], _shared_tables(docs, group, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [np.zeros(0, np.int64)], [], []
            for block in word_blocks(batch.column("text")):
                ends: dict[int, list] = defaultdict(list)
                hits: dict[int, set[int]] = defaultdict(set)
                for table in tables.value:
                    for end, rows in table.search(block):
                        doc = int(np.searchsorted(block.docs, end, "right")) - 1
                        last = end - int(block.docs[doc]) + 1
                        ends[doc].append((last - table.length, last))
                        hits[doc] |= rows
                counts.append(np.diff(block.docs))
                for doc in range(len(block.docs) - 1):
                    spans.append(_merged(ends[doc]) if doc in ends else [])
                    items.append([names[i] for i in hits[doc]] if doc in hits else [])
            found = [pa.array(np.concatenate(counts)), pa.array(spans, pa.list_(_SPAN)), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), *found], ["doc_id", "row", "n_words", "spans", "items"])

    return docs.mapInArrow(search, "doc_id bigint, row bigint, n_words bigint, spans array<struct<from:bigint,to:bigint>>, items array<string>")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``n_words``, the word spans that repeat a passage of a
    benchmark item (``benchmark``: item_id, text) and the ids of those items."""
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    parts = [_search_group(rows, group, window) for group in _benchmark_groups(benchmark)]
    if len(parts) > 1:
        # What the searches for each group of items find is joined per document row.
        found = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "row")
        parts = [found.agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))]
    return parts[0].drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Contamination summary of every document: words hit, items found, verdict."""
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["to"] - F.greatest(s["from"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["to"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    found = find_passages(docs, benchmark, window=window).withColumns({"n_hit": covered, "items": F.array_sort(F.array_distinct("items"))})
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    for group in _benchmark_groups(benchmark):
        docs = keep_rows(docs, _clean(_shared_tables(docs, group, window)))
    return docs


def _clean(tables: Broadcast) -> Callable[[pa.Array], np.ndarray]:
    def decide(texts: pa.Array) -> np.ndarray:
        clean = np.ones(len(texts), bool)
        for block in word_blocks(texts):
            ends = [end for table in tables.value for end, _ in table.search(block)]
            clean[block.first + np.searchsorted(block.docs, ends, "right").astype(np.int64) - 1] = False
        return clean

    return decide
