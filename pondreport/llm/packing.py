"""Pack tokenised documents into training sequences of fixed length.

Every document becomes its token ids plus an end-of-text id.  Whole windows are cut
off first; what is left of each document is shorter than a window.  A task packs these
rests in batches of a bounded number of tokens:

1. take the histogram of the lengths of the rests;
2. enumerate shallow combinations: two or three lengths that fill a window;
3. solve for how often to use each combination by non-negative least squares against
   the histogram, and round to what the histogram still holds;
4. pack the residual rests greedily, largest first, each followed by the largest that
   still fits; where none fits, a rest is cut at the end of the window.

Only the last sequence of a task can be shorter than a window.  It is cut into pieces
whose lengths are powers of two, for which no padding is needed.  No rows move between
tasks, and a task holds one batch, so memory does not grow with the input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pondreport.llm.tokens import encoder

BATCH_TOKENS = 1 << 22
# Token ids in a batch of output rows, about.
OUTPUT_TOKENS = 1 << 20
_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def combinations(counts: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Pairs and triples of occurring lengths that add up to a window exactly."""
    lengths = np.flatnonzero(counts)
    found = [(a, window - a) for a in lengths.tolist() if a <= window - a and counts[window - a]]
    # Triples serve the lengths that occur more often than their partner in a pair.
    surplus = lengths[counts[lengths] > counts[(window - lengths) % window]]
    for a in surplus.tolist():
        rest = window - a - surplus
        good = (rest >= surplus) & (counts[np.maximum(rest, 0)] > counts[(window - rest) % window])
        best = np.argsort(-np.minimum(counts[surplus[good]], counts[rest[good]]), kind="stable")[:4]
        found += {tuple(sorted((a, b, window - a - b))) for b in surplus[good][best].tolist()}
    return found


def repeat_counts(found: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative x that brings sum(x * combination) close to the histogram.

    Projected gradient steps on the least-squares error, with momentum.
    """
    width = max(map(len, found))
    cells = np.array([[*c, *[0] * (width - len(c))] for c in found])
    target = counts.astype(float)
    target[0] = 0
    # Row and column sums bound the largest eigenvalue, which sets the step.
    step = 1.0 / (width * max(1, np.bincount(cells[cells > 0]).max()))
    x = np.zeros(len(found))
    ahead, t = x, 1.0
    for _ in range(rounds):
        error = np.bincount(cells.ravel(), np.repeat(ahead, width), len(target)) - target
        error[0] = 0
        new = np.maximum(0, ahead - step * error[cells].sum(axis=1))
        t, old = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead, x = new + (old - 1) / t * (new - x), new
    return x


def fill_windows(counts: np.ndarray, window: int) -> Iterator[list[int]]:
    """Lengths of the rests in each full sequence; takes them out of ``counts``.

    What rounding leaves over is solved for again, until nothing more is used.
    """
    used = 1
    while used and (found := combinations(counts, window)):
        x, used = repeat_counts(found, counts), 0
        for k in np.argsort(-x, kind="stable").tolist():
            need = defaultdict(int)
            for n in found[k]:
                need[n] += 1
            times = min(int(x[k] + 0.5), *(int(counts[n]) // m for n, m in need.items()))
            for n, m in need.items():
                counts[n] -= times * m
            used += times
            yield from [list(found[k])] * times


class Packer:
    """Packs the documents of one task; yields pieces as tuples in the order of _COLUMNS, ids as bytes."""

    def __init__(self, window: int, first_sequence: int, batch_tokens: int):
        self.window, self.sequence, self.batch_tokens = window, first_sequence, batch_tokens
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0

    def _piece(self, doc: tuple, start: int, length: int, sequence: int, offset: int) -> tuple:
        doc_id, ids, base, total = doc
        return doc_id, start, length, ids[4 * (start - base) : 4 * (start - base + length)], total, sequence, offset

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            yield self._piece((doc_id, ids, 0, total), start, self.window, self._next(), 0)
        if total > whole:
            self.rests[total - whole].append((doc_id, ids[4 * whole :], whole, total))
            self.held += total - whole
        if self.held >= self.batch_tokens:
            yield from self.pack()

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Pack the rests held; what does not fill a window waits for the next batch unless ``last``."""
        counts = np.zeros(self.window, np.int64)
        for n, docs in self.rests.items():
            counts[n] = len(docs)
        for lengths in fill_windows(counts, self.window):
            sequence, offset = self._next(), 0
            for n in lengths:
                doc = self.rests[n].pop()
                yield self._piece(doc, doc[2], n, sequence, offset)
                offset += n
        yield from self._greedy(last)

    def _greedy(self, last: bool) -> Iterator[tuple]:
        left = sum(n * len(docs) for n, docs in self.rests.items())
        lengths = np.array(sorted(n for n, docs in self.rests.items() if docs), np.int64)
        while left >= self.window:
            sequence, offset = self._next(), 0
            while offset < self.window:
                room = self.window - offset
                place = int(np.searchsorted(lengths, room, "right")) - 1
                n = int(lengths[max(place, 0)])
                doc = self.rests[n].pop()
                if not self.rests[n]:
                    lengths = lengths[lengths != n]
                taken = min(n, room)
                yield self._piece(doc, doc[2], taken, sequence, offset)
                offset += taken
                left -= taken
                if n > taken:
                    doc_id, ids, base, total = doc
                    self.rests[n - taken].append((doc_id, ids[4 * taken :], base + taken, total))
                    if n - taken not in lengths:
                        lengths = np.insert(lengths, np.searchsorted(lengths, n - taken), n - taken)
        self.held = left
        if last:
            yield from self._short_sequences([doc for n in sorted(self.rests, reverse=True) for doc in self.rests[n]], left)

    def _short_sequences(self, docs: list[tuple], left: int) -> Iterator[tuple]:
        docs = docs[::-1]
        while left:
            size = 1 << (left.bit_length() - 1)
            sequence, offset = self._next(), 0
            while offset < size:
                doc_id, ids, base, total = docs.pop()
                taken = min(len(ids) // 4, size - offset)
                yield self._piece((doc_id, ids, base, total), base, taken, sequence, offset)
                offset += taken
                if taken < len(ids) // 4:
                    docs.append((doc_id, ids[4 * taken :], base + taken, total))
            left -= size


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, batch_tokens: int = BATCH_TOKENS, digest: tuple[str, Callable[[bytes], int]] | None = None) -> DataFrame:
    """One row per piece of a document: where it begins in the document's ids, its length
    and token ids, and the sequence and offset it is packed at.  The pieces of a sequence,
    by offset, are its training tokens.

    A null or empty text is packed as its end-of-text id alone.  Rows with equal ids are
    packed one by one.  Other columns of ``docs`` are not read.

    ``digest``, a column name and a function of a piece's ids (little-endian 32-bit integers), serves
    callers that don't need the ids: that number takes their place, and no ids leave the task.
    """
    ids_column = f"{digest[0]} bigint" if digest else "ids array<int>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 36, batch_tokens)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from packer.add(doc_id, encode.encode(text.as_py() or "") + end)
        yield from packer.pack(last=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for row in rows(batches):
            held.append(row)
            size += row[2]
            if len(held) == 20_000 or size >= OUTPUT_TOKENS:
                yield _batch(held, digest)
                held, size = [], 0
        if held:
            yield _batch(held, digest)

    return docs.select("doc_id", "text").mapInArrow(pack, ", ".join(ids_column if c == "ids" else f"{c} bigint" for c in _COLUMNS))


def _batch(rows: list[tuple], digest: tuple[str, Callable[[bytes], int]] | None) -> pa.RecordBatch:
    columns = dict(zip(_COLUMNS, zip(*rows)))
    arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items() if name != "ids"}
    if digest:
        arrays["ids"] = pa.array(map(digest[1], columns["ids"]), pa.int64())
    else:
        ids = np.frombuffer(b"".join(columns["ids"]), "<i4")
        arrays["ids"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *columns["length"]]), pa.int32()), pa.array(ids, pa.int32()))
    return pa.RecordBatch.from_arrays([arrays[name] for name in _COLUMNS], [digest[0] if digest and name == "ids" else name for name in _COLUMNS])
