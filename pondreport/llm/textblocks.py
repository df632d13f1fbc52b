"""Vectorised hashing of words, lines and windows over Arrow text columns.

The operators of this package read texts inside ``mapInArrow``.  A text column
arrives there as one UTF-8 buffer with offsets, so words can be found and hashed
with numpy over the whole buffer, without a Python object per text or word.

A word is a maximal run of word bytes.  Both word classes in use (``WORDS``:
letters a-z, digits and everything outside ASCII, A-Z lower-cased; ``TOKENS``:
everything but ASCII white space) are decided by single bytes in UTF-8, because
every byte of a non-ASCII character is 0x80 or above.

Hashes are polynomials modulo 2**64 over random byte values with a fixed seed,
so they agree between tasks and runs.  Callers that need certainty compare the
texts behind equal hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 2)
            for name, base in (("up", _BASE), ("down", np.uint64(_inverse(int(_BASE))))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[starts[i]:ends[i]]`` for every i; equal bytes give equal hashes."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def _word_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low : high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


def _token_table() -> np.ndarray:
    table = np.arange(256).astype(np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


# Byte -> normalised byte; 0 separates words.  A NUL byte is a token character
# by its definition, so TOKENS maps it to a byte that UTF-8 never uses.
WORDS = _word_table()
TOKENS = _token_table()
TOKENS[0] = 0xFF


@dataclass
class WordBlock:
    """The words of consecutive documents.

    ``data`` holds the normalised bytes, ``starts``/``ends`` the byte span of each
    word, ``hashes`` its hash, and document i owns words ``docs[i]:docs[i + 1]``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    docs: np.ndarray

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.docs) - 1), np.diff(self.docs))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


def doc_slices(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most ``limit`` bytes; a longer row forms its own run."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, min(end, rows)
        row = end


def word_blocks(column: pa.Array, table: np.ndarray = WORDS, limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Words of every row of a string column, a bounded number of bytes at a time."""
    data, offsets = text_buffer(column)
    for first, last in doc_slices(offsets, limit):
        low, high = offsets[first], offsets[last]
        edges = offsets[first : last + 1] - low
        yield hash_words(table[data[low:high]], edges, first)


def hash_words(data: np.ndarray, edges: np.ndarray, first: int = 0) -> WordBlock:
    """Find and hash the words of normalised bytes; no word crosses a document edge."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 0
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    if len(cuts):
        cuts = np.unique(cuts[(data[cuts - 1] != 0) & (data[cuts] != 0)])
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = np.concatenate([_hash_part(data, starts, ends, low, high) for low, high in _parts(starts, ends)] or [np.zeros(0, np.uint64)])
    return WordBlock(first, data, starts, ends, hashes, np.searchsorted(starts, edges))


def _parts(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of words over at most one block of bytes, so that very long texts need little memory."""
    word = 0
    while word < len(starts):
        end = max(word + 1, int(np.searchsorted(ends, starts[word] + BLOCK_BYTES, "right")))
        yield word, end
        word = end


def _hash_part(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, low: int, high: int) -> np.ndarray:
    at = starts[low]
    return span_hashes(data[at : ends[high - 1]], starts[low:high] - at, ends[low:high] - at)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)


def per_doc(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Sum of a per-word array for each document (0 for documents without words)."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[docs[1:]] - sums[docs[:-1]]


def keep_rows(docs: DataFrame, decide: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents whose ``text`` ``decide`` says yes to, all columns kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(decide(batch.column("text")), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
