"""Exact token counts of whole texts with a byte-level BPE tokenizer.

``ByteLevelEncoder`` reads a ``tokenizer.json`` file and gives the ids that the
``tokenizers`` library gives for it.  Texts repeat words, so the ids of each word
(with the space before it) are kept and only new words are merged.

Huge texts are encoded in overlapping chunks.  Two neighbouring encodings are spliced
at a character boundary inside the overlap that both have in common and that is
*stable*: a letter stands before it and none after it, where this family of tokenizers
always ends a word, whatever the rest of the text is.  If an overlap holds no such
boundary it is doubled, at most until the rest of the text is one chunk.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8
CACHED_WORDS = 400_000
# White space as the tokenizer's split pattern understands it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Pieces that the split pattern never joins: runs without white space, cut once more
# where a comma or full stop follows a letter, so that fewer different pieces occur.
_PIECES = re.compile(f" ?[^{_SPACE}.,]++(?:(?<![A-Za-z])[^{_SPACE}]++)?| ?[^{_SPACE}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids of a byte-level BPE ``tokenizer.json``, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _byte_of_char()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._encode = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._special_ids = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._known: dict[str, bytes] = {}
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.token_bytes[i] = len(token)

    def _new(self, piece: str) -> bytes:
        ids = array("I", self._encode(piece)).tobytes()
        if len(self._known) >= CACHED_WORDS:
            self._known.clear()
        if len(piece) <= 64:
            self._known[piece] = ids
        return ids

    def _ordinary(self, text: str) -> bytes:
        known, new = self._known.get, self._new
        return b"".join([known(piece) or new(piece) for piece in _PIECES.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a text; strings of special tokens in it become those tokens."""
        if self._special is None or not (marks := list(self._special.finditer(text))):
            return self._ordinary(text)
        out, at = [], 0
        for mark in marks:
            out += [self._ordinary(text[at : mark.start()]), self._special_ids[mark[0]]]
            at = mark.end()
        return b"".join([*out, self._ordinary(text[at:])])

    def token_ends(self, ids: bytes) -> np.ndarray:
        """Offsets: the byte position at which each token ends."""
        return np.cumsum(self.token_bytes[np.frombuffer(ids, "<u4")])


_ENCODERS: dict[str, ByteLevelEncoder] = {}


def encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a file, loaded once per Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ByteLevelEncoder(path)
    return _ENCODERS[path]


def _common_boundary(text: str, low: int, high: int, left: np.ndarray, left_at: int, right: np.ndarray, right_at: int) -> int | None:
    """The last stable character position in (low, high) where both encodings end a token.

    ``left``/``right``: byte ends of the tokens of chunks that begin at characters left_at/right_at.
    """
    for at in range(high - 1, low, -1):
        if text[at - 1].isalpha() and not text[at].isalpha():
            sizes = len(text[left_at:at].encode()), len(text[right_at:at].encode())
            if all(n == ends[min(np.searchsorted(ends, n), len(ends) - 1)] for n, ends in zip(sizes, (left, right))):
                return at
    return None


def encode_in_chunks(encode: ByteLevelEncoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[bytes]:
    """The ids of a text in pieces, holding those of two chunks at most."""
    # Chunks never begin or end inside the string of a special token.
    inside = [m.span() for m in encode._special.finditer(text)] if encode._special else []
    outside = lambda at: next((a for a, b in inside if a < at < b), at)
    start, end = 0, outside(min(chunk, len(text)))
    ids = encode.encode(text[start:end])
    while end < len(text):
        width, cut = overlap, None
        while cut is None:
            begin = outside(max(start, end - width))
            stop = outside(min(len(text), max(begin + chunk, end + width)))
            following = encode.encode(text[begin:stop])
            left, right = encode.token_ends(ids), encode.token_ends(following)
            cut = _common_boundary(text, begin, end, left, start, right, begin)
            if cut is None and begin == start:  # nothing to hold on to: one longer chunk
                if stop > end:
                    ids, end = following, stop
                    break
            width *= 2
        else:
            n = int(np.searchsorted(left, len(text[start:cut].encode()))) + 1
            m = int(np.searchsorted(right, len(text[begin:cut].encode()))) + 1
            yield ids[: 4 * n]
            ids, start, end = following[4 * m :], cut, stop
    yield ids


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    A null text counts as empty: no bytes, no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                parts = encode_in_chunks(encode, text, chunk, overlap) if len(text) > chunk else [encode.encode(text)]
                counts.append(sum(map(len, parts)) // 4)
            n = np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
