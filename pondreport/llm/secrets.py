"""Find secrets in texts: plain patterns, and character Markov models of random strings.

Patterns find assigned passwords and tokens, access keys and long hexadecimal runs.
Beyond them, every long run of characters that keys are made of is scored by two Markov
models over character pairs, one of random strings and one of ordinary identifiers.  If
the log-likelihood ratio says random clearly enough, the run is reported as ``random``.

The models learn from a bounded, labelled sample of documents (``SAMPLE_DOCUMENTS``), whole texts
of it: the values that the patterns find are labelled random, all other runs ordinary.  Uniform
draws from the usual key alphabets are added to the random side, so that keys of kinds the sample
lacks are known too.  The ordinary side also learns what running text seldom shows: its words in
capitals and joined to paths, names of classes, variables and constants, plain numbers, and lines
drawn with one character.  Where a pair of characters is rare, its kinds of characters decide, so
words of other languages pass as well.

At the threshold, fewer than one in a thousand held-out words of the corpus and at least 95 % of
random strings of letters and digits are called random, from ``SHORTEST_RANDOM`` characters on.

A null text counts as empty.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.llm.samples import sample_ids
from pondreport.llm.textblocks import doc_slices, text_buffer

SAMPLE_DOCUMENTS = 2000
# A shorter run says too little about how it was made.
SHORTEST_RANDOM = 12
# Mean log-likelihood ratio per character from which a run counts as random.
CLEARLY_RANDOM = 1.0
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind -> pattern, the group whose length counts, and the least length.
_PATTERNS = {
    "assign": (re.compile(_ASSIGN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_VALUE = re.compile(r"[A-Za-z0-9+/_=]*\Z")
_WORD = re.compile(r"[A-Za-z0-9+/_=]{4,}")
_KEY_CHARS = np.zeros(256, bool)
_KEY_CHARS[[ord(c) for c in string.ascii_letters + string.digits + "+/_="]] = True
_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", string.digits, "+/_=")
_ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, by start and kind."""
    found = []
    for kind, (pattern, group, least) in _PATTERNS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def _covered(spans: list[tuple[int, int, int]]) -> list[list[int]]:
    """Start and end of the parts of a text that sorted spans cover together."""
    parts: list[list[int]] = []
    for start, _, end in spans:
        if parts and start <= parts[-1][1]:
            parts[-1][1] = max(parts[-1][1], end)
        else:
            parts.append([start, end])
    return parts


def _runs(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of key characters that are long enough to be scored.

    ``edges`` are the offsets of the rows in ``data``; no run crosses one.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _KEY_CHARS[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(edges[(edges > 0) & (edges < len(data))])
    cuts = cuts[_KEY_CHARS[data[cuts - 1]] & _KEY_CHARS[data[cuts]]]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    long = ends - starts >= SHORTEST_RANDOM
    return starts[long], ends[long]


def _pair_counts(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one within the strings."""
    codes = np.frombuffer(" ".join([*strings, ""]).encode() or b" ", np.uint8)
    counts = np.bincount(codes[:-1].astype(np.int64) * 256 + codes[1:], minlength=65536).reshape(256, 256)
    return counts * (_KEY_CHARS[:, None] & _KEY_CHARS)


def _joined(word: str) -> list[str]:
    """A word as it stands in names of variables, constants, classes and files, some with numbers."""
    name, one, two = word[:1].upper() + word[1:], len(word) * 7 % 10, (len(word) + ord(word[0])) % 10
    return [word, word.upper(), f"/{word}/{word}_{word}", name + name, f"{word[:3].upper()}{name}{one}", f"{word}{one}{two}/{word}", f"{name}{two}{name}", f"{word.upper()}_{one}{two}{word[0]}"]


def _log_chances(counts: np.ndarray) -> np.ndarray:
    """Log of P(next | character), backing off to how often kinds of characters follow each other."""
    kind = np.full(256, len(_CLASSES))
    for k, members in enumerate(_CLASSES):
        kind[[ord(c) for c in members]] = k
    kinds = np.full((len(_CLASSES) + 1, len(_CLASSES) + 1), 0.5)
    np.add.at(kinds, (kind[:, None], kind), counts)
    kinds /= kinds.sum(axis=1, keepdims=True)
    single = counts.sum(axis=0) + 1
    within = single / np.bincount(kind, single)[kind]
    return np.log((counts + 200 * kinds[kind[:, None], kind] * within) / (counts.sum(axis=1, keepdims=True) + 200))


@dataclass
class MarkovRatio:
    """Log of P(next | character) under random strings over that under identifiers."""

    table: np.ndarray

    @staticmethod
    def train(random_pairs: np.ndarray, ordinary_pairs: np.ndarray) -> MarkovRatio:
        """From the pair counts of random values and of ordinary words (see :func:`_joined`)."""
        rng = random.Random(3)
        drawn = _pair_counts(["".join(rng.choices(a, k=40)) for a in _ALPHABETS for _ in range(400)])
        plain = [chr(c) * 40 for c in np.flatnonzero(_KEY_CHARS)] + ["+" + "".join(rng.choices(string.digits, k=14)) for _ in range(500)]
        plain = _pair_counts(plain)
        # Numbers and drawn lines make up a tenth of the ordinary side, whatever the sample's size.
        share = max(1.0, 0.1 * ordinary_pairs.sum() / plain.sum())
        return MarkovRatio(_log_chances(random_pairs + drawn) - _log_chances(ordinary_pairs + share * plain))

    def scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean ratio per character pair of ``data[starts[i]:ends[i]]``."""
        sizes = ends - starts - 1
        first = np.cumsum(sizes) - sizes
        at = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
        return np.add.reduceat(self.table[data[at], data[at + 1]], first) / sizes if len(starts) else np.zeros(0)


def train_on(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> MarkovRatio:
    """Learn from all key-like runs of ``sample`` documents, chosen by a hash of their id.

    Each different run counts once; only the sums over pairs of characters leave the tasks.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secret, ordinary = set(), set()
            for text in batch.column(0).to_pylist():
                at, rest = 0, []
                for start, end in _covered(pattern_spans(text)):
                    rest.append(text[at:start])
                    secret.add(_VALUE.search(text, start, end)[0])
                    at = end
                ordinary.update(_WORD.findall(" ".join([*rest, text[at:]])))
            yield pa.RecordBatch.from_arrays([pa.array([*secret, *ordinary], pa.string()), pa.array([True] * len(secret) + [False] * len(ordinary), pa.bool_())], ["value", "secret"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 256, 256), np.int64)
        for batch in batches:
            rows = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            total[0] += _pair_counts([form for value, secret in rows if not secret for form in _joined(value)])
            total[1] += _pair_counts([value for value, secret in rows if secret])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total.ravel()[at], pa.int64())], ["pair", "n"])

    sampled = docs.where("text is not null").join(F.broadcast(sample_ids(docs, sample)), "doc_id", "left_semi").select("text")
    found = sampled.mapInArrow(runs, "value string, secret boolean").distinct()
    total = np.zeros(2 * 65536)
    # At most one row for each pair of characters.
    for r in found.mapInArrow(pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        total[r.pair] = r.n
    ordinary, secret = total.reshape(2, 256, 256)
    return MarkovRatio.train(secret, ordinary)


def _random_runs(model: MarkovRatio, column: pa.Array) -> dict[int, list[tuple[int, int]]]:
    """Byte spans of the runs that look random, by row."""
    data, offsets = text_buffer(column)
    found: dict[int, list[tuple[int, int]]] = {}
    for first, last in doc_slices(offsets):
        part, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends = _runs(part, edges)
        random = model.scores(part, starts, ends) >= CLEARLY_RANDOM
        for start, end in zip(starts[random].tolist(), ends[random].tolist()):
            row = int(np.searchsorted(edges, start, "right")) - 1
            found.setdefault(first + row, []).append((start - int(edges[row]), end - int(edges[row])))
    return found


def _suspects(column: pa.Array) -> np.ndarray:
    """Rows in which some pattern may match; the patterns then decide."""
    column = column.fill_null("") if column.null_count else column
    any_of = pc.match_substring_regex(column, r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]")
    for pattern in ("AKIA[A-Z0-9]", "[0-9a-f]{16}"):
        any_of = pc.or_(any_of, pc.match_substring_regex(column, pattern))
    return any_of.to_numpy(zero_copy_only=False)


def spans_of(column: pa.Array, model: MarkovRatio) -> Iterator[list[tuple[int, int, int]]]:
    """All secret spans of each row: (start, kind, end).

    A random run is left out only if the patterns' spans cover all of it.
    """
    suspects, random = _suspects(column), _random_runs(model, column)
    for row in range(len(column)):
        if not suspects[row] and row not in random:
            yield []
            continue
        text = column[row].as_py() or ""
        found = pattern_spans(text)
        parts, raw = _covered(found), text.encode() if row in random else b""
        at = end = 0
        for first, last in random.get(row, ()):
            start = end + len(raw[at:first].decode())
            at, end = last, start + last - first
            part = bisect_right(parts, [start, len(text)]) - 1
            if part < 0 or parts[part][1] < end:
                found.append((start, KINDS.index("random"), end))
        yield sorted(found)


def _told(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, model: MarkovRatio) -> DataFrame:
    """Per document: how often each pattern matches, a digest of these spans, and all spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = list(spans_of(batch.column(1), model))
            base = [[s for s in row if s[1] < 3] for row in spans]
            counts = [pa.array([sum(s[1] == k for s in row) for row in base], pa.int64()) for k in range(3)]
            digests = [hashlib.sha256(_told(row).encode()).hexdigest() for row in base]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(_told, spans), pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, model: MarkovRatio, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret span of ``text`` replaced; all columns and rows kept."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            column = batch.column(place)
            texts = []
            for row, spans in enumerate(spans_of(column, model)):
                text = column[row].as_py()
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                texts.append("".join([*parts, text[at:]]) if spans else text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type))

    return docs.mapInArrow(masked, docs.schema)
