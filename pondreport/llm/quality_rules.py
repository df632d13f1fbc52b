"""Quality rules with thresholds that adapt to the language and source of a document.

Every text is measured once: words, characters in words, symbols, repeated lines and words
in repeated runs of three.  For each measure, mergeable KLL quantile sketches are built per
(lang, source) and merged to sketches per language and over everything.

* Shares are compared as log odds with half an occurrence added, and word lengths as
  logarithms.  So also groups in which nearly every count is 0 have quartiles of their own, and a
  short text isn't judged by a single repeated line.
* A group's quartiles are blended with those of its language, and these with the quartiles of all
  documents, each parent weighing as much as ``PARENT_WEIGHT`` documents.  Small groups therefore
  lean on their language, without a size at which the rule changes.
* A document fails if a measure lies above the upper quartile by more than ``REACH`` widths; word
  lengths also below the lower one.  The width joins the distance between the quartiles and the
  noise of a single count, which alone would remain in a group of equal documents.

Repeated rows count as often as they occur and get equal verdicts.
A null text has no words; null languages and sources are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import TOKENS, mix, per_doc, span_hashes, text_buffer, window_hashes, word_blocks
from pondreport.session import materialize

PARENT_WEIGHT = 50
# Chosen on labelled texts: from 3 widths on, poor texts pass.
REACH = 2.5


def _log_odds(part: str, whole: str) -> str:
    return f"ln(({part} + 0.5) / ({whole} - {part} + 0.5))"


# Measure -> (SQL that computes it, noise of a single count, whether low values fail too).
MEASURES = {
    "symbols": (_log_odds("n_symbols", "word_chars"), 1.0, False),
    "word_length": ("ln(word_chars / n_words)", 0.05, True),
    "repeated_words": (_log_odds("n_repeat_words", "n_words"), 1.0, False),
    "repeated_lines": (_log_odds("n_dup_lines", "n_lines"), 1.0, False),
}
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"[#*$%&|<>]"[1:-1])] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes with an owner each: is it found twice with its owner, and is this not the first?"""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _in_repeated_runs(hashes: np.ndarray, docs: np.ndarray, size: int = 3) -> np.ndarray:
    """Words that lie in a run of ``size`` words found at least twice in their document."""
    out = np.zeros(len(hashes), bool)
    windows = window_hashes(hashes, size)
    owner = np.repeat(np.arange(len(docs) - 1), np.diff(docs))
    whole = np.flatnonzero(owner[: len(windows)] == owner[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    twice = whole[_repeats(windows[whole], owner[whole])[0]]
    for k in range(size):
        out[twice + k] = True
    return out


def _lines(raw: np.ndarray, edges: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier line, per document."""
    breaks = np.flatnonzero(raw == 0x0A)
    starts, ends = np.sort(np.concatenate([edges[:-1], breaks + 1])), np.sort(np.concatenate([breaks, edges[1:]]))
    worded = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(edges, starts, "right") - 1
    later = _repeats(span_hashes(raw, starts, ends), owner)[1]
    return np.bincount(owner, minlength=len(edges) - 1), np.bincount(owner[later], minlength=len(edges) - 1)


def measure(column: pa.Array) -> list[np.ndarray]:
    """The counts in the order of ``_COUNTS`` for each row of a string column."""
    data, offsets = text_buffer(column)
    parts = []
    for block in word_blocks(column, TOKENS):
        last = block.first + len(block.docs) - 1
        raw = data[offsets[block.first] : offsets[last]]
        edges = offsets[block.first : last + 1] - offsets[block.first]
        # A character counts where its first byte lies.
        chars = np.concatenate([[0], np.cumsum((block.data != 0) & ((raw & 0xC0) != 0x80))])[edges]
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[raw])])[edges]
        lines, repeated = _lines(raw, edges, block.starts)
        parts.append([np.diff(block.docs), np.diff(chars), np.diff(symbols), repeated, per_doc(_in_repeated_runs(block.hashes, block.docs), block.docs), lines])
    return [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(_COUNTS)


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, measure(batch.column(3)))], ["doc_id", "lang", "source", *_COUNTS])

    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(run, f"doc_id bigint, lang string, source string, {counts}")


def group_bands(measured: DataFrame, parent_weight: float = PARENT_WEIGHT, reach: float = REACH) -> DataFrame:
    """The tolerated band [low, high] of each measure for every (lang, source); low is null where
    low values don't fail."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    groups = materialize(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches))
    merged = F.struct(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    by_language = groups.groupBy(F.col("lang").alias("of")).agg(merged.alias("language"))
    overall = groups.agg(merged.alias("all"))
    wide = groups.withColumn("own", F.struct("n", *MEASURES)).join(by_language, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(overall))

    def blended(m: str, rank: float) -> Column:
        value = F.kll_sketch_get_quantile_double(F.col(f"all.{m}"), F.lit(rank))
        for level in ("language", "own"):
            n, own = F.col(f"{level}.n"), F.kll_sketch_get_quantile_double(F.col(f"{level}.{m}"), F.lit(rank))
            value = (n * own + parent_weight * value) / (n + parent_weight)
        return value

    bands = []
    for m, (_, noise, both_sides) in MEASURES.items():
        low, high = blended(m, 0.25), blended(m, 0.75)
        slack = reach * F.hypot(high - low, F.lit(noise))
        bands.append(F.struct((low - slack if both_sides else F.lit(None).cast("double")).alias("low"), (high + slack).alias("high")).alias(f"{m}_band"))
    return wide.select(F.col("lang").alias("band_lang"), F.col("source").alias("band_source"), *bands)


def apply_rules(docs: DataFrame, least_words: int = 50, repeat_percent: int = 50, parent_weight: float = PARENT_WEIGHT, reach: float = REACH) -> DataFrame:
    """Measures and verdict of every document: ``base_failed`` by the fixed rules on length
    and repetition, ``kept`` if it passes these and lies in its group's bands."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    measured = materialize(measure_documents(docs).withColumn("base_failed", failed | (F.col("n_words") == 0)))
    # Texts that fail anyway don't shape the thresholds.
    usable = measured.where("not base_failed").select("lang", "source", *(F.expr(e).alias(m) for m, (e, *_) in MEASURES.items()))
    bands = materialize(group_bands(usable, parent_weight, reach))
    joined = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")) & F.col("source").eqNullSafe(F.col("band_source")), "left")
    kept = ~F.col("base_failed")
    for m, (value, *_) in MEASURES.items():
        low, high = F.col(f"{m}_band.low"), F.col(f"{m}_band.high")
        kept &= F.when(F.col("base_failed"), False).otherwise((F.expr(value) <= high) & (low.isNull() | (F.expr(value) >= low)))
    return joined.select("doc_id", *_COUNTS[:5], "base_failed", kept.alias("kept"))
