"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, labels every position with
probabilities over the languages, and a document's probabilities are the mean over the
positions of its letters.  It is trained in numpy by backpropagation through time on a
bounded sample of labelled documents (``SAMPLE_PER_LANGUAGE`` excerpts per language).

Texts are cut into segments of ``SEGMENT`` bytes that run side by side as columns of one
matrix, so long and short texts cost the same per byte and memory stays bounded.

A null text or one without letters gets ``und`` with score 0.  If there is nothing to
learn from, every text gets ``und``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pondreport.llm.samples import may_be_among_first
from pondreport.llm.textblocks import doc_slices, keep_rows, text_buffer

SAMPLE_PER_LANGUAGE = 600
EXCERPT_CHARS = 400
SEGMENT = 64
HIDDEN = 8
LANES = 4096
# Below this score no language stands out and a document is rejected.
LEAST_SCORE = 0.3
_SPACE = 0x20
# ASCII letters, and the bytes of all characters outside ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Direction:
    """One reading direction: input table (byte -> gate inputs) and recurrent weights."""

    table: np.ndarray  # 3H x 256
    recurrent: np.ndarray  # 3H x H

    def run(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each step; ``steps``: T x lanes of bytes."""
        size, lanes = self.recurrent.shape[1], steps.shape[1]
        state = np.zeros((size, lanes), np.float32)
        states, saved = np.empty((len(steps), size, lanes), np.float32), []
        for t, column in enumerate(steps):
            given = self.table.take(column, axis=1)
            back = self.recurrent @ state
            gates = np.tanh((given[: 2 * size] + back[: 2 * size]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            update, reset = gates[:size], gates[size:]
            new = np.tanh(given[2 * size :] + reset * back[2 * size :])
            if keep:
                saved.append((state, update, reset, new, back[2 * size :]))
            state = new + update * (state - new)
            states[t] = state
        return states, saved

    def gradients(self, steps: np.ndarray, saved: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time; ``outer``: gradient of the loss by each state."""
        size = self.recurrent.shape[1]
        by_table, by_recurrent = np.zeros_like(self.table), np.zeros_like(self.recurrent)
        flow = np.zeros_like(outer[0])
        for t in range(len(steps) - 1, -1, -1):
            before, update, reset, new, back = saved[t]
            flow = flow + outer[t]
            by_new = flow * (1 - update) * (1 - new * new)
            by_update = flow * (before - new) * update * (1 - update)
            by_reset = by_new * back * reset * (1 - reset)
            inputs = np.concatenate([by_update, by_reset, by_new])
            hidden = np.concatenate([by_update, by_reset, by_new * reset])
            one_hot = np.zeros((steps.shape[1], 256), np.float32)
            one_hot[np.arange(steps.shape[1]), steps[t]] = 1
            by_table += inputs @ one_hot
            by_recurrent += hidden @ before.T
            flow = flow * update + self.recurrent.T @ hidden
        return by_table, by_recurrent


@dataclass
class Network:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # languages x (2H + 1)

    @staticmethod
    def new(languages: list[str], hidden: int, rng: np.random.Generator) -> Network:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        side = lambda: Direction(draw(3 * hidden, 256), draw(3 * hidden, hidden))
        return Network(languages, side(), side(), draw(len(languages), 2 * hidden + 1))

    def weights(self) -> list[np.ndarray]:
        return [self.forward.table, self.forward.recurrent, self.backward.table, self.backward.recurrent, self.output]

    def _probabilities(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        size = ahead.shape[1]
        scores = self.output[:, :size] @ ahead + self.output[:, size:-1] @ behind + self.output[:, -1:]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Probabilities T x languages x lanes of every position."""
        return self._probabilities(self.forward.run(steps)[0], self.backward.run(steps[::-1])[0][::-1])

    def loss_gradients(self, steps: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over letters; ``truth``: language of each lane."""
        ahead, saved = self.forward.run(steps, keep=True)
        behind, saved_back = self.backward.run(steps[::-1], keep=True)
        behind = behind[::-1]
        error = self._probabilities(ahead, behind)
        error[:, truth, np.arange(len(truth))] -= 1
        error *= (_LETTER[steps] / max(1, _LETTER[steps].sum()))[:, None].astype(np.float32)
        size = ahead.shape[1]
        states = np.concatenate([ahead, behind, np.ones_like(ahead[:, :1])], axis=1)
        by_output = np.einsum("tcn,thn->ch", error, states, optimize=True)
        by_ahead = self.output[:, :size].T @ error
        by_behind = (self.output[:, size:-1].T @ error)[::-1]
        return [*self.forward.gradients(steps, saved, by_ahead), *self.backward.gradients(steps[::-1], saved_back, by_behind), by_output]


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of SEGMENT bytes, filled up with spaces, and the text of each row."""
    sizes = np.diff(offsets)
    rows = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), rows)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    at = (offsets[:-1][owner] + within * SEGMENT)[:, None] + np.arange(SEGMENT)
    inside = at < offsets[1:][owner][:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))], _SPACE) if len(owner) else np.zeros((0, SEGMENT), np.uint8), owner


def train(texts: list[str], languages: list[str], hidden: int = HIDDEN, rounds: int = 200, lanes: int = 256, seed: int = 7) -> Network:
    """Fit the network with Adam; every round sees equally many segments of each language."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    data, offsets = text_buffer(pa.array(texts, pa.large_string()))
    rows, owner = segments(data, offsets)
    truth = np.searchsorted(names, languages)[owner] if len(owner) else np.zeros(0, np.int64)
    usable = _LETTER[rows].any(axis=1)
    by_language = [np.flatnonzero(usable & (truth == k)) for k in range(len(names))]
    names = [n for n, found in zip(names, by_language) if len(found)]
    by_language = [found for found in by_language if len(found)]
    network = Network.new(names, hidden, rng)
    if len(names) < 2:
        return network
    first, second = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    for k in range(1, rounds + 1):
        chosen = np.concatenate([rng.choice(found, max(1, lanes // len(names))) for found in by_language])
        labels = np.repeat(np.arange(len(names)), max(1, lanes // len(names)))
        rate = 0.02 * min(1.0, 2 * (1 - k / (rounds + 1)))
        for w, g, m, v in zip(network.weights(), network.loss_gradients(rows[chosen].T, labels), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    return network


def classify(network: Network, column: pa.Array) -> np.ndarray:
    """Probabilities of each row of a string column: the mean over its letters' positions."""
    data, offsets = text_buffer(column)
    total = np.zeros((len(column), len(network.languages)))
    for first, last in doc_slices(offsets, LANES * SEGMENT):
        for low in range(offsets[first], max(offsets[last], 1), LANES * SEGMENT):
            # A text longer than a block is read block by block.
            edges = np.clip(offsets[first : last + 1], low, low + LANES * SEGMENT) - low
            rows, owner = segments(data[low : low + edges[-1]], edges)
            if len(owner):
                weight = _LETTER[rows]
                pooled = np.einsum("tcn,nt->nc", network.label(rows.T), weight.astype(np.float32), optimize=True)
                for k in range(total.shape[1]):
                    total[first:last, k] += np.bincount(owner, pooled[:, k], last - first)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-30)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Excerpts (text, lang) of at most ``per_language`` labelled documents of each language,
    chosen by a hash of their id (``docs``: doc_id, text, lang)."""
    known = docs.where("lang is not null and doc_id is not null")
    # One row per language, as many as the network has outputs.
    sizes = F.broadcast(known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids")))
    near = known.select("doc_id", "lang").join(sizes, "lang").where(may_be_among_first(per_language, "ids")).select("doc_id", "lang").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id").distinct()
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    excerpts = known.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
    return excerpts.select(F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text"), F.col("lang").cast("string").alias("lang"))


def train_on(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network:
    """Fit the network to the labelled sample, in one task (the sample is bounded)."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["text"], row["lang"]) for batch in batches for row in batch.to_pylist())
        network = train([text for text, _ in rows], [name for _, name in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary())], ["network"])

    fitted = labelled_sample(docs, per_language).repartition(1).mapInArrow(fit, "network binary").first()
    return pickle.loads(fitted.network) if fitted else train([], [])


def labels_of(network: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row of a string column."""
    names = np.array([*network.languages, "und"], object)
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    if len(network.languages) and len(texts):
        scores = classify(network, texts)
        best, score = scores.argmax(axis=1), scores.max(axis=1)
    # Most texts show a letter at once; only a text without any is read to its end.
    unknown = np.array([not any(map(str.isalpha, t.as_py() or "")) for t in texts], bool) | (score == 0)
    best[unknown], score[unknown] = len(names) - 1, 0
    return names[best], np.minimum(score, 1.0)


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id, lang_pred and score of every whole text."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, score = labels_of(network, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id bigint, lang_pred string, score double")


def with_known_language(docs: DataFrame, network: Network, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents in a language the network knows, all columns kept."""
    return keep_rows(docs, lambda texts: labels_of(network, texts)[1] >= least_score)
