"""Toxicity categories with a classifier chain of linear models.

Categories are predicted one after the other: the model of a later category also sees the
probabilities of the earlier ones.  In training these come from out-of-fold predictions, so
that a later model learns how far an earlier one can be trusted on unseen texts.

A text is the set of its words, hashed into ``CELLS`` cells.  Each model keeps up to
``FEATURES`` cells that clearly separate its category, and is fitted in numpy on a bounded
sample of labelled documents (``SAMPLE_DOCUMENTS``).  A category's threshold is the one with
the best F1 on the out-of-fold predictions.

A null or word-less text is judged by the intercepts alone.  Without labels, or with one
value only, every probability of a category is that value's share (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.llm.textblocks import WordBlock, mix, word_blocks

CELLS = 1 << 18
FEATURES = 512
SAMPLE_DOCUMENTS = 8000
# A cell needs this many documents, and this standard score between the two classes.
_LEAST_DOCUMENTS = 5
LEAST_CONTRAST = 3.0


def _cells(block: WordBlock) -> np.ndarray:
    return (mix(block.hashes) % np.uint64(CELLS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """Weights of chosen cells, of the earlier categories' log odds, and an intercept."""

    cells: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    intercept: float

    @staticmethod
    def fit(owner: np.ndarray, cells: np.ndarray, earlier: np.ndarray, truth: np.ndarray, rounds: int = 250) -> LinearModel:
        """``owner``/``cells``: the words of each text; ``earlier``: texts x log odds."""
        share = truth.mean() if len(truth) else 0.0
        prior = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
        if share in (0.0, 1.0):
            return LinearModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(earlier.shape[1]), prior)
        found = np.bincount(cells, minlength=CELLS)
        positive = np.bincount(cells[truth[owner]], minlength=CELLS)
        # Standard score of how often a cell occurs with the category.
        contrast = np.abs(positive - found * share) / np.sqrt(np.maximum(found, 1) * share * (1 - share))
        contrast[found < _LEAST_DOCUMENTS] = 0
        chosen = np.argsort(-contrast, kind="stable")[:FEATURES]
        chosen = np.sort(chosen[contrast[chosen] >= LEAST_CONTRAST])
        place = np.full(CELLS, -1)
        place[chosen] = np.arange(len(chosen))
        used = place[cells] >= 0
        inputs = np.zeros((len(truth), len(chosen) + earlier.shape[1] + 1), np.float32)
        inputs[owner[used], place[cells[used]]] = 1
        inputs[:, len(chosen) : -1] = earlier
        inputs[:, -1] = 1
        # Accelerated gradient steps on the log loss with a small ridge.
        direction = np.ones(inputs.shape[1], np.float32)
        for _ in range(12):
            direction = inputs.T @ (inputs @ direction)
            direction /= np.linalg.norm(direction)
        ridge = 2e-4
        step = 1 / (0.26 * float(np.linalg.norm(inputs @ direction)) ** 2 / len(truth) + ridge)
        weights = np.zeros(inputs.shape[1], np.float32)
        weights[-1] = prior
        ahead = weights
        for k in range(rounds):
            slope = inputs.T @ (_sigmoid(inputs @ ahead) - truth).astype(np.float32) / len(truth) + ridge * ahead
            new = ahead - np.float32(step) * slope
            ahead, weights = new + np.float32(k / (k + 3)) * (new - weights), new
        return LinearModel(chosen, weights[: len(chosen)].astype(float), weights[len(chosen) : -1].astype(float), float(weights[-1]))

    def log_odds(self, owner: np.ndarray, cells: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        table = np.zeros(CELLS)
        table[self.cells] = self.weights
        return np.bincount(owner, table[cells], len(earlier)) + earlier @ self.earlier + self.intercept


def _best_threshold(scores: np.ndarray, truth: np.ndarray) -> float:
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(truth[order])
    if not len(hits) or not hits[-1]:
        return float("inf")
    best = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
    after = scores[order[min(best + 1, len(order) - 1)]]
    return float((scores[order[best]] + after) / 2)


@dataclass
class Chain:
    categories: list[str]
    models: list[LinearModel]
    thresholds: list[float]

    @staticmethod
    def train(categories: list[str], owner: np.ndarray, cells: np.ndarray, truth: np.ndarray, folds: int = 4) -> Chain:
        """``truth``: texts x categories."""
        rows = len(truth)
        fold = np.random.default_rng(5).permutation(rows) % folds
        earlier = np.zeros((rows, 0))
        models, thresholds = [], []
        for k in range(len(categories)):
            models.append(LinearModel.fit(owner, cells, earlier, truth[:, k]))
            unseen = np.zeros(rows)
            for held in range(folds):
                inside = fold != held
                place = np.cumsum(inside) - 1
                words = inside[owner]
                model = LinearModel.fit(place[owner[words]], cells[words], earlier[inside], truth[inside, k])
                unseen[~inside] = model.log_odds(owner, cells, earlier)[~inside]
            thresholds.append(_best_threshold(unseen, truth[:, k]))
            earlier = np.column_stack([earlier, np.clip(unseen, -8, 8)])
        return Chain(categories, models, thresholds)

    def predict(self, owner: np.ndarray, cells: np.ndarray, rows: int) -> np.ndarray:
        """Log odds, texts x categories."""
        out = np.zeros((rows, 0))
        for model in self.models:
            out = np.column_stack([out, model.log_odds(owner, cells, np.clip(out, -8, 8))])
        return out


def _word_sets(block: WordBlock, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different cells: (text in the block, cell); only ``wanted`` ones if given."""
    cells, owner = _cells(block), block.doc_of_word()
    if wanted is not None:
        keep = wanted[cells]
        cells, owner = cells[keep], owner[keep]
    both = np.unique(owner * CELLS + cells)
    return both // CELLS, both % CELLS


def train_on(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE_DOCUMENTS) -> Chain:
    """Fit the chain on ``sample`` labelled documents, chosen by a hash of their id.

    ``labels``: doc_id and a boolean column for each category, in the order of the chain.
    """
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for block in word_blocks(batch.column(2)):
                owner, cells = _word_sets(block)
                sets += np.split(cells.astype(np.int32), np.searchsorted(owner, np.arange(1, len(block.docs) - 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "truth", "cells"])

    truth = F.array(*(F.col(c).cast("boolean") for c in categories)).alias("truth")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", truth, "text")
    rows = sorted(texts.mapInArrow(words, "doc_id bigint, truth array<boolean>, cells binary").collect())
    cells = [np.frombuffer(r.cells, np.int32) for r in rows]
    owner = np.repeat(np.arange(len(rows)), list(map(len, cells)))
    return Chain.train(categories, owner, np.concatenate([*cells, np.zeros(0, np.int32)]).astype(np.int64), np.array([r.truth for r in rows], bool).reshape(len(rows), len(categories)))


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id, and for each category its probability ``p_<category>`` and verdict ``<category>``."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = ["doc_id", *(f"p_{c}" for c in chain.categories), *chain.categories]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(CELLS, bool)
        for model in shared.value.models:
            wanted[model.cells] = True
        for batch in batches:
            odds = [np.zeros((0, len(chain.categories)))]
            odds += [shared.value.predict(*_word_sets(block, wanted), len(block.docs) - 1) for block in word_blocks(batch.column(1))]
            columns = np.concatenate(odds).T
            verdicts = [pa.array(c >= t) for c, t in zip(columns, shared.value.thresholds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(_sigmoid(c)) for c in columns), *verdicts], names)

    kinds = ["bigint", *["double"] * len(chain.categories), *["boolean"] * len(chain.categories)]
    return docs.select("doc_id", "text").mapInArrow(judge, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
