"""Whiten embeddings: project them on the principal axes of their covariance, each with variance 1.

* Vectors are first put on a grid of whole numbers (``floor(scale * entry)``), so that all sums
  over them are exact and do not depend on how the rows are spread over tasks.
* The covariance is taken over the distinct vectors, however often each is repeated.  Vectors are
  centred by whole numbers near their mean before they are multiplied; what is left of the mean
  is subtracted exactly afterwards.
* Its eigenvectors are found in single precision and then corrected in extended precision by
  matrix multiplications only (Ogita and Aishima's refinement), which doubles the right digits
  in every round.  Eigenvalues too close to be told apart in single precision form a cluster;
  the small problem inside each cluster is centred, scaled up and solved by the same method.

Rows are left out if their vector is null, empty, or holds null or non-finite entries.  If vectors
differ in length, the most common length counts (the shorter one in a tie) and other rows are left
out.  Repeated rows and ids each give their own result.  Axes without any variance, as with a single
distinct vector, have null values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
_EPS = float(np.finfo(np.longdouble).eps)
_ROWS_AT_ONCE = 8192


def on_grid(vector: Column | str, scale: int = SCALE) -> Column:
    """The vector as whole numbers; null if it is null, empty or holds null or non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and sums of products of the vectors after subtracting ``centre``."""
    size = len(centre)

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                rows = _matrix(batch.column(0).slice(at, _ROWS_AT_ONCE)) - centre
                rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]).astype(np.float64)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["part", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"].iloc[:1], "sums": [np.sum(group["sums"].tolist(), axis=0)]})

    schema = "part int, sums array<double>"
    parts = {r.part: r.sums for r in vectors.mapInArrow(task_sums, schema).groupBy("part").applyInPandas(add, schema).collect()}
    total = np.array([parts[k] for k in range(size + 1)]) if parts else np.zeros((size + 1, size + 1))
    return int(total[-1, -1]), total[-1, :-1], total[:-1, :-1]


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One round of refinement: better eigenvectors, eigenvalues, and the distance from which
    two eigenvalues can be told apart."""
    off = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(off))
    error = s - np.diag(values)
    apart = 2 * (np.sqrt((error**2).sum()) + np.sqrt((a**2).sum() * (off**2).sum()))
    gaps = values[None, :] - values[:, None]
    told = np.abs(gaps) > apart
    step = np.where(told, (s + values[None, :] * off) / np.where(told, gaps, 1), off / 2)
    return x + x @ step, values, float(apart)


def principal_axes(matrix: np.ndarray, noise: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix in extended precision.

    ``noise`` is how exact the matrix itself is; eigenvalues that differ by less count as equal.
    """
    a = np.asarray(matrix, np.longdouble)
    size = len(a)
    middle = np.trace(a) / size
    rest = a - middle * np.eye(size)
    spread = np.abs(rest).max()
    noise = 8 * size * _EPS * float(np.abs(a).max()) if noise is None else noise
    if size == 1 or spread <= noise:
        return np.diag(a).copy(), np.eye(size, dtype=np.longdouble)
    rest = rest / spread
    x = np.linalg.eigh(rest.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(4):
        x, values, apart = _correct(rest, x)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    cuts = np.flatnonzero(values[:-1] - values[1:] > apart) + 1
    for cluster in np.split(np.arange(size), cuts):
        if 1 < len(cluster) < size:
            inside = x[:, cluster]
            x[:, cluster] = inside @ principal_axes(inside.T @ rest @ inside, noise / float(spread))[1]
    for _ in range(3):
        x, values, _ = _correct(rest, x)
    for _ in range(2):
        x = x + x @ (np.eye(size) - x.T @ x) / 2
    order = np.argsort(-values, kind="stable")
    return values[order] * spread + middle, x[:, order]


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with the given ``sums``.  ``axes`` has a column for each
    component; ``variances`` falls, ``total`` is the variance over all dimensions."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Components of each row, without rounding; NaN on axes without variance."""
        spread = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (rows - (self.sums / np.longdouble(self.n)).astype(np.float64)) @ self.axes / spread

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of squares of ``n * row - sums``, exact; None beyond 64 bits."""
        largest = np.abs(rows.astype(np.float64) * self.n - self.sums).max(initial=0)
        if largest**2 * max(1, rows.shape[1]) < 2**62:
            return ((rows * self.n - self.sums) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums.tolist())) for row in rows.tolist()]
        return [x if x < 2**63 else None for x in exact]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct values of the ``grid`` column of ``vectors``; None if there is none."""
    lengths = vectors.where("grid is not null").groupBy(F.size("grid").alias("length")).agg(F.count("*").alias("rows"))
    most = lengths.orderBy(F.desc("rows"), "length").first()
    if most is None:
        return None
    alike = vectors.where(F.size("grid") == most.length).select("grid")
    means = alike.select(F.posexplode("grid")).groupBy("pos").agg(F.avg("col").alias("mean")).collect()
    centre = np.zeros(most.length, np.int64)
    for r in means:
        centre[r.pos] = round(r.mean)
    n, sums, products = _summed(alike.distinct(), centre)
    left = sums.astype(np.longdouble) / n
    covariance = products.astype(np.longdouble) / n - np.outer(left, left)
    variances, axes = principal_axes(covariance)
    kept = min(components, most.length)
    variances, axes = variances[:kept], axes[:, :kept]
    total = float(np.trace(covariance))
    variances = np.where(variances > total * 1e-14, variances, 0)
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(kept)] < 0, -1, 1)
    real = variances > 0
    unit = axes[:, real] / np.sqrt(variances[real])
    error = np.abs(unit.T @ covariance @ unit - np.eye(int(real.sum()))).max(initial=0)
    exact_sums = np.array([int(s) + n * int(c) for s, c in zip(sums, centre)], np.int64)
    return Whitening(n, exact_sums, axes.astype(np.float64), variances.astype(np.float64), total, float(error))


def whiten(rows: DataFrame, vector: str = "embedding", keys: tuple[str, ...] = ("vec_id",), components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The ``keys`` of each row with a usable vector, and per component (from 1):

    ``n`` distinct vectors, ``deviation`` (squared distance from the mean, times n squared, on the
    grid; null if it has no room in 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest entry by which the whitened covariance differs from the identity).
    """
    grids = rows.select(*keys, on_grid(vector, scale).alias("grid"))
    model = fit(grids, components)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grids.schema if f.name != "grid")
    schema = f"{kinds}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    kept = len(model.variances)
    shares = model.variances / model.total if model.total > 0 else np.full(kept, np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = pa.array(np.repeat(np.arange(len(batch)), kept))
            vectors = _matrix(batch.column(len(keys)))
            values = [
                pa.array(np.tile(np.arange(1, kept + 1), len(batch)), pa.int32()),
                pa.array(np.full(len(each), model.n), pa.int64()),
                pa.array(model.deviations(vectors), pa.int64()).take(each),
                pa.array(model.whitened(vectors).ravel(), pa.float64(), from_pandas=True),
                pa.array(np.tile(shares, len(batch)), pa.float64(), from_pandas=True),
                pa.array(np.full(len(each), model.identity_error), pa.float64()),
            ]
            own = [batch.column(k).take(each) for k in range(len(keys))]
            yield pa.RecordBatch.from_arrays(own + values, [*keys, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grids.where(F.size("grid") == len(model.sums)).mapInArrow(project, schema)
