"""Whitening of embeddings: centred, uncorrelated components of equal variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partfeed.llm.documents import staged

STEPS_PER_UNIT = 256
_PASSES = 3
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learns; ``axes`` has a column for each component, by falling ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.axes / np.sqrt(self.variances)


def _vectors(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length as a matrix, without a Python object for each entry."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def grid_vectors(rows: DataFrame, vector: Column) -> DataFrame:
    """``rows`` with ``x``: the vector in whole steps of 1/256, rounded down.

    Rows whose vector is null, or holds null or an entry that isn't finite,
    are left out. So are those of another length than most vectors have.
    """
    bound = F.lit(float("inf"))
    valid = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < bound))
    known = rows.where(vector.isNotNull() & valid).withColumn("x", F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS_PER_UNIT)))
    lengths = known.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return known.where(F.size("x") == (lengths.length if lengths else 0))


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all batches of ``x``; each task sends one partial sum.

    The result has as many entries as ``part`` gives, at most the square of the vectors' length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_vectors(b.column(0)).astype(float)) for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["at", "value"])

    entries = vectors.select("x").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    return np.array([r.value for r in entries.collect()])


def _times_inverse(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, by forward substitution."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper factor of ``gram`` with a small shift, which grows until the factor exists."""
    shift = 10 * len(gram) * _EPS * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit(vectors: DataFrame, components: int) -> tuple[Whitening, float]:
    """The leading components of the distinct vectors in column ``x``, and how far off whitening is.

    Shifted CholeskyQR: the Gram matrix of the centred rows gives a triangular
    factor, and the rows times its inverse are nearly orthogonal. Two more such
    passes make them so to double precision. The product of the factors has the
    singular values and right singular vectors of the centred rows, without the
    squared error of an eigendecomposition of their covariance. Rows are solved
    anew in each pass and never stored; the driver gets one Gram matrix a pass.

    The second value is the largest difference between the covariance of the
    whitened vectors and the identity. Directions in which the vectors don't
    vary have no component, so there may be fewer than asked for, or none.
    """
    distinct = staged(vectors.select("x").distinct(), "vectors")
    n, sums = distinct.count(), _summed(distinct, lambda x: x.sum(0))
    mean, factors = sums / max(n, 1), []

    def gram(x: np.ndarray) -> np.ndarray:
        x = x - mean
        for factor in factors:
            x = _times_inverse(x, factor)
        return x.T @ x

    width = len(sums)
    whole = np.eye(width)
    for _ in range(_PASSES):
        found = _summed(distinct, gram).reshape(width, width)
        if not np.trace(found):  # no vectors, or all alike
            return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0)), 0.0
        factors = [*factors, _cholesky(found)]
        whole = factors[-1] @ whole
    _, singular, axes = np.linalg.svd(whole)
    taken = min(components, int((singular > singular[0] * 10 * width * _EPS).sum()))
    variances = singular**2 / n
    model = Whitening(n, sums, axes[:taken].T, variances[:taken], variances[:taken] / variances.sum())
    white = _summed(distinct, lambda x: model.apply(x).T @ model.apply(x)).reshape(taken, taken) / n
    return model, float(np.abs(white - np.eye(taken)).max())


def _squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Exact sums of ``(n * x - sums)**2``; of Python's numbers where 64 bits might not hold a part."""
    most = max(int(np.abs(x).max(initial=0)), max(map(abs, sums), default=0))
    exact = x if x.shape[1] * most**2 < 1 << 62 else x.astype(object)
    squares, products = (exact * exact).sum(1), exact @ np.array(sums, exact.dtype)
    own = sum(s * s for s in sums)
    return [n * (n * int(a) - 2 * int(b)) + own for a, b in zip(squares, products)]


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (an entry for each component) and ``deviation`` of each row's ``x``.

    ``deviation`` is the exact sum of ``(n * x - sums)**2`` over all dimensions: how far the vector
    lies from the mean. It is null where it has over 38 digits.
    """
    sums = [int(s) for s in model.sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _vectors(batch.column(1))
                white = model.apply(x.astype(float))
                offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                far = [d if d < 10**38 else None for d in _squared_deviation(x, model.n, sums)]
                arrays = [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(white.ravel())), pa.array(far, pa.decimal128(38, 0))]
                yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "whitened", "deviation"])

    return rows.select("vec_id", "x").mapInArrow(run, "vec_id bigint, whitened array<double>, deviation decimal(38,0)")


def whitened_components(embeddings: DataFrame, *, vector: str = "embedding", components: int = 4) -> DataFrame:
    """Whiten all embeddings by the leading components of the distinct ones.

    Returns a row for each usable embedding and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``whitened``, the embedding's
    ``deviation`` from the mean (:func:`whiten`), ``explained`` (the
    component's share of all variance), ``n`` distinct vectors, and
    ``identity_error`` (:func:`fit`). Copies don't weigh more than single
    vectors, however many there are.

    Which vectors are usable is said in :func:`grid_vectors`; repeated and null
    ids keep their rows. Without two different vectors, and from an empty
    table, there are no rows. Other columns are ignored.
    """
    rows = staged(grid_vectors(embeddings.select("vec_id", F.col(vector).alias("vector")), F.col("vector")).select("vec_id", "x"), "grid")
    model, error = fit(rows, components)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whiten(rows, model).select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "own"), "deviation"
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "own.whitened",
        "own.explained",
        F.lit(error).alias("identity_error"),
    )
