"""Whitened principal components of embedding vectors.

Vectors are quantised to integers, and each distinct one counts once for mean
and covariance, so copies don't pull the components towards themselves. Tasks
sum up the centred products of their vectors; the matrix of these sums, whose
size depends on the number of dimensions alone, is decomposed in one place: a
Cholesky factor with pivoting, whose columns are then rotated until they are
orthogonal (one-sided Jacobi). Their squared lengths are the variances along
the components, their directions the components.

Vectors that are null or hold null or non-finite entries are left out. A
shorter vector counts as filled up with zeros. Repeated rows each give their
own result. There are as many components as the vectors have independent
directions, at most the number asked for: none, and so no rows, for an empty
table or one whose vectors are all the same. Columns other than vec_id and
embedding are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.vector_search import quantised
from basketflow.sources.tables import shared_dir

COMPONENTS = 4
SUM_GROUPS = 32  # tasks that add up what the tasks on vectors found, so that few matrices reach the driver
_HALF = 24  # bits of the lower part of an entry; both parts are summed apart, without overflow


@dataclass
class Centre:
    """Number of distinct vectors and their exact sum in each dimension."""

    n: int
    sums: list[int]

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; whole numbers are subtracted first, so that little is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        return (vectors - whole).astype(np.float64) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, vectors: np.ndarray) -> list[Decimal]:
        """Exact squared distance of each vector from the mean, times n squared."""
        farthest = self.n * (np.abs(vectors.astype(np.float64)).max(initial=0) + max(map(abs, self.sums), default=0) / self.n)
        exact = np.int64 if len(self.sums) * farthest**2 < 2**62 else object
        away = vectors.astype(exact) * self.n - np.array(self.sums, exact)
        return [Decimal(int(d)) for d in (away * away).sum(1)]


@dataclass
class Components:
    """Directions (as columns) by falling variance, and the variance of all dimensions together."""

    axes: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.axes / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F F' = matrix and independent columns; it is triangular but for the order of its rows."""
    size = len(matrix)
    left, factor, open_rows = matrix.diagonal().copy(), np.zeros((size, size)), np.ones(size, bool)
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(np.where(open_rows, left, -np.inf)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(open_rows, column, 0)
        factor[pivot, k] = np.sqrt(left[pivot])
        open_rows[pivot] = False
        left -= factor[:, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.

    Every round rotates disjoint pairs at once; as in a round-robin
    tournament, each column meets every other once a sweep.
    """
    columns = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    size = columns.shape[1]
    for _ in range(sweeps):
        worst, seats = 0.0, np.arange(size)
        for _ in range(size - 1):
            a, b = seats[: size // 2], seats[size // 2 :][::-1]
            left, right = columns[:, a], columns[:, b]
            p, q, r = (left * left).sum(0), (right * right).sum(0), (left * right).sum(0)
            turn = np.abs(r) > 1e-16 * np.sqrt(p * q)
            worst = max(worst, float(np.max(np.abs(r[turn]) / np.sqrt((p * q)[turn]), initial=0)))
            slope = (q - p) / np.where(turn, 2 * r, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < 1e-15 * len(factor):
            break
    return columns[:, : factor.shape[1]]


def principal_components(covariance: np.ndarray, count: int = COMPONENTS) -> Components:
    """The directions of largest variance, each with its largest entry positive."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:count]
    axes = columns[:, order] / np.sqrt(variances[order])
    if axes.size:
        axes = axes * np.sign(np.take_along_axis(axes, np.abs(axes).argmax(0)[None], 0))
    return Components(axes, variances[order], float(np.trace(covariance)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _measure_batches(measure: Callable, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if len(batch):
            found = measure(_matrix(batch.column(0), width))
            total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """Sum of an array measured on blocks of vectors, over all of them."""

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), dtype) for part in parts.column("sums"))
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.mapInArrow(partial(_measure_batches, measure, width), "sums binary").withColumn("group", F.spark_partition_id() % SUM_GROUPS)
    rows = parts.groupBy("group").applyInArrow(add, "sums binary").collect()
    return sum(np.frombuffer(row.sums, dtype) for row in rows)


def _halves(vectors: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(vectors)], (vectors >> _HALF).sum(0), (vectors & ((1 << _HALF) - 1)).sum(0)])


def _scatter(centre: Centre, vectors: np.ndarray) -> np.ndarray:
    centred = centre.centred(vectors)
    return centred.T @ centred


def _whitened_scatter(centre: Centre, found: Components, vectors: np.ndarray) -> np.ndarray:
    whitened = found.whitened(centre.centred(vectors))
    return whitened.T @ whitened


def _whiten_batches(centre: Centre, found: Components, error: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = len(found.variances)
    for batch in batches:
        vectors = _matrix(batch.column(1), len(centre.sums))
        rows = np.repeat(np.arange(len(vectors)), count)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(rows)),
            pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(vectors))),
            pa.array(np.full(len(rows), centre.n)),
            pa.array(centre.deviations(vectors), pa.decimal128(38, 0)).take(pa.array(rows)),
            pa.array(found.whitened(centre.centred(vectors)).ravel()),
            pa.array(np.tile(found.variances / found.total, len(vectors))),
            pa.array(np.full(len(rows), error)),
        ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for every vector and component (from 1, by falling variance).

    n is the number of distinct vectors, deviation the squared distance of the
    vector from their mean times n squared, whitened the vector's position
    along the component in standard deviations, explained the component's share
    of all variance. identity_error tells how far the measured covariance of
    the whitened vectors is from the identity at most.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    ready = (
        vectors.select("vec_id", quantised(F.col("embedding")).alias("vector")).where("vector IS NOT NULL")
        .select("vec_id", F.when(F.size("vector") < width, padded).otherwise(F.col("vector")).alias("vector"))
    )
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    ready.select("vector").distinct().write.parquet(path := f"{shared_dir(spark)}/whitening/{uuid.uuid4().hex}")
    distinct = spark.read.schema("vector array<bigint>").parquet(path)
    halves = _summed(distinct, width, _halves, np.int64) if width else 0
    if not np.any(halves):
        return spark.createDataFrame([], schema)
    centre = Centre(int(halves[0]), [(int(high) << _HALF) + int(low) for high, low in halves[1:].reshape(2, width).T])
    covariance = _summed(distinct, width, partial(_scatter, centre), np.float64).reshape(width, width) / centre.n
    found = principal_components(covariance, components)
    count = len(found.variances)
    if not count:
        return spark.createDataFrame([], schema)
    measured = _summed(distinct, width, partial(_whitened_scatter, centre, found), np.float64).reshape(count, count) / centre.n
    return ready.mapInArrow(partial(_whiten_batches, centre, found, float(np.abs(measured - np.eye(count)).max())), schema)
