"""Whitening of vectors with exact sums: unit variance and no correlation along the leading directions.

No product of two dimensions is ever summed. For each dimension, and for the sum
of each two, the squared distance from the mean is added up exactly in integers;
as var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these variances
give every covariance. The matrix, as large as the square of the dimensions, is
put together on the driver, and its eigenvectors are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.staging import staged

COMPONENTS = 8

# Integers a component is turned into: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000

EXACT = "decimal(38,0)"

# Vectors whose pairwise sums are held at once.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Fit:
    """Row count, sums and covariance of the fitted vectors, and the axes that whiten them."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    axes: np.ndarray  # one column a component
    trace: float

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the components, each divided by its standard deviation.

        A component without variance has no scale; its coordinates are NaN.
        """
        whole = np.array([s // self.n for s in self.sums])
        part = np.array([s % self.n / self.n for s in self.sums])
        # Rounding leaves a constant direction with a tiny eigenvalue of either sign.
        varies = self.eigenvalues > 1e-12 * self.trace
        scale = np.sqrt(np.where(varies, self.eigenvalues, np.nan))
        return ((vectors - whole) - part) @ self.axes / scale


def whole_numbers(vectors: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``row_id`` and ``x``, the vectors in whole numbers; those that can't take part are left out.

    These are null vectors, vectors with null, infinite or NaN components or
    with components too large for a long, and vectors of another length than
    most (the greatest such length, if several are as frequent).
    """
    entry = lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET
    usable = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**50)
    rows = vectors.select(F.col(row_id).alias("row_id"), F.col(vector).alias("v")).where(F.forall("v", usable))
    rows = staged(rows.select("row_id", F.transform("v", entry).alias("x")), "whole_numbers")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head(1)
    return rows.where(F.size("x") == (sizes[0]["size"] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as one row a vector."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as they are if results up to ``largest`` fit in 64 bits, else as Python integers."""
    return values if largest < 1 << 63 else values.astype(object)


def _largest(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def exact_totals(rows: DataFrame, length: int, totals_of: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum over all rows of ``length`` integers that ``totals_of`` gives for a few thousand vectors at once.

    Each task sums its own rows; ``length`` numbers reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(length, object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                totals += totals_of(_matrix(batch.column(0).slice(start, BLOCK_ROWS))).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), _decimals(totals)], ["entry", "total"])

    found = rows.select("x").mapInArrow(run, f"entry long, total {EXACT}").groupBy("entry").agg(F.sum("total").alias("total"))
    return [int(r.total) for r in found.orderBy("entry").collect()]


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def covariance(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix of ``x``, divisor n, from exact variances of dimensions and of their pairwise sums."""
    size = len(sums)
    means = np.array([s // n for s in sums])

    def squares(x: np.ndarray) -> np.ndarray:
        centred = x - means
        centred = _exact(centred, (2 * _largest(centred)) ** 2 * len(x))
        # The first entry of each row of the matrix is the dimension itself, the others are sums of two.
        alone = lambda i: np.arange(i, size) == i
        return np.concatenate([((centred[:, [i]] * ~alone(i) + centred[:, i:]) ** 2).sum(axis=0) for i in range(size)])

    pairs = list(zip(*(side.tolist() for side in np.triu_indices(size))))
    totals = exact_totals(rows, len(pairs), squares)
    # The means were rounded down; what is left of each sum is taken off exactly. Values are n * n times the variance.
    rest = [s % n for s in sums]
    variance = {(a, b): n * total - (rest[a] + (rest[b] if b != a else 0)) ** 2 for (a, b), total in zip(pairs, totals)}
    matrix = np.zeros((size, size))
    for a, b in pairs:
        twice = 2 * variance[a, a] if a == b else variance[a, b] - variance[a, a] - variance[b, b]
        matrix[a, b] = matrix[b, a] = twice / (2 * n * n)
    return matrix


def fit(rows: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The leading components of all rows; None without rows or dimensions."""
    one = rows.head(1)
    if not one or not one[0]["x"]:
        return None
    size = len(one[0]["x"])
    *sums, n = exact_totals(
        rows, size + 1, lambda x: np.append(_exact(x, _largest(x) * len(x)).sum(axis=0), len(x))
    )
    matrix = covariance(rows, n, sums)
    values, axes = np.linalg.eigh(matrix)
    leading = np.argsort(-values, kind="stable")[:components]
    axes = axes[:, leading]
    axes *= np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(leading))] < 0, -1, 1)
    return Fit(n, sums, values[leading], axes, float(np.trace(matrix)))


def identity_error(rows: DataFrame, fitted: Fit) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    size = len(fitted.eigenvalues)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                white = fitted.whiten(_matrix(batch.column(0)))
                white = np.column_stack([np.ones(len(white)), white])
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "total"])

    found = rows.select("x").mapInArrow(products, "entry long, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    total = np.zeros((size + 1) ** 2)
    for r in found.collect():  # the square of the components
        total[r.entry] = r.total
    total = total.reshape(size + 1, -1) / fitted.n
    error = np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size))
    return float(np.nanmax(error, initial=0.0))


def whiten(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row a vector and component: its whitened coordinate and how good the component is.

    Columns: the row's id, component (from 1, by falling variance), n (vectors
    fitted), deviation (sum over the dimensions of (n*x - sum of x)^2, exact),
    whitened, explained (the component's share of all variance) and
    identity_error (see ``identity_error``; the same in every row).

    Vectors that ``whole_numbers`` leaves out have no rows. Rows with equal ids
    or equal vectors each count. A component without variance has a null
    coordinate, and if nothing varies, a null share.
    """
    rows = whole_numbers(vectors, row_id, vector)
    fitted = fit(rows, components)
    kind = vectors.schema[row_id].dataType.simpleString()
    schema = f"row_id {kind}, component int, n long, deviation {EXACT}, whitened double, explained double, identity_error double"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("row_id", row_id)
    error, size, n = identity_error(rows, fitted), len(fitted.eigenvalues), fitted.n
    means, rest = (np.array([f(s) for s in fitted.sums]) for f in (lambda s: s // n, lambda s: s % n))

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.num_rows
            if not count:
                continue
            x = _matrix(batch.column(1))
            # With y = x - mean rounded down, n*x - sum is n*y - rest; its square is taken apart so that sums stay small.
            y = x - means
            squares = (_exact(y, _largest(y) ** 2 * y.shape[1]) ** 2).sum(axis=1).astype(object)
            mixed = (_exact(y, _largest(y) * n * y.shape[1]) * rest).sum(axis=1).astype(object)
            deviation = _decimals(n * n * squares - 2 * n * mixed + sum(r * r for r in rest.tolist()))
            which = pa.array(np.repeat(np.arange(count), size))
            white = fitted.whiten(x).ravel()
            share = fitted.eigenvalues / fitted.trace if fitted.trace else np.full(size, np.nan)
            columns = [
                batch.column(0).take(which), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, n)), deviation.take(which), pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(share, count), from_pandas=True), pa.array(np.full(count * size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("row_id", "x").mapInArrow(coordinates, schema).withColumnRenamed("row_id", row_id)
