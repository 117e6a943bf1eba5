"""Whitening of embeddings: principal components with unit variance.

Vectors are put on a grid of integers, so equal vectors are recognised and sums
over any number of rows are exact.  The model is fitted on every distinct vector
once, so copies do not pull the components towards themselves.

Tasks turn their vectors into one scatter matrix each, and the matrices are
added up in a tree of tasks.  The driver gets one matrix, whose size depends on
the number of dimensions alone.  It is factored by Cholesky with pivoting, and
the factor's columns are rotated in pairs until all are orthogonal (one-sided
Jacobi).  Their squared norms are then the eigenvalues, and their directions the
components.  As the scatter matrix is never squared nor deflated, small
eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import keep

COMPONENTS = 16
#: Entries become ``floor(entry * STEPS) + ORIGIN``.
STEPS = 64
ORIGIN = 1_000_000

#: Matrices that one task adds up.
FAN_IN = 32
_PRECISION = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``sums``; unit components in the rows of ``axes``, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def spread(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact; taking the origin off first keeps the products small."""
        return self.n * (x - ORIGIN) - (self.sums - self.n * ORIGIN)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.spread(x) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Sum of squared ``spread`` over the dimensions, exact; an error where it exceeds 64 bits."""
        spread = self.spread(x)
        if (np.square(spread.astype(np.float64)).sum(1) >= 2.0 ** 63).any():
            raise OverflowError("the squared deviation of a vector does not fit into 64 bits")
        return np.square(spread).sum(1)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def on_grid(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and the integer vector ``x`` of each row whose vector is whole and finite.

    Entries beyond the 64-bit range of the grid raise an error.
    """
    entry = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    whole = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & whole).select(key, entry.alias("x"))


def add_up(x: DataFrame, width: int, matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``matrix(rows)`` over all vectors, by a tree of tasks that hold one matrix each."""
    def of_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(matrix(_rows(b.column(0), width)) for b in batches if b.num_rows)

    def of_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(np.frombuffer(own.as_py()) for b in batches for own in b.column(0))

    parts = keep(x.select("x").mapInArrow(of_vectors, "part binary"), "scatter")
    while (count := parts.count()) > FAN_IN:
        parts = keep(parts.repartition(-(-count // FAN_IN)).mapInArrow(of_matrices, "part binary"), "scatter")
    return sum(np.frombuffer(r.part) for r in parts.collect())


def _total(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for own in matrices:
        total = own.ravel().astype(np.float64) if total is None else total + own.ravel()
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Columns ``l`` with ``l @ l.T == a``, as many as ``a`` has rank, largest remaining diagonal entry first."""
    left = np.diag(a).astype(np.float64)
    least = left.max(initial=0.0) * len(a) * _PRECISION
    columns: list[np.ndarray] = []
    while len(columns) < len(a) and left.max() > least:
        pivot = int(left.argmax())
        known = np.array(columns)
        column = a[pivot] - (known[:, pivot] @ known if columns else 0.0)
        column = column / np.sqrt(left[pivot])
        column[left == 0.0] = 0.0  # rows of earlier pivots: the factor is triangular in pivot order
        column[pivot] = np.sqrt(left[pivot])
        left = np.maximum(left - column ** 2, 0.0)
        left[pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(a), -1)


def _disjoint_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` players in rounds in which each plays once at most."""
    seats = np.arange(n + n % 2)
    for _ in range(len(seats) - 1):
        a, b = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
        played = (a < n) & (b < n)
        yield a[played], b[played]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal to working precision."""
    columns = factor.T.copy()
    for _ in range(sweeps):
        turned = False
        for p, q in _disjoint_pairs(len(columns)):
            a, b = columns[p], columns[q]
            aa, bb, ab = (np.einsum("ij,ij->i", u, v) for u, v in ((a, a), (b, b), (a, b)))
            skew = np.abs(ab) > len(factor) * _PRECISION * np.sqrt(aa * bb)
            if not skew.any():
                continue
            turned = True
            p, q, a, b, ab = p[skew], q[skew], a[skew], b[skew], ab[skew]
            half = (bb[skew] - aa[skew]) / (2 * ab)
            tan = np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half))
            cos = (1 / np.hypot(1.0, tan))[:, None]
            sin = cos * tan[:, None]
            columns[p], columns[q] = cos * a - sin * b, sin * a + cos * b
        if not turned:
            return columns.T
    raise ArithmeticError(f"columns are still not orthogonal after {sweeps} sweeps")


def fit(x: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of the column ``x`` once; None without vectors or without any variance."""
    distinct = keep(x.select("x").distinct(), "distinct-vectors")
    sizes = [r[0] for r in distinct.select(F.size("x")).distinct().limit(2).collect()]
    if len(sizes) != 1:
        if sizes:
            raise ValueError("vectors have different numbers of dimensions")
        return None
    width = sizes[0]
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    plain = Whitening(distinct.count(), np.array([r.total for r in sums]), np.eye(width), np.ones(width), 0.0)

    def scatter(rows: np.ndarray) -> np.ndarray:
        centred = plain.centred(rows)
        return centred.T @ centred

    covariance = add_up(distinct, width, scatter).reshape(width, width) / plain.n
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    variances = np.square(rotated).sum(0)
    first = np.argsort(-variances, kind="stable")[:components]
    if not len(first):
        return None
    axes = (rotated[:, first] / np.sqrt(variances[first])).T
    axes *= np.sign(np.take_along_axis(axes, np.abs(axes).argmax(1)[:, None], 1))
    model = replace(plain, axes=axes, variances=variances[first], total_variance=float(np.trace(covariance)))

    def whitened_scatter(rows: np.ndarray) -> np.ndarray:
        white = model.whiten(rows)
        return white.T @ white

    audit = add_up(distinct, width, whitened_scatter).reshape(len(first), -1) / model.n
    return replace(model, identity_error=float(np.abs(audit - np.eye(len(first))).max()))


def whitened_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """A row per vector and component: its whitened coordinate, and how the model came about.

    Columns: ``key``, ``component`` (from 1), ``n`` (distinct vectors that the
    model was fitted on), ``deviation`` (exact sum of ``(n * x - sums)^2``),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened distinct vectors are from unit
    covariance, measured on them).

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out.  Repeated rows and rows with a null key each keep their own results.
    Directions without variance have no component, so vectors that are all equal,
    like an empty table, give no rows.  Vectors of different lengths are an error.
    Other columns are ignored.
    """
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, " \
             "explained double, identity_error double"
    x = keep(on_grid(vectors, key, column), "grid-vectors")
    model = fit(x, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            rows = _rows(batch.column(1), len(model.sums))
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviation(rows)[each]),
                pa.array(model.whiten(rows).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(rows))),
                pa.array(np.full(len(each), model.identity_error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.mapInArrow(place, schema)
