"""Whitening of vectors: projections on the leading principal components, each of variance one.

1. Vectors become integers. Each distinct one counts once in the fit, however many copies
   there are.
2. Tasks sum up the products of centred vectors; Spark adds the tasks' sums row by row.
3. The covariance has the size of the vectors' dimension, not of the data. The driver brings
   it to tridiagonal form by Householder reflections, bisects for the leading eigenvalues by
   Sturm counts, and finds their eigenvectors by inverse iteration.
4. The components go to every task, which projects its vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import stored

LARGEST = 1 << 31  # integers are smaller than this, so that sums over all rows stay exact
PROJECTED = ("component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


# The eigenvectors of one symmetric matrix -----------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflectors of a similar tridiagonal matrix."""
    a = np.array(matrix, dtype=np.float64)
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            rest = a[k + 1:, k:]
            rest -= 2 * np.outer(v, v @ rest)
            rest = a[k:, k + 1:]
            rest -= 2 * np.outer(rest @ v, v)
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each ``x`` (Sturm counts)."""
    least = np.finfo(float).tiny * max(1.0, float(np.max(off**2, initial=0)))
    n, q = np.zeros(len(x), dtype=int), np.ones(len(x))
    for i, d in enumerate(diagonal):
        q = d - x - (off[i - 1] ** 2 / q if i else 0)
        q = np.where(np.abs(q) < least, -least, q)
        n += q < 0
    return n


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each bisected until its interval can't be halved."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(k, np.min(diagonal - reach))
    high = np.full(k, np.max(diagonal + reach))
    high += np.spacing(np.abs(high))
    rank = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) for falling eigenvalues, by inverse iteration.

    Within a cluster of close eigenvalues each vector is made orthogonal to those before it.
    """
    size = np.max(np.abs(diagonal), initial=0) + 2 * np.max(np.abs(off), initial=0)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found = np.empty((len(diagonal), len(values)))
    start = np.random.default_rng(0)
    first, shift = 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i
        # Equal eigenvalues get shifts a little apart, or their solutions would be the same.
        shift = min(value, shift - 4 * np.finfo(float).eps * size) if i > first else value
        shifted = whole - (shift + np.finfo(float).eps * size) * np.eye(len(diagonal))
        v = start.normal(size=len(diagonal))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= found[:, first:i] @ (found[:, first:i].T @ v)
        found[:, i] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors (rows); none of variance zero."""
    diagonal, off, reflectors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > 8 * len(diagonal) * np.finfo(float).eps * max(values[0], 0)]
    vectors = eigenvectors(diagonal, off, values)
    for at in range(len(reflectors) - 1, -1, -1):
        v = reflectors[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return values, vectors.T


# The distributed part -------------------------------------------------------


def _integers(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vectors`` with column ``x``: the scaled vector as packed 32-bit integers; unusable rows are gone."""
    at = vectors.columns.index(column)

    def quantized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(at)
            size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            entry = np.floor(scale * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
            bad = np.append(0, np.cumsum(~(np.abs(entry) < LARGEST)))  # a null entry is not a number here
            end = np.cumsum(size)
            sound = np.flatnonzero((size > 0) & (bad[end] == bad[end - size]))
            x = np.where(np.abs(entry) < LARGEST, entry, 0).astype("<i4")
            packed = pa.array([x[e - n:e].tobytes() for e, n in zip(end[sound], size[sound])], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.take(pa.array(sound)).columns, packed], [*b.schema.names, "x"])

    schema = vectors.withColumn("x", F.lit(b"")).schema
    return vectors.mapInArrow(quantized, schema)


def _matrix(x: pa.Array) -> np.ndarray:
    """Packed vectors of equal length as rows of a matrix."""
    return np.frombuffer(b"".join(x.to_pylist()), dtype="<i4").reshape(len(x), -1).astype(np.int64)


def _summed(fit: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], entry: str = "double") -> np.ndarray:
    """The sum over all batches of a matrix that ``of_rows`` makes of a batch's vectors.

    Each task adds up its own batches first. Equal rows of the tasks' matrices then meet in one
    group, one entry a task, so the driver gets a single matrix.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            if b.num_rows:
                part = of_rows(_matrix(b.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["row", "entries"])

    def added(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        entries = np.array(group.column("entries").to_pylist())
        # Sorted, so that the order in which tasks end has no effect on rounding.
        return pa.table({"row": [key[0].as_py()], "entries": [np.sort(entries, axis=0).sum(axis=0).tolist()]})

    schema = f"row long, entries array<{entry}>"
    rows = fit.mapInArrow(partial, schema).groupBy("row").applyInArrow(added, schema).collect()
    return np.array([r["entries"] for r in sorted(rows, key=lambda r: r["row"])])


@dataclass
class Whitening:
    """What a projection needs: the fit's size, sums and leading components."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exact squared distance of each vector from the mean, times n squared."""
        largest = self.n * int(np.max(np.abs(x), initial=0)) + int(np.max(np.abs(self.sums)))
        if largest**2 * x.shape[1] >= 1 << 63:
            x = x.astype(object)
        away = self.n * x - self.sums
        return [Decimal(int(d)) for d in (away * away).sum(axis=1)]


def fit(x: DataFrame, components: int) -> Whitening | None:
    """Learn a whitening from packed vectors of equal length (column ``x``), each distinct one once."""
    distinct = stored(x.select("x").distinct(), "distinct-vectors")
    totals = _summed(distinct, lambda m: np.append(m.sum(axis=0), len(m))[None, :], "long")
    if not len(totals):
        return None
    sums, n = totals[0, :-1], int(totals[0, -1])
    mean = sums / n

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return centred.T @ centred

    covariance = _summed(distinct, products) / n
    if not np.any(covariance):
        return None
    values, vectors = leading_components(covariance, components)
    learned = Whitening(n, sums, float(np.trace(covariance)), values, vectors)

    def whitened_products(m: np.ndarray) -> np.ndarray:
        w = learned.project(m)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    check = _summed(distinct, whitened_products) / n
    left = check[:-1] - np.outer(check[-1], check[-1]) - np.eye(len(values))
    learned.identity_error = float(np.max(np.abs(left)))
    return learned


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row for each usable vector and component, with the other columns of ``vectors`` before these:

    component (from 1, by falling variance), n (distinct vectors in the fit), deviation (squared
    distance of n times the vector from the sum of all, exact), whitened (the projection, of variance one over the
    fit), explained (the component's share of the total variance) and identity_error (largest
    difference between the covariance of the whitened fit and the identity).

    Entries become floor(scale * entry). Vectors that are null, empty or hold null or non-finite
    entries, or entries of 2**31 or more, are left out. So are vectors of another length than
    the most common one (of two, the longer). Repeated rows each come back and count once in the fit. Components
    without variance are left out: equal vectors only, or an empty table, give no rows.
    Added columns replace input columns of the same names, upper or lower case.
    """
    added = [c.split()[0] for c in PROJECTED.split(", ")]
    source = vectors.withColumnRenamed(column, "_vector").drop("x", *added)
    ready = _integers(source, "_vector", scale).drop("_vector")
    lengths = ready.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in ready.schema if f.name != "x"), PROJECTED])
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    ready = ready.filter(F.length("x") == lengths["bytes"])
    learned = fit(ready, components)
    if learned is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(learned.values)
        for b in batches:
            x = _matrix(b.column(b.num_columns - 1)) if b.num_rows else np.empty((0, len(learned.sums)), dtype=np.int64)
            each = b.take(pa.array(np.repeat(np.arange(b.num_rows), k)))
            deviation = pa.array(learned.deviations(x), pa.decimal128(38, 0))
            new = [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), b.num_rows)),
                pa.array(np.full(b.num_rows * k, learned.n)),
                deviation.take(pa.array(np.repeat(np.arange(b.num_rows), k))),
                pa.array(learned.project(x).ravel()),
                pa.array(np.tile(learned.values / learned.trace, b.num_rows)),
                pa.array(np.full(b.num_rows * k, learned.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays([*each.columns[:-1], *new], [*each.schema.names[:-1], *added])

    return ready.mapInArrow(projected, schema)
