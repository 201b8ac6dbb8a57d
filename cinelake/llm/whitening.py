"""Whitening of embeddings: projection on their leading principal components, scaled to unit variance.

Entries are counted in 64ths, as integers, so that sums over any number of rows are exact.
Mean and covariance are taken over the distinct vectors: copies, however many, don't turn
the components.  Every task adds up its centred products, and one matrix reaches the driver.
There, Householder reflections make it tridiagonal, bisection on Sturm counts finds the
leading eigenvalues, and inverse iteration their vectors; those of close eigenvalues are kept
orthogonal.  The components, a small matrix, then go to every task.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.sources.scratch import materialize

COMPONENTS = 16
UNITS, SHIFT = 64, 1_000_000
# Entries count as this many 64ths at most, so that sums stay within 64 bits.
LARGEST = 1 << 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with q @ T @ q.T = matrix, by Householder reflections."""
    t, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            t[k + 1 :, :] -= 2 * np.outer(v, v @ t[k + 1 :, :])
            t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a symmetric tridiagonal matrix, falling, by bisection.

    The signs met while eliminating T - x (its Sturm sequence) count the eigenvalues below x.
    """
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).tiny
    least = np.finfo(float).eps * max(np.abs(low).max(), np.abs(high).max(), tiny)
    squares = np.insert(off**2, 0, 0)
    wanted = n - np.arange(k)
    for _ in range(200):
        middle = (low + high) / 2
        if (high - low <= least / 8).all() or ((middle == low) | (middle == high)).all():
            break
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, e in zip(diagonal, squares):
            pivot = d - middle - e / pivot
            pivot[np.abs(pivot) < tiny * 1e20] = -tiny * 1e20
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)
    return (low + high) / 2


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors for falling eigenvalues, as columns, by inverse iteration."""
    n = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(matrix).sum(0).max()
    step = np.finfo(float).eps * norm
    drawn = np.random.default_rng(n)
    vectors = np.zeros((n, len(values)))
    first, shift = 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            first = i
        # Equal eigenvalues are moved apart by as little as tells them apart.
        shift = min(value, shift - 4 * step) if i > first else value
        shifted = matrix - (shift + step) * np.eye(n)
        v = drawn.standard_normal(n)
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v -= vectors[:, first:i] @ (vectors[:, first:i].T @ v)
            v /= np.linalg.norm(v)
        vectors[:, i] = v
    return vectors


def principal_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the k largest eigenvalues above rounding errors."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > len(diagonal) * np.finfo(float).eps * np.trace(covariance)]
    return values, q @ tridiagonal_vectors(diagonal, off, values)


class Whitening(NamedTuple):
    """A fitted transformation of vectors in 64ths."""

    n: int  # distinct vectors
    sums: np.ndarray  # of every dimension
    values: np.ndarray  # variances along the components
    components: np.ndarray  # as columns
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def differences(self, x: np.ndarray) -> np.ndarray | None:
        """n * x - sums, or None where that may be beyond 64 bits."""
        base = self.sums // max(self.n, 1)
        near = x - base
        if np.abs(near).max(initial=0) * float(self.n) > 2.0**61:
            return None
        return self.n * near - (self.sums - self.n * base)

    def centred(self, x: np.ndarray) -> np.ndarray:
        exact = self.differences(x)
        return x - self.sums / self.n if exact is None else exact / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)


def in_units(vector: Column) -> Column:
    """A vector's entries as integers, floor(64 * c) + 1,000,000; null unless all are finite."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    one = lambda c: F.greatest(F.least(F.floor(c.cast("double") * UNITS), F.lit(LARGEST)), F.lit(-LARGEST)) + SHIFT
    return F.when(sound, F.transform(vector, one))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(vectors: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors x of the products of rows(x) with itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = rows(_matrix(batch["x"], size))
                total = part.T @ part + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": range(len(total)), "row": list(total)})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": parts["i"].iloc[:1], "row": [np.sum(parts["row"].tolist(), axis=0)]})

    schema = "i long, row array<double>"
    summed = vectors.mapInArrow(add, schema).groupBy("i").applyInPandas(merge, schema)
    return np.array([r.row for r in sorted(summed.collect())])


def fit_whitening(distinct: DataFrame, k: int = COMPONENTS) -> Whitening:
    """Fit to `distinct`, whose column x holds each vector once; those of the commonest length count."""
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size, n = lengths.first() or (0, 0)
    if not size:
        return Whitening(n, *(np.zeros(s) for s in (size, 0, (size, 0), 0)), 0.0)
    same = distinct.where(F.size("x") == size)
    sums = np.array(same.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(size))).first(), np.int64)
    fit = Whitening(n, sums, *(np.zeros(s) for s in (0, (size, 0), 0)), 0.0)
    covariance = _products(same, size, fit.centred) / n
    values, components = principal_components(covariance, k)
    fit = fit._replace(values=values, components=components, explained=values / max(np.trace(covariance), 1e-300))
    if not len(values):
        return fit
    error = _products(same, size, fit.project) / n - np.eye(len(values))
    return fit._replace(identity_error=float(np.abs(error).max()))


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of every row of `vectors` (vec_id, x).

    `whitened` has one number for each component.  `deviation` is the exact sum over all
    dimensions of (n * x - sums)**2, null if it is beyond 64 bits.  Both are null for a
    vector of another length than those that were fitted.
    """
    size = len(fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch["x"]), size)
            known = fits.to_numpy(zero_copy_only=False).astype(bool)
            x = _matrix(batch["x"].filter(fits), size) if size else np.zeros((known.sum(), 0), np.int64)
            exact = fit.differences(x)
            squares = np.zeros(len(x), np.int64) if exact is None else (exact**2).sum(1)
            within = np.zeros(len(x), bool) if exact is None else (exact.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**40
            place = np.where(known, np.cumsum(known) - 1, -1)
            deviation = pa.array(squares, mask=~within).take(pa.array(place, mask=~known))
            flat = pa.array(fit.project(x).ravel()) if size else pa.array([], pa.float64())
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(fit.values))
            whitened = pa.ListArray.from_arrays(offsets, flat).take(pa.array(place, mask=~known))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, whitened], ["vec_id", "deviation", "whitened"])

    schema = f"vec_id {dict(vectors.dtypes)['vec_id']}, deviation long, whitened array<double>"
    return vectors.select("vec_id", "x").mapInArrow(project, schema)


def whitening_report(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """Every embedding of `vectors` (vec_id, embedding) on up to `k` components, one row for each.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors),
    deviation and whitened (see whiten), explained (the component's share of the variance)
    and identity_error (how far the whitened vectors' covariance is from the identity).

    Rows whose vector is null or holds null, NaN or infinite entries are left out.  Repeated
    rows give rows each, but count once for the components.  Directions without variance
    are no components.  A vector without any (all are equal, or it has another length than
    most) gives one row with component null.  An empty table gives no rows; other columns
    are not read.
    """
    counted = vectors.select("vec_id", in_units(F.col("embedding")).alias("x")).where("x is not null")
    fit = fit_whitening(materialize(counted.select("x").distinct(), "vectors"), k)
    whitened = whiten(counted, fit).select("vec_id", "deviation", F.posexplode_outer("whitened").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(e)) for e in fit.explained)).cast("array<double>")
    return whitened.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
