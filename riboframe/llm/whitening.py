"""Whitening of embeddings by an incremental eigendecomposition.

Each partition keeps the eigenvalues and eigenvectors of the scatter of the vectors it has
seen. A further vector changes that scatter by a matrix of rank one, so the new eigenvalues are
the roots of a *secular equation*; directions that the vector does not touch, or that share an
eigenvalue, are left out of it (deflation). The spectra of partitions are combined the same way:
each eigenvector, scaled by the root of its eigenvalue, is one more rank-one update.

Thousands of updates leave rounding errors, so the result only serves as a basis. A last
distributed pass projects all vectors on it, and the exact eigenvectors of this small
covariance give the components (Rayleigh-Ritz). What a task or the driver holds depends on the
number of dimensions, never on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved, with_fields

FAN_IN = 16  # partial results that one task combines at a time
MOST_STEPS = 100


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences ``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root)) = 0``.

    ``poles`` ascend and differ, ``weights`` are positive. Root ``i`` lies between pole ``i`` and
    the next one (the last: the sum of weights further on). Each is measured from the nearer pole,
    so that differences keep their relative precision.
    """
    n = len(poles)
    rows = np.arange(n)
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles[None, :] - poles[:, None]
    middle = 1 + (weights / (apart - gaps[:, None] / 2)).sum(1)
    right = (middle < 0) & (rows < n - 1)
    apart[right] = poles - poles[rows[right] + 1][:, None]
    low = np.where(right, -gaps / 2, np.where(middle < 0, gaps / 2, 0.0))
    high = np.where(right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    here = (low + high) / 2
    left_side = (rows[None, :] <= rows[:, None]).astype(float)
    upper = np.append(apart[rows[:-1], rows[1:]], gaps[-1])
    lower = apart[rows, rows]
    for _ in range(MOST_STEPS):
        away = apart - here[:, None]
        terms = weights / away
        value = 1 + terms.sum(1)
        if (np.abs(value) <= 2e-15 * (1 + np.abs(terms).sum(1))).all():
            break
        low, high = np.where(value < 0, here, low), np.where(value < 0, high, here)
        slopes = terms / away
        below = np.einsum("ij,ij->i", slopes, left_side)
        above = slopes.sum(1) - below
        # Match value and slope by a constant and the two poles next to the root.
        to_low, to_high = lower - here, upper - here
        c = value - to_low * below - to_high * above
        linear = c * (to_low + to_high) + below * to_low ** 2 + above * to_high ** 2
        constant = to_low * to_high * value
        root = np.sqrt(np.maximum(linear ** 2 - 4 * c * constant, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(linear > 0, 2 * constant / (linear + root), (linear - root) / (2 * c))
        after = here + step
        here = np.where((after >= low) & (after <= high) & (after != 0), after, (low + high) / 2)
    return apart - here[:, None]


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of a scatter matrix."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the matrix."""
        part = vector @ self.vectors
        length = part @ part
        if length == 0:
            return
        self._join_equal(part, 1e-15 * (self.values[-1] + length))
        live = np.flatnonzero(part ** 2 > 1e-30 * length)
        poles = self.values[live]
        away = secular_roots(poles, part[live] ** 2)
        # Weights for which the computed roots are exact keep the new vectors orthogonal.
        apart = poles[:, None] - poles[None, :]
        np.fill_diagonal(apart, 1.0)
        exact = np.sqrt(np.prod(-away / apart, axis=0))
        turned = np.copysign(exact, part[live]) / away
        turned /= np.sqrt((turned ** 2).sum(1))[:, None]
        self.vectors[:, live] = self.vectors[:, live] @ turned.T
        self.values[live] = poles - np.diagonal(away)
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _join_equal(self, part: np.ndarray, tolerance: float) -> None:
        """Turn eigenvectors of equal eigenvalues so that only one of them meets the new vector."""
        equal = self.values[1:] - self.values[:-1] <= tolerance
        if not equal.any():
            return
        for same in np.split(np.arange(len(part)), np.flatnonzero(~equal) + 1):
            if not part[same[:-1]].any():
                continue
            mirror = part[same].copy()
            length = np.sqrt(mirror @ mirror)
            sign = 1.0 if mirror[-1] >= 0 else -1.0
            mirror[-1] += sign * length
            mirror /= np.sqrt(mirror @ mirror)
            self.vectors[:, same] -= 2 * np.outer(self.vectors[:, same] @ mirror, mirror)
            part[same[:-1]], part[same[-1]] = 0.0, -sign * length

    def merge(self, other: Spectrum) -> Spectrum:
        """Add the matrix that ``other`` stands for."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)
        return self


@dataclass
class Whitening:
    """Mean, eigenvalues (falling) and components (columns) of all fitted vectors."""

    n: int
    sums: np.ndarray  # of the integers, exact
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.n, self.sums) @ self.components / np.sqrt(self.values)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Integer vectors without their mean: the difference is exact, the division is the only rounding."""
    return (vectors * n - sums) / n


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _partials(vectors: DataFrame, size: int, start: Callable[[], object], add: Callable[[object, np.ndarray], object],
              combine: Callable[[object, object], object], dump: Callable[[object], bytes],
              load: Callable[[bytes], object]):
    """Fold all vectors into one state: first each partition, then a few states at a time."""

    def one_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = add(start() if state is None else state, _matrix(batch.column("vector"), size))
        if state is not None:
            yield pa.RecordBatch.from_pydict({"number": [TaskContext.get().partitionId()], "state": [dump(state)]})

    def several(states: pa.Table) -> pa.Table:
        numbers, packed = states.column("number").to_pylist(), states.column("state").to_pylist()
        merged = None
        for _, state in sorted(zip(numbers, packed)):
            merged = load(state) if merged is None else combine(merged, load(state))
        return pa.table({"number": [min(numbers) // FAN_IN], "state": [dump(merged)]})

    states = saved(vectors.select("vector").mapInArrow(one_partition, "number long, state binary"), "states")
    while states.count() > 1:
        states = saved(states.groupBy(F.floor(F.col("number") / FAN_IN)).applyInArrow(several, states.schema), "states")
    return load(states.first()["state"])


def _sum_of(vectors: DataFrame, size: int, shape: tuple[int, ...], kind, measure: Callable[[np.ndarray], np.ndarray]):
    """Sum of ``measure(block of vectors)`` over all vectors."""
    return _partials(vectors, size, lambda: np.zeros(shape, kind), lambda total, block: total + measure(block),
                     lambda a, b: a + b, lambda total: total.tobytes(), lambda data: np.frombuffer(data, kind).reshape(shape))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit the mean and the first principal components of ``vectors(vector array<long>)``.

    All vectors must have the same length and hold no nulls. Directions in which the vectors
    do not vary are no components. Returns None for an empty table.
    """
    first = vectors.first()
    if first is None:
        return None
    size = len(first["vector"])
    totals = _sum_of(vectors, size, (size + 1,), np.int64, lambda block: np.append(block.sum(0), len(block)))
    n, sums = int(totals[-1]), totals[:-1]

    def add_all(spectrum: Spectrum, block: np.ndarray) -> Spectrum:
        for vector in centred(block, n, sums):
            spectrum.add(vector)
        return spectrum

    spectrum = _partials(vectors, size, lambda: Spectrum.empty(size), add_all, Spectrum.merge,
                         lambda s: np.vstack([s.values, s.vectors]).tobytes(),
                         lambda data: _spectrum(np.frombuffer(data).reshape(size + 1, size)))
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]

    def projected(block: np.ndarray) -> np.ndarray:
        part = centred(block, n, sums) @ basis
        return part.T @ part

    covariance = _sum_of(vectors, size, (size, size), np.float64, projected) / n
    values, turned = np.linalg.eigh((covariance + covariance.T) / 2)
    values, turned = values[::-1], turned[:, ::-1]
    kept = min(components, int((values > 1e-13 * values[0]).sum()) if values[0] > 0 else 0)
    return Whitening(n, sums, values[:kept], (basis @ turned)[:, :kept], values[:kept] / np.trace(covariance))


def _spectrum(rows: np.ndarray) -> Spectrum:
    return Spectrum(rows[0].copy(), rows[1:].copy())


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    kept = len(fit.values)
    if kept == 0:
        return 0.0

    def moments(block: np.ndarray) -> np.ndarray:
        white = fit.project(block)
        return np.vstack([white.sum(0), white.T @ white])

    sums = _sum_of(vectors, len(fit.sums), (kept + 1, kept), np.float64, moments) / fit.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(kept)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` with a further column ``whitened``: one number for each component."""
    size = len(fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fit.project(_matrix(batch.column("vector"), size))
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield batch.append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())))

    return vectors.mapInArrow(project, with_fields(vectors, "whitened array<double>"))
