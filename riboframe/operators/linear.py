"""Ridge and elastic-net regression from distributed sufficient statistics.

A linear model on ``p`` features only needs, per block of rows, the count,
the sums of features and targets and their cross products (``X'X``, ``X'Y``,
``Y'Y``).  Those are computed in one distributed pass per *cell* (a fold, or
a pair of outer and inner folds): every task reduces its rows to a partial
set of sums with NumPy, and the partial arrays are added up in blocks, so no
task ever holds more than one block of one cell.  The result is ``O(p^2)``
per cell whatever the number of rows; every training set is a sum of cells,
and scaling, fitting and validation error all follow from those sums.  This
is the normal-equation approach of Spark's own weighted least squares, made
to serve all folds and all penalties at once.

* Ridge: the standardised Gram matrix is factored once per training set
  (``Z'Z = Q diag(l) Q'``); then all 50 penalties are scored together.  Exact
  leave-one-out residuals need each row's leverage, so a second distributed
  pass computes ``h_i = 1/n + sum_j (z_i . q_j)^2 / (l_j + alpha)`` and sums
  ``(e_i / (1 - h_i))^2`` per training set and penalty.
* Elastic net: every penalty path is solved from the Gram matrix alone (see
  ``operators.elastic_path``).  Each (target, L1 ratio, training set) path is
  one Spark task.

Features are shifted by their global means before the cross products are
formed, which keeps the sums well conditioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riboframe.session import broadcast_payload, broadcast_value

BLOCK = 8192
TASKS = 256
RIDGE_ALPHAS = np.logspace(-3, 4, 50)
L1_RATIOS = (0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 1.0)


# ---------------------------------------------------------------- sufficient statistics

@dataclass
class Moments:
    """Sums over a set of rows of features ``x`` (shifted) and targets ``y``."""

    n: float
    sx: np.ndarray
    sy: np.ndarray
    sxx: np.ndarray
    sxy: np.ndarray
    syy: np.ndarray
    shift: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy,
                       self.sxx + other.sxx, self.sxy + other.sxy, self.syy + other.syy,
                       self.shift)

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.sx - other.sx, self.sy - other.sy,
                       self.sxx - other.sxx, self.sxy - other.sxy, self.syy - other.syy,
                       self.shift)

    @property
    def mean_x(self) -> np.ndarray:
        return self.shift + self.sx / self.n

    @property
    def mean_y(self) -> np.ndarray:
        return self.sy / self.n

    def centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centered ``X'X``, ``X'Y`` and ``Y'Y`` about this set's own means."""
        mx, my = self.sx / self.n, self.sy / self.n
        cxx = self.sxx - self.n * np.outer(mx, mx)
        cxy = self.sxy - self.n * np.outer(mx, my)
        cyy = self.syy - self.n * np.outer(my, my)
        return cxx, cxy, cyy

    def scale(self) -> np.ndarray:
        """Population sd of each feature; 1 where the sd is 0.

        The sd of a constant feature comes out as rounding errors of its mean square.
        """
        square = np.diag(self.sxx) / self.n
        var = square - (self.sx / self.n) ** 2
        return np.where(var > 1e-12 * square, np.sqrt(np.maximum(var, 0.0)), 1.0)


def _layout(p: int, t: int) -> list[tuple[str, tuple[int, ...]]]:
    return [("n", (1,)), ("sx", (p,)), ("sy", (t,)), ("sxx", (p, p)), ("sxy", (p, t)),
            ("syy", (t, t))]


def _size(p: int, t: int) -> int:
    return sum(int(np.prod(s)) for _, s in _layout(p, t))


def _unflatten(flat: np.ndarray, p: int, t: int, shift: np.ndarray) -> Moments:
    parts, pos = {}, 0
    for name, shape in _layout(p, t):
        size = int(np.prod(shape))
        parts[name] = flat[pos:pos + size].reshape(shape)
        pos += size
    return Moments(float(parts["n"][0]), parts["sx"], parts["sy"], parts["sxx"], parts["sxy"],
                   parts["syy"], shift)


def global_means(df: DataFrame, columns: list[str]) -> np.ndarray:
    row = df.agg(*[F.avg(F.col(f"`{c}`")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return np.array([0.0 if row[f"m{i}"] is None else row[f"m{i}"]
                     for i in range(len(columns))], dtype=float)


def cell_moments(df: DataFrame, features: list[str], targets: list[str],
                 cell: str | None = None) -> dict[int, Moments]:
    """Sums per value of the integer column ``cell`` (or one cell ``0``).

    One distributed pass: each task emits its partial sums cut into blocks of
    ``BLOCK`` numbers. Blocks are summed in two rounds, first over ``TASKS``
    neighbouring tasks, then over those sums, so that no group holds the blocks
    of all tasks. The driver receives ``O(p^2)`` numbers per cell.
    """
    p, t = len(features), len(targets)
    shift = global_means(df, features)
    size = _size(p, t)
    cell_expr = F.col(cell).cast("int") if cell else F.lit(0)
    rows = df.select(cell_expr.alias("_cell"),
                     *[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     *[F.col(f"`{c}`").cast("double").alias(f"y{i}") for i, c in enumerate(targets)])
    xcols = [f"x{i}" for i in range(p)]
    ycols = [f"y{i}" for i in range(t)]

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for c, grp in pdf.groupby("_cell"):
                x = grp[xcols].to_numpy(dtype=float) - shift
                y = grp[ycols].to_numpy(dtype=float)
                flat = np.concatenate([[len(grp)], x.sum(0), y.sum(0), (x.T @ x).ravel(),
                                       (x.T @ y).ravel(), (y.T @ y).ravel()])
                acc[int(c)] = acc.get(int(c), 0.0) + flat
        for c, flat in acc.items():
            for b in range(0, size, BLOCK):
                yield pd.DataFrame({"_cell": [c], "_block": [b // BLOCK],
                                    "values": [flat[b:b + BLOCK].tolist()]})

    schema = T.StructType([T.StructField("_cell", T.IntegerType()),
                           T.StructField("_block", T.IntegerType()),
                           T.StructField("values", T.ArrayType(T.DoubleType()))])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack([np.asarray(v, dtype=float) for v in pdf["values"]]), axis=0)
        return pd.DataFrame({"_cell": [pdf["_cell"].iloc[0]], "_block": [pdf["_block"].iloc[0]],
                             "values": [total.tolist()]})

    partials = rows.mapInPandas(partial, schema).withColumn("_tasks", F.floor(F.spark_partition_id() / TASKS))
    nearby = partials.groupBy("_cell", "_block", "_tasks").applyInPandas(add, schema)
    summed = nearby.groupBy("_cell", "_block").applyInPandas(add, schema)
    blocks: dict[int, dict[int, list[float]]] = {}
    for r in summed.collect():
        blocks.setdefault(r["_cell"], {})[r["_block"]] = r["values"]
    out = {}
    for c, parts in blocks.items():
        flat = np.concatenate([np.asarray(parts[b]) for b in sorted(parts)])
        out[c] = _unflatten(flat, p, t, shift)
    return out


def total(moments: dict[int, Moments]) -> Moments:
    cells = list(moments.values())
    acc = cells[0]
    for m in cells[1:]:
        acc = acc + m
    return acc


# ---------------------------------------------------------------- ridge

@dataclass
class RidgeSystem:
    """A training set's standardised system, factored once for all penalties."""

    n: float
    mean_x: np.ndarray
    scale: np.ndarray
    mean_y: np.ndarray
    eigvals: np.ndarray
    eigvecs: np.ndarray
    proj: np.ndarray      # Q' Z'(y - mean y), p x t
    sst: np.ndarray       # sum of squares of y about its mean, per target

    def coefficients(self, alpha: float) -> np.ndarray:
        """Coefficients on the standardised features, p x t."""
        return self.eigvecs @ (self.proj / (self.eigvals + alpha)[:, None])


def ridge_system(m: Moments, standardize: bool = True) -> RidgeSystem:
    cxx, cxy, cyy = m.centered()
    # The centred squares of a constant target are rounding errors of its squares.
    sst = np.diag(cyy).copy()
    constant = sst <= 1e-12 * np.diag(m.syy)
    sst[constant], cxy[:, constant] = 0.0, 0.0
    scale = m.scale() if standardize else np.ones(len(m.sx))
    ztz = cxx / np.outer(scale, scale)
    zty = cxy / scale[:, None]
    lam, q = np.linalg.eigh((ztz + ztz.T) / 2)
    lam = np.maximum(lam, 0.0)
    return RidgeSystem(m.n, m.mean_x, scale, m.mean_y, lam, q, q.T @ zty, sst)


def loo_squares(s: RidgeSystem, x: np.ndarray, y: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Sums of squared leave-one-out residuals of some training rows, per target and penalty."""
    z = x - s.mean_x
    z /= s.scale
    tz = z @ s.eigvecs                                           # rows x p
    inv = 1.0 / (s.eigvals[:, None] + alphas)                    # p x a
    fits = [tz @ (s.proj[:, [j]] * inv) for j in range(y.shape[1])]
    tz *= tz
    rest = 1.0 - 1.0 / s.n - tz @ inv                            # rows x a
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.array([np.sum((((y[:, j] - s.mean_y[j])[:, None] - fit) / rest) ** 2, axis=0)
                         for j, fit in enumerate(fits)])


def loo_errors(df: DataFrame, features: list[str], targets: list[str],
               systems: dict[int, RidgeSystem], alphas: np.ndarray,
               fold: str | None = None) -> dict[int, np.ndarray]:
    """Sum of squared leave-one-out residuals per training set, target and penalty.

    ``systems`` maps a held-out fold id to the system fitted without it; a
    row takes part in every system whose held-out fold is not its own (with
    ``fold=None`` there is a single system ``0`` over all rows).  Returns
    ``{fold: array[t, len(alphas)]}``.
    """
    spark = df.sparkSession
    bc = broadcast_value(spark, dict(systems))
    p, t, a = len(features), len(targets), len(alphas)
    xcols = [f"x{i}" for i in range(p)]
    ycols = [f"y{i}" for i in range(t)]
    rows = df.select((F.col(fold).cast("int") if fold else F.lit(-1)).alias("_fold"),
                     *[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     *[F.col(f"`{c}`").cast("double").alias(f"y{i}") for i, c in enumerate(targets)])

    def run(batches):
        sys_ = broadcast_payload(bc)
        acc = {k: np.zeros((t, a)) for k in sys_}
        for pdf in batches:
            own = pdf["_fold"].to_numpy()
            x_all = pdf[xcols].to_numpy(dtype=float)
            y_all = pdf[ycols].to_numpy(dtype=float)
            for k, s in sys_.items():
                mask = own != k
                if not mask.any():
                    continue
                acc[k] += loo_squares(s, x_all[mask], y_all[mask], alphas)
        for k, v in acc.items():
            yield pd.DataFrame({"_fold": [k], "sse": [v.ravel().tolist()]})

    schema = "_fold int, sse array<double>"
    parts = rows.mapInPandas(run, schema)
    summed = parts.groupBy("_fold").agg(
        F.array(*[F.sum(F.col("sse")[i]) for i in range(t * a)]).alias("sse"))
    out = {}
    for r in summed.collect():
        out[r["_fold"]] = np.asarray(r["sse"], dtype=float).reshape(t, a)
    bc.unpersist()
    return out


def choose_alpha(sse: np.ndarray, sst: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per target, the penalty with the highest leave-one-out R^2 (ties: smaller
    penalty) and that R^2.

    A constant target is met exactly, so its R^2 is 1. One training row leaves nothing to
    tune on: its R^2 is NaN and the smallest penalty is taken.
    """
    sst = sst[:, None]
    r2 = np.where(sst > 0, 1.0 - sse / np.where(sst > 0, sst, 1.0), np.where(np.isnan(sse), np.nan, 1.0))
    best = np.argmax(np.where(np.isnan(r2), -np.inf, r2), axis=1)
    return alphas[best], r2[np.arange(len(best)), best]


# ---------------------------------------------------------------- elastic net

def enet_alpha_grid(cxy: np.ndarray, n: float, l1_ratio: float, n_alphas: int = 100,
                    eps: float = 1e-3) -> np.ndarray:
    """Decreasing log grid from ``max|Z'(y - mean y)| / (n r)`` to ``eps`` times that."""
    top = np.max(np.abs(cxy)) / (n * l1_ratio)
    if top <= 0:
        top = np.finfo(float).eps
    return np.logspace(np.log10(top), np.log10(top * eps), n_alphas)


def validation_mse(m_val: Moments, w: np.ndarray, intercept: float, j: int,
                   mean_x: np.ndarray, scale: np.ndarray) -> float:
    """Mean squared error on the rows summed in ``m_val`` of the model
    ``y_j = intercept + ((x - mean_x) / scale) . w``, from sums alone."""
    # Express the model on the shifted raw features: y = b' + x_shifted . v
    v = w / scale
    b = intercept - (mean_x - m_val.shift) @ v
    n = m_val.n
    yy = m_val.syy[j, j]
    sse = (yy - 2 * b * m_val.sy[j] - 2 * v @ m_val.sxy[:, j] + n * b * b
           + 2 * b * (v @ m_val.sx) + v @ m_val.sxx @ v)
    return float(sse / n)


def standardized_system(m: Moments, scale_from: Moments | None = None,
                        standardize: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Centered ``Z'Z`` and ``Z'y`` of ``m`` with the scale of ``scale_from``.

    Returns ``(gram, corr, mean_x, scale)``; ``mean_x`` is ``m``'s own mean
    (centering follows the training set, as an intercept does).
    """
    cxx, cxy, _ = m.centered()
    ref = scale_from or m
    scale = ref.scale() if standardize else np.ones(len(m.sx))
    return cxx / np.outer(scale, scale), cxy / scale[:, None], m.mean_x, scale
