"""Ridge regression on any number of feature presets at once.

One pass over packed rows sums the products of all features and targets, per fold and per
combination of presets for which a row is complete. Every training set of every preset is a sum of
such matrices. Each is factored in a task of its own; a second pass gives the exact leave-one-out
error of all penalties for all models, and a third predicts the held-out rows.

The driver and each task hold the factored systems: their size depends on the number of features only.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.operators import linear as L
from riboframe.operators.packed import (
    FEATURES, ROWS, STRIP, SUMS, add_strips, feature_means, matrix, positions, summed_products)
from riboframe.session import scratch_table_path, write_and_reload

FOLD_BITS = 8
PREDICTIONS = "preset string, target string, fold int, y_true_test double, y_pred_test double"


@dataclass
class RidgeModel:
    """One training set's models of all targets, on its standardised features."""

    n: int
    mean_x: np.ndarray
    scale: np.ndarray
    coef: np.ndarray       # features x targets
    intercept: np.ndarray
    alpha: np.ndarray      # chosen penalty of each target
    loo_r2: np.ndarray

    def standardized(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean_x) / self.scale


def _complete(x: np.ndarray, y: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    usable, finite = np.isfinite(y).all(1), np.isfinite(x)
    return [usable & finite[:, c].all(1) for c in columns]


def fit_ridge(rows: DataFrame, presets: dict[str, list[str]], targets: list[str], held_out: list[int],
              alphas: np.ndarray = L.RIDGE_ALPHAS) -> dict[tuple[str, int], RidgeModel]:
    """Fit every preset on the rows outside each fold of ``held_out``.

    ``rows`` has ``fold`` (1 to 255), ``features`` (arrays or bytes) and the targets. A row takes part in a preset if
    all its features and all targets are finite. Penalties are chosen per target by leave-one-out
    R^2, ties to the smaller one. A fold that no row has (such as 0) leaves all rows in; training
    sets without rows have no model. Folds that are never held out share their sums.
    """
    names, columns = list(presets), [positions(p) for p in presets.values()]
    shift, _ = feature_means(rows)
    size = 1 + len(FEATURES) + len(targets)
    always_in = min(set(range(1, 1 << FOLD_BITS)) - set(held_out), default=0)
    fold = F.when(F.col("fold").isin(held_out), F.col("fold")).otherwise(F.lit(always_in)).alias("fold")
    slim = rows.select(fold, "features", F.array(*[F.col(f"`{t}`").cast("double") for t in targets]).alias("y"))

    def products(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        x, y = matrix(batch.column("features"), len(FEATURES)), matrix(batch.column("y"), len(targets))
        complete = sum(ok.astype(np.int64) << bit for bit, ok in enumerate(_complete(x, y, columns)))
        cells = (complete << FOLD_BITS) + batch.column("fold").to_numpy()
        z = np.empty((len(x), size))
        z[:, 0], z[:, 1 + len(FEATURES):] = 1, y
        np.subtract(x, shift, out=z[:, 1:1 + len(FEATURES)])
        z[np.isnan(z)] = 0
        for cell in np.unique(cells[complete > 0]):
            own = cells == cell
            part = z if own.all() else z[own]
            yield int(cell), part.T @ part

    places = [np.concatenate([[0], c + 1, np.arange(1 + len(FEATURES), size)]) for c in columns]

    def of_presets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of each strip that a preset uses; cells become preset and fold."""
        for batch in batches:
            for cell, strip, values in zip(*[c.to_pylist() for c in batch.columns]):
                strip_rows = np.frombuffer(values).reshape(-1, size)
                for bit, place in enumerate(places):
                    inside = place[place // STRIP == strip] % STRIP
                    if cell >> FOLD_BITS >> bit & 1 and len(inside):
                        fold = cell & ((1 << FOLD_BITS) - 1)
                        yield pa.RecordBatch.from_pydict({
                            "cell": pa.array([(bit << FOLD_BITS) + fold], pa.int64()), "strip": pa.array([strip], pa.int32()),
                            "values": [strip_rows[np.ix_(inside, place)].tobytes()]})

    def factor(strips: pa.Table) -> pa.Table:
        bit = strips.column("cell")[0].as_py() >> FOLD_BITS
        width = len(places[bit])
        parts: dict[int, np.ndarray] = {}
        for strip, values in zip(strips.column("strip").to_pylist(), strips.column("values")):
            parts[strip] = parts.get(strip, 0.0) + np.frombuffer(values.as_buffer()).reshape(-1, width)
        g = np.empty((width, width))
        g[np.argsort(places[bit] // STRIP, kind="stable")] = np.vstack([parts[s] for s in sorted(parts)])
        x, y = slice(1, width - len(targets)), slice(width - len(targets), width)
        moments = L.Moments(g[0, 0], g[0, x], g[0, y], g[x, x], g[x, y], g[y, y], shift[columns[bit]])
        return pa.table({"preset": pa.array([bit], pa.int32()), "held": strips.column("held")[:1],
                         "system": [pickle.dumps(vars(L.ridge_system(moments)))]})

    spark = rows.sparkSession
    sums = summed_products(slim, products).mapInArrow(of_presets, SUMS)
    sums = write_and_reload(sums.groupBy("cell", "strip").applyInArrow(lambda t: add_strips(t), SUMS),
                            scratch_table_path(spark, "products"))
    held = F.explode(F.array(*[F.lit(h) for h in held_out]))
    training = sums.withColumn("held", held).where(F.col("cell") % (1 << FOLD_BITS) != F.col("held"))
    factored = training.groupBy(F.shiftright("cell", FOLD_BITS).alias("preset"), "held").applyInArrow(
        factor, "preset int, held int, system binary").collect()
    shared = {(r["preset"], r["held"]): spark.sparkContext.broadcast(bytes(r["system"])) for r in factored}

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        systems = {key: L.RidgeSystem(**pickle.loads(value.value)) for key, value in shared.items()}
        errors = {key: np.zeros((len(targets), len(alphas))) for key in systems}
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x, y = matrix(part.column("features"), len(FEATURES)), matrix(part.column("y"), len(targets))
                fold, complete = part.column("fold").to_numpy(), _complete(x, y, columns)
                for preset, own in enumerate(columns):
                    chosen = x[:, own]
                    for (bit, out), system in systems.items():
                        if bit == preset:
                            used = complete[bit] & (fold != out)
                            errors[bit, out] += L.loo_squares(system, chosen[used], y[used], alphas)
        for (bit, out), error in errors.items():
            yield pa.RecordBatch.from_pydict({
                "cell": pa.array([(bit << FOLD_BITS) + out], pa.int64()), "strip": pa.array([0], pa.int32()), "values": [error.tobytes()]})

    models = {}
    for r in slim.mapInArrow(left_out, SUMS).groupBy("cell", "strip").applyInArrow(lambda t: add_strips(t), SUMS).collect():
        bit, out = r["cell"] >> FOLD_BITS, r["cell"] & ((1 << FOLD_BITS) - 1)
        system = L.RidgeSystem(**pickle.loads(shared[bit, out].value))
        alpha, r2 = L.choose_alpha(np.frombuffer(r["values"]).reshape(len(targets), -1), system.sst, alphas)
        coef = np.column_stack([system.coefficients(a)[:, j] for j, a in enumerate(alpha)])
        models[names[bit], out] = RidgeModel(int(system.n), system.mean_x, system.scale, coef, system.mean_y, alpha, r2)
    for value in shared.values():
        value.unpersist()
    return models


def held_out_predictions(rows: DataFrame, presets: dict[str, list[str]], targets: list[str],
                         models: dict[tuple[str, int], RidgeModel]) -> DataFrame:
    """Predict each complete row with the models fitted without its fold, one row per preset and target."""
    columns = [positions(p) for p in presets.values()]
    slim = rows.select("fold", "features", F.array(*[F.col(f"`{t}`").cast("double") for t in targets]).alias("y"))
    shared = rows.sparkSession.sparkContext.broadcast({key: vars(m) for key, m in models.items()})

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {key: RidgeModel(**value) for key, value in shared.value.items()}
        for batch in batches:
            x, y = matrix(batch.column("features"), len(FEATURES)), matrix(batch.column("y"), len(targets))
            folds, complete = batch.column("fold").to_numpy(), _complete(x, y, columns)
            for bit, preset in enumerate(presets):
                for fold in np.unique(folds):
                    model, used = known.get((preset, int(fold))), complete[bit] & (folds == fold)
                    if model is None or not used.any():
                        continue
                    found = model.standardized(x[np.ix_(used, columns[bit])]) @ model.coef + model.intercept
                    for j, target in enumerate(targets):
                        n = int(used.sum())
                        yield pa.RecordBatch.from_pydict({
                            "preset": [preset] * n, "target": [target] * n, "fold": pa.array([int(fold)] * n, pa.int32()),
                            "y_true_test": y[used, j], "y_pred_test": found[:, j]})

    return slim.mapInArrow(predict, PREDICTIONS)
