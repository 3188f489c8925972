"""Fitting, tuning and cross-validating the linear models.

The statistics come from ``operators.linear``; this module wires them into
the user-level operations and returns DataFrames:

* ``ridge_loo_table``: ridge per target, penalty by exact leave-one-out R^2.
* ``elastic_net_table``: elastic net per target, (penalty, L1 ratio) by
  five-fold cross-validated MSE, refitted on all rows.
* ``ridge_cross_validation``: outer folds around the leave-one-out ridge.
* ``elastic_net_nested_cv``: outer folds around the elastic-net search.

Path searches run as Spark tasks: a small task table (one row per target,
L1 ratio and training set) is spread over the cluster and each task solves
its path from the broadcast ``O(p^2)`` statistics.  Predictions are a
distributed pass over the rows with the broadcast coefficients; metrics are
Spark aggregates over those predictions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riboframe.functions.stats import regression_aggregates
from riboframe.operators import linear as L
from riboframe.operators.elastic_path import elastic_path
from riboframe.session import broadcast_payload, broadcast_value

PRED_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("y_true_test", T.DoubleType()),
    T.StructField("y_pred_test", T.DoubleType()),
])


def run_tasks(spark: SparkSession, tasks: list[dict], fn, schema: str | T.StructType) -> DataFrame:
    """Run ``fn(task) -> list[dict]`` for every task in its own Spark task."""
    if not tasks:
        return spark.createDataFrame([], schema)
    frame = pd.DataFrame({"_task": list(range(len(tasks)))})
    # Tasks are CPU-bound solves over broadcast statistics: a few per core.
    parts = max(1, min(len(tasks), 4 * spark.sparkContext.defaultParallelism))
    task_df = spark.createDataFrame(frame).repartition(parts, "_task")
    bc = broadcast_value(spark, tasks)

    def run(batches):
        payload = broadcast_payload(bc)
        for pdf in batches:
            for i in pdf["_task"]:
                rows = fn(payload[int(i)])
                if rows:
                    yield pd.DataFrame(rows)

    return task_df.mapInPandas(run, schema)


def linear_predictions(df: DataFrame, features: list[str], targets: list[str],
                       models: dict[int, dict], fold: str | None = "fold") -> DataFrame:
    """Predict every row with the model of its own fold.

    ``models[fold]`` holds ``mean_x``, ``scale``, ``coef`` (p x t, on the
    scaled features) and ``intercept`` (t).  Returns long rows
    ``Name, target, fold, y_true_test, y_pred_test``.
    """
    spark = df.sparkSession
    bc = broadcast_value(spark, models)
    p = len(features)
    rows = df.select("Name", (F.col(fold).cast("int") if fold else F.lit(0)).alias("_fold"),
                     *[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     *[F.col(f"`{c}`").cast("double").alias(f"y{i}") for i, c in enumerate(targets)])
    xcols = [f"x{i}" for i in range(p)]

    def run(batches):
        ms = broadcast_payload(bc)
        for pdf in batches:
            out = []
            for k, grp in pdf.groupby("_fold"):
                m = ms.get(int(k))
                if m is None:
                    continue
                z = (grp[xcols].to_numpy(dtype=float) - m["mean_x"]) / m["scale"]
                pred = z @ m["coef"] + m["intercept"]
                for j, t in enumerate(targets):
                    out.append(pd.DataFrame({
                        "Name": grp["Name"].to_numpy(), "target": t, "fold": int(k),
                        "y_true_test": grp[f"y{j}"].to_numpy(dtype=float),
                        "y_pred_test": pred[:, j]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return rows.mapInPandas(run, PRED_SCHEMA)


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """n_test, R^2, RMSE and Pearson per (target, fold) of out-of-fold predictions."""
    agg = predictions.groupBy("target", "fold").agg(*regression_aggregates())
    return agg.select("target", "fold", F.col("n").cast("bigint").alias("n_test"), "r2", "rmse",
                      "mae", "pearson")


# ---------------------------------------------------------------- ridge

def ridge_loo_table(df: DataFrame, features: list[str], targets: list[str],
                    alphas: np.ndarray = L.RIDGE_ALPHAS) -> DataFrame:
    """Ridge on already standardised features; one row per target and feature:
    alpha, coef, intercept and the leave-one-out R^2 of the chosen alpha."""
    schema = ("target string, feature string, alpha double, coef double, intercept double, "
              "loo_r2 double")
    cells = L.cell_moments(df, features, targets)
    if not cells:
        return df.sparkSession.createDataFrame([], schema)
    system = L.ridge_system(L.total(cells), standardize=False)
    sse = L.loo_errors(df, features, targets, {0: system}, alphas)[0]
    chosen, r2 = L.choose_alpha(sse, system.sst, alphas)
    rows = []
    for j, t in enumerate(targets):
        w = system.coefficients(chosen[j])[:, j]
        b = system.mean_y[j] - system.mean_x @ w
        for i, f in enumerate(features):
            rows.append((t, f, float(chosen[j]), float(w[i]), float(b), float(r2[j])))
    return df.sparkSession.createDataFrame(rows, schema)


def ridge_fold_models(df: DataFrame, features: list[str], targets: list[str], fold: str = "fold",
                      alphas: np.ndarray = L.RIDGE_ALPHAS) -> tuple[dict[int, dict], dict]:
    """Per held-out fold: standardise on the training folds, choose the penalty
    by leave-one-out R^2 on them, and fit."""
    cells = L.cell_moments(df, features, targets, fold)
    if len(cells) < 2:
        return {}, {}
    tot = L.total(cells)
    systems = {k: L.ridge_system(tot - cells[k], standardize=True) for k in cells}
    sse = L.loo_errors(df, features, targets, systems, alphas, fold)
    models, chosen = {}, {}
    for k, s in systems.items():
        a, r2 = L.choose_alpha(sse[k], s.sst, alphas)
        coef = np.column_stack([s.coefficients(a[j])[:, j] for j in range(len(targets))])
        models[k] = {"mean_x": s.mean_x, "scale": s.scale, "coef": coef, "intercept": s.mean_y}
        chosen[k] = (a, r2)
    return models, chosen


def ridge_cross_validation(df: DataFrame, features: list[str], targets: list[str],
                           fold: str = "fold") -> DataFrame:
    """One row per (target, fold): n_test, r2, rmse, pearson and the chosen alpha."""
    models, chosen = ridge_fold_models(df, features, targets, fold)
    preds = linear_predictions(df, features, targets, models, fold)
    rows = [(t, int(k), float(chosen[k][0][j])) for k in chosen for j, t in enumerate(targets)]
    alphas = df.sparkSession.createDataFrame(rows, "target string, fold int, alpha double")
    return fold_metrics(preds).join(alphas, ["target", "fold"]).select(
        "target", "fold", "n_test", "r2", "rmse", "pearson", "alpha")


# ---------------------------------------------------------------- elastic net

def _enet_search_rows(task: dict) -> list[dict]:
    """Validation MSE of one (target, ratio, training set) path."""
    train, val = task["train"], task["val"]
    j, r = task["j"], task["ratio"]
    gram, corr, mean_x, scale = L.standardized_system(train, task.get("scale_from"),
                                                      task["standardize"])
    grid = task["grid"]
    path = elastic_path(gram, corr[:, j], train.n, grid, r)
    out = []
    for ai, a in enumerate(grid):
        w = path[ai]
        b = train.mean_y[j] - 0.0  # model is centred on the training set
        mse = L.validation_mse(val, w, b, j, mean_x, scale)
        out.append({"key": task["key"], "j": j, "ratio": r, "alpha_idx": ai, "alpha": float(a),
                    "inner": task["inner"], "mse": mse})
    return out


SEARCH_SCHEMA = ("key string, j int, ratio double, alpha_idx int, alpha double, inner int, "
                 "mse double")


def _enet_refit_rows(task: dict) -> list[dict]:
    train = task["train"]
    j = task["j"]
    gram, corr, mean_x, scale = L.standardized_system(train, None, task["standardize"])
    w = elastic_path(gram, corr[:, j], train.n, np.array([task["alpha"]]), task["ratio"])[0]
    return [{"key": task["key"], "j": j, "coef": w.tolist(), "mean_x": mean_x.tolist(),
             "scale": scale.tolist(), "intercept": float(train.mean_y[j]),
             "alpha": float(task["alpha"]), "ratio": float(task["ratio"])}]


REFIT_SCHEMA = ("key string, j int, coef array<double>, mean_x array<double>, "
                "scale array<double>, intercept double, alpha double, ratio double")


def _best(search: DataFrame) -> list:
    """Lowest mean validation MSE per (key, target): ties to the first ratio,
    then the larger penalty (the path order)."""
    mean = search.groupBy("key", "j", "ratio", "alpha_idx", "alpha").agg(F.avg("mse").alias("mse"))
    from pyspark.sql import Window
    order = Window.partitionBy("key", "j").orderBy("mse", "ratio", "alpha_idx")
    return (mean.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
            .select("key", "j", "ratio", "alpha").collect())


def elastic_net_table(df: DataFrame, features: list[str], targets: list[str],
                      ratios: tuple[float, ...] = L.L1_RATIOS, n_alphas: int = 100,
                      k: int = 5) -> DataFrame:
    """Elastic net on already standardised features; one row per target and
    feature: alpha, l1_ratio, coef, intercept."""
    from riboframe.operators.split import assign_folds
    spark = df.sparkSession
    folded = assign_folds(df, k=k, seed=42, salt="inner", out="_inner")
    cells = L.cell_moments(folded, features, targets, "_inner")
    tot = L.total(cells)
    _, cxy, _ = tot.centered()
    tasks = []
    for j in range(len(targets)):
        for r in ratios:
            grid = L.enet_alpha_grid(cxy[:, j], tot.n, r, n_alphas)
            for c in cells:
                tasks.append({"key": "all", "j": j, "ratio": r, "inner": c, "grid": grid,
                              "train": tot - cells[c], "val": cells[c], "standardize": False})
    search = run_tasks(spark, tasks, _enet_search_rows, SEARCH_SCHEMA)
    best = _best(search)
    refits = run_tasks(spark, [{"key": "all", "j": b["j"], "ratio": b["ratio"],
                                "alpha": b["alpha"], "train": tot, "standardize": False}
                               for b in best], _enet_refit_rows, REFIT_SCHEMA).collect()
    rows = []
    for fit in refits:
        w = np.asarray(fit["coef"])
        b = fit["intercept"] - np.asarray(fit["mean_x"]) @ w
        for i, f in enumerate(features):
            rows.append((targets[fit["j"]], f, fit["alpha"], fit["ratio"], float(w[i]), float(b)))
    schema = ("target string, feature string, alpha double, l1_ratio double, coef double, "
              "intercept double")
    return spark.createDataFrame(rows, schema)


def elastic_net_nested_cv(df: DataFrame, features: list[str], targets: list[str], preset: str,
                          fold: str = "fold", inner: str = "inner_fold",
                          ratios: tuple[float, ...] = L.L1_RATIOS,
                          n_alphas: int = 100) -> tuple[DataFrame, DataFrame]:
    """Outer folds around an inner (penalty, L1 ratio) search.

    Per outer fold the scaler is fitted once on its training rows; inner folds
    centre on their own training rows.  Returns ``(metrics, coefficients)``:
    metrics per (preset, target, fold) with n_test, r2, rmse, pearson, alpha,
    l1_ratio and n_nonzero; coefficients per (preset, target, fold, feature)
    with the training sd of the feature.
    """
    spark = df.sparkSession
    cell_col = F.col(fold) * 100 + F.col(inner)
    cells = L.cell_moments(df.withColumn("_cell", cell_col), features, targets, "_cell")
    outer_ids = sorted({c // 100 for c in cells})
    inner_ids = sorted({c % 100 for c in cells})

    def sum_of(pred) -> L.Moments | None:
        parts = [m for c, m in cells.items() if pred(c // 100, c % 100)]
        return L.total(dict(enumerate(parts))) if parts else None

    tasks, trains = [], {}
    for f in outer_ids:
        train = sum_of(lambda o, i, f=f: o != f)
        trains[f] = train
        gram, corr, _, _ = L.standardized_system(train, None, True)
        for j in range(len(targets)):
            for r in ratios:
                grid = L.enet_alpha_grid(corr[:, j], train.n, r, n_alphas)
                for k in inner_ids:
                    val = sum_of(lambda o, i, f=f, k=k: o != f and i == k)
                    if val is None or val.n == 0:
                        continue
                    tasks.append({"key": str(f), "j": j, "ratio": r, "inner": k, "grid": grid,
                                  "train": train - val, "val": val, "scale_from": train,
                                  "standardize": True})
    search = run_tasks(spark, tasks, _enet_search_rows, SEARCH_SCHEMA)
    best = _best(search)
    refit_tasks = [{"key": b["key"], "j": b["j"], "ratio": b["ratio"], "alpha": b["alpha"],
                    "train": trains[int(b["key"])], "standardize": True} for b in best]
    refits = run_tasks(spark, refit_tasks, _enet_refit_rows, REFIT_SCHEMA).collect()
    models: dict[int, dict] = {}
    chosen_rows, coef_rows = [], []
    for fit in refits:
        f, j = int(fit["key"]), fit["j"]
        m = models.setdefault(f, {"mean_x": np.asarray(fit["mean_x"]),
                                  "scale": np.asarray(fit["scale"]),
                                  "coef": np.zeros((len(features), len(targets))),
                                  "intercept": np.zeros(len(targets))})
        w = np.asarray(fit["coef"])
        m["coef"][:, j] = w
        m["intercept"][j] = fit["intercept"]
        chosen_rows.append((preset, targets[j], f, fit["alpha"], fit["ratio"],
                            int(np.count_nonzero(w))))
        sd = np.sqrt(np.maximum(np.diag(trains[f].centered()[0]) / trains[f].n, 0.0))
        for i, name in enumerate(features):
            coef_rows.append((preset, targets[j], f, name, float(w[i]), float(sd[i])))
    preds = linear_predictions(df, features, targets, models, fold)
    chosen = spark.createDataFrame(
        chosen_rows, "preset string, target string, fold int, alpha double, l1_ratio double, "
                     "n_nonzero int")
    metrics = fold_metrics(preds).withColumn("preset", F.lit(preset)).join(
        chosen, ["preset", "target", "fold"]).select(
        "preset", "target", "fold", "n_test", "r2", "rmse", "pearson", "alpha", "l1_ratio",
        "n_nonzero")
    coefs = spark.createDataFrame(
        coef_rows, "preset string, target string, fold int, feature string, coef double, "
                   "feature_std double")
    return metrics, coefs
