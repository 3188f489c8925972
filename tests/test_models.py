"""Linear models against brute force, and the laws of the row splits.

The small design matrices here are random numbers made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riboframe.operators import linear as L
from riboframe.operators import models, split
from riboframe.operators.elastic_path import elastic_path, violation

FEATURES = ["f0", "f1", "f2", "f3"]
TARGETS = ["y0", "y1"]


@pytest.fixture(scope="module")
def design(spark):
    rng = np.random.default_rng(7)
    n = 120
    x = rng.normal(size=(n, 4)) * np.array([1.0, 3.0, 0.5, 2.0]) + np.array([0.0, 5.0, -1.0, 2.0])
    x[:, 3] = x[:, 0] * 0.5 + x[:, 3] * 0.1  # correlated columns
    y0 = x @ np.array([0.5, -0.2, 1.0, 0.0]) + rng.normal(scale=0.5, size=n)
    y1 = x @ np.array([0.0, 0.3, -0.4, 0.8]) + rng.normal(scale=0.8, size=n)
    pdf = pd.DataFrame(x, columns=FEATURES)
    pdf["y0"], pdf["y1"] = y0, y1
    pdf["Name"] = [f"r{i:04d}" for i in range(n)]
    pdf["fold"] = (np.arange(n) % 5) + 1
    return spark.createDataFrame(pdf).repartition(3), pdf


def _ridge_brute_loo(x, y, alpha):
    """Refit without each row: centred, unpenalised intercept."""
    n = len(y)
    out = np.zeros(n)
    for i in range(n):
        keep = np.arange(n) != i
        xt, yt = x[keep], y[keep]
        mx, my = xt.mean(0), yt.mean()
        z = xt - mx
        w = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (yt - my))
        out[i] = y[i] - (my + (x[i] - mx) @ w)
    return out


def test_ridge_loo_matches_refits(design):
    df, pdf = design
    x = pdf[FEATURES].to_numpy()
    alphas = np.array([0.01, 1.0, 30.0])
    cells = L.cell_moments(df, FEATURES, TARGETS)
    system = L.ridge_system(L.total(cells), standardize=False)
    sse = L.loo_errors(df, FEATURES, TARGETS, {0: system}, alphas)[0]
    for j, t in enumerate(TARGETS):
        for a, alpha in enumerate(alphas):
            brute = np.sum(_ridge_brute_loo(x, pdf[t].to_numpy(), alpha) ** 2)
            assert sse[j, a] == pytest.approx(brute, rel=1e-9)


def test_ridge_coefficients_match_closed_form(design):
    df, pdf = design
    x, y = pdf[FEATURES].to_numpy(), pdf["y0"].to_numpy()
    system = L.ridge_system(L.total(L.cell_moments(df, FEATURES, TARGETS)), standardize=True)
    mx, sd = x.mean(0), x.std(0)
    z = (x - mx) / sd
    want = np.linalg.solve(z.T @ z + 2.5 * np.eye(4), z.T @ (y - y.mean()))
    assert system.coefficients(2.5)[:, 0] == pytest.approx(want, rel=1e-9)


def test_ridge_table_picks_best_alpha(design):
    df, pdf = design
    table = models.ridge_loo_table(df, FEATURES, TARGETS).collect()
    assert len(table) == 8
    for row in table:
        assert any(math.isclose(row["alpha"], a, rel_tol=1e-12) for a in L.RIDGE_ALPHAS)
        assert row["loo_r2"] <= 1.0


def _kkt_gap(z, y, w, alpha, ratio):
    n = len(y)
    zc, yc = z - z.mean(0), y - y.mean()
    grad = zc.T @ (yc - zc @ w) / n - alpha * (1 - ratio) * w
    gap = 0.0
    for j in range(len(w)):
        if w[j] != 0:
            gap = max(gap, abs(grad[j] - alpha * ratio * np.sign(w[j])))
        else:
            gap = max(gap, max(0.0, abs(grad[j]) - alpha * ratio))
    return gap


def test_elastic_net_meets_optimality_conditions(design):
    df, pdf = design
    table = models.elastic_net_table(df, FEATURES, TARGETS).toPandas()
    z = pdf[FEATURES].to_numpy()
    for t in TARGETS:
        part = table[table["target"] == t].set_index("feature").loc[FEATURES]
        alpha, ratio = part["alpha"].iloc[0], part["l1_ratio"].iloc[0]
        assert ratio in L.L1_RATIOS
        w = part["coef"].to_numpy()
        assert _kkt_gap(z, pdf[t].to_numpy(), w, alpha, ratio) < 1e-4
        grid = L.enet_alpha_grid((z - z.mean(0)).T @ (pdf[t] - pdf[t].mean()).to_numpy(),
                                 len(z), ratio)
        assert np.min(np.abs(grid - alpha) / alpha) < 1e-9


def test_elastic_net_single_feature_soft_threshold():
    rng = np.random.default_rng(3)
    z = rng.normal(size=50)
    y = 0.7 * z + rng.normal(scale=0.2, size=50)
    zc, yc = z - z.mean(), y - y.mean()
    alpha, n = 0.05, 50
    w = elastic_path(np.array([[zc @ zc]]), np.array([zc @ yc]), n, np.array([alpha]), 1.0)[0, 0]
    want = np.sign(zc @ yc) * max(abs(zc @ yc) / n - alpha, 0) / (zc @ zc / n)
    assert w == pytest.approx(want, rel=1e-10)


@pytest.mark.parametrize("ratio", [0.1, 0.7, 1.0])
def test_elastic_path_is_optimal_on_wide_collinear_features(ratio):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(40, 90))
    x[:, 10] = x[:, 11]                      # a copy
    x[:, 20] = -x[:, 21:24].sum(1)           # shares that sum to a constant
    x[:, 30] = 0.0
    y = x[:, :5].sum(1) + rng.normal(size=40)
    z = (x - x.mean(0)) / np.where(np.ptp(x, axis=0) > 0, x.std(0), 1)
    gram, corr = z.T @ z, z.T @ (y - y.mean())
    grid = L.enet_alpha_grid(corr, 40, ratio)
    path = elastic_path(gram, corr, 40, grid, ratio)
    assert np.abs(path[0]).max() < 1e-12 and len(np.flatnonzero(path[-1])) > 20 and not path[:, 30].any()
    for alpha, w in zip(grid, path):
        assert violation(gram, corr, w, alpha * ratio * 40, alpha * (1 - ratio) * 40) < 1e-6 * np.abs(corr).max()


def test_elastic_net_of_a_constant_target(spark):
    rows = [(str(i), float(i % 7), float(i * i % 11), 2.5, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "Name string, f0 double, f1 double, y0 double, y1 double")
    got = models.elastic_net_table(df, ["f0", "f1"], TARGETS).where("target = 'y0'").collect()
    assert len(got) == 2 and all(abs(r["coef"]) < 1e-12 and r["intercept"] == pytest.approx(2.5) for r in got)


def test_folds_are_balanced_and_stable(design, spark):
    df, pdf = design
    a = {r["Name"]: r["fold"] for r in split.assign_folds(df.drop("fold")).collect()}
    b = {r["Name"]: r["fold"] for r in split.assign_folds(df.drop("fold").repartition(7)
                                                            .orderBy(F.desc("Name"))).collect()}
    assert a == b
    sizes = np.bincount(list(a.values()))[1:]
    assert sizes.max() - sizes.min() <= 1 and sizes.sum() == len(pdf)
    ordered = [a[n] for n in sorted(a)]
    assert ordered != [(i % 5) + 1 for i in range(len(ordered))]


def test_holdout_has_exact_size(design):
    df, pdf = design
    marked = split.holdout_split(df.limit(97))
    assert marked.filter("is_test").count() == math.ceil(0.2 * 97)


def test_tail_split_marks_last_tenth(design):
    df, _ = design
    out = split.tail_split(df, ["Name"], 0.1).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 121))
    assert [r["Name"] for r in out] == sorted(r["Name"] for r in out)
    assert sum(r["is_validation"] for r in out) == 12
    assert all(r["is_validation"] for r in out[-12:])


def test_regression_metrics_fixture(spark):
    from riboframe.functions.stats import regression_aggregates, spearman_by
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 3.0), (5.0, 6.0)],
                               "y_true_test double, y_pred_test double").withColumn("g", F.lit(1))
    m = df.groupBy("g").agg(*regression_aggregates()).first()
    assert m["rmse"] == pytest.approx(0.774597, abs=1e-6)
    assert m["mae"] == pytest.approx(0.6)
    assert m["r2"] == pytest.approx(0.7)
    assert m["pearson"] == pytest.approx(0.883883, abs=1e-6)
    s = spearman_by(df, ["g"], "y_true_test", "y_pred_test").first()
    assert s["spearman"] == pytest.approx(0.894427, abs=1e-6)


def test_impute_and_standardize_fixture(spark):
    from riboframe.operators.prepare import impute_median, standardize
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0), (3, float("inf"), 5.0),
                                (4, None, 5.0)], "id int, x double, c double")
    filled = {r["id"]: r["x"] for r in impute_median(df, ["x"]).collect()}
    assert filled == {1: 1.0, 2: 3.0, 3: 2.0, 4: 2.0}
    two = df.filter("id <= 2")
    scaled = {r["id"]: (r["x"], r["c"]) for r in standardize(two, ["x", "c"]).collect()}
    assert scaled == {1: (-1.0, 0.0), 2: (1.0, 0.0)}
