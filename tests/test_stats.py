"""Shared statistics: exact medians, metrics of constant groups and average ranks spread over many range partitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riboframe.functions import stats


def test_exact_median_large_and_small_groups(spark):
    rng = np.random.default_rng(11)
    big = rng.normal(size=300_001) * 5 + np.repeat([0.0, 1.0, 2.5], [100_000, 100_000, 100_001])
    small = np.array([4.0, 1.0, 3.0, 2.0])
    df = (spark.range(len(big)).select(F.lit("big").alias("g"), F.col("id"))
          .join(spark.createDataFrame([(i, float(v)) for i, v in enumerate(big)],
                                      "id long, x double"), "id")
          .select("g", "x")
          .unionByName(spark.createDataFrame([("small", float(v)) for v in small], "g string, x double")))
    got = {r["g"]: r["median"] for r in stats.exact_medians(df, ["g"], "x").collect()}
    assert got["big"] == pytest.approx(float(np.median(big)), abs=0)
    assert got["small"] == 2.5


def test_average_ranks_with_ties_across_partitions(spark):
    values = [3.0, 1.0, 2.0, 2.0, 5.0, 2.0, 7.0, 1.0] * 50
    df = spark.createDataFrame([("k", v) for v in values], "k string, v double")
    ranks = {r["v"]: r["r"] for r in stats.average_ranks(df, ["k"], "v", "r").collect()}
    ordered = sorted(values)
    for v, r in ranks.items():
        positions = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert r == pytest.approx(sum(positions) / len(positions))


def test_exact_median_of_a_mostly_constant_column(spark):
    values = [0.0] * 600 + [float(i) for i in range(1, 401)]
    df = spark.createDataFrame([("k", v) for v in values], "g string, x double").repartition(5)
    assert stats.exact_medians(df, ["g"], "x").first()["median"] == float(np.median(values))


def test_metrics_of_constant_groups(spark):
    truth = [0.1 * k for k in range(30)]
    groups = {"truth": ([0.3] * 30, truth), "prediction": (truth, [0.3] * 30), "both": ([0.3] * 30, [0.3] * 30)}
    rows = [(name, y, p) for name, (ys, ps) in groups.items() for y, p in zip(ys, ps)]
    df = spark.createDataFrame(rows, "g string, y double, p double").repartition(7)
    got = {r["g"]: r for r in df.groupBy("g").agg(*stats.regression_aggregates("y", "p")).collect()}
    assert all(r["pearson"] is None for r in got.values())
    assert got["truth"]["r2"] == 0.0 and got["both"]["r2"] == 1.0
    ranks = {r["g"]: r["spearman"] for r in stats.spearman_by(df, ["g"], "y", "p").collect()}
    assert set(ranks.values()) == {None}


def test_ranks_keep_ties_nulls_and_slices_of_large_groups(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=400).round(1), [0.0, -0.0] * 50, [7.0] * 300])
    y = (x + rng.normal(size=800)).round(1)
    rows = [("large", float(a), float(b)) for a, b in zip(x, y)] + [("small", 1.0, 2.0), ("small", 2.0, 5.0), ("small", None, 9.0)]
    rows += [("one", 1.0, 1.0), (None, 1.0, 2.0), (None, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)

    def ranks(v):
        return np.array([(v < a).sum() + ((v == a).sum() + 1) / 2 for a in v])

    expected = {"large": (800, pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1], abs=1e-12)), "small": (2, pytest.approx(1.0)), "one": (1, None)}
    for together in (stats.SORTED_ROWS, 60):
        monkeypatch.setattr(stats, "SORTED_ROWS", together)
        found = {r["g"]: (r["n"], r["spearman"]) for r in stats.spearman_by(df, ["g"], "x", "y").collect()}
        assert found == expected
    assert stats.spearman_by(df.limit(0), ["g"], "x", "y").collect() == []
