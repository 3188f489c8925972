"""Models and comparisons over packed features, against direct calculations on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riboframe.operators import features as feat
from riboframe.operators import linear as L
from riboframe.operators import redundancy
from riboframe.operators.packed import FEATURES, features_as_bytes, named_features, packed_features, positions
from riboframe.operators.preset_ridge import fit_ridge, held_out_predictions
from riboframe.operators.presets import preset_features
from riboframe.operators.redundancy import redundant_features
from riboframe.sources.tables import read_table
from riboframe.sources.transcripts import complete_rows, with_region_bounds

TARGETS = ["a", "b"]
PRESETS = {p: preset_features(p) for p in ("basic", "elongation", "full")}


def made_up_rows(n: int = 90, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer rows than features, with constant, repeated, collinear and missing ones."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURES))) * rng.uniform(0.001, 5, len(FEATURES)) + 3
    x[:, 50] = 7.0
    x[:, 60] = x[:, 61] * 2
    x[:, 70] = x[:, 71:74].sum(1)
    x[:5, positions(["min_dg_5p60"])] = np.nan
    y = np.column_stack([x[:, positions(["utr5_A_pct", "tx_length"])].sum(1) + rng.normal(size=n), rng.normal(size=n)])
    return x, y, np.arange(n) % 5 + 1


def table(spark, x, y, fold):
    rows = [(int(f), [None if np.isnan(v) else float(v) for v in r], float(t[0]), float(t[1])) for r, t, f in zip(x, y, fold)]
    return spark.createDataFrame(rows, "fold int, features array<double>, a double, b double").repartition(3).cache()


def test_packed_features_equal_the_feature_tables(spark, sample_dir):
    sheet = read_table(spark, sample_dir, "te_transcripts").where("Name < 'TRX000000000150'").dropDuplicates(["Name"])
    rows = packed_features(with_region_bounds(complete_rows(sheet)), ["Name"]).collect()
    got = {r["Name"]: dict(zip(FEATURES, r["features"])) for r in rows}
    assert len(got) > 50 and all(len(r["features"]) == len(FEATURES) for r in rows)
    for family in (feat.length_features, feat.nucleotide_composition, feat.wobble_composition, feat.codon_aa_frequencies,
                   feat.kmer_frequencies, feat.kozak_onehot, feat.dicodon_density):
        seen = 0
        for r in family(sheet).collect():
            if r["Name"] in got:
                seen += 1
                assert {k: got[r["Name"]][k] for k in r.asDict() if k != "Name"} == {k: v for k, v in r.asDict().items() if k != "Name"}
        assert seen > 50


def test_named_features_equal_packed_ones_without_counting_words(spark, sample_dir):
    sheet = read_table(spark, sample_dir, "te_transcripts").where("Name < 'TRX000000000150'").dropDuplicates(["Name"])
    base = with_region_bounds(complete_rows(sheet))
    names = ["utr3_fraction", *preset_features("elongation_dicodon"), "utr5_A_pct"]
    found = named_features(base, ["Name"], names)
    packed = {r["Name"]: [r["features"][i] for i in positions(names)] for r in packed_features(base, ["Name"]).collect()}
    assert {r["Name"]: list(r)[1:] for r in found.collect()} == packed and found.columns == ["Name", *names]
    assert "_kmers" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_models_are_the_same_on_features_stored_as_bytes(spark):
    rows = table(spark, *made_up_rows())
    stored = features_as_bytes(rows)
    assert dict(stored.dtypes)["features"] == "binary"
    one, other = [fit_ridge(r, {"elongation": PRESETS["elongation"]}, TARGETS, [2])["elongation", 2] for r in (rows, stored)]
    assert one.n == other.n and np.allclose(one.coef, other.coef, atol=1e-12) and (one.alpha == other.alpha).all()


def test_features_are_packed_with_two_calls_to_python_a_batch(spark, sample_dir):
    base = with_region_bounds(complete_rows(read_table(spark, sample_dir, "te_transcripts")))
    plan = features_as_bytes(packed_features(base, ["Name"], energies=False))._jdf.queryExecution().executedPlan().toString()
    # Dicodon densities are rounded before they are packed; all other counts are made while packing.
    assert plan.split("== Initial Plan ==")[-1].count("ArrowEvalPython") == 2


def test_folds_that_are_never_held_out_share_their_sums(spark):
    x, y, fold = made_up_rows()
    preset = {"basic": PRESETS["basic"]}
    several, single = [fit_ridge(table(spark, x, y, f), preset, TARGETS, [2])["basic", 2] for f in (fold, np.where(fold == 2, 2, 1))]
    assert several.n == single.n == 72 and np.allclose(several.coef, single.coef, atol=1e-12)


def direct_ridge(x, y, alpha):
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(0), 1)
    z = (x - x.mean(0)) / scale
    coef = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    return lambda new: (new - x.mean(0)) / scale @ coef + y.mean(), z


def test_ridge_equals_refitting_without_each_row(spark):
    x, y, fold = made_up_rows()
    rows = table(spark, x, y, fold)
    alphas = np.array([0.5, 20.0, 900.0])
    models = fit_ridge(rows, PRESETS, TARGETS, [1, 2, 3, 4, 5], alphas)
    predictions = {(r["preset"], r["target"], r["fold"], round(r["y_true_test"], 9)): r["y_pred_test"]
                   for r in held_out_predictions(rows, PRESETS, TARGETS, models).collect()}
    for preset in ("basic", "elongation", "full"):
        columns = positions(PRESETS[preset])
        usable = np.isfinite(x[:, columns]).all(1)
        train, test = usable & (fold != 2), usable & (fold == 2)
        for j, target in enumerate(TARGETS):
            xs, ys = x[train][:, columns], y[train, j]
            errors = []
            for alpha in alphas:
                _, z = direct_ridge(xs, ys, alpha)
                squares = 0.0
                for i in range(len(ys)):
                    keep = np.arange(len(ys)) != i
                    a = z[keep] - z[keep].mean(0)
                    # The row space is smaller than the feature space.
                    w = a.T @ np.linalg.solve(a @ a.T + alpha * np.eye(len(a)), ys[keep] - ys[keep].mean())
                    squares += (ys[i] - ys[keep].mean() - (z[i] - z[keep].mean(0)) @ w) ** 2
                errors.append(squares)
            model = models[preset, 2]
            assert model.alpha[j] == alphas[int(np.argmin(errors))]
            assert model.loo_r2[j] == pytest.approx(1 - min(errors) / ((ys - ys.mean()) ** 2).sum(), abs=1e-7)
            predict, _ = direct_ridge(xs, ys, model.alpha[j])
            expected = predict(x[test][:, columns])
            got = [predictions[preset, target, 2, round(t, 9)] for t in y[test, j]]
            assert np.allclose(got, expected, atol=1e-6)


def test_held_out_targets_never_change_their_own_predictions(spark):
    x, y, fold = made_up_rows()
    changed = np.where(fold[:, None] == 3, y * -5 + 100, y)
    found = []
    for targets in (y, changed):
        rows = table(spark, x, targets, fold)
        models = fit_ridge(rows, {"full": PRESETS["full"]}, TARGETS, [3])
        kept = held_out_predictions(rows, {"full": PRESETS["full"]}, TARGETS, models).orderBy("target", "y_pred_test")
        found.append([r["y_pred_test"] for r in kept.collect()])
    assert len(found[0]) == 2 * 17 and np.allclose(*found, atol=1e-9)


def test_ridge_on_constant_targets_and_few_rows(spark):
    x, y, fold = made_up_rows()
    constant = np.column_stack([np.full(len(y), 1.3), y[:, 0]])
    models = fit_ridge(table(spark, x, constant, fold), {"basic": PRESETS["basic"]}, TARGETS, [0])
    assert models["basic", 0].loo_r2[0] == 1 and not models["basic", 0].coef[:, 0].any()
    assert models["basic", 0].alpha[0] == L.RIDGE_ALPHAS[0] and models["basic", 0].intercept[0] == pytest.approx(1.3)
    one = table(spark, x[:1], y[:1], fold[:1])
    assert fit_ridge(one, {"basic": PRESETS["basic"]}, TARGETS, [1]) == {}
    assert fit_ridge(one.limit(0), {"basic": PRESETS["basic"]}, TARGETS, [0]) == {}
    assert np.isnan(fit_ridge(one, {"basic": PRESETS["basic"]}, TARGETS, [0])["basic", 0].loo_r2).all()


def test_redundant_features_equal_pairwise_correlations(spark):
    x, y, fold = made_up_rows(40, 1)
    x[:, 100:103] = x[:, [100]] * [1, -2, 1] + np.random.default_rng(3).normal(size=(40, 3)) * [0, 0, 0.2 * x[:, 100].std()]
    x[3:9, 101] = np.nan
    apart = ("min_dg_startCentered60",)
    x[:, 1] = x[:, 200]
    got = redundant_features(table(spark, x, y, fold), apart=apart).collect()
    assert [r["feature"] for r in got] == FEATURES
    for i in (0, 1, 2, 50, 60, 61, 70, 100, 101, 102, 200, 900):
        best, expected = -1.0, (None, None)
        for j in range(len(FEATURES)):
            both = np.isfinite(x[:, i]) & np.isfinite(x[:, j])
            if j in (i, 1) or np.ptp(x[both, i]) == 0 or np.ptp(x[both, j]) == 0:
                continue
            r = np.corrcoef(x[both, i], x[both, j])[0, 1]
            if abs(r) > best + 1e-9:
                best, expected = abs(r), (FEATURES[j], r)
        assert got[i]["nearest"] == expected[0]
        assert got[i]["pearson"] == (None if expected[1] is None else pytest.approx(expected[1], abs=1e-9))
    members = {r["feature"]: (r["group_feature"], r["group_size"]) for r in got}
    assert {members[FEATURES[i]] for i in (100, 101, 102)} == {(FEATURES[100], 3)}
    assert members[FEATURES[60]] == members[FEATURES[61]] == (FEATURES[60], 2)
    assert members[FEATURES[1]] == (FEATURES[1], 1) and members[FEATURES[200]] == (FEATURES[200], 1)
    assert members[FEATURES[50]] == (FEATURES[50], 1)
    empty = redundant_features(table(spark, x, y, fold).where(F.col("fold") > 9))
    assert {(r["nearest"], r["group_size"]) for r in empty.collect()} == {(None, 1)}


def test_few_rows_make_few_sums_of_all_pairs(spark, monkeypatch):
    x, y, fold = made_up_rows(40, 1)
    x[3:9, 101] = np.nan
    rows, tasks, summed = table(spark, x, y, fold).repartition(7), [], redundancy.summed_products
    monkeypatch.setattr(redundancy, "summed_products", lambda r, products: tasks.append(r.rdd.getNumPartitions()) or summed(r, products))
    found = []
    for together in (redundancy.SUMMED, 15):
        monkeypatch.setattr(redundancy, "SUMMED", together)
        found.append([(r["nearest"], r["group_feature"]) for r in redundant_features(rows).collect()])
    assert tasks == [1, 3] and found[0] == found[1]
