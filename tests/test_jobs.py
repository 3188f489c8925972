"""Registered jobs without reference SQL, checked by brute force, laws,
round trips and held-out accuracy on a sample folder."""

from __future__ import annotations

import glob
import json
import math
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from riboframe.operators import linear as L
from riboframe.plans import audit_jobs, model_jobs, runlog_jobs, transcript_jobs
from riboframe.session import output_path

from .test_oracles import duck


def test_ridge_loo_fit_job_matches_brute_force(spark, sample_dir):
    table = model_jobs.ridge_loo_fit_job(spark, sample_dir).toPandas()
    std = model_jobs.standardize_features_job(spark, sample_dir).toPandas()
    x = std[model_jobs.BASIC_FEATURES].to_numpy()
    for t in model_jobs.LOGFC_TARGETS:
        part = table[table["target"] == t].set_index("feature").loc[model_jobs.BASIC_FEATURES]
        alpha = part["alpha"].iloc[0]
        y = std[t].to_numpy()
        z = x - x.mean(0)
        w = np.linalg.solve(z.T @ z + alpha * np.eye(z.shape[1]), z.T @ (y - y.mean()))
        assert part["coef"].to_numpy() == pytest.approx(w, rel=1e-6, abs=1e-9)
        # Exact leave-one-out residuals from the hat matrix.
        xa = np.column_stack([np.ones(len(y)), x])
        pen = alpha * np.eye(xa.shape[1])
        pen[0, 0] = 0.0
        h = xa @ np.linalg.solve(xa.T @ xa + pen, xa.T)
        loo = (y - h @ y) / (1 - np.diag(h))
        r2 = 1 - np.sum(loo ** 2) / np.sum((y - y.mean()) ** 2)
        assert part["loo_r2"].iloc[0] == pytest.approx(r2, rel=1e-6)
        best = max(L.RIDGE_ALPHAS, key=lambda a: _loo_r2(xa, y, a))
        assert alpha == pytest.approx(best)


def _loo_r2(xa, y, alpha):
    pen = alpha * np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    h = xa @ np.linalg.solve(xa.T @ xa + pen, xa.T)
    loo = (y - h @ y) / (1 - np.diag(h))
    return 1 - np.sum(loo ** 2) / np.sum((y - y.mean()) ** 2)


def test_elastic_net_fit_job_optimality(spark, sample_dir):
    table = model_jobs.elastic_net_fit_job(spark, sample_dir).toPandas()
    std = model_jobs.standardize_features_job(spark, sample_dir).toPandas()
    z = std[model_jobs.BASIC_FEATURES].to_numpy()
    n = len(z)
    for t in model_jobs.LOGFC_TARGETS:
        part = table[table["target"] == t].set_index("feature").loc[model_jobs.BASIC_FEATURES]
        a, r = part["alpha"].iloc[0], part["l1_ratio"].iloc[0]
        w = part["coef"].to_numpy()
        y = std[t].to_numpy()
        zc, yc = z - z.mean(0), y - y.mean()
        grad = zc.T @ (yc - zc @ w) / n - a * (1 - r) * w
        for j in range(len(w)):
            if w[j] != 0:
                assert abs(grad[j] - a * r * np.sign(w[j])) < 1e-4
            else:
                assert abs(grad[j]) <= a * r + 1e-4
        assert part["intercept"].iloc[0] == pytest.approx(y.mean() - z.mean(0) @ w, abs=1e-9)


def test_ridge_cross_validation_laws(spark, sample_dir):
    cv = model_jobs.ridge_cross_validation_job(spark, sample_dir).toPandas()
    n = model_jobs.clean_model_matrix_job(spark, sample_dir).count()
    assert len(cv) == 10
    for t, part in cv.groupby("target"):
        assert part["n_test"].sum() == n
        assert sorted(part["fold"]) == [1, 2, 3, 4, 5]
    assert (cv["r2"] <= 1).all() and (cv["rmse"] >= 0).all()
    assert all(any(math.isclose(a, g, rel_tol=1e-12) for g in L.RIDGE_ALPHAS) for a in cv["alpha"])


def test_predict_holdout_beats_the_mean(spark, sample_dir):
    preds = model_jobs.predict_holdout_job(spark, sample_dir).toPandas()
    n = model_jobs.clean_model_matrix_job(spark, sample_dir).count()
    for t, part in preds.groupby("target"):
        assert len(part) == math.ceil(0.2 * n)
        sse = np.sum((part["y_true_test"] - part["y_pred_test"]) ** 2)
        sst = np.sum((part["y_true_test"] - part["y_true_test"].mean()) ** 2)
        assert 1 - sse / sst > 0.0


def test_assign_folds_and_holdout_laws(spark, sample_dir):
    folds = model_jobs.assign_folds_job(spark, sample_dir).toPandas()
    sizes = folds["fold"].value_counts()
    assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == {1, 2, 3, 4, 5}
    again = model_jobs.assign_folds_job(spark, sample_dir).toPandas()
    assert sorted(map(tuple, folds.values)) == sorted(map(tuple, again.values))
    hold = model_jobs.holdout_split_job(spark, sample_dir).toPandas()
    assert hold["is_test"].sum() == math.ceil(0.2 * len(hold))


def test_approximate_profiles(spark, sample_dir):
    con = duck(sample_dir)
    names, seqs = con.sql("select count(distinct Name), count(distinct tx_sequence) "
                          "from te_transcripts").fetchall()[0]
    est = audit_jobs.approx_distinct_sequences_job(spark, sample_dir).first()
    assert abs(est["names_estimate"] - names) <= 0.05 * names
    assert abs(est["sequences_estimate"] - seqs) <= 0.05 * seqs
    q = audit_jobs.length_quantiles_job(spark, sample_dir).collect()
    assert len(q) == 16
    measures = {"seq_length": "length(tx_sequence)::double", "utr5_length": "utr5_length",
                "cds_length": "cds_length", "utr3_length": "utr3_length"}
    for row in q:
        col = measures[row["measure"]]
        values = sorted(v for (v,) in con.sql(
            f"select {col} from te_transcripts where {col} is not null and not isnan({col})").fetchall())
        assert row["n"] == len(values) and row["value"] in values
        lo = values.index(row["value"]) + 1
        hi = len(values) - values[::-1].index(row["value"])
        target = row["p"] * len(values)
        assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_folding_energy_default_scorer(spark, sample_dir):
    out = transcript_jobs.folding_energy_job(spark, sample_dir)
    stats = out.agg(F.count("min_dg_5p60").alias("n"), F.max("min_dg_5p60").alias("hi"),
                    F.min("min_dg_5p60").alias("lo")).first()
    assert stats["n"] > 0 and stats["hi"] <= 0.0 and stats["lo"] > -80.0


def test_export_run_reports_round_trip(spark, sample_dir):
    summaries = runlog_jobs.export_run_reports_job(spark, sample_dir).collect()
    root = output_path(spark, f"run_reports-{transcript_jobs.source_tag(sample_dir)}")
    assert summaries
    for s in summaries:
        folders = glob.glob(f"{root}/feature_subset=*/target_col={s['target_col']}/run_id={s['run_id']}")
        assert len(folders) == 1
        lines = [json.loads(x) for p in glob.glob(f"{folders[0]}/artifact=summary/part-*")
                 for x in open(p)]
        assert len(lines) == 1 and lines[0]["run_id"] == s["run_id"]
        preds = [x for p in glob.glob(f"{folders[0]}/artifact=predictions/part-*") for x in open(p)]
        want = duckdb.sql(f"select count(*) from (select distinct run_id, Name, repeat_no, fold "
                          f"from read_parquet('{sample_dir}/model_predictions.parquet') "
                          f"where run_id = {s['run_id']})").fetchall()[0][0]
        assert len(preds) == want


def test_report_of_a_run_replaces_all_its_artifacts(spark, sample_dir):
    run = runlog_jobs.rank_candidates_job(spark, sample_dir).first()["run_id"]
    folder = tempfile.mkdtemp(prefix="runs-")
    for name in ("model_runs", "model_predictions", "search_trials", "tree_splits"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").filter(f"run_id = {run}").write.parquet(f"{folder}/{name}.parquet")
    reports = f"{output_path(spark, 'run_reports-' + transcript_jobs.source_tag(folder))}/*/*/run_id={run}"
    schema = "Name string, run_id long"
    before = runlog_jobs.export_run_reports_job(spark, folder).collect()
    assert spark.read.schema(schema).json(f"{reports}/artifact=predictions").count() >= before[0]["n_test"] > 0
    empty = spark.read.parquet(f"{sample_dir}/model_predictions.parquet").filter("false")
    empty.write.mode("overwrite").parquet(f"{folder}/model_predictions.parquet")
    again = runlog_jobs.export_run_reports_job(spark, folder).collect()
    assert [r["n_test"] for r in again] == [0]
    assert spark.read.schema(schema).json(f"{reports}/artifact=predictions").count() == 0
    assert spark.read.schema(schema).json(f"{reports}/artifact=summary").count() == 1


def test_sources_with_equal_run_ids_keep_their_own_tables(spark, sample_dir, odd_dir):
    first = runlog_jobs.latest_predictions_job(spark, sample_dir)
    rows = first.count()
    runlog_jobs.latest_predictions_job(spark, odd_dir).count()
    assert first.count() == rows


def test_leaderboard_is_written_sorted(spark, sample_dir):
    board = runlog_jobs.leaderboard_job(spark, sample_dir).collect()
    keys = [(r["target_col"], -(r["test_r2"] if r["test_r2"] is not None else -1e300))
            for r in board]
    assert keys == sorted(keys)
