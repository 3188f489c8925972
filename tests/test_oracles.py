"""Every query that has reference SQL returns what the SQL returns on DuckDB,
on a sample folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import duckdb
import pytest

from riboframe.plans import audit_jobs, model_jobs, preset_jobs, runlog_jobs, transcript_jobs
from riboframe.plans.oracles import oracle_queries
from riboframe.streaming import length_stream

from .compare import same_rows

TABLES = ["te_transcripts", "model_predictions", "model_runs", "fold_fits", "run_coefficients",
          "search_trials", "tree_splits", "te_replicates"]

JOBS = {
    "null_counts": audit_jobs.null_counts_job,
    "duplicate_keys": audit_jobs.duplicate_keys_job,
    "numeric_ranges": audit_jobs.numeric_ranges_job,
    "key_parity": audit_jobs.key_parity_job,
    "check_fraction_sums": audit_jobs.check_fraction_sums_job,
    "check_composition_sums": audit_jobs.check_composition_sums_job,
    "check_wobble_sums": audit_jobs.check_wobble_sums_job,
    "check_reading_frame": audit_jobs.check_reading_frame_job,
    "check_kmer_sums": audit_jobs.check_kmer_sums_job,
    "infinity_report": audit_jobs.infinity_report_job,
    "target_stats": audit_jobs.target_stats_job,
    "table_shapes": audit_jobs.table_shapes_job,
    "column_collisions": audit_jobs.column_collisions_job,
    "latest_predictions": runlog_jobs.latest_predictions_job,
    "fold_regression_metrics": runlog_jobs.fold_regression_metrics_job,
    "spearman_correlation": runlog_jobs.spearman_correlation_job,
    "holdout_metrics": runlog_jobs.holdout_metrics_job,
    "cv_summary": runlog_jobs.cv_summary_job,
    "null_rmse_reduction": runlog_jobs.null_rmse_reduction_job,
    "regularization_summary": runlog_jobs.regularization_summary_job,
    "coefficient_importance": runlog_jobs.coefficient_importance_job,
    "top_features": runlog_jobs.top_features_job,
    "tree_importance": runlog_jobs.tree_importance_job,
    "rank_candidates": runlog_jobs.rank_candidates_job,
    "leaderboard": runlog_jobs.leaderboard_job,
    "run_timing_summary": runlog_jobs.run_timing_summary_job,
    "export_run_reports": runlog_jobs.export_run_reports_job,
    "run_head_to_head": runlog_jobs.run_head_to_head_job,
    "transcript_consensus": runlog_jobs.transcript_consensus_job,
    "noise_ceiling": runlog_jobs.noise_ceiling_job,
    "responder_profile": preset_jobs.responder_profile_job,
    "resolve_feature_sets": runlog_jobs.resolve_feature_sets_job,
    "ingest_transcripts": transcript_jobs.ingest_transcripts_job,
    "latest_transcripts": transcript_jobs.latest_transcripts_job,
    "incomplete_rows": transcript_jobs.incomplete_rows_job,
    "drop_duplicate_rows": transcript_jobs.drop_duplicate_rows_job,
    "split_regions": transcript_jobs.split_regions_job,
    "normalize_sequences": transcript_jobs.normalize_sequences_job,
    "te_targets": transcript_jobs.te_targets_job,
    "length_features": transcript_jobs.length_features_job,
    "nucleotide_composition": transcript_jobs.nucleotide_composition_job,
    "wobble_composition": transcript_jobs.wobble_composition_job,
    "codon_aa_frequencies": transcript_jobs.codon_aa_frequencies_job,
    "kozak_onehot": transcript_jobs.kozak_onehot_job,
    "dicodon_density": transcript_jobs.dicodon_density_job,
    "dicodon_pair_counts": transcript_jobs.dicodon_pair_counts_job,
    "kmer_counts_long": transcript_jobs.kmer_counts_long_job,
    "codon_usage_totals": transcript_jobs.codon_usage_totals_job,
    "fold_windows": transcript_jobs.fold_windows_job,
    "merge_length_composition": transcript_jobs.merge_length_composition_job,
    "clean_model_matrix": model_jobs.clean_model_matrix_job,
    "impute_median": model_jobs.impute_median_job,
    "standardize_features": model_jobs.standardize_features_job,
    "tail_split": model_jobs.tail_split_job,
    "feature_target_correlation": model_jobs.feature_target_correlation_job,
    "ridge_loo_fit": model_jobs.ridge_loo_fit_job,
    "incremental_length_features": length_stream.incremental_length_features,
}

ORACLES = oracle_queries()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    got_df = JOBS[name](spark, data)
    got = [tuple(r) for r in got_df.collect()]
    con = duck(data)
    rel = con.sql(ORACLES[name])
    want = rel.fetchall()
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in rel.columns]
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {folder}: {why}"
