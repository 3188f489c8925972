"""Jobs over the logs of model runs: metrics, summaries, rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.operators import presets, run_comparison, runlogs
from riboframe.plans.transcript_jobs import source_tag
from riboframe.session import fresh_output_path, output_path, write_and_reload
from riboframe.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


FILES_PER_RUN = 16


def _write_by_run(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by run, replacing only the partitions present in ``df``.

    The rows of a run are gathered first, in a few parts so that a large run is
    no heavy task; otherwise every task would write a file for every run.
    """
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in partition_by]), F.lit(FILES_PER_RUN))
    (df.repartition(*partition_by, part).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .format(fmt)
     .save(path))


def latest_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed predictions, written partitioned by run (runs present are replaced)."""
    predictions = _t(spark, data_dir, "model_predictions")
    latest = runlogs.latest_predictions(predictions)
    path = output_path(spark, f"latest_predictions-{source_tag(data_dir)}")
    _write_by_run(latest, path, ["run_id"])
    runs = predictions.select("run_id").distinct()
    written = spark.read.schema(latest.schema).parquet(path).join(runs, "run_id", "left_semi")
    return written.select(*runlogs.PREDICTION_COLUMNS)


def fold_regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.fold_regression_metrics(_t(spark, data_dir, "model_predictions"))


def spearman_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.spearman_correlation(_t(spark, data_dir, "model_predictions"))


def holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.holdout_metrics(_t(spark, data_dir, "model_predictions"),
                                   _t(spark, data_dir, "model_runs"))


def cv_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.cv_summary(_t(spark, data_dir, "model_predictions"),
                              _t(spark, data_dir, "model_runs"))


def null_rmse_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.null_rmse_reduction(_t(spark, data_dir, "model_predictions"),
                                       _t(spark, data_dir, "model_runs"))


def regularization_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.regularization_summary(_t(spark, data_dir, "fold_fits"),
                                          _t(spark, data_dir, "model_runs"))


def coefficient_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.coefficient_importance(_t(spark, data_dir, "run_coefficients"))


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.top_features(_t(spark, data_dir, "run_coefficients"), 10)


def tree_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.tree_importance(_t(spark, data_dir, "tree_splits"))


def rank_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.rank_candidates(_t(spark, data_dir, "search_trials"))


def leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard, written sorted by target and descending test R^2."""
    board = runlogs.leaderboard(_t(spark, data_dir, "model_runs"),
                                _t(spark, data_dir, "model_predictions"),
                                _t(spark, data_dir, "search_trials"))
    path = fresh_output_path(spark, "leaderboard")
    (board.orderBy(F.asc("target_col"), F.desc_nulls_last("test_r2"), F.asc("run_id"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def run_timing_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.run_timing_summary(_t(spark, data_dir, "fold_fits"),
                                      _t(spark, data_dir, "model_runs"))


def resolve_feature_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature columns of every preset that ``model_runs`` names."""
    names = (_t(spark, data_dir, "model_runs").select(F.col("feature_subset").alias("feature_set"))
             .filter(F.col("feature_set").isNotNull()).distinct())
    catalogue = spark.createDataFrame(presets.preset_rows(),
                                      "feature_set string, position int, feature string")
    return names.join(catalogue, "feature_set").select("feature_set", "position", "feature")


def export_run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished boosted-tree run, a report folder under
    ``<out>/run_reports-<source>/feature_subset=<set>/target_col=<target>/run_id=<id>/``
    holding ``artifact=predictions``, ``artifact=search``,
    ``artifact=importance`` and ``artifact=summary`` as JSON lines.

    Every artifact is written in one job with dynamic partition overwrite. An
    artifact without rows is written as an empty line, which JSON readers skip,
    so that no rows of an earlier report of the run remain.
    """
    runs = _t(spark, data_dir, "model_runs")
    predictions = _t(spark, data_dir, "model_predictions")
    trials = _t(spark, data_dir, "search_trials")
    splits = _t(spark, data_dir, "tree_splits")
    summaries = runlogs.run_summaries(runs, predictions, trials)
    keys = runlogs.finished_tree_runs(runs).select("run_id", "feature_subset", "target_col")

    def artifact(df: DataFrame, name: str, source: DataFrame) -> DataFrame:
        """The rows of ``df`` as JSON, and an empty line for runs that ``source`` lacks."""
        place = ["feature_subset", "target_col", "run_id", F.lit(name).alias("artifact")]
        value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "run_id"]))
        absent = keys.join(source.select("run_id").distinct(), "run_id", "left_anti")
        found = df.join(keys, "run_id").select(*place, value.alias("value"))
        return found.unionByName(absent.select(*place, F.lit("").alias("value")))

    reports = (artifact(runlogs.latest_predictions(predictions), "predictions", predictions)
               .unionByName(artifact(runlogs.rank_candidates(trials), "search", trials))
               .unionByName(artifact(runlogs.tree_importance(splits), "importance", splits))
               .unionByName(summaries.select(
                   "feature_subset", "target_col", "run_id", F.lit("summary").alias("artifact"),
                   F.to_json(F.struct(*[F.col(c) for c in summaries.columns
                                        if c != "feature_subset"])).alias("value"))))
    path = output_path(spark, f"run_reports-{source_tag(data_dir)}")
    _write_by_run(reports, path, ["feature_subset", "target_col", "run_id", "artifact"], "text")
    return summaries.drop("feature_subset")


def run_head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two runs of one condition, compared on the transcripts both predicted."""
    return run_comparison.run_head_to_head(_t(spark, data_dir, "model_predictions"), _t(spark, data_dir, "model_runs"))


def transcript_consensus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all runs together predict for each transcript, and how far they are off."""
    return run_comparison.transcript_consensus(_t(spark, data_dir, "model_predictions"), _t(spark, data_dir, "model_runs"))


def noise_ceiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained response of each run against what measurement noise leaves to explain; the noise
    of each transcript is written next to it."""
    noise = write_and_reload(run_comparison.replicate_noise(_t(spark, data_dir, "te_replicates")),
                             fresh_output_path(spark, "replicate_noise"))
    return run_comparison.noise_ceiling(_t(spark, data_dir, "model_predictions"), _t(spark, data_dir, "model_runs"), noise)
