"""Analysis of the logs that model runs write.

Model runs leave predictions, fold fits, coefficients, search trials and the
split nodes of their final trees.  The operators here turn those logs into
metrics, summaries and rankings.  All of them are aggregations:

* Per-group metrics use aggregates that combine map-side, so a run that holds
  a large share of all predictions is reduced in many tasks before its
  partial results meet.
* Rankings are windows over groups whose size is bounded by the number of
  features or candidates of one run, never by the number of predictions.
* Spearman correlation needs ranks over a whole group; a large group is ranked
  in slices of its values (``functions.stats.average_ranks``), so it is spread
  over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riboframe.functions.stats import (
    finite,
    join_small,
    regression_aggregates,
    spearman_by,
)

PREDICTION_KEY = ["run_id", "Name", "repeat_no", "fold"]
PREDICTION_COLUMNS = ["pred_id", "run_id", "Name", "repeat_no", "fold", "y_true_test",
                      "y_pred_test", "scored_at"]
FOLD_KEY = ["run_id", "repeat_no", "fold"]


# ---------------------------------------------------------------- predictions

def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per (run, Name, repeat, fold): the latest ``scored_at``,
    ties broken by the highest ``pred_id``.

    A retried task rewrites its predictions with a new ``pred_id`` and a later
    time stamp.  ``max`` over a struct led by the time stamp picks the winner
    with a partial aggregate, so no group is ever sorted.
    """
    winner = F.max(F.struct(
        F.col("scored_at"), F.col("pred_id"), F.col("y_true_test"), F.col("y_pred_test")))
    collapsed = predictions.groupBy(*PREDICTION_KEY).agg(winner.alias("_w"))
    return collapsed.select(
        F.col("_w.pred_id").alias("pred_id"), "run_id", "Name", "repeat_no", "fold",
        F.col("_w.y_true_test").alias("y_true_test"),
        F.col("_w.y_pred_test").alias("y_pred_test"),
        F.col("_w.scored_at").alias("scored_at"),
    )


def scorable_predictions(predictions: DataFrame) -> DataFrame:
    """Collapsed predictions whose truth and prediction are both finite."""
    latest = latest_predictions(predictions)
    return latest.filter(finite(F.col("y_true_test")) & finite(F.col("y_pred_test")))


def fold_regression_metrics(predictions: DataFrame) -> DataFrame:
    """n, R^2, RMSE, MAE and Pearson r per (run, repeat, fold)."""
    scored = scorable_predictions(predictions)
    return scored.groupBy(*FOLD_KEY).agg(*regression_aggregates()).select(
        "run_id", "repeat_no", "fold", F.col("n").cast("bigint").alias("n"),
        "r2", "rmse", "mae", "pearson")


def spearman_correlation(predictions: DataFrame) -> DataFrame:
    """Spearman rank correlation of truth and prediction per (run, repeat, fold)."""
    scored = scorable_predictions(predictions)
    out = spearman_by(scored, FOLD_KEY, "y_true_test", "y_pred_test")
    return out.select(*FOLD_KEY, F.col("n").cast("bigint").alias("n"), "spearman")


def _runs_with_split(runs: DataFrame, split: str) -> DataFrame:
    return runs.filter(F.col("split") == split).select("run_id").distinct()


def holdout_metrics(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Test-set metrics of every hold-out run over all of its predictions."""
    holdout = _runs_with_split(runs, "holdout20")
    scored = join_small(scorable_predictions(predictions), holdout, "run_id", "left_semi")
    metrics = scored.groupBy("run_id").agg(*regression_aggregates())
    ranks = spearman_by(scored, ["run_id"], "y_true_test", "y_pred_test").select(
        "run_id", "spearman")
    return metrics.join(ranks, "run_id", "left").select(
        "run_id", F.col("n").cast("bigint").alias("n_test"), "r2", "rmse", "mae", "pearson",
        "spearman")


def cv_fold_metrics(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Fold metrics of the cross-validated (``cv5``) runs only."""
    cv = _runs_with_split(runs, "cv5")
    return join_small(fold_regression_metrics(predictions), cv, "run_id", "left_semi")


def cv_summary(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean and sample sd across folds (and repeats) of R^2, Pearson and RMSE per run."""
    folds = cv_fold_metrics(predictions, runs)
    return folds.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.avg("r2").alias("mean_r2"), F.stddev_samp("r2").alias("sd_r2"),
        F.avg("pearson").alias("mean_pearson"), F.stddev_samp("pearson").alias("sd_pearson"),
        F.avg("rmse").alias("mean_rmse"), F.stddev_samp("rmse").alias("sd_rmse"),
    )


def null_rmse_reduction(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per cross-validated run and repeat: the mean predictor's RMSE (population
    sd of the truth), the mean fold RMSE and the percent reduction."""
    cv = _runs_with_split(runs, "cv5")
    scored = join_small(scorable_predictions(predictions), cv, "run_id", "left_semi")
    null = scored.groupBy("run_id", "repeat_no").agg(
        F.when(F.min("y_true_test") == F.max("y_true_test"), F.lit(0.0))
        .otherwise(F.stddev_pop("y_true_test")).alias("null_rmse"))
    folds = scored.groupBy(*FOLD_KEY).agg(F.sqrt(F.avg(
        (F.col("y_true_test") - F.col("y_pred_test")) ** 2)).alias("rmse"))
    mean = folds.groupBy("run_id", "repeat_no").agg(F.avg("rmse").alias("mean_rmse"))
    joined = null.join(mean, ["run_id", "repeat_no"])
    return joined.select(
        "run_id", "repeat_no", "null_rmse", "mean_rmse",
        F.when(F.col("null_rmse") != 0,
               F.lit(100.0) * (F.lit(1.0) - F.col("mean_rmse") / F.col("null_rmse")))
        .alias("reduction_pct"))


# ---------------------------------------------------------------- fits and coefficients

def regularization_summary(fold_fits: DataFrame, runs: DataFrame) -> DataFrame:
    """Chosen penalties of the linear runs across folds."""
    linear = runs.filter(F.col("model_name").isin("ridge", "elasticnet")).select(
        "run_id", "n_features")
    fits = join_small(fold_fits.filter(F.col("alpha").isNotNull() & ~F.isnan("alpha")),
                      linear, "run_id")
    l1 = F.nanvl(F.col("l1_ratio"), F.lit(None).cast("double"))
    agg = fits.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fits"),
        F.avg("alpha").alias("mean_alpha"),
        F.min("alpha").alias("min_alpha"),
        F.max("alpha").alias("max_alpha"),
        F.avg(l1).alias("mean_l1_ratio"),
        F.stddev_samp(l1).alias("sd_l1_ratio"),
        F.avg("n_nonzero").alias("mean_nonzero"),
        F.stddev_samp("n_nonzero").alias("sd_nonzero"),
        F.first("n_features").alias("n_features"),
    )
    return agg.select(
        "run_id", "fits", "mean_alpha", "min_alpha", "max_alpha",
        F.when(F.col("min_alpha") > 0, F.log10(F.col("max_alpha") / F.col("min_alpha")))
        .alias("log10_range"),
        "mean_l1_ratio", "sd_l1_ratio",
        (F.lit(100.0) * F.col("mean_l1_ratio")).alias("l1_pct"),
        (F.lit(100.0) - F.lit(100.0) * F.col("mean_l1_ratio")).alias("l2_pct"),
        "mean_nonzero", "sd_nonzero",
        F.when(F.col("n_features") > 0,
               F.lit(100.0) * F.col("mean_nonzero") / F.col("n_features")).alias("retained_pct"),
    )


def coefficient_importance(coefficients: DataFrame) -> DataFrame:
    """Fold mean of ``coef * feature_std`` per run and feature, with the run's
    count of features whose importance is not zero."""
    per_feature = coefficients.groupBy("run_id", "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("folds"),
        F.avg(F.col("coef") * F.col("feature_std")).alias("importance"))
    per_run = per_feature.groupBy("run_id").agg(
        F.count_if(F.col("importance") != 0).cast("bigint").alias("run_nonzero"))
    return join_small(per_feature, per_run, "run_id").select(
        "run_id", "feature", "folds", "importance", "run_nonzero")


def top_features(coefficients: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` features per run by absolute importance (ties by name)."""
    imp = coefficient_importance(coefficients)
    order = Window.partitionBy("run_id").orderBy(F.desc(F.abs("importance")), F.asc("feature"))
    ranked = imp.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select(
        "run_id", F.col("rank").cast("int").alias("rank"), "feature", "importance",
        F.when(F.col("importance") > 0, F.lit("positive")).otherwise(F.lit("negative"))
        .alias("direction"))


def tree_importance(splits: DataFrame) -> DataFrame:
    """Split count and total gain per run and feature, ranked within the run."""
    per_feature = splits.groupBy("run_id", "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("splits"),
        F.sum("gain").alias("total_gain"))
    order = Window.partitionBy("run_id").orderBy(
        F.desc("splits"), F.desc("total_gain"), F.asc("feature"))
    return per_feature.select(
        "run_id", "feature", "splits", "total_gain",
        F.row_number().over(order).cast("int").alias("rank"))


# ---------------------------------------------------------------- searches and runs

def rank_candidates(trials: DataFrame) -> DataFrame:
    """One row per search candidate with per-split score statistics and its rank.

    A candidate with a failed split (null ``test_r2``) has no mean score and
    ranks after all scored candidates; equal means share the lowest rank.
    """
    test = F.nanvl(F.col("test_r2"), F.lit(None).cast("double"))
    agg = trials.groupBy("run_id", "candidate").agg(
        F.min("params").alias("params"),
        F.count(F.lit(1)).cast("bigint").alias("splits"),
        F.count_if(test.isNull()).alias("_failed"),
        F.avg(test).alias("_mean_test"),
        F.stddev_pop(test).alias("_std_test"),
        F.avg("train_r2").alias("mean_train_r2"),
        F.stddev_pop("train_r2").alias("std_train_r2"),
        F.avg("fit_seconds").alias("mean_fit_seconds"),
    )
    scored = agg.select(
        "run_id", "candidate", "params", "splits",
        F.when(F.col("_failed") == 0, F.col("_mean_test")).alias("mean_test_r2"),
        F.when(F.col("_failed") == 0, F.col("_std_test")).alias("std_test_r2"),
        "mean_train_r2", "std_train_r2", "mean_fit_seconds")
    order = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("mean_test_r2"))
    return scored.withColumn("rank_test_score", F.rank().over(order).cast("int")).select(
        "run_id", F.col("candidate").cast("int").alias("candidate"), "params", "splits",
        "mean_test_r2", "std_test_r2", "mean_train_r2", "std_train_r2", "mean_fit_seconds",
        "rank_test_score")


def finished_tree_runs(runs: DataFrame) -> DataFrame:
    return runs.filter((F.col("model_name") == "lgbm") & F.col("finished_at").isNotNull())


def best_search_scores(trials: DataFrame) -> DataFrame:
    return rank_candidates(trials).groupBy("run_id").agg(
        F.max("mean_test_r2").alias("best_cv_r2"))


def leaderboard(runs: DataFrame, predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """One row per finished boosted-tree run: best search score, hold-out
    metrics and chosen parameters, ranked within each target."""
    tree_runs = finished_tree_runs(runs)
    metrics = holdout_metrics(predictions, runs)
    board = (tree_runs
             .join(best_search_scores(trials), "run_id", "left")
             .join(metrics, "run_id", "left"))
    order = Window.partitionBy("target_col").orderBy(F.desc_nulls_last("r2"), F.asc("run_id"))
    return board.select(
        "run_id", "feature_subset", "model_name", "target_col",
        F.col("n_features").cast("int").alias("n_features"),
        "best_cv_r2",
        F.col("r2").alias("test_r2"), F.col("rmse").alias("test_rmse"),
        F.col("mae").alias("test_mae"), F.col("pearson").alias("pearson_r"),
        F.col("spearman").alias("spearman_r"),
        "best_params",
        F.row_number().over(order).cast("int").alias("board_rank"))


def run_summaries(runs: DataFrame, predictions: DataFrame, trials: DataFrame) -> DataFrame:
    """The JSON summary of every finished boosted-tree run as a row."""
    tree_runs = finished_tree_runs(runs)
    metrics = holdout_metrics(predictions, runs)
    joined = (tree_runs
              .join(best_search_scores(trials), "run_id", "left")
              .join(metrics, "run_id", "left"))
    return joined.select(
        "run_id", "target_col", F.col("n_features").cast("int").alias("n_features"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        "best_params", "best_cv_r2",
        F.struct(F.col("r2").alias("r2"), F.col("rmse").alias("rmse"),
                 F.col("mae").alias("mae")).alias("test_metrics"),
        "feature_subset")


def run_timing_summary(fold_fits: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit-time totals per run.  Sums are taken in decimal arithmetic so that
    half-even rounding acts on the exact decimal total."""
    seconds = F.col("fit_seconds").cast("decimal(30,9)")
    agg = fold_fits.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fits"),
        F.sum(seconds).alias("_total"),
        F.max("fit_seconds").alias("max_fold_time_s"))
    names = runs.select("run_id", "model_name", "feature_subset")
    joined = join_small(agg, names, "run_id", "left")
    return joined.select(
        "run_id", "model_name", "feature_subset", "fits",
        F.bround(F.col("_total"), 2).cast("double").alias("total_time_s"),
        F.bround(F.col("_total") / F.col("fits"), 3).cast("double").alias("mean_fold_time_s"),
        "max_fold_time_s")


__all__ = [
    "latest_predictions", "scorable_predictions", "fold_regression_metrics",
    "spearman_correlation", "holdout_metrics", "cv_summary", "null_rmse_reduction",
    "regularization_summary", "coefficient_importance", "top_features", "tree_importance",
    "rank_candidates", "leaderboard", "run_summaries", "run_timing_summary",
]
