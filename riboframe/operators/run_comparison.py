"""Comparing model runs on the transcripts they predicted.

Predictions of a run for one transcript (repeats and folds) are averaged first, so what follows has
one small row per run and transcript. Runs are then compared within a transcript's list of runs: the
list is as long as there are runs, and pairs of runs are summed up before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riboframe.functions.stats import finite, join_small, regression_aggregates
from riboframe.operators.runlogs import scorable_predictions

CONDITIONS = ("eIF3d", "eIF4e")


def run_conditions(runs: DataFrame) -> DataFrame:
    """``run_id``, the ``condition`` that its target belongs to, and the ``sign`` that turns its
    target into control minus depletion. Runs with other targets are left out."""
    target = F.col("target_col")
    condition = F.coalesce(*[F.when(target.startswith(c), F.lit(c)) for c in CONDITIONS])
    sign = F.when(target.endswith("_TE_diff"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return runs.select("run_id", condition.alias("condition"), sign.alias("sign")).where("condition is not null").distinct()


def conditioned_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable predictions with their run's condition, in its sign convention of control minus depletion."""
    joined = join_small(scorable_predictions(predictions), run_conditions(runs), "run_id")
    return joined.withColumns({c: F.col(c) * F.col("sign") for c in ("y_true_test", "y_pred_test")}).drop("sign")


def run_head_to_head(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Every two runs of one condition on the transcripts that both predicted.

    A run's error for a transcript is its mean squared error over all its predictions of it.
    """
    squared = (F.col("y_true_test") - F.col("y_pred_test")) ** 2
    errors = conditioned_predictions(predictions, runs).groupBy("condition", "Name", "run_id").agg(F.avg(squared).alias("error"))
    by_name = errors.groupBy("condition", "Name").agg(F.sort_array(F.collect_list(F.struct("run_id", "error"))).alias("runs"))

    def with_later(run: Column) -> Column:
        later = F.filter("runs", lambda other: other["run_id"] > run["run_id"])
        return F.transform(later, lambda other: F.struct(
            run["run_id"].alias("run_a"), other["run_id"].alias("run_b"), run["error"].alias("a"), other["error"].alias("b")))

    pairs = by_name.select("condition", F.inline(F.flatten(F.transform("runs", with_later))))
    diff = F.col("a") - F.col("b")
    n = F.count(F.lit(1))
    spread = F.when(F.min(diff) < F.max(diff), F.stddev_samp(diff))
    return pairs.groupBy("run_a", "run_b", "condition").agg(
        n.alias("shared"), F.sqrt(F.avg("a")).alias("rmse_a"), F.sqrt(F.avg("b")).alias("rmse_b"),
        F.count_if(diff < 0).alias("a_better"), F.count_if(diff > 0).alias("b_better"), F.avg(diff).alias("mean_diff"),
        (F.avg(diff) / (spread / F.sqrt(n))).alias("t_stat"))


def transcript_consensus(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """What all runs together predict per transcript and condition; every run weighs the same."""
    per_run = conditioned_predictions(predictions, runs).groupBy("Name", "condition", "run_id").agg(
        F.avg("y_true_test").alias("truth"), F.avg("y_pred_test").alias("guess"))
    truth, guess = F.col("truth"), F.col("guess")
    agree = ((truth > 0) & (guess > 0)) | ((truth < 0) & (guess < 0))
    merged = per_run.groupBy("Name", "condition").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(truth).alias("observed"), F.avg(guess).alias("predicted"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp(guess)).alias("spread"), F.count_if(agree).alias("right_sign"))
    return merged.select("Name", "condition", "runs", "observed", "predicted", "spread",
                         (F.col("observed") - F.col("predicted")).alias("residual"), "right_sign")


def replicate_noise(replicates: DataFrame) -> DataFrame:
    """Variance of the measured response per transcript and condition, from its replicates.

    A corrected value replaces the earlier one. Both states need two usable values.
    """
    latest = replicates.groupBy("Name", "condition", "state", "replicate").agg(
        F.max(F.struct("measured_at", "measure_id", "log_te"))["log_te"].alias("log_te")).where(finite(F.col("log_te")))
    groups = []
    for state in ("control", "depletion"):
        value = F.when(F.col("state") == state, F.col("log_te"))
        flat = F.min(value) == F.max(value)
        groups += [F.count(value).alias(f"n_{state}"), F.when(flat, F.lit(0.0)).otherwise(F.var_samp(value)).alias(f"var_{state}")]
    sums = latest.groupBy("Name", "condition").agg(*groups).where("n_control >= 2 and n_depletion >= 2")
    noise = F.col("var_control") / F.col("n_control") + F.col("var_depletion") / F.col("n_depletion")
    return sums.select("Name", "condition", noise.alias("noise"))


def noise_ceiling(predictions: DataFrame, runs: DataFrame, noise: DataFrame) -> DataFrame:
    """How much of the response each run explains, out of what measurement noise leaves to explain."""
    truth = F.col("y_true_test")
    scored = conditioned_predictions(predictions, runs).join(noise, ["Name", "condition"])
    spread = F.when(F.min(truth) == F.max(truth), F.lit(0.0)).otherwise(F.var_pop(truth))
    per_run = scored.groupBy("run_id", "condition").agg(
        *regression_aggregates()[:2], spread.alias("truth_var"), F.avg("noise").alias("mean_noise"))
    ceiling = F.when(F.col("truth_var") > 0, 1 - F.col("mean_noise") / F.col("truth_var"))
    return per_run.withColumn("ceiling", ceiling).select(
        "run_id", "condition", "n", "r2", "truth_var", "mean_noise", "ceiling",
        F.when(F.col("ceiling") > 0, F.col("r2") / F.col("ceiling")).alias("captured"))
