"""Average features of rows in groups ordered by a target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.functions.stats import cumulative_counts


def group_bounds(df: DataFrame, targets: list[str], groups: int) -> dict[str, list[tuple[float, int]]]:
    """Per target the smallest value of each group of ``1 + floor(groups * smaller rows / rows)``.

    Groups grow with the value, so at most ``groups`` pairs per target reach the driver.
    """
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in targets])
    counted = cumulative_counts(df.select(F.inline(entries)), ["target"], "value")
    n = df.count()
    group = 1 + F.floor(groups * F.col("_before") / F.lit(max(n, 1)))
    bounds: dict[str, list[tuple[float, int]]] = {t: [] for t in targets}
    for r in counted.groupBy("target", group.alias("group")).agg(F.min("value").alias("value")).collect():
        bounds[r["target"]].append((r["value"], r["group"]))
    return bounds


def responder_profile(df: DataFrame, features: list[str], targets: list[str], groups: int = 10) -> DataFrame:
    """Mean of every feature in ``groups`` groups of rows ordered by each target.

    Rows with equal targets share a group, so some groups can be empty. ``shift_sd`` is the distance
    of the group's mean from the mean of all rows, in population standard deviations.
    """
    bounds = group_bounds(df, targets, groups)
    listed = []
    for target in targets:
        reached = [F.when(F.col(target) >= value, F.lit(group)) for value, group in bounds[target]]
        group = F.greatest(*reached, F.lit(None), F.lit(None)).cast("int")
        listed.append(F.struct(F.lit(target).alias("target"), group.alias("response_group")))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    value = F.col("value")
    flat = F.min(value) == F.max(value)
    overall = df.select(F.inline(values)).groupBy("feature").agg(
        F.avg(value).alias("all_mean"), F.when(~flat, F.stddev_pop(value)).alias("all_sd"))
    grouped = (df.select(F.inline(F.array(*listed)), values.alias("values")).select("target", "response_group", F.inline("values"))
               .groupBy("target", "response_group", "feature").agg(F.count(value).alias("n_values"), F.avg(value).alias("mean_value")))
    # One row per feature.
    return grouped.join(F.broadcast(overall), "feature").select(
        "target", "response_group", "feature", "n_values", "mean_value",
        ((F.col("mean_value") - F.col("all_mean")) / F.col("all_sd")).alias("shift_sd"))
