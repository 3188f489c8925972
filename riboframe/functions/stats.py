"""Distributed statistics the operators share.

* Regression metrics are single aggregates (partial aggregation, no sort).
* Exact medians count each distinct value and find the middle by cumulative
  counts, so a column that is mostly one value is as cheap as any other.
* Average ranks (for Spearman correlation) stay on the rows they rank, so nothing
  is joined back by value. A large group is ranked in slices of its values, which
  spreads it over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riboframe.session import reliable_checkpoint


def finite(c: Column) -> Column:
    """True for values that are neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def exact_medians(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values
    for an even count).  ``long`` must hold only usable (non-null) values.

    Returns ``keys + [n, median]``.
    """
    counted = cumulative_counts(long, keys, value)
    sizes = counted.groupBy(*keys).agg(F.sum("_cnt").alias("n"))
    upto = F.col("_before") + F.col("_cnt")
    middle = counted.join(_maybe_broadcast(sizes, keys), keys).groupBy(*keys, "n").agg(
        F.min(F.when(upto >= F.floor((F.col("n") + 1) / 2), F.col(value))).alias("_a"),
        F.min(F.when(upto >= F.floor(F.col("n") / 2) + 1, F.col(value))).alias("_b"))
    return middle.select(*keys, "n", ((F.col("_a") + F.col("_b")) / 2).alias("median"))


BROADCAST_ROWS = 100_000
SORTED_ROWS = 100_000  # of one group in a task that ranks them


def _maybe_broadcast(small: DataFrame, keys: list[str]) -> DataFrame:
    """Broadcast a keyed side only after checking its row count."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with ``small`` broadcast when its row count is within ``max_rows``,
    else a regular (shuffle) join."""
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)


def regression_aggregates(y: str = "y_true_test", p: str = "y_pred_test") -> list[Column]:
    """n, R^2, RMSE, MAE and Pearson r as one set of aggregate expressions.

    R^2 = 1 - SSE/SST with SST about the group mean (1 when both are 0, 0
    when only SST is 0); Pearson is null for fewer than two rows or a constant side.
    """
    err = F.col(y) - F.col(p)
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    # Merged variances of equal values need not be exactly 0; the range is.
    flat = F.min(y) == F.max(y)
    r2 = (F.when(flat, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.try_divide(sse, F.var_pop(y) * n)))
    return [
        n.alias("n"),
        r2.alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        pearson(F.col(y), F.col(p)).alias("pearson"),
    ]


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation aggregate; null when undefined."""
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when((F.count(F.lit(1)) >= 2) & varied,
                  F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def cumulative_counts(df: DataFrame, keys: list[str], value: str,
                      partitions: int | None = None) -> DataFrame:
    """Distinct ``(keys, value)`` pairs with their number of rows ``_cnt`` and the
    number of rows of the group with a smaller value, ``_before``.  Works on
    distinct values with their counts, range-partitions them by
    ``(keys, value)`` so a large group spans many tasks, and turns per-task
    totals into offsets with a small prefix sum.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(partitions, *[F.col(k) for k in keys], F.col(value))
              .withColumn("_pid", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    local = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local_cum", F.sum("_cnt").over(local))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_cnt").alias("_part_total"))
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_total").over(prior), F.lit(0)))
    ranked = ranged.join(F.broadcast(offsets.select("_pid", *keys, "_offset"))
                         if offsets.count() <= BROADCAST_ROWS else offsets, ["_pid", *keys])
    before = F.col("_offset") + F.col("_local_cum") - F.col("_cnt")
    return ranked.select(*keys, value, "_cnt", before.alias("_before"))


def average_ranks(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``df`` with ``out``, the average rank of ``value`` within its group: ties get the mean of
    their ranks. ``df`` is read several times and should be stored.

    A task sorts whole groups. Only if some are larger than ``SORTED_ROWS``, values are cut into slices of
    about equal size; ranks within a slice are raised by the rows of the group in lower slices.
    """
    largest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    sliced = largest > SORTED_ROWS
    if sliced:
        from pyspark.ml.feature import QuantileDiscretizer

        df = df.withColumn(value, F.col(value) + 0.0)  # slices would tell -0.0 from 0.0
        slices = -(-largest // SORTED_ROWS)
        cut = QuantileDiscretizer(numBuckets=slices, relativeError=0.25 / slices, handleInvalid="keep",
                                  inputCol=value, outputCol="_slice")
        df = cut.fit(df).transform(df).withColumn("_slice", F.col("_slice").cast("int"))
    together = [*keys, "_slice"] if sliced else keys
    order = Window.partitionBy(*together).orderBy(value)
    up_to = F.count(F.lit(1)).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = df.withColumn(out, (F.rank().over(order) + up_to) / 2)
    if not sliced:
        return ranked
    lower = cumulative_counts(df, keys, "_slice").select(*together, "_before")
    return join_small(ranked, lower, together).withColumn(out, F.col(out) + F.col("_before")).drop("_slice", "_before")


def spearman_by(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Spearman correlation of ``x`` and ``y`` per group: Pearson on average ranks.

    Rows without a key belong to no group; those without ``x`` or ``y`` have no pair of ranks.
    """
    rows = reliable_checkpoint(df.select(*keys, x, y).dropna(subset=keys))
    ranked = average_ranks(average_ranks(rows, keys, x, "_rx"), keys, y, "_ry")
    return ranked.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        pearson(F.col("_rx"), F.col("_ry")).alias("spearman"))
