"""Row splits for model fitting: shuffled folds, a hold-out set and a
validation tail.

Exact fold sizes and an exact hold-out count need each row's position in a
total order.  A window over the whole table would sort everything in one
task, so positions come from a range-partitioned sort instead:

1. ``repartitionByRange`` spreads the ordered rows over many tasks;
2. ``monotonically_increasing_id`` records each row's partition and its
   index inside the (sorted) partition without another shuffle;
3. per-partition row counts (one row per partition) become offsets with a
   tiny prefix sum, which is joined back by partition.

The intermediate is checkpointed to shared storage before the counts are
taken, so both passes see the same partitioning even if a task is retried.

Shuffled orders come from two seeded 64-bit hashes of the row's contents, so
an assignment depends only on the data and the seed: not on partitioning,
row order or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riboframe.functions.stats import join_small
from riboframe.session import reliable_checkpoint

_LOCAL_BITS = 33


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def content_hash(columns: list[str], seed: int, salt: str) -> Column:
    """A seeded 64-bit hash of a row's contents."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *[F.col(f"`{c}`") for c in columns])


def global_positions(df: DataFrame, order: list[Column], out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``, and ``_n``,
    the row count.  Rows equal in ``order`` get distinct, arbitrary positions."""
    partitions = partitions or _shuffle_partitions(df)
    ranged = (df.repartitionByRange(partitions, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    ranged = ranged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
        "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the prefix sum is over a few thousand rows at most.
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"))
    joined = join_small(ranged, offsets, "_pid")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_local", "_offset")


def _hash_order(df: DataFrame, seed: int, salt: str) -> tuple[DataFrame, list[Column]]:
    """Two independent 64-bit hashes of the row contents as a 128-bit order key.

    Distinct rows collide on both only with negligible probability; rows that
    are equal in every column are interchangeable anyway.
    """
    columns = df.columns
    keyed = df.withColumns({"_h1": content_hash(columns, seed, salt),
                            "_h2": content_hash(columns, seed, salt + ":2")})
    return keyed, [F.col("_h1"), F.col("_h2")]


def assign_folds(df: DataFrame, k: int = 5, seed: int = 42, salt: str = "fold",
                 out: str = "fold") -> DataFrame:
    """Shuffled, disjoint, exhaustive folds ``1..k`` whose sizes differ by at most one.

    Returns ``df`` with column ``out``.  Rows are ordered by a seeded hash of
    their contents and dealt round-robin.
    """
    keyed, order = _hash_order(df, seed, salt)
    pos = global_positions(keyed, order, "_pos")
    return pos.withColumn(out, ((F.col("_pos") - 1) % k + 1).cast("int")).drop(
        "_h1", "_h2", "_pos", "_n")


def holdout_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                  salt: str = "holdout", out: str = "is_test") -> DataFrame:
    """Mark exactly ``ceil(test_size * n)`` rows, chosen by a seeded hash of
    their contents, as the test set."""
    keyed, order = _hash_order(df, seed, salt)
    pos = global_positions(keyed, order, "_pos")
    cut = F.ceil(F.lit(test_size) * F.col("_n") - F.lit(1e-9))
    return pos.withColumn(out, F.col("_pos") <= cut).drop("_h1", "_h2", "_pos", "_n")


def tail_split(df: DataFrame, order_by: list[str], fraction: float = 0.1,
               out: str = "is_validation") -> DataFrame:
    """Position every row in ``order_by`` (ascending) and mark the last
    ``max(1, floor(fraction * n))`` positions as validation rows."""
    pos = global_positions(df, [F.col(c).asc_nulls_first() for c in order_by], "position")
    tail = F.greatest(F.lit(1), F.floor(F.lit(fraction) * F.col("_n") + F.lit(1e-9)))
    return pos.withColumn(out, F.col("position") > F.col("_n") - tail).drop("_n")
