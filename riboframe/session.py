"""Session construction and shared storage locations.

Jobs never invent machine-local scratch space: checkpoints go to the folder the
session names in ``spark.checkpoint.dir`` and written tables go under the
output root (``riboframe.output.dir``, else the SQL warehouse folder).
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.riboframe.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "riboframe", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE is on so shuffle partition counts and skewed joins are re-planned at
    runtime; the session time zone is UTC because every timestamp is a UTC
    instant; the web UI stays off for batch use.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    root = _conf(spark, OUTPUT_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new folder for this run, so that no other run's result changes under its readers."""
    return output_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``;
    only when neither is set does it fall back to a folder under the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured is None:
        configured = output_path(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable (shared-storage) checkpoint.

    Survives executor loss, unlike a local checkpoint or a cache.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_table_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Reading the written table back cuts the lineage, so later stages and
    retries start from shared storage instead of recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- versioned tables

def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a versioned table folder (``path/v=<n>`` with a
    ``_SUCCESS`` marker), ascending."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None."""
    versions = table_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def commit_new_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and read it back.

    Readers only ever see committed versions, so a job that fails half-way
    leaves the current version untouched and a rerun simply writes again.
    """
    versions = table_versions(df.sparkSession, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v={nxt}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


@contextmanager
def wide_plans(spark: SparkSession):
    """Optimizer settings for plans over a thousand-column matrix.

    Constraint propagation infers predicates from every CASE/COALESCE of
    every column, which is quadratic in plan width; it is switched off for
    the duration and restored afterwards.
    """
    key = "spark.sql.constraintPropagation.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield spark
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def broadcast_value(spark: SparkSession, value):
    """Broadcast ``value`` serialised by value (package classes included), so
    workers can read it without importing this package."""
    from pyspark import cloudpickle
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def broadcast_payload(bc):
    """The value of a ``broadcast_value`` broadcast, inside a task."""
    from pyspark import cloudpickle
    return cloudpickle.loads(bc.value)
