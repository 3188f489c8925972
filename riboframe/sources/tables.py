"""Readers and writers for the tables a project folder holds.

A project folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: the transcript sheet and the logs that model runs write
(``model_runs``, ``model_predictions``, ``fold_fits``, ``run_coefficients``,
``search_trials``, ``tree_splits``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riboframe.session import path_exists
from riboframe.sources.transcripts import TRANSCRIPT_SCHEMA, read_transcripts

RUN_LOG_SCHEMAS: dict[str, T.StructType] = {
    "model_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_subset", T.StringType()),
        T.StructField("target_col", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("n_repeats", T.IntegerType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("best_params", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]),
    "model_predictions": T.StructType([
        T.StructField("pred_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("repeat_no", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("y_true_test", T.DoubleType()),
        T.StructField("y_pred_test", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "te_replicates": T.StructType([
        T.StructField("measure_id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("replicate", T.IntegerType()),
        T.StructField("log_te", T.DoubleType()),
        T.StructField("measured_at", T.TimestampType()),
    ]),
    "fold_fits": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("n_nonzero", T.IntegerType()),
        T.StructField("fit_seconds", T.DoubleType()),
    ]),
    "run_coefficients": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("feature_std", T.DoubleType()),
    ]),
    "search_trials": T.StructType([
        T.StructField("trial_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("split", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("test_r2", T.DoubleType()),
        T.StructField("train_r2", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
    ]),
    "tree_splits": T.StructType([
        T.StructField("split_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {"te_transcripts": TRANSCRIPT_SCHEMA, **RUN_LOG_SCHEMAS}

# Tables in the order the shape and collision audits list them.
PROJECT_TABLES = [
    "te_transcripts",
    "model_predictions",
    "model_runs",
    "fold_fits",
    "run_coefficients",
    "search_trials",
    "tree_splits",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its explicit schema (bound by column name)."""
    if name == "te_transcripts":
        return read_transcripts(spark, table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in the file (for schema audits)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_written_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame | None]:
    """Written Parquet tables by name; None for a table that does not exist.

    Only a missing folder counts as absent. A folder that cannot be read is an error.
    """
    return {name: spark.read.parquet(path) if path_exists(spark, path) else None for name, path in paths.items()}
