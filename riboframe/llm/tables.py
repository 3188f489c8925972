"""Helpers for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riboframe.session import scratch_table_path, write_and_reload


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back."""
    return write_and_reload(df, scratch_table_path(df.sparkSession, name))


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with further fields."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])
