"""Audit of written feature tables before they are merged.

The tables are read back as stored, so the audit sees what the merge will see. A table that is not
there is reported as such and the others are still audited.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_TOGETHER = 64  # columns
COLUMN_STATS = ("column_name string, nulls long, minimum double, maximum double, first_text string, last_text string")


def column_profile(table: DataFrame) -> DataFrame:
    """Nulls, minimum and maximum of every column; texts have ``first_text`` and ``last_text``.

    Columns are read a few at a time, which Spark scans in batches; rows of a thousand columns are
    taken apart value by value. Each task reduces its batches column by column.
    NaN is neither minimum nor maximum, infinities can be.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, column in zip(batch.schema.names, batch.columns):
                text = pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
                if pa.types.is_floating(column.type):
                    column = pc.if_else(pc.is_nan(column), None, column)
                ends = pc.min_max(column).as_py()
                number = [None, None] if text else [None if v is None else float(v) for v in (ends["min"], ends["max"])]
                rows.append((name, batch.column(name).null_count, *number, *([ends["min"], ends["max"]] if text else [None, None])))
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in COLUMN_STATS.split(", ")])

    groups = [table.columns[at:at + READ_TOGETHER] for at in range(0, len(table.columns), READ_TOGETHER)]
    parts = [table.select(*group).mapInArrow(profile, COLUMN_STATS) for group in groups]
    return reduce(DataFrame.unionByName, parts).groupBy("column_name").agg(
        F.sum("nulls").alias("nulls"), F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"),
        F.min("first_text").alias("first_text"), F.max("last_text").alias("last_text"))


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """``column_profile`` of all tables that exist, with their ``table_name``."""
    out = spark.createDataFrame([], f"table_name string, {COLUMN_STATS}")
    for name, table in tables.items():
        if table is not None:
            out = out.unionByName(column_profile(table).withColumn("table_name", F.lit(name)))
    return out


def audit_tables(spark: SparkSession, tables: dict[str, DataFrame | None], profile: DataFrame, key: str = "Name") -> DataFrame:
    """One row per table in merge order, compared with the first one by ``key``.

    An absent table (None) has null figures, and then the tables do not have equal rows.
    ``profile`` is the result of ``profile_tables`` for these tables.
    """
    names = list(tables)
    keys, shapes, earlier = None, [], set()
    for at, (name, table) in enumerate(tables.items()):
        columns = [] if table is None else [c for c in table.columns if c != key]
        shapes.append((at, name, None if table is None else len(table.columns),
                       None if table is None else sum(c in earlier for c in columns)))
        earlier.update(columns)
        if table is not None:
            part = table.select(F.col(key).alias("key"), F.lit(at).alias("at"))
            keys = part if keys is None else keys.unionByName(part)
    shape = spark.createDataFrame(shapes, "at int, table_name string, columns int, colliding_columns int")
    if keys is None:
        keys = spark.createDataFrame([], "key string, at int")
    # Rows of each key and table are counted before they meet, so a key with many rows is one row of counts.
    per_key = keys.groupBy("key").agg(F.array(*[F.count_if(F.col("at") == at) for at in range(len(names))]).alias("rows"))
    present, in_first = F.col("n") > 0, F.col("rows")[0] > 0
    counts = per_key.select("rows", F.posexplode("rows").alias("at", "n")).groupBy("at").agg(
        F.sum("n").alias("rows"), F.count_if(present).alias("distinct_names"),
        F.count_if(~present & in_first).alias("missing_names"), F.count_if(present & ~in_first).alias("extra_names"))
    nulls = profile.groupBy("table_name").agg(F.sum("nulls").alias("null_cells"))
    there = F.col("columns").isNotNull()
    first_there = F.lit(tables[names[0]] is not None)

    def figure(name: str):
        return F.when(there, F.coalesce(F.col(name), F.lit(0)))

    # One row per table from here on.
    sized = shape.join(counts, "at", "left").join(nulls, "table_name", "left").withColumn("rows", figure("rows"))
    sizes = sized.agg(((F.count("rows") == len(names)) & (F.min("rows") == F.max("rows"))).alias("same_rows"))
    return sized.join(F.broadcast(sizes)).orderBy("at").select(
        "table_name", "rows", "columns", figure("null_cells").alias("null_cells"),
        (F.col("rows") - figure("distinct_names")).alias("duplicate_names"),
        F.when(first_there, figure("missing_names")).alias("missing_names"),
        F.when(first_there, figure("extra_names")).alias("extra_names"), "colliding_columns", "same_rows")
