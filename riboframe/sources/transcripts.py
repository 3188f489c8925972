"""Typed access to the transcript sheet.

The sheet holds one row per delivered transcript record: a name, the whole
sequence laid out 5'UTR + CDS + 3'UTR, declared lengths and four log
translational-efficiency (TE) measurements.  Readers bind columns by name and
cast to the schema below, so the column order of the source does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH_COLUMNS = ["tx_length", "utr5_length", "cds_length", "utr3_length"]
REGION_LENGTH_COLUMNS = ["utr5_length", "cds_length", "utr3_length"]
TE_COLUMNS = [
    "eIF3d_control_logTE",
    "eIF3d_depletion_logTE",
    "eIF4e_control_logTE",
    "eIF4e_depletion_logTE",
]
DOUBLE_COLUMNS = LENGTH_COLUMNS + TE_COLUMNS
# The ten columns every feature family reads; received_at is bookkeeping.
CORE_COLUMNS = ["Name", "tx_sequence"] + DOUBLE_COLUMNS

TRANSCRIPT_SCHEMA = T.StructType(
    [T.StructField("Name", T.StringType()), T.StructField("tx_sequence", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DOUBLE_COLUMNS]
    + [T.StructField("received_at", T.TimestampType())]
)
TRANSCRIPT_COLUMNS = [f.name for f in TRANSCRIPT_SCHEMA.fields]

# Text tokens that mean "no value" in delimited transcript sheets.
CSV_MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "<NA>"]


def cast_by_name(df: DataFrame, schema: T.StructType = TRANSCRIPT_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema``, binding every field by its name."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_transcripts(spark: SparkSession, path: str, fmt: str = "parquet",
                     columns: list[str] | None = None) -> DataFrame:
    """Scan a transcript sheet with the explicit schema, optionally a column subset.

    Parquet binds by field name natively; delimited text is read as strings and
    cast by header name, with the usual missing-value tokens mapped to null and
    ``inf``/``-inf`` spellings kept as infinities.
    """
    if fmt == "parquet":
        df = spark.read.schema(TRANSCRIPT_SCHEMA).parquet(path)
    elif fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        exprs = []
        for field in TRANSCRIPT_SCHEMA.fields:
            c = F.col(f"`{field.name}`")
            if field.name in ("Name", "tx_sequence"):
                exprs.append(c.alias(field.name))
                continue
            text = F.trim(c)
            cleaned = F.when(text.isin(CSV_MISSING_TOKENS), F.lit(None)).otherwise(text)
            exprs.append(cleaned.try_cast(field.dataType).alias(field.name))
        df = raw.select(*exprs)
    else:
        df = cast_by_name(spark.read.format(fmt).load(path))
    if columns:
        df = df.select(*columns)
    return df


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; +/-Infinity and ordinary values pass."""
    return F.nanvl(c, F.lit(None).cast("double"))


def missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def clean_length(c: Column) -> Column:
    """A length that is null, NaN or negative is missing."""
    v = nan_to_null(c)
    return F.when(v >= 0, v)


def apply_value_rules(df: DataFrame) -> DataFrame:
    """Mark invalid values as null: NaN anywhere, negative lengths.

    Infinities are kept; strings are untouched (no trimming or case change).
    """
    exprs = []
    for name in df.columns:
        if name in LENGTH_COLUMNS:
            exprs.append(clean_length(F.col(name)).alias(name))
        elif name in TE_COLUMNS:
            exprs.append(nan_to_null(F.col(name)).alias(name))
        else:
            exprs.append(F.col(f"`{name}`"))
    return df.select(*exprs)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows evenly over all cores.

    Sequence features cost CPU per letter, not I/O per byte.  A file that is one
    row group is read by a single task however many partitions the scan has, so
    their number does not tell whether rows are spread already.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def complete_rows(df: DataFrame, spread: bool = True) -> DataFrame:
    """Rows where none of the ten core columns is missing (after value rules).

    This is the row filter of the composition, wobble, codon, dicodon and
    folding families.  Rows that a shuffle has just dealt out need no ``spread``.
    """
    clean = apply_value_rules(df)
    cond = None
    for name in CORE_COLUMNS:
        term = F.col(name).isNotNull()
        cond = term if cond is None else cond & term
    kept = clean.filter(cond)
    return spread_for_cpu(kept) if spread else kept


def with_region_bounds(df: DataFrame) -> DataFrame:
    """Add integer region lengths ``u``, ``c``, ``v`` from the cleaned doubles."""
    return df.withColumns({
        "u": F.col("utr5_length").cast("int"),
        "c": F.col("cds_length").cast("int"),
        "v": F.col("utr3_length").cast("int"),
    })
