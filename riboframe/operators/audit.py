"""Data-quality audits of the transcript sheet and of feature tables.

Every audit returns a DataFrame.  Column-wise profiles are computed as one
aggregate with one expression per column (a single scan with partial
aggregation) and unpivoted afterwards; per-key audits group on the key, which
is skew-safe because every aggregate used combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riboframe.functions.constants import KMER_REGIONS, KMER_SIZES
from riboframe.functions.stats import exact_medians, finite
from riboframe.operators import features as feat
from riboframe.operators.prepare import te_targets
from riboframe.sources.transcripts import (
    CORE_COLUMNS,
    LENGTH_COLUMNS,
    REGION_LENGTH_COLUMNS,
    TE_COLUMNS,
    apply_value_rules,
    missing,
    with_region_bounds,
    complete_rows,
)


def _unpivot(row: DataFrame, names: list[str], fields: dict[str, str], name_col: str) -> DataFrame:
    """Turn a one-row frame of ``{field}__{name}`` columns into one row per name."""
    entries = [
        F.struct(F.lit(n).alias(name_col),
                 *[F.col(f"`{f}__{n}`").alias(f) for f in fields])
        for n in names
    ]
    out = row.select(F.inline(F.array(*entries)))
    return out.select(name_col, *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column, only columns with some."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        cond = missing(c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count_if(cond).alias(f"missing__{field.name}"))
    row = df.agg(*exprs)
    long = _unpivot(row, df.columns, {"missing": "bigint"}, "column_name")
    return long.filter(F.col("missing") > 0)


def duplicate_keys(df: DataFrame, key: str = "Name") -> DataFrame:
    """Keys that occur more than once: occurrences, extra rows and whether all
    rows of the key are identical (null equals null, NaN equals NaN).

    ``min(row) <=> max(row)`` decides identity with partial aggregation, so a
    hot key does not land whole in one task.
    """
    if key not in df.columns:
        raise ValueError(f"key column {key!r} is absent")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return grouped.filter(F.col("occurrences") > 1).select(
        key,
        F.col("occurrences").cast("bigint").alias("occurrences"),
        (F.col("occurrences") - 1).cast("bigint").alias("extra"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def numeric_ranges(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min, max and count of usable values (not null, not NaN) per numeric column.
    Infinities take part."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    exprs = []
    for name in columns:
        c = F.col(f"`{name}`")
        usable = F.when(~missing(c), c)
        exprs += [F.min(usable).alias(f"min_value__{name}"),
                  F.max(usable).alias(f"max_value__{name}"),
                  F.count(usable).alias(f"present__{name}")]
    row = df.agg(*exprs)
    return _unpivot(row, columns, {"min_value": "double", "max_value": "double",
                                   "present": "bigint"}, "column_name")


def column_collisions(spark: SparkSession, schemas: list[tuple[str, list[str]]],
                      keys: tuple[str, ...] = ("Name", "run_id")) -> DataFrame:
    """Non-key column names that already appeared in an earlier table.

    ``schemas`` is ``[(table_name, column_names), ...]`` in merge order.  Only
    schemas are read, so this is metadata-sized work.
    """
    first_seen: dict[str, str] = {}
    rows = []
    for table, columns in schemas:
        for column in columns:
            if column in keys:
                continue
            if column in first_seen:
                rows.append((column, table, first_seen[column]))
            else:
                first_seen[column] = table
    schema = "column_name string, table_name string, first_table string"
    return spark.createDataFrame(rows, schema)


def family_flags(df: DataFrame) -> dict[str, Column]:
    """Row filters of each feature family as boolean columns (after value rules)."""
    def present(*names: str) -> Column:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.col(n).isNotNull()
        return cond

    complete = present(*CORE_COLUMNS)
    inside = F.col("utr5_length").cast("int") < F.length("tx_sequence")
    return {
        "delta_g": complete,
        "lengths": present("Name", *LENGTH_COLUMNS),
        "nucleotide": complete,
        "wobble": complete,
        "codon": complete,
        "dicodon": complete & F.coalesce(inside, F.lit(False)),
        "kozak": present("tx_sequence", "utr5_length"),
        "kmer": present("tx_sequence", *REGION_LENGTH_COLUMNS),
    }


def key_parity(df: DataFrame, reference: str = "delta_g") -> DataFrame:
    """Distinct keys missing from / extra in each family table versus the reference family.

    One shuffle: per Name, whether any of its rows passes each family filter;
    then one global count per family.
    """
    clean = apply_value_rules(df)
    flags = family_flags(clean)
    per_name = clean.groupBy("Name").agg(
        *[F.max(cond.cast("int")).alias(name) for name, cond in flags.items()])
    others = [f for f in flags if f != reference]
    ref = F.col(reference) == 1
    row = per_name.agg(*[
        expr
        for f in others
        for expr in (F.count_if(ref & (F.col(f) == 0)).alias(f"missing_keys__{f}"),
                     F.count_if((F.col(f) == 1) & ~ref).alias(f"extra_keys__{f}"))
    ])
    out = _unpivot(row, others, {"missing_keys": "bigint", "extra_keys": "bigint"}, "family")
    return out


def table_shapes(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column count and names per table, and whether all row counts agree."""
    parts = []
    for name, df in tables:
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint").alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(len(parts)).alias("_order"),
        ))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # At most one row per table: a bounded, single-partition window is fine here.
    from pyspark.sql import Window
    everything = Window.partitionBy()
    same = F.min("rows").over(everything) == F.max("rows").over(everything)
    return stacked.select("table_name", "rows", "columns", "column_names",
                          same.alias("same_rows"))


def check_fraction_sums(lengths: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Summary of per-row region-fraction totals of the length features."""
    total = F.col("utr5_fraction") + F.col("cds_fraction") + F.col("utr3_fraction")
    ok = F.coalesce(F.abs(total - 1) <= tol, F.lit(False))
    return lengths.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
        F.avg(total).alias("mean_total"),
        F.coalesce(F.bool_and(ok), F.lit(True)).alias("all_ok"),
    )


def check_composition_sums(composition: DataFrame, tol: float = 1e-4) -> DataFrame:
    """(Name, region, total) where a region's four base shares miss 1."""
    entries = []
    for region in feat.COMPOSITION_REGIONS:
        total = sum((F.col(f"{region}_{b}_pct") for b in "ACGT"), F.lit(0.0))
        entries.append(F.struct(F.lit(region).alias("region"), total.alias("total")))
    long = composition.select("Name", F.inline(F.array(*entries)))
    return long.filter(F.abs(F.col("total") - 1) > tol)


def check_wobble_sums(wobble: DataFrame, tol: float = 0.01) -> DataFrame:
    """Rows whose wobble shares miss 1, with the failing count and percentage."""
    total = sum((F.col(f"cds_wobble_{b}_pct") for b in "ACGT"), F.lit(0.0))
    scored = wobble.select("Name", total.alias("total"))
    bad = F.abs(F.col("total") - 1) > tol
    summary = scored.agg(F.count_if(bad).alias("failing"), F.count(F.lit(1)).alias("built"))
    # The summary is exactly one row, so broadcasting it is bounded.
    return (scored.filter(bad).join(F.broadcast(summary), how="inner")
            .select("Name", "total", F.col("failing").cast("bigint").alias("failing"),
                    (F.lit(100.0) * F.col("failing") / F.col("built")).alias("failing_pct")))


def check_reading_frame(df: DataFrame) -> DataFrame:
    """Rows whose sliced CDS (cut at the string end) is not a multiple of three."""
    base = with_region_bounds(complete_rows(df))
    sliced = F.greatest(F.lit(0), F.least(F.col("c"), F.length("tx_sequence") - F.col("u")))
    return base.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(sliced % 3 != 0).cast("bigint").alias("off_frame"),
    ).select("rows", "off_frame",
             F.when(F.col("rows") > 0, 100.0 * F.col("off_frame") / F.col("rows")).alias(
                 "off_frame_pct"))


def check_kmer_sums(df: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Per region and k: rows whose k-mer frequencies sum to 1, empty rows and the rest.

    Every region and k has a row, also for an empty sheet.
    """
    base = feat.with_kmer_counts(feat.kmer_rows(df))
    entries = []
    for r in KMER_REGIONS:
        for k in KMER_SIZES:
            windows = F.col(f"{r}_len") - F.lit(k - 1)
            counted = F.aggregate(F.col(f"{r}_counts")[f"k{k}"], F.lit(0).cast("bigint"),
                                  lambda acc, x: acc + x)
            total = F.when(windows > 0, counted / windows).otherwise(F.lit(0.0))
            entries.append(F.struct(F.lit(r).alias("region"), F.lit(k).alias("k"),
                                    (windows <= 0).alias("empty"),
                                    (F.abs(total - 1) <= tol).alias("ok"), F.lit(1).alias("row")))
    keys = df.sparkSession.createDataFrame(
        [(r, k, None, None, None) for r in KMER_REGIONS for k in KMER_SIZES],
        "region string, k int, empty boolean, ok boolean, row int")
    long = base.select(F.inline(F.array(*entries))).unionByName(keys)
    return long.groupBy("region", "k").agg(
        F.count("row").cast("bigint").alias("rows"),
        F.count_if("ok").cast("bigint").alias("ok_rows"),
        F.count_if("empty").cast("bigint").alias("empty_rows"),
        F.count_if(~F.col("ok") & ~F.col("empty")).cast("bigint").alias("other_rows"),
    ).select("region", F.col("k").cast("int").alias("k"), "rows", "ok_rows", "empty_rows",
             "other_rows")


def infinity_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column holding +/-Infinity: the count of infinities and the exact
    median of its finite values."""
    columns = columns or TE_COLUMNS
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
               for c in columns]
    long = df.select(F.inline(F.array(*entries)))
    is_inf = F.col("x").isNotNull() & (F.abs(F.col("x")) == F.lit(float("inf")))
    infs = long.groupBy("column_name").agg(F.count_if(is_inf).alias("infinities")).filter(
        F.col("infinities") > 0)
    medians = exact_medians(long.filter(finite(F.col("x"))), ["column_name"], "x")
    return infs.join(medians, "column_name", "left").select(
        "column_name", F.col("infinities").cast("bigint").alias("infinities"),
        F.col("median").alias("finite_median"))


def target_stats(df: DataFrame, targets: tuple[str, ...] = ("eIF3d_logFC", "eIF4e_logFC")) -> DataFrame:
    """Mean and sample sd of each response target before cleaning; one row per
    target, also for an empty sheet."""
    stats = [F.struct(F.lit(name).alias("target"), F.count(name).cast("bigint").alias("n"),
                      F.avg(name).alias("mean"), F.stddev_samp(name).alias("sd")) for name in targets]
    return te_targets(df).agg(F.array(*stats).alias("stats")).select(F.inline("stats"))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows lacking a 5'UTR length, CDS length (null or NaN) or sequence (null),
    with the reasons in that order."""
    u_miss = missing(F.col("utr5_length"))
    c_miss = missing(F.col("cds_length"))
    s_miss = F.col("tx_sequence").isNull()
    reason = F.concat_ws(",", F.when(u_miss, F.lit("utr5_length")),
                         F.when(c_miss, F.lit("cds_length")),
                         F.when(s_miss, F.lit("tx_sequence")))
    return df.filter(u_miss | c_miss | s_miss).select(
        "Name",
        F.nanvl(F.col("utr5_length"), F.lit(None).cast("double")).alias("utr5_length"),
        F.nanvl(F.col("cds_length"), F.lit(None).cast("double")).alias("cds_length"),
        "received_at",
        reason.alias("reason"),
    )


def drop_duplicate_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows equal in every column counted once.  Returns ``(distinct, counts)``
    where ``counts`` is one row of rows_in, rows_out and removed."""
    distinct = df.dropDuplicates()
    rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = distinct.agg(F.count(F.lit(1)).alias("rows_out"))
    counts = rows_in.join(rows_out, how="inner").select(
        F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("removed"))
    return distinct, counts


def length_quantiles(df: DataFrame, probabilities: tuple[float, ...] = (0.01, 0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the sequence length and declared region lengths.

    A mergeable quantile sketch per measure (rank error about ``1/accuracy``
    of the count), so the profile is one partial aggregate.  Every value
    returned is an actual value of its column.
    """
    measures = {
        "seq_length": F.length("tx_sequence").cast("double"),
        "utr5_length": F.col("utr5_length"),
        "cds_length": F.col("cds_length"),
        "utr3_length": F.col("utr3_length"),
    }
    entries = [F.struct(F.lit(m).alias("measure"), F.when(~missing(x), x).alias("x"))
               for m, x in measures.items()]
    long = df.select(F.inline(F.array(*entries))).filter(F.col("x").isNotNull())
    probs = list(probabilities)
    agg = long.groupBy("measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("x", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))
    return agg.select("measure", "n", F.inline(pairs)).select(
        "measure", F.col("p").cast("double").alias("p"), "n", F.col("v").cast("double").alias("value"))


def approx_distinct_sequences(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct Names and sequences."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("Name", rsd).cast("double").alias("names_estimate"),
        F.approx_count_distinct("tx_sequence", rsd).cast("double").alias("sequences_estimate"))
