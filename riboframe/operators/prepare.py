"""Model preparation: response targets, the basic design matrix, cleaning,
median imputation and standardisation.

Fitted statistics (medians, means, standard deviations) are one aggregate
row per column; they are attached to rows with a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riboframe.functions.stats import exact_medians, finite
from riboframe.operators import features as feat
from riboframe.sources.transcripts import TRANSCRIPT_COLUMNS, complete_rows, with_region_bounds

CONDITIONS = ["eIF3d", "eIF4e"]
LOGFC_TARGETS = [f"{c}_logFC" for c in CONDITIONS]
TE_DIFF_TARGETS = [f"{c}_TE_diff" for c in CONDITIONS]

BASIC_FEATURES = (
    [f"{r}_{b}_pct" for r in ("utr5", "cds", "utr3") for b in "ACGT"]
    + ["tx_length", "utr5_fraction", "cds_fraction", "utr3_fraction"]
)


def _finite_diff(a: Column, b: Column) -> Column:
    """``a - b`` when both operands are finite, else null."""
    return F.when(finite(a) & finite(b), a - b)


def target_columns(direction: str = "both") -> list[Column]:
    """Per-condition targets: ``_logFC`` = control - depletion, ``_TE_diff`` = depletion - control."""
    cols = []
    if direction in ("both", "logFC"):
        for c in CONDITIONS:
            cols.append(_finite_diff(F.col(f"{c}_control_logTE"), F.col(f"{c}_depletion_logTE"))
                        .alias(f"{c}_logFC"))
    if direction in ("both", "TE_diff"):
        for c in CONDITIONS:
            cols.append(_finite_diff(F.col(f"{c}_depletion_logTE"), F.col(f"{c}_control_logTE"))
                        .alias(f"{c}_TE_diff"))
    return cols


def te_targets(df: DataFrame) -> DataFrame:
    """Both sign conventions of the response for every row (repeats included)."""
    return df.select("Name", *target_columns("both"))


def basic_matrix(df: DataFrame, direction: str = "logFC") -> DataFrame:
    """One row per distinct sheet row with all ten core columns present:
    Name, the twelve region base shares, the four length features and the
    two targets.  Every family is computed in the same projection, so the
    sheet is scanned once."""
    distinct = df.select(*TRANSCRIPT_COLUMNS).dropDuplicates()
    base = feat.with_letter_counts(with_region_bounds(complete_rows(distinct, spread=False)))
    shares = feat.composition_columns()[:12]
    lengths = feat.length_columns(F.col("tx_length"), F.col("utr5_length"),
                                  F.col("cds_length"), F.col("utr3_length"))
    return base.select("Name", *shares, *lengths, *target_columns(direction))


def clean_rows(df: DataFrame) -> DataFrame:
    """The distinct sheet rows that linear models take, with region bounds: complete, and
    with finite length features and targets.

    Base shares of a complete row are always finite (a count over a length, 0.0 for an empty
    region), so only the length features and the targets can be missing or infinite. The filter
    is stated on those few small expressions, ahead of any wide projection; a filter over
    projected columns would have every share formula inlined into it.
    """
    distinct = df.select(*TRANSCRIPT_COLUMNS).dropDuplicates()
    base = with_region_bounds(complete_rows(distinct, spread=False))
    keep = F.lit(True)
    for c in basic_lengths() + target_columns("logFC"):
        keep = keep & finite(c)
    return base.filter(keep)


def basic_lengths() -> list[Column]:
    return feat.length_columns(F.col("tx_length"), F.col("utr5_length"), F.col("cds_length"), F.col("utr3_length"))


def clean_basic_matrix(df: DataFrame) -> DataFrame:
    """The basic matrix as the linear models take it: infinite features become
    null, then rows with any null feature or target are dropped."""
    kept = feat.with_letter_counts(clean_rows(df))
    shares = feat.composition_columns()[:12]
    return kept.select("Name", *shares, *basic_lengths(), *target_columns("logFC"))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any column, or in ``subset``."""
    return df.na.drop(how="any", subset=subset)


def infinities_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace +/-Infinity (and NaN) by null in ``columns``."""
    return df.withColumns({c: F.when(finite(F.col(c)), F.col(c)) for c in columns})


def column_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row of exact medians of the finite values of ``columns`` (0.0 when a
    column has none)."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
               for c in columns]
    long = df.select(F.inline(F.array(*entries))).filter(finite(F.col("x")))
    medians = exact_medians(long, ["column"], "x")
    wide = medians.groupBy().pivot("column", columns).agg(F.first("median"))
    return wide.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"_med_{c}")
                         for c in columns])


def impute_median(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill null and infinite values with the exact column median.

    Medians come from ``fit_on`` (for example training rows) or from ``df``
    itself; an all-missing column is filled with 0.0.
    """
    cleaned = infinities_to_null(df, columns)
    source = infinities_to_null(fit_on, columns) if fit_on is not None else cleaned
    medians = column_medians(source, columns)
    # ``medians`` is exactly one row: broadcasting it is bounded.
    joined = cleaned.join(F.broadcast(medians), how="inner")
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_med_{c}")).alias(c) if c in columns else F.col(f"`{c}`")
        for c in df.columns
    ])


def scaling_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the mean and population sd of each column."""
    aggs = []
    for c in columns:
        # Merged variances of equal values need not be exactly 0; the range is.
        flat = F.min(c) == F.max(c)
        aggs += [F.when(flat, F.min(c)).otherwise(F.avg(c)).alias(f"_mean_{c}"),
                 F.when(flat, F.lit(0.0)).otherwise(F.stddev_pop(c)).alias(f"_sd_{c}")]
    return df.agg(*aggs)


def standardize(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / sd`` with the mean and population sd of ``fit_on`` (or
    ``df``); a constant column is divided by 1."""
    stats = scaling_stats(fit_on if fit_on is not None else df, columns)
    joined = df.join(F.broadcast(stats), how="inner")
    out = []
    for c in df.columns:
        if c in columns:
            sd = F.col(f"_sd_{c}")
            scale = F.when(sd > 0, sd).otherwise(F.lit(1.0))
            out.append(((F.col(c) - F.col(f"_mean_{c}")) / scale).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return joined.select(*out)
