"""Data-quality audits of the transcript sheet and the project tables.

Each job reads a project folder and returns its report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riboframe.operators import audit, features as feat, folding, table_audit
from riboframe.session import fresh_output_path, write_and_reload
from riboframe.sources.tables import PROJECT_TABLES, read_raw_table, read_table, read_written_tables


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "te_transcripts")


def null_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_counts(_sheet(spark, data_dir))


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_keys(_sheet(spark, data_dir), "Name")


def numeric_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.numeric_ranges(_sheet(spark, data_dir))


def column_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = [(t, read_raw_table(spark, data_dir, t).columns) for t in PROJECT_TABLES]
    return audit.column_collisions(spark, schemas)


def table_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_shapes([(t, read_raw_table(spark, data_dir, t)) for t in PROJECT_TABLES])


def key_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.key_parity(_sheet(spark, data_dir))


def check_fraction_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_fraction_sums(feat.length_features(_sheet(spark, data_dir)))


def check_composition_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_composition_sums(feat.nucleotide_composition(_sheet(spark, data_dir)))


def check_wobble_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_wobble_sums(feat.wobble_composition(_sheet(spark, data_dir)))


def check_reading_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_reading_frame(_sheet(spark, data_dir))


def check_kmer_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.check_kmer_sums(_sheet(spark, data_dir))


def infinity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.infinity_report(_sheet(spark, data_dir))


def target_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.target_stats(_sheet(spark, data_dir))


def length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.length_quantiles(_sheet(spark, data_dir))


def approx_distinct_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_sequences(_sheet(spark, data_dir))


# Feature tables in the order in which they are merged.
FEATURE_TABLES = {
    "delta_g": folding.folding_energy,
    "wobble": feat.wobble_composition,
    "codon": feat.codon_aa_frequencies,
    "dicodon": feat.dicodon_density,
    "kozak": feat.kozak_onehot,
    "nucleotide": feat.nucleotide_composition,
    "kmer": feat.kmer_frequencies,
    "lengths": feat.length_features,
}


def audit_feature_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight feature tables, then audit them as stored: size, nulls, repeated, missing and
    extra Names, and colliding columns. Nulls, minimum and maximum of every column are written too."""
    sheet, root = _sheet(spark, data_dir), fresh_output_path(spark, "feature_tables")
    for name, family in FEATURE_TABLES.items():
        # Shares seldom repeat: a dictionary per column costs more time than it saves space.
        family(sheet).write.option("parquet.enable.dictionary", "false").parquet(f"{root}/{name}")
    tables = read_written_tables(spark, {name: f"{root}/{name}" for name in FEATURE_TABLES})
    profile = write_and_reload(table_audit.profile_tables(spark, tables), f"{root}/column_profile")
    return table_audit.audit_tables(spark, tables, profile)
