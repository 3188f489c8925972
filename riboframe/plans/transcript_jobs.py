"""Jobs over the transcript sheet: loading, slicing and the feature families.

Every job reads ``te_transcripts`` from a project folder and returns a
DataFrame.  Jobs that produce a table for later stages write it (Parquet,
in a fresh folder) under the session's output folder and return the table read
back, so downstream work starts from storage instead of recomputing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riboframe.operators import assemble, audit, features as feat, ingest
from riboframe.session import (
    commit_new_version,
    fresh_output_path,
    output_path,
    read_current_version,
    write_and_reload,
)
from riboframe.sources.tables import read_table

LOG = logging.getLogger(__name__)


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "te_transcripts")


def source_tag(data_dir: str) -> str:
    """A short stable tag of a source folder, so tables merged from different
    sources never share a target."""
    import hashlib
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_and_reload(df, fresh_output_path(spark, name))


# ---------------------------------------------------------------- loading

def ingest_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed sheet: exact duplicates removed, NaN and negative lengths
    null, ``valid`` flag.  Writes the clean table, the quarantine of invalid
    rows and a one-row count report next to it."""
    raw = transcripts(spark, data_dir)
    clean = _write(spark, ingest.clean_transcripts(raw), "ingest/transcripts_clean")
    _write(spark, clean.filter(~F.col("valid")), "ingest/transcripts_quarantine")
    _write(spark, ingest.ingest_counts(raw, clean), "ingest/report")
    return clean


def latest_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record per Name, merged into the versioned ``latest_transcripts``
    table (older records replaced; rerunning on the same input changes nothing)."""
    path = output_path(spark, f"latest_transcripts-{source_tag(data_dir)}")
    incoming = ingest.latest_transcripts(transcripts(spark, data_dir))
    merged = ingest.merge_latest(read_current_version(spark, path), incoming)
    return commit_new_version(merged, path)


def incomplete_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the extractors' validation would drop, with the reasons. Their number is logged as a
    warning, so that it shows without any logging set-up."""
    found = audit.incomplete_rows(transcripts(spark, data_dir))
    LOG.warning("%d incomplete rows", found.count())
    return found


def drop_duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows in, distinct rows out and exact duplicates removed."""
    _, counts = audit.drop_duplicate_rows(transcripts(spark, data_dir))
    return counts


# ---------------------------------------------------------------- slicing

def split_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.split_regions(transcripts(spark, data_dir))


def normalize_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.normalize_sequences(transcripts(spark, data_dir))


def te_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from riboframe.operators.prepare import te_targets
    return te_targets(transcripts(spark, data_dir))


def fold_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.fold_windows(transcripts(spark, data_dir))


# ---------------------------------------------------------------- feature families

def length_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.length_features(transcripts(spark, data_dir)),
                  "features/lengths")


def nucleotide_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.nucleotide_composition(transcripts(spark, data_dir)),
                  "features/nucleotide_frequency")


def wobble_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.wobble_composition(transcripts(spark, data_dir)),
                  "features/cds_wobble_nucleotide_features")


def codon_aa_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.codon_aa_frequencies(transcripts(spark, data_dir)),
                  "features/codon_aa_frequency")


def kmer_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.kmer_frequencies(transcripts(spark, data_dir)),
                  "features/kmer_features")


def kozak_onehot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.kozak_onehot(transcripts(spark, data_dir)),
                  "features/kozak_onehot")


def dicodon_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write(spark, feat.dicodon_density(transcripts(spark, data_dir)),
                  "features/dicodon_density")


def dicodon_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.dicodon_pair_counts(transcripts(spark, data_dir))


def kmer_counts_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.kmer_counts_long(transcripts(spark, data_dir))


def codon_usage_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.codon_usage_totals(transcripts(spark, data_dir))


def merge_length_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer merge of the length and composition tables, then distinct rows."""
    df = transcripts(spark, data_dir)
    merged = assemble.merge_features(
        [feat.length_features(df), feat.nucleotide_composition(df)], key="Name")
    return _write(spark, merged.dropDuplicates(), "features/merged_length_composition")


def folding_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum folding free energy of both windows, with the four log TE columns."""
    from riboframe.operators.folding import folding_energy
    return _write(spark, folding_energy(transcripts(spark, data_dir)),
                  "features/TE_with_min_dg")


def build_feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,140-column feature matrix, written as one table."""
    return _write(spark, assemble.build_feature_matrix(transcripts(spark, data_dir)),
                  "features/merged_features")
