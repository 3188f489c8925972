"""Sequence feature families.

Each family is a row-local projection of the transcript sheet: no shuffle,
no join, one scan.  Families differ in which rows they keep (the row filter
of each is part of its definition) and in how they read the sequence:

=====================  =============================================  =====================
family                 rows kept                                      sequence as
=====================  =============================================  =====================
length_features        Name and the four lengths present              (not read)
nucleotide_composition all ten core columns present                   upper-cased
wobble_composition     all ten core columns present                   upper-cased
codon_aa_frequencies   all ten core columns present                   stored (case matters)
kmer_frequencies       sequence and three region lengths present      stored (case matters)
kozak_onehot           sequence and 5'UTR length present              stored (case matters)
dicodon_density        all ten present and 5'UTR shorter than string  DNA (upper, U->T)
fold_windows           all ten core columns present                   RNA (upper, T->U)
=====================  =============================================  =====================

"Present" means not null, not NaN and, for lengths, not negative.  Every
function takes the typed sheet (``sources.transcripts.read_transcripts``) and
keeps repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riboframe.functions import sequence as seq
from riboframe.functions.constants import (
    AMINO_ACIDS,
    BASES,
    CODONS,
    GENETIC_CODE,
    INHIBITORY_DICODONS,
    KMER_REGIONS,
    KMER_SIZES,
    words,
)
from riboframe.functions.counting import (
    codon_counts, codon_pair_column, region_letter_column, region_word_share_column, region_word_shares, word_count_column)
from riboframe.sources.transcripts import (
    LENGTH_COLUMNS,
    REGION_LENGTH_COLUMNS,
    apply_value_rules,
    complete_rows,
    spread_for_cpu,
    with_region_bounds,
)

COMPOSITION_REGIONS = ["utr5", "cds", "utr3", "tx"]
WIDE_ROWS = 1000  # rows of a thousand columns handed on together


def _present(*names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


# ---------------------------------------------------------------- lengths

def length_columns(tx_length: Column, u: Column, c: Column, v: Column) -> list[Column]:
    """``log1p`` transcript length and each region's share of the summed region lengths."""
    total = u + c + v

    def frac(x: Column) -> Column:
        return F.when(total != 0, x / total)

    return [
        F.log1p(tx_length).alias("tx_length"),
        frac(u).alias("utr5_fraction"),
        frac(c).alias("cds_fraction"),
        frac(v).alias("utr3_fraction"),
    ]


def length_features(df: DataFrame) -> DataFrame:
    """Four length features per row with a Name and four usable lengths.

    ``tx_length`` is replaced by ``ln(1 + tx_length)``; fractions divide by the
    sum of the three region lengths (not by ``tx_length``) and are null when
    that sum is zero.
    """
    clean = apply_value_rules(df.select("Name", *LENGTH_COLUMNS))
    kept = clean.filter(_present("Name", *LENGTH_COLUMNS))
    return kept.select(
        "Name",
        *length_columns(F.col("tx_length"), F.col("utr5_length"), F.col("cds_length"),
                        F.col("utr3_length")),
    )


# ---------------------------------------------------------------- composition

def with_letter_counts(df: DataFrame) -> DataFrame:
    """Add ``_letters``, the letter counts of all regions, so that every share reads counts made
    once per row."""
    return df.withColumn("_letters", region_letter_column(*[F.col(x) for x in ("tx_sequence", "u", "c", "v")]))


def _letter_shares(region: str, prefix: str) -> list[Column]:
    """Shares of A, C, G and T in ``region``; other letters count only in the length."""
    counts = F.col("_letters")[region]
    return [seq.share(counts[i], counts[4]).alias(f"{prefix}_{b}_pct") for i, b in enumerate(BASES)]


def composition_columns() -> list[Column]:
    """The sixteen share columns over the counts of ``with_letter_counts``."""
    return [share for region in COMPOSITION_REGIONS for share in _letter_shares(region, region)]


def nucleotide_composition(df: DataFrame) -> DataFrame:
    """Shares of A, C, G, T in the 5'UTR, CDS, 3'UTR (declared length) and whole string."""
    base = with_letter_counts(with_region_bounds(complete_rows(df)))
    return base.select("Name", *composition_columns())


def wobble_columns() -> list[Column]:
    """The four wobble shares over the counts of ``with_letter_counts``."""
    return _letter_shares("wobble", "cds_wobble")


def wobble_composition(df: DataFrame) -> DataFrame:
    """Shares of A, C, G, T at the third letter of every complete CDS codon."""
    base = with_letter_counts(with_region_bounds(complete_rows(df)))
    return base.select("Name", *wobble_columns())


# ---------------------------------------------------------------- codons

def codon_window(s: Column, u: Column, c: Column, window: str = "shifted") -> Column:
    """The codon scan window.

    ``shifted`` skips the start codon but keeps the CDS length, so it reaches
    one codon into the 3'UTR: ``s[u+3 : u+3+c]``.  ``cds`` stops at the CDS end.
    """
    if window == "shifted":
        return seq.slice0(s, u + F.lit(3), c)
    if window == "cds":
        return seq.slice0(s, u + F.lit(3), F.greatest(c - F.lit(3), F.lit(0)))
    raise ValueError(f"unknown codon window {window!r}")


def codon_shares_columns(counts: Column, triplets: Column) -> list[Column]:
    """64 codon shares and 20 amino-acid shares from a codon count array."""
    codon_cols = [seq.share(counts[i], triplets).alias(f"codon_{codon}")
                  for i, codon in enumerate(CODONS)]
    aa_cols = []
    for aa in AMINO_ACIDS:
        members = [i for i, codon in enumerate(CODONS) if GENETIC_CODE[codon] == aa]
        total = None
        for i in members:
            term = counts[i]
            total = term if total is None else total + term
        aa_cols.append(seq.share(total, triplets).alias(f"aa_{aa}"))
    return codon_cols + aa_cols


def codon_shares(strings: pa.Array, u: pa.Array, c: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codon and the amino-acid shares of the ``shifted`` window of each string, one row per string."""
    start, length = [x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (u, c)]
    counts, triplets = codon_counts(strings, start + 3, length)
    amino = np.array([[GENETIC_CODE[codon] == aa for aa in AMINO_ACIDS] for codon in CODONS], dtype=float)
    triplets = np.maximum(triplets, 1)[:, None]
    return counts / triplets, counts @ amino / triplets


def with_codon_counts(base: DataFrame, window: str = "shifted") -> DataFrame:
    """Add ``codon_counts`` (array of 64 ints) and ``triplets`` (complete triplets)."""
    win = codon_window(F.col("tx_sequence"), F.col("u"), F.col("c"), window)
    return (base
            .withColumn("_codon_window", win)
            .withColumns({
                "codon_counts": word_count_column(F.col("_codon_window"), (3,), step=3)["k3"],
                "triplets": F.floor(F.length("_codon_window") / 3).cast("int"),
            })
            .drop("_codon_window"))


def codon_aa_frequencies(df: DataFrame, window: str = "shifted") -> DataFrame:
    """64 codon shares of the complete triplets of the codon window, plus 20
    amino-acid sums of synonymous codon shares (stop codons get no column but
    stay in the denominator).  Case-sensitive."""
    base = with_codon_counts(with_region_bounds(complete_rows(df)), window)
    return base.select("Name", *codon_shares_columns(F.col("codon_counts"), F.col("triplets")))


def codon_usage_totals(df: DataFrame, window: str = "shifted") -> DataFrame:
    """Corpus-wide codon occurrences and shares over all codon windows.

    Each row contributes its 64 codon counts plus its triplet total as a 65th
    entry; a partial (map-side) aggregate on the entry position means only 65
    partial sums per task are shuffled.  The share divides by all triplets,
    including those that are not upper-case ACGT.  Every codon has a row, also
    for an empty sheet.
    """
    base = with_codon_counts(with_region_bounds(complete_rows(df)), window)
    zeros = df.sparkSession.range(len(CODONS) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("pos"), F.lit(0).alias("n"))
    entries = F.concat(F.col("codon_counts"), F.array(F.col("triplets")))
    sums = (base.select(F.posexplode(entries).alias("pos", "n")).unionByName(zeros)
            .groupBy("pos").agg(F.sum("n").alias("occurrences")))
    all_triplets = F.max(F.when(F.col("pos") == len(CODONS), F.col("occurrences"))).over(
        Window.partitionBy())
    names = F.array(*[F.lit(c) for c in CODONS])
    amino = F.array(*[F.lit(GENETIC_CODE[c]) for c in CODONS])
    return (sums.withColumn("all_triplets", all_triplets)
            .filter(F.col("pos") < len(CODONS))
            .select(
                F.element_at(names, F.col("pos") + 1).alias("codon"),
                F.element_at(amino, F.col("pos") + 1).alias("amino_acid"),
                F.col("occurrences").cast("bigint").alias("occurrences"),
                seq.share(F.col("occurrences"), F.col("all_triplets")).alias("share"),
            ))


# ---------------------------------------------------------------- k-mers

def kmer_rows(df: DataFrame) -> DataFrame:
    """Rows the k-mer family keeps: a sequence and three usable region lengths."""
    clean = apply_value_rules(df.select("Name", "tx_sequence", *REGION_LENGTH_COLUMNS))
    kept = spread_for_cpu(clean.filter(_present("tx_sequence", *REGION_LENGTH_COLUMNS)))
    return with_region_bounds(kept)


def kmer_regions(s: Column, u: Column, c: Column) -> dict[str, Column]:
    """k-mer regions: the 3'UTR runs to the end of the string."""
    return {
        "utr5": seq.slice0(s, F.lit(0), u),
        "cds": seq.slice0(s, u, c),
        "utr3": seq.slice0(s, u + c),
    }


def with_kmer_counts(base: DataFrame, ks: tuple[int, ...] = tuple(KMER_SIZES),
                     region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> DataFrame:
    """Add, per region, the region length ``{region}_len`` and a struct
    ``{region}_counts`` of ``k{k}`` count arrays."""
    parts = kmer_regions(F.col("tx_sequence"), F.col("u"), F.col("c"))
    with_parts = base.withColumns({f"_{r}_seq": parts[r] for r in region_names})
    out = with_parts.withColumns({
        **{f"{r}_counts": word_count_column(F.col(f"_{r}_seq"), ks) for r in region_names},
        **{f"{r}_len": F.length(f"_{r}_seq") for r in region_names},
    })
    return out.drop(*[f"_{r}_seq" for r in region_names])


def with_kmer_shares(base: DataFrame, ks: tuple[int, ...] = tuple(KMER_SIZES),
                     region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> DataFrame:
    """Add ``_kmers``, the frequencies named by ``kmer_feature_names`` in one array
    (count / windows, all 0.0 when the region is shorter than k)."""
    regions = [KMER_REGIONS.index(r) for r in region_names]
    return base.withColumn("_kmers", region_word_share_column(*[F.col(x) for x in ("tx_sequence", "u", "c")], ks, regions))


def kmer_columns(ks: tuple[int, ...] = tuple(KMER_SIZES),
                 region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> list[Column]:
    """Wide k-mer frequency columns ``{region}_k{k}_{word}`` from the array of
    ``with_kmer_shares``."""
    return [F.col("_kmers")[i].alias(name) for i, name in enumerate(kmer_feature_names(ks, region_names))]


def kmer_feature_names(ks: tuple[int, ...] = tuple(KMER_SIZES),
                       region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> list[str]:
    return [f"{r}_k{k}_{w}" for r in region_names for k in ks for w in words(k)]


def kmer_frequencies(df: DataFrame, ks: tuple[int, ...] = tuple(KMER_SIZES),
                     region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> DataFrame:
    """Overlapping k-mer frequencies for every region and k, all 4**k words.

    Frequency = occurrences / (len - k + 1); words holding other letters count
    only in the denominator; a region shorter than k gives 0.0 everywhere.
    """
    names, regions = kmer_feature_names(ks, region_names), [KMER_REGIONS.index(r) for r in region_names]

    def wide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WIDE_ROWS):
                name, *bounds = batch.slice(at, WIDE_ROWS).columns
                shares = np.asfortranarray(region_word_shares(*bounds, ks, regions))
                yield pa.RecordBatch.from_arrays([name, *[pa.array(x) for x in shares.T]], names=["Name", *names])

    # Tasks make whole columns: a projection of a thousand array entries costs far more than counting.
    schema = T.StructType([T.StructField("Name", T.StringType()), *[T.StructField(n, T.DoubleType()) for n in names]])
    return kmer_rows(df).select("Name", "tx_sequence", "u", "c").mapInArrow(wide, schema)


def kmer_counts_long(df: DataFrame, ks: tuple[int, ...] = tuple(KMER_SIZES),
                     region_names: tuple[str, ...] = tuple(KMER_REGIONS)) -> DataFrame:
    """Long form of the k-mer scan: one row per row, region, k and occurring word."""
    base = with_kmer_counts(kmer_rows(df), ks, region_names)
    entries = []
    for r in region_names:
        for k in ks:
            entries.append(F.struct(
                F.lit(r).alias("region"), F.lit(k).alias("k"),
                F.col(f"{r}_counts")[f"k{k}"].alias("counts"),
                (F.col(f"{r}_len") - F.lit(k - 1)).alias("windows"),
                F.array(*[F.lit(w) for w in words(k)]).alias("vocab"),
            ))
    per_block = base.select("Name", F.inline(F.array(*entries)))
    exploded = per_block.select(
        "Name", "region", "k", "windows", "vocab",
        F.posexplode("counts").alias("pos", "occurrences"))
    return exploded.filter(F.col("occurrences") > 0).select(
        "Name", "region", F.col("k").cast("int").alias("k"),
        F.element_at("vocab", F.col("pos") + 1).alias("kmer"),
        F.col("occurrences").cast("int").alias("occurrences"),
        F.col("windows").cast("int").alias("windows"),
    )


# ---------------------------------------------------------------- Kozak

def kozak_onehot(df: DataFrame) -> DataFrame:
    """A/C/G one-hot flags at Kozak positions -3, -2, -1, +4, +5 around the start codon."""
    clean = apply_value_rules(df.select("Name", "tx_sequence", "utr5_length"))
    base = clean.filter(_present("tx_sequence", "utr5_length")).withColumn(
        "u", F.col("utr5_length").cast("int"))
    return base.select("Name", *seq.kozak_flags(F.col("tx_sequence"), F.col("u")))


# ---------------------------------------------------------------- dicodons

def dicodon_rows(df: DataFrame) -> DataFrame:
    """Complete rows whose 5'UTR ends inside the string."""
    return with_region_bounds(complete_rows(df)).filter(F.col("u") < F.length("tx_sequence"))


def with_dicodons(df: DataFrame, pairs: list[str] | None = None) -> DataFrame:
    """Add ``_dicodons``: inhibitory pairs (``hits``) and pairs without N (``counted``)."""
    return df.withColumn("_dicodons", codon_pair_column(F.col("tx_sequence"), F.col("u"), pairs or INHIBITORY_DICODONS))


def dicodon_columns() -> list[Column]:
    """Number and rounded density of the pairs of ``with_dicodons``."""
    hits, counted = F.col("_dicodons")["hits"], F.col("_dicodons")["counted"]
    return [hits.alias("dicodon_count"), F.bround(seq.share(hits, counted), 6).alias("dicodon_density")]


def dicodon_density(df: DataFrame, pairs: list[str] | None = None) -> DataFrame:
    """In-frame inhibitory codon pairs from the start codon to the end of the string.

    Pairs containing N leave both numerator and denominator; density is rounded
    half-even to 6 places and is 0.0 when no pair is counted.
    """
    return with_dicodons(dicodon_rows(df), pairs).select("Name", *dicodon_columns())


def dicodon_pair_counts(df: DataFrame, pairs: list[str] | None = None) -> DataFrame:
    """Long form of the dicodon scan: one row per row and inhibitory pair that occurs."""
    base = dicodon_rows(df)
    pair_set = pairs or INHIBITORY_DICODONS
    scanned = seq.to_dna(seq.slice0(F.col("tx_sequence"), F.col("u")))
    base = base.withColumn("_pairs", F.filter(seq.in_frame_pairs(scanned), lambda p: p.isin(pair_set)))
    def occurrences(pair: str) -> Column:
        return F.size(F.filter(F.col("_pairs"), lambda x: x == F.lit(pair)))

    per_pair = F.array(*[
        F.struct(F.lit(p).alias("dicodon"), occurrences(p).alias("occurrences"))
        for p in pair_set
    ])
    return (base.select("Name", F.inline(F.filter(per_pair, lambda e: e["occurrences"] > 0)))
            .select("Name", "dicodon", F.col("occurrences").cast("int").alias("occurrences")))


# ---------------------------------------------------------------- folding windows

FOLD_WINDOW_NAMES = ["5p60", "startCentered60"]


def fold_windows(df: DataFrame, width: int = 60) -> DataFrame:
    """The two RNA windows folding energy is scored on, with their validity.

    ``5p60`` is the first ``width`` letters; ``startCentered60`` is centred on
    the start codon and slid to stay inside the string (a string no longer
    than ``width`` is used whole).  A window is valid when it is non-empty and
    made only of A, C, G and U.
    """
    base = with_region_bounds(complete_rows(df))
    s = F.col("tx_sequence")
    centred = seq.fold_window_start(F.length(s), F.col("u"), width)
    w5 = seq.to_rna(F.substr(s, F.lit(1), F.lit(width)))
    wc = seq.to_rna(F.substr(s, (centred + 1).cast("int"), F.lit(width)))
    entries = F.array(
        F.struct(F.lit(f"5p{width}").alias("window"), F.lit(0).alias("start"), w5.alias("seq")),
        F.struct(F.lit(f"startCentered{width}").alias("window"), centred.cast("int").alias("start"),
                 wc.alias("seq")),
    )
    out = base.select("Name", F.inline(entries))
    return out.select("Name", "window", F.col("start").cast("int").alias("start"), "seq",
                      seq.only_letters(F.col("seq"), "ACGU").alias("valid"))


# ---------------------------------------------------------------- simple projections

def split_regions(df: DataFrame) -> DataFrame:
    """5'UTR, CDS and 3'UTR (declared and to the end) as stored, for rows with
    a sequence and three usable region lengths."""
    base = kmer_rows(df)
    parts = seq.regions(F.col("tx_sequence"), F.col("u"), F.col("c"), F.col("v"))
    return base.select("Name", parts["utr5"].alias("utr5_seq"), parts["cds"].alias("cds_seq"),
                       parts["utr3"].alias("utr3_seq"), parts["utr3_rest"].alias("utr3_rest"))


def normalize_sequences(df: DataFrame) -> DataFrame:
    """DNA and RNA spellings (ASCII upper-cased) of every non-null sequence."""
    return df.filter(F.col("tx_sequence").isNotNull()).select(
        "Name",
        seq.to_dna(F.col("tx_sequence")).alias("dna_seq"),
        seq.to_rna(F.col("tx_sequence")).alias("rna_seq"),
    )
