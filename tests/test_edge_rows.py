"""Feature families on hand-made edge rows: lower case, RNA letters, an
overhanging 3'UTR, empty regions, a broken frame, N, a 5'UTR past the end,
a one-letter transcript, a missing target and a missing sequence.

The sequences are made up for the test; expected values were worked out by
hand from the feature definitions (numerator / denominator)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from riboframe.operators import audit, features as feat
from riboframe.sources.transcripts import TRANSCRIPT_SCHEMA

PLAIN = "GCCACCATGGCGCGACGACGGTAACTGCCGTT"
TE = (1.0, 0.25, -0.5, 0.5)
T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def _row(name, seq, u, c, v, te=TE, tx_length=None):
    length = float(len(seq)) if tx_length is None else tx_length
    return (name, seq, length, float(u), float(c), float(v), *te, T0)


ROWS = [
    _row("plain", PLAIN, 6, 18, 8),
    _row("lower", PLAIN.lower(), 6, 18, 8),
    _row("rna", PLAIN.replace("T", "U"), 6, 18, 8),
    _row("overhang", PLAIN, 6, 18, 2),
    _row("no_utr", "ATGAAATAA", 0, 9, 0),
    _row("frame", "ATGAAATAA", 0, 8, 1),
    _row("ambig", "GCATGNGACGACGATAAT", 2, 15, 1),
    _row("past_end", "ACGT", 4, 0, 0),
    _row("zero_len", "A", 0, 0, 0),
    _row("no_target", PLAIN, 6, 18, 8, te=(1.0, 0.25, -0.5, None)),
    _row("no_seq", None, 6, 18, 8, tx_length=32.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(ROWS, TRANSCRIPT_SCHEMA)


def _by_name(df):
    return {r["Name"]: r for r in df.collect()}


# name: utr5_C_pct, utr3_T_pct, cds_wobble_G_pct, codon_CGA, codon_CTG, aa_R, utr3_k2_TT, kozak, dicodon
EXPECTED = {
    "plain": ((4, 6), (3, 8), (3, 6), (2, 6), (1, 6), (3, 6), (1, 7), "ACCGC", (3, 7)),
    "lower": ((4, 6), (3, 8), (3, 6), (0, 6), (0, 6), (0, 6), (0, 7), ".....", (3, 7)),
    "rna": ((4, 6), (0, 8), (3, 6), (2, 6), (0, 6), (3, 6), (0, 7), "ACCGC", (3, 7)),
    "overhang": ((4, 6), (1, 2), (3, 6), (2, 6), (1, 6), (3, 6), (1, 7), "ACCGC", (3, 7)),
    "no_utr": ((0, 0), (0, 0), (1, 3), (0, 2), (0, 2), (0, 2), (0, 0), "...AA", (0, 2)),
    "frame": ((0, 0), (0, 1), (1, 2), (0, 2), (0, 2), (0, 2), (0, 0), "...AA", (0, 2)),
    "ambig": ((1, 2), (1, 1), (1, 5), (2, 4), (0, 4), (2, 4), (0, 0), ".GC.G", (1, 2)),
    "past_end": ((1, 4), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), "CG...", None),
    "zero_len": ((0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), ".....", (0, 0)),
}


def frac(nd):
    n, d = nd
    return 0.0 if d == 0 else n / d


def test_row_counts(edge):
    assert feat.length_features(edge).count() == 11
    assert feat.kmer_frequencies(edge).count() == 10
    assert feat.kozak_onehot(edge).count() == 10
    for fam in (feat.nucleotide_composition, feat.wobble_composition, feat.codon_aa_frequencies):
        assert fam(edge).count() == 9
    assert feat.dicodon_density(edge).count() == 8


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_expected_values(edge, name):
    exp = EXPECTED[name]
    comp = _by_name(feat.nucleotide_composition(edge))
    wob = _by_name(feat.wobble_composition(edge))
    codon = _by_name(feat.codon_aa_frequencies(edge))
    kmer = _by_name(feat.kmer_frequencies(edge))
    kozak = _by_name(feat.kozak_onehot(edge))
    dic = _by_name(feat.dicodon_density(edge))
    if name in comp:
        assert comp[name]["utr5_C_pct"] == pytest.approx(frac(exp[0]))
        assert comp[name]["utr3_T_pct"] == pytest.approx(frac(exp[1]))
        assert wob[name]["cds_wobble_G_pct"] == pytest.approx(frac(exp[2]))
        assert codon[name]["codon_CGA"] == pytest.approx(frac(exp[3]))
        assert codon[name]["codon_CTG"] == pytest.approx(frac(exp[4]))
        assert codon[name]["aa_R"] == pytest.approx(frac(exp[5]))
    assert kmer[name]["utr3_k2_TT"] == pytest.approx(frac(exp[6]))
    hot = ""
    for label in ("-3", "-2", "-1", "+4", "+5"):
        letters = [b for b in "ACG" if kozak[name][f"{label}_{b}"] == 1]
        hot += letters[0] if letters else "."
    assert hot == exp[7]
    if exp[8] is None:
        assert name not in dic
    else:
        assert dic[name]["dicodon_count"] == exp[8][0]
        assert dic[name]["dicodon_density"] == pytest.approx(round(frac(exp[8]), 6))


def test_length_features(edge):
    lengths = _by_name(feat.length_features(edge))
    plain = lengths["plain"]
    assert plain["tx_length"] == pytest.approx(math.log(33))
    assert (plain["utr5_fraction"], plain["cds_fraction"], plain["utr3_fraction"]) == (
        pytest.approx(0.1875), pytest.approx(0.5625), pytest.approx(0.25))
    assert lengths["zero_len"]["utr5_fraction"] is None
    assert audit.check_fraction_sums(feat.length_features(edge)).first()["all_ok"] is False


def test_audits(edge):
    assert [r["Name"] for r in audit.incomplete_rows(edge).collect()] == ["no_seq"]
    assert audit.check_reading_frame(edge).first()["off_frame"] == 1
    failing = {r["Name"] for r in audit.check_wobble_sums(feat.wobble_composition(edge)).collect()}
    assert failing == {"past_end", "zero_len"}
    parity = {r["family"]: (r["missing_keys"], r["extra_keys"])
              for r in audit.key_parity(edge).collect()}
    assert parity["dicodon"] == (1, 0)
    assert parity["kmer"] == (0, 1)
    assert parity["kozak"] == (0, 1)
    assert parity["lengths"] == (0, 2)


def test_fold_windows_whole_string_and_validity(edge):
    rows = feat.fold_windows(edge).collect()
    assert len(rows) == 18
    for r in rows:
        assert r["start"] == 0
    invalid = {r["Name"] for r in rows if not r["valid"]}
    assert invalid == {"ambig"}


def test_centered_window_starts(spark):
    from pyspark.sql import functions as F

    from riboframe.functions.sequence import fold_window_start
    cases = [(200, 100, 70), (200, 10, 0), (200, 190, 140), (40, 20, 0), (200, 500, 140)]
    df = spark.createDataFrame([(n, u) for n, u, _ in cases], "n int, u int")
    got = [r[0] for r in df.select(fold_window_start(F.col("n"), F.col("u"))).collect()]
    assert got == [want for _, _, want in cases]


def test_empty_sheet_keeps_the_fixed_rows(spark):
    empty = spark.createDataFrame([], TRANSCRIPT_SCHEMA)
    kmers = audit.check_kmer_sums(empty).collect()
    assert len(kmers) == 9 and {tuple(r)[2:] for r in kmers} == {(0, 0, 0, 0)}
    targets = audit.target_stats(empty).collect()
    assert sorted(map(tuple, targets)) == [("eIF3d_logFC", 0, None, None), ("eIF4e_logFC", 0, None, None)]
    codons = feat.codon_usage_totals(empty).collect()
    assert len({r["codon"] for r in codons}) == 64 and {r["occurrences"] for r in codons} == {0}
