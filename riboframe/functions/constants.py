"""Fixed biological tables the features are defined by."""

from __future__ import annotations

import itertools

BASES = ["A", "C", "G", "T"]

# Standard genetic code (DNA codons to one-letter amino acids, '*' = stop).
GENETIC_CODE = {
    "TTT": "F", "TTC": "F", "TTA": "L", "TTG": "L",
    "CTT": "L", "CTC": "L", "CTA": "L", "CTG": "L",
    "ATT": "I", "ATC": "I", "ATA": "I", "ATG": "M",
    "GTT": "V", "GTC": "V", "GTA": "V", "GTG": "V",
    "TCT": "S", "TCC": "S", "TCA": "S", "TCG": "S",
    "CCT": "P", "CCC": "P", "CCA": "P", "CCG": "P",
    "ACT": "T", "ACC": "T", "ACA": "T", "ACG": "T",
    "GCT": "A", "GCC": "A", "GCA": "A", "GCG": "A",
    "TAT": "Y", "TAC": "Y", "TAA": "*", "TAG": "*",
    "CAT": "H", "CAC": "H", "CAA": "Q", "CAG": "Q",
    "AAT": "N", "AAC": "N", "AAA": "K", "AAG": "K",
    "GAT": "D", "GAC": "D", "GAA": "E", "GAG": "E",
    "TGT": "C", "TGC": "C", "TGA": "*", "TGG": "W",
    "CGT": "R", "CGC": "R", "CGA": "R", "CGG": "R",
    "AGT": "S", "AGC": "S", "AGA": "R", "AGG": "R",
    "GGT": "G", "GGC": "G", "GGA": "G", "GGG": "G",
}

# Codon pairs that inhibit translation elongation (the 17 pairs the dicodon
# features count), in alphabetical order.
INHIBITORY_DICODONS = [
    "AGGCGA", "AGGCGG", "ATACGA", "ATACGG",
    "CGAATA", "CGACCG", "CGACGA", "CGACGG", "CGACTG", "CGAGCG",
    "CTCATA", "CTCCCG",
    "CTGATA", "CTGCCG", "CTGCGA",
    "CTTCTG",
    "GTACCG",
]

# Kozak context positions: label and offset from the first letter of the start
# codon (the letter at index utr5_length).
KOZAK_POSITIONS = [("-3", -3), ("-2", -2), ("-1", -1), ("+4", 3), ("+5", 4)]
KOZAK_BASES = ["A", "C", "G"]  # T is the reference level

KMER_REGIONS = ["utr5", "cds", "utr3"]
KMER_SIZES = [2, 3, 4]


def words(k: int) -> list[str]:
    """All 4**k words over ACGT in lexicographic order."""
    return ["".join(p) for p in itertools.product(BASES, repeat=k)]


CODONS = words(3)
AMINO_ACIDS = sorted({aa for aa in GENETIC_CODE.values() if aa != "*"})
