"""Named feature sets (presets) and their column lists.

A preset is an ordered list of feature columns built from groups.  Some model
runs call presets by older names; those are aliases.
"""

from __future__ import annotations

from riboframe.functions.constants import AMINO_ACIDS, CODONS, KOZAK_BASES, KOZAK_POSITIONS
from riboframe.operators.features import kmer_feature_names

BASES = ["A", "C", "G", "T"]


def _region_nt(region: str) -> list[str]:
    return [f"{region}_{b}_pct" for b in BASES]


GROUPS: dict[str, list[str]] = {
    "lengths": ["tx_length", "utr5_fraction", "cds_fraction", "utr3_fraction"],
    "utr5_nt": _region_nt("utr5"),
    "cds_nt": _region_nt("cds"),
    "utr3_nt": _region_nt("utr3"),
    "tx_nt": _region_nt("tx"),
    "wobble": [f"cds_wobble_{b}_pct" for b in BASES],
    "kozak": [f"{label}_{b}" for label, _ in KOZAK_POSITIONS for b in KOZAK_BASES],
    "min_dg": ["min_dg_5p60", "min_dg_startCentered60"],
    "dicodon": ["dicodon_count", "dicodon_density"],
    "codon": [f"codon_{c}" for c in CODONS],
    "aa": [f"aa_{a}" for a in AMINO_ACIDS],
    "kmer": kmer_feature_names(),
    "non5_lengths": ["tx_length", "cds_fraction"],
}

PRESET_GROUPS: dict[str, list[str]] = {
    "basic": ["utr5_nt", "cds_nt", "utr3_nt", "lengths"],
    "basic_no5": ["cds_nt", "utr3_nt", "non5_lengths"],
    "elongation": ["wobble", "kozak", "min_dg"],
    "elongation_dicodon": ["wobble", "kozak", "min_dg", "dicodon"],
    "morefreq": ["utr5_nt", "cds_nt", "utr3_nt", "lengths", "codon", "aa", "kmer"],
    "full": ["utr5_nt", "cds_nt", "utr3_nt", "lengths", "codon", "aa", "kmer",
             "wobble", "kozak", "min_dg", "dicodon"],
    "full_model": ["min_dg", "wobble", "codon", "aa", "dicodon", "kozak", "utr5_nt", "cds_nt",
                   "utr3_nt", "tx_nt", "kmer", "lengths"],
}

# Older run names of presets.
ALIASES = {
    "3_prime_dynamics": "basic_no5",
    "Elongation_dynamics": "elongation",
    "Elongation_dynamics_w_dicodon": "elongation_dicodon",
    "codon_aa_lengths_kmers": "morefreq",
}


def _unique(names: list[str]) -> list[str]:
    seen: set[str] = set()
    out = []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def preset_features(name: str) -> list[str]:
    """Ordered feature columns of a preset (or alias); KeyError if unknown."""
    name = ALIASES.get(name, name)
    return _unique([c for g in PRESET_GROUPS[name] for c in GROUPS[g]])


def preset_rows() -> list[tuple[str, int, str]]:
    """(preset or alias, 1-based position, feature) for every known name."""
    rows = []
    for name in list(PRESET_GROUPS) + list(ALIASES):
        for i, feature in enumerate(preset_features(name), start=1):
            rows.append((name, i, feature))
    return rows


def resolve_features(columns: list[str], groups: list[str] | str,
                     on_missing: str = "error", exclude: tuple[str, ...] = ()) -> list[str]:
    """Resolve a preset name or list of groups/columns against a frame's columns.

    ``on_missing="warn"`` drops absent columns; ``"error"`` rejects them and an
    empty result.
    """
    if isinstance(groups, str):
        wanted = preset_features(groups)
    else:
        wanted = _unique([c for g in groups for c in (GROUPS.get(g) or [g])])
    wanted = [c for c in wanted if c not in exclude]
    present = set(columns)
    absent = [c for c in wanted if c not in present]
    if absent and on_missing == "error":
        raise ValueError(f"feature columns not in the table: {absent[:10]}")
    kept = [c for c in wanted if c in present]
    if not kept:
        raise ValueError("the feature set is empty")
    return kept
