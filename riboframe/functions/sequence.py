"""Column expressions over nucleotide strings.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the loop.  Slices follow 0-based, half-open
conventions and are cut at the end of the string, never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riboframe.functions.constants import (
    KOZAK_BASES,
    KOZAK_POSITIONS,
)

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def upper_ascii(s: Column) -> Column:
    """Upper-case ASCII letters only; every other character is kept, so the
    length never changes."""
    return F.translate(s, _LOWER, _UPPER)


def to_dna(s: Column) -> Column:
    """Upper-cased DNA spelling (U becomes T)."""
    return F.translate(upper_ascii(s), "U", "T")


def to_rna(s: Column) -> Column:
    """Upper-cased RNA spelling (T becomes U)."""
    return F.translate(upper_ascii(s), "T", "U")


def slice0(s: Column, start: Column, length: Column | None = None) -> Column:
    """``s[start:start+length]`` (or ``s[start:]``) for a non-negative start."""
    pos = (start + F.lit(1)).cast("int")
    if length is None:
        return F.substr(s, pos)
    return F.substr(s, pos, length.cast("int"))


def regions(s: Column, u: Column, c: Column, v: Column) -> dict[str, Column]:
    """The three declared regions plus the unbounded 3' remainder."""
    return {
        "utr5": slice0(s, F.lit(0), u),
        "cds": slice0(s, u, c),
        "utr3": slice0(s, u + c, v),
        "utr3_rest": slice0(s, u + c),
    }


def share(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when the denominator is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def kozak_flags(s: Column, u: Column) -> list[Column]:
    """One-hot A/C/G flags at the Kozak positions; out of range reads as all zeros."""
    out = []
    n = F.length(s)
    for label, offset in KOZAK_POSITIONS:
        idx = u + F.lit(offset)
        letter = F.when((idx >= 0) & (idx < n), F.substr(s, (idx + 1).cast("int"), F.lit(1)))
        for base in KOZAK_BASES:
            out.append(F.when(letter == base, 1).otherwise(0).alias(f"{label}_{base}"))
    return out


def in_frame_pairs(t: Column) -> Column:
    """Adjacent codon pairs ``t[i:i+6]`` for ``i = 0, 3, 6, ...`` with ``i + 6 <= len``.

    Each match consumes one codon and captures the six letters ahead; once
    fewer than six letters remain no later position can match, so the frame
    is never broken.
    """
    return F.regexp_extract_all(t, F.lit("(?s)(?=(.{6})).{3}"), F.lit(1))


def fold_window_start(n: Column, u: Column, width: int = 60) -> Column:
    """0-based start of the start-codon-centred window, slid to stay in bounds."""
    half = width // 2
    return F.when(n <= width, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(u - F.lit(half), n - F.lit(width))))


def only_letters(s: Column, alphabet: str) -> Column:
    """Non-empty and made only of letters from ``alphabet``."""
    return F.coalesce(s.rlike(f"^[{alphabet}]+\\z"), F.lit(False))
