"""Dense word counts over nucleotide strings, as an Arrow kernel.

Counting all 4**k words of a string for k = 2, 3, 4 would take one regex scan
per word with built-in expressions (over a thousand scans per row).  The
kernel below instead works on the raw Arrow string buffer of a whole batch at
once: letters become codes 0 to 4 (4 is any other) through a lookup table, each
window's word index is a short polynomial in the codes, and ``numpy.bincount``
over ``row * 5**k + index`` counts every row's words in one vectorised pass.  Rows
never cross a batch, so Spark partitions the work like any other projection.

Only upper-case ``A``, ``C``, ``G``, ``T`` form words; a window holding any
other character is not counted (it still counts as a window for the caller's
denominator).  Positions are characters, not bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CODE = np.full(256, 4, dtype=np.int8)
for _i, _b in enumerate(b"ACGT"):
    _CODE[_b] = _i
# The same for letters of either case, and for their DNA spelling, in which N has a code of its own.
_ANY_CASE = _CODE.copy()
_ANY_CASE[list(b"acgt")] = range(4)
_DNA = np.where(_ANY_CASE == 4, 5, _ANY_CASE).astype(np.int32)
_DNA[list(b"Uu")], _DNA[list(b"Nn")] = 3, 4

# Rows are processed in slices of about this many characters, whose counts stay in the processor's cache.
_CHUNK_LETTERS = 200_000


def _char_buffer(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (byte per character, per-row character offsets) for a string array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_string(arr.type) or pa.types.is_large_binary(arr.type)
    buffers = arr.buffers()
    raw_offsets = np.frombuffer(buffers[1], dtype=np.int64 if large else np.int32)
    offsets = raw_offsets[arr.offset:arr.offset + len(arr) + 1].astype(np.int64)
    data_buf = buffers[2]
    data = (np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None
            else np.zeros(0, dtype=np.uint8))
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if data.size and data.max() >= 0x80:
        # Drop UTF-8 continuation bytes so that each character is one byte;
        # leading bytes of multi-byte characters stay and code as "other".
        keep = (data & 0xC0) != 0x80
        kept_before = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))
        offsets = kept_before[offsets]
        data = data[keep]
    return data, offsets


def _row_slices(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows into slices within the letter budget (at least one row each)."""
    row = 0
    while row < len(lengths):
        end = row + 1
        budget = lengths[row]
        while end < len(lengths) and budget + lengths[end] <= _CHUNK_LETTERS:
            budget += lengths[end]
            end += 1
        yield row, end
        row = end


def _places(start: np.ndarray, n: np.ndarray, step: int) -> np.ndarray:
    """The ``n`` places ``start, start + step, ...`` of every row, one row after the other."""
    return np.repeat(start - step * (np.cumsum(n) - n), n) + np.arange(0, step * n.sum(), step)


def _words(data: np.ndarray, k: int, codes: np.ndarray = _CODE, base: int = 5) -> np.ndarray:
    """The number of the word of ``k`` letters that begins at each letter, and of one behind the last.

    Letters behind the end read as "other".
    """
    small = np.int16 if base ** k <= 1 << 15 else np.int32
    letters = np.full(len(data) + k, 4, dtype=small)
    letters[:len(data)] = codes[data]
    word = letters[:len(data) + 1].copy()
    for j in range(1, k):
        word *= base
        word += letters[j:j + len(word)]
    return word


def _words_at(data: np.ndarray, start: np.ndarray, n: np.ndarray, k: int, step: int) -> np.ndarray:
    """Counts, per row, of the words of ``k`` letters that begin at ``n`` places from ``start`` on."""
    table = np.repeat(np.arange(len(n)) * 5 ** k, n)
    table += _words(data, k)[_places(start, n, step)]
    found = np.bincount(table, minlength=len(n) * 5 ** k).reshape(-1, *[5] * k)
    return found[(..., *[slice(4)] * k)].reshape(len(n), 4 ** k)


def word_counts(arr: pa.Array, k: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Counts of every upper-case ACGT word of length ``k`` for each string.

    Windows start at ``0, step, 2*step, ...`` within each string and must fit
    entirely.  Returns ``(counts[n, 4**k] int32, null_mask[n])``.
    """
    null_mask = np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    data, offsets = _char_buffer(arr)
    size = np.diff(offsets)
    n = np.maximum(size - k + step, 0) // step
    counts = np.empty((len(arr), 4 ** k), dtype=np.int32)
    for row, end in _row_slices(size + 5 ** k):
        counts[row:end] = _words_at(data[offsets[row]:offsets[end]], offsets[row:end] - offsets[row], n[row:end], k, step)
    return counts, null_mask


def codon_counts(strings: pa.Array, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all 64 codons, and the number of complete triplets, in ``length`` letters of each
    string from ``start`` on, cut at its end."""
    data, offsets = _char_buffer(strings)
    size = np.diff(offsets)
    start = np.minimum(start, size)
    n = np.minimum(length, size - start) // 3
    counts = np.empty((len(size), 64), dtype=np.int32)
    for row, end in _row_slices(size + 5 ** 3):
        begin = offsets[row:end] - offsets[row] + start[row:end]
        counts[row:end] = _words_at(data[offsets[row]:offsets[end]], begin, n[row:end], 3, 3)
    return counts, n


def _to_list_array(counts: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    n, width = counts.shape
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32), type=pa.int32())
    values = pa.array(counts.reshape(-1), type=pa.int32())
    mask = pa.array(null_mask, type=pa.bool_()) if null_mask.any() else None
    return pa.ListArray.from_arrays(offsets, values, mask=mask)


def word_count_column(s: Column, ks: tuple[int, ...] = (2, 3, 4), step: int = 1) -> Column:
    """A struct column ``k2, k3, ...`` of ``array<int>`` word counts of ``s``.

    Arrays are in lexicographic word order over ACGT (``AA, AC, ...``).
    """
    fields = [T.StructField(f"k{k}", T.ArrayType(T.IntegerType())) for k in ks]
    return_type = T.StructType(fields)

    def _kernel(strings: pa.Array) -> pa.Array:
        arrays = []
        null_mask = None
        for k in ks:
            counts, null_mask = word_counts(strings, k, step)
            arrays.append(_to_list_array(counts, np.zeros(len(counts), dtype=bool)))
        mask = pa.array(null_mask, type=pa.bool_()) if null_mask is not None and null_mask.any() else None
        return pa.StructArray.from_arrays(arrays, names=[f"k{k}" for k in ks], mask=mask)

    udf = F.arrow_udf(_kernel, return_type)
    return udf(s)


def _whole(numbers: pa.Array) -> np.ndarray:
    return numbers.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


LETTER_REGIONS = ["utr5", "cds", "utr3", "tx", "wobble"]


def region_letters(strings: pa.Array, u: pa.Array, c: pa.Array, v: pa.Array) -> dict[str, np.ndarray]:
    """Per region, the number of A, C, G and T (either case) and of all letters of each string.

    ``u``, ``c`` and ``v`` are the lengths of the three regions, cut at the end of the string.
    ``tx`` is the whole string, ``wobble`` the third letters of all complete codons of the CDS.
    """
    data, offsets = _char_buffer(strings)
    size, u, c, v = np.diff(offsets), _whole(u), _whole(c), _whole(v)
    ends = np.column_stack([*[np.minimum(at, size) for at in (u, u + c, u + c + v)], size])
    lengths = np.diff(ends, axis=1, prepend=0)
    codons = lengths[:, 1] // 3
    out = {name: np.empty((len(size), 5), dtype=np.int32) for name in LETTER_REGIONS}
    for row, end in _row_slices(size + 4 * 5):
        # Every letter lies in one of the three regions or behind them.
        n = lengths[row:end].ravel()
        table = np.repeat(np.arange(0, 5 * len(n), 5), n)
        table += _ANY_CASE[data[offsets[row]:offsets[end]]]
        found = np.bincount(table, minlength=5 * len(n)).reshape(-1, 4, 5)
        for i, name in enumerate(LETTER_REGIONS[:3]):
            out[name][row:end] = found[:, i]
        out["tx"][row:end] = found.sum(1)
        thirds = _places(offsets[row:end] + ends[row:end, 0] + 2, codons[row:end], 3)
        table = np.repeat(np.arange(0, 5 * (end - row), 5), codons[row:end]) + _ANY_CASE[data[thirds]]
        out["wobble"][row:end] = np.bincount(table, minlength=5 * (end - row)).reshape(-1, 5)
    for name, n in zip(LETTER_REGIONS, [*lengths.T[:3], size, codons]):
        out[name][:, 4] = n
    return out


def region_words(strings: pa.Array, u: pa.Array, c: pa.Array, ks: tuple[int, ...]) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Counts of all words in the first ``u`` letters of each string, the next ``c`` and the rest.

    Returns ``({k: counts[n, 3, 4**k]}, lengths[n, 3])``. Every letter begins one word of the greatest
    size, in which letters behind its region read as "other"; shorter words are sums of longer ones.
    """
    data, offsets = _char_buffer(strings)
    size, top = np.diff(offsets), max(ks)
    first = np.minimum(_whole(u), size)
    ends = np.column_stack([first, np.minimum(first + _whole(c), size), size])
    lengths = np.diff(ends, axis=1, prepend=0)
    out = {k: np.empty((len(size), 3, 4 ** k), dtype=np.int32) for k in ks}
    # Each row has a table of counts besides its letters.
    for row, end in _row_slices(size + 3 * 5 ** top):
        begin, letters = offsets[row], offsets[end] - offsets[row]
        word = _words(data[begin:begin + letters], top)[:-1]
        stop, n = (ends[row:end] + offsets[row:end, None] - begin).ravel(), lengths[row:end].ravel()
        for inside in range(1, top):
            at, behind = stop[n >= inside] - inside, 5 ** (top - inside)
            word[at] += (behind - 1 - word[at] % behind).astype(word.dtype)
        table = np.repeat(np.arange(len(n)) * 5 ** top, n)
        table += word
        found = np.bincount(table, minlength=len(n) * 5 ** top).reshape(-1, 3, *[5] * top)
        for k in range(top, 0, -1):
            if k in ks:
                out[k][row:end] = found[(..., *[slice(4)] * k)].reshape(end - row, 3, -1)
            found = sum(found[..., i] for i in range(5))
    return out, lengths


def region_word_shares(strings: pa.Array, u: pa.Array, c: pa.Array, ks: tuple[int, ...], regions: list[int]) -> np.ndarray:
    """One row per string: the share of every word among the windows of its region, by region, size
    and word. Words of a region too short for them have 0."""
    counts, lengths = region_words(strings, u, c, ks)
    parts = [counts[k][:, r] / np.maximum(lengths[:, [r]] - (k - 1), 1) for r in regions for k in ks]
    return np.hstack(parts)


def region_word_share_column(s: Column, u: Column, c: Column, ks: tuple[int, ...], regions: list[int]) -> Column:
    """``region_word_shares`` as an ``array<double>`` column."""

    def _kernel(strings: pa.Array, u: pa.Array, c: pa.Array) -> pa.Array:
        shares = region_word_shares(strings, u, c, ks, regions)
        return pa.ListArray.from_arrays(np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1], shares.ravel())

    return F.arrow_udf(_kernel, T.ArrayType(T.DoubleType()))(s, u, c)


def region_letter_column(s: Column, u: Column, c: Column, v: Column) -> Column:
    """A struct column of ``region_letters``: per region an ``array<int>`` of five counts."""

    def _kernel(strings: pa.Array, u: pa.Array, c: pa.Array, v: pa.Array) -> pa.Array:
        counts = region_letters(strings, u, c, v)
        none = np.zeros(len(strings), dtype=bool)
        return pa.StructArray.from_arrays([_to_list_array(x, none) for x in counts.values()], names=list(counts))

    return F.arrow_udf(_kernel, T.StructType([T.StructField(r, T.ArrayType(T.IntegerType())) for r in LETTER_REGIONS]))(s, u, c, v)


def codon_pairs(strings: pa.Array, u: pa.Array, pairs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How many adjacent in-frame codon pairs from letter ``u`` on are among ``pairs``, and how many
    hold no N. Strings are read as DNA of either case; ``pairs`` are six letters of ACGT each."""
    if any(len(p) != 6 or set(p) - set("ACGT") for p in pairs):
        raise ValueError("codon pairs are six letters of ACGT")
    # Three bits a letter, the first letter highest.
    every = np.arange(1 << 18)
    counted = np.all([every >> 3 * i & 7 != 4 for i in range(6)], axis=0)
    weights = counted.astype(np.int64) << 32
    weights[sorted({int("".join(str("ACGT".index(x)) for x in p), 8) for p in pairs})] += 1
    data, offsets = _char_buffer(strings)
    size = np.diff(offsets)
    first = np.minimum(_whole(u), size)
    n = np.maximum((size - first) // 3 - 1, 0)
    out = np.zeros((2, len(size)), dtype=np.int32)
    for row, end in _row_slices(size + 1):
        codons = n[row:end] + 1
        # Rows without a pair have one codon too, which may reach behind the last letter.
        at = _places(offsets[row:end] - offsets[row] + first[row:end], codons, 3)
        codon = _words(data[offsets[row]:offsets[end]], 3, _DNA, 8)[at].astype(np.int32)
        running = np.concatenate([[0], np.cumsum(weights[codon[:-1] << 9 | codon[1:]])])
        begin = np.cumsum(codons) - codons
        both = running[begin + n[row:end]] - running[begin]
        out[:, row:end] = both & 0xFFFFFFFF, both >> 32
    return out[0], out[1]


def codon_pair_column(s: Column, u: Column, pairs: list[str]) -> Column:
    """``codon_pairs`` as a struct column of ``hits`` and ``counted``."""

    def _kernel(strings: pa.Array, u: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in codon_pairs(strings, u, pairs)], names=["hits", "counted"])

    return F.arrow_udf(_kernel, "hits int, counted int")(s, u)
