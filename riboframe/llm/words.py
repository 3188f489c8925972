"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return. All work is done on whole columns of UTF-8 bytes, so a task
never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15 - 8)  # odd and 5 modulo 8: powers have the longest period
BLOCK_BYTES = 1 << 20
WHITE = bytes([9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20,
           most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most_bytes`` of text (or one row)."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1
            end = min(max(end, at + 1), at + most_rows, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a text column.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; row ``i`` owns the words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, fold_case: bool = False, separators: bytes = WHITE):
        self.data, self.offsets = utf8(column)
        white = np.zeros(256, bool)
        white[list(separators)] = True
        blank = np.ones(len(self.data) + 1, bool)
        blank[:-1] = white[self.data]
        inner = np.zeros(len(self.data) + 1, bool)
        inner[self.offsets] = True  # rows are stored back to back
        before = np.empty_like(blank)
        before[0] = True
        before[1:] = blank[:-1]
        self.starts = np.flatnonzero(~blank & (before | inner))
        self.ends = np.flatnonzero(~before & (blank | inner))
        self.first = np.searchsorted(self.starts, self.offsets)
        self.fold_case = fold_case
        self.hashes = self.prefix_hashes()

    def prefix_hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``most_bytes`` bytes."""
        letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        if self.fold_case:
            letters[65:91] = letters[97:123]
        out = np.empty(len(self.starts), np.uint64)
        powers = inverse = np.ones(0, np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES, "right")))
            size = int(self.ends[to - 1] - low)
            if len(powers) <= size:
                room = max(size + 1, min(BLOCK_BYTES, len(self.data)) + 1)
                powers = np.full(room, BASE)
                inverse = np.full(room, np.uint64(pow(int(BASE), -1, 1 << 64)))
                powers[0] = inverse[0] = 1
                powers, inverse = np.cumprod(powers), np.cumprod(inverse)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(letters[self.data[low:low + size]] * powers[:size], out=sums[1:])
            s, e = self.starts[at:to] - low, self.ends[at:to] - low
            if most_bytes:
                e = np.minimum(e, s + most_bytes)
            out[at:to] = (sums[e] - sums[s]) * inverse[s]
            at = to
        return mix(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def sequence_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, np.uint64(seed * 2 + 1))
    for k in range(length):
        out *= np.uint64(0xD1342543DE82EF95)
        out += hashes[k:k + n] ^ np.uint64(seed)
    return mix(out)
