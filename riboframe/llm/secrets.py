"""Secrets in texts: known patterns, and strings that pass a randomness battery.

Patterns find assignments such as ``token = ...``, access key ids and long
hexadecimal runs. Every other long token is tested for randomness in its
inferred encoding: chi-squared uniformity over the alphabet, the number of runs
above and below the middle, and serial correlation. A token that passes them is
then compared with words, names and paths: the likelihood of such text over that
of random letters of the encoding bounds the chance that ordinary text looks as
random, whatever else the corpus holds. With these p-values the
Benjamini-Hochberg rule bounds the share of false discoveries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import with_fields
from riboframe.llm.words import slices, utf8

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
KINDS = ("assign", "access", "hex", "random")
TOKEN_LENGTH = 20
PATTERNED = 32.0  # departure that random letters exceed about once in 100,000 tokens
BINS = 128  # of the negative logarithm of the p-value
DIGITS, UPPER, LOWER = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (DIGITS, DIGITS + LOWER[:6], DIGITS + UPPER[:6], UPPER + DIGITS[2:8], DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + b"+/", UPPER + LOWER + DIGITS + b"-_",
             UPPER + LOWER + DIGITS + b"+/-_=")
# Words, names and paths: how often small letters, capitals, digits and signs
# follow each other, and how often each letter occurs (in percent, a to z).
FOLLOWS = ((0.88, 0.04, 0.03, 0.05), (0.30, 0.62, 0.03, 0.05), (0.04, 0.03, 0.87, 0.06), (0.50, 0.20, 0.20, 0.10))
LETTERS = (8, 2, 3, 4, 12, 2, 2, 5, 7, 0.5, 1, 4, 3, 7, 7, 2, 0.5, 6, 6, 9, 3, 1, 2, 0.5, 2, 0.5)


def _ordinary_logs() -> np.ndarray:
    """Logarithm of the probability of a byte after another in ordinary text."""
    kind, own = np.full(256, 3), np.full(256, 1 / 5)
    for number, members in enumerate((LOWER, UPPER, DIGITS)):
        kind[list(members)] = number
        own[list(members)] = 1 / 10 if members == DIGITS else np.array(LETTERS) / sum(LETTERS)
    return np.log(np.array(FOLLOWS)[kind[:, None], kind] * own)


ORDINARY = _ordinary_logs()


def runs_of(data: np.ndarray, offsets: np.ndarray, members: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``members`` within a row, from ``least`` bytes."""
    inside = np.zeros(256, bool)
    inside[list(members)] = True
    inside = np.concatenate([inside[data], [False]])
    edge = np.zeros(len(inside), bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    long = ends - starts >= least
    return starts[long], ends[long]


def evidence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Negative logarithm of each token's p-value as ordinary text; 0 if it fails the tests for randomness.

    The tests are failed if the sum of their squared normal scores is too large.
    """
    size = ends - starts
    out = np.zeros(len(size))
    if not len(size):
        return out
    token = np.repeat(np.arange(len(size)), size)
    at = np.concatenate([[0], np.cumsum(size)[:-1]])
    letters = data[np.arange(len(token)) - at[token] + starts[token]]
    logs = ORDINARY[letters[:-1], letters[1:]]
    logs = np.concatenate([[0], logs])
    logs[at] = -np.log(len(ENCODINGS[-1]))
    ordinary = np.add.reduceat(logs, at)
    open_rows = np.ones(len(size), bool)
    for alphabet in ENCODINGS:
        code = np.full(256, -1)
        code[list(alphabet)] = np.arange(len(alphabet))
        own = np.flatnonzero(open_rows & (np.minimum.reduceat(code[letters], at) >= 0))
        if not len(own):
            continue
        open_rows[own] = False
        k = len(alphabet)
        for low in range(0, len(own), 1 << 14):
            part = own[low:low + (1 << 14)]
            n = size[part]
            row = np.repeat(np.arange(len(part)), n)
            begin = np.concatenate([[0], np.cumsum(n)[:-1]])
            value = code[letters[np.arange(len(row)) - begin[row] + at[part][row]]].astype(float)
            counts = np.bincount(row * k + value.astype(int), minlength=len(part) * k).reshape(len(part), k)
            chi = (counts.astype(float) ** 2).sum(1) * k / n - n
            uniform = ((chi / (k - 1)) ** (1 / 3) - (1 - 2 / (9 * (k - 1)))) / np.sqrt(2 / (9 * (k - 1)))
            above = value >= k / 2
            same_row = row[1:] == row[:-1]
            runs = np.bincount(row[1:], same_row & (above[1:] != above[:-1]), len(part))
            runs = (runs - (n - 1) / 2) / np.sqrt((n - 1) / 4)
            centred = (value - (k - 1) / 2) / np.sqrt((k * k - 1) / 12)
            serial = np.bincount(row[1:], same_row * centred[1:] * centred[:-1], len(part)) / np.sqrt(n - 1)
            departure = np.maximum(uniform, 0) ** 2 + runs ** 2 + serial ** 2
            likelier = -n * np.log(k) - np.log(len(ENCODINGS)) - ordinary[part]
            out[part] = np.where(departure < PATTERNED, np.maximum(likelier, 0), 0)
    return out


class Scan:
    """Spans of one slice of texts; positions are code points."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        data, offsets = utf8(texts)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, "[:=]").to_numpy(zero_copy_only=False)):
            self.spans[row] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(texts[row].as_py()) if len(m[2]) >= 12]
        for row in np.flatnonzero(pc.match_substring(texts, "AKIA").to_numpy(zero_copy_only=False)):
            self.spans[row] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(texts[row].as_py())]

        def placed(starts, ends):
            row = np.searchsorted(offsets, starts, "right") - 1
            base = points[offsets[row]]
            return row, points[starts] - base, points[ends] - base

        for row, start, end in zip(*placed(*runs_of(data, offsets, DIGITS + LOWER[:6], 16)), strict=True):
            self.spans[row].append((int(start), 2, int(end)))
        starts, ends = runs_of(data, offsets, ENCODINGS[-1], TOKEN_LENGTH)
        self.row, self.start, self.end = placed(starts, ends)
        self.bin = np.minimum(evidence(data, starts, ends), BINS - 1).astype(int)


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BINS, np.int64)
    for batch in slices(batches, "text", 1 << 20):
        total += np.bincount(Scan(batch.column("text")).bin, minlength=BINS)
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])


def random_limit(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> int:
    """The lowest evidence bin that counts as random, from the number of tokens in each."""
    cells = docs.select(F.col(text_col).alias("text")).mapInArrow(_histogram, "cell long, n long")
    tokens = np.zeros(BINS, np.int64)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        tokens[cell] = n
    found = tokens[::-1].cumsum()[::-1]
    passed = np.flatnonzero((found > 0) & (np.exp(-np.arange(BINS)) * tokens.sum() <= false_share * found))
    return int(passed[0]) if len(passed) else BINS


def _find(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            scan = Scan(batch.column("text"))
            chosen = scan.bin >= limit
            known = [list(spans) for spans in scan.spans]
            for row, start, end in zip(scan.row[chosen], scan.start[chosen], scan.end[chosen], strict=True):
                if not any(s < end and start < e for s, _, e in known[row]):
                    scan.spans[row].append((int(start), 3, int(end)))
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(x)] for x in scan.spans]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(kind))],
                                             [*batch.schema.names, "spans"])

    return run


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """``docs`` as a struct column ``row``, its ``text`` and the ``spans`` of secrets.

    Spans hold kind, start and end in code points, the end exclusive, ordered by
    start. Null and empty texts have none.
    """
    limit = random_limit(docs, text_col, false_share)
    source = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = with_fields(source, "spans array<struct<kind:string,start:bigint,end:bigint>>")
    return source.mapInArrow(_find(limit), schema)


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            if spans:
                pieces, at = [], 0
                for span in spans:
                    if span["end"] > at:
                        pieces += [texts[i][at:max(at, span["start"])], "[secret]" if span["start"] >= at else ""]
                        at = span["end"]
                texts[i] = "".join([*pieces, texts[i][at:]])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def redact_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``."""
    found = find_secrets(docs, text_col, false_share)
    schema = found.select("row", "text").schema
    clean = found.mapInArrow(_redact, schema)
    return clean.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
