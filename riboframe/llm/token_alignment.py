"""Alignment of the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE (``*.json``), tokenizer B a SentencePiece model
with byte fallback. Both encode a text behind one leading space, so both cover the
same bytes. All tokens are sorted by their first byte; wherever a token starts at or
after the highest end so far, a new *group* begins. Groups are the smallest stretches
that both tokenizers delimit, and every A token of a group is linked with every B token
of it. How many documents link a pair of ids tells which B id usually stands for an A id.

Pair counts never leave Spark. Texts are encoded in blocks of a few megabytes; each block
sends every pair it holds once to be counted, and gets the counts of just these pairs
back. No table of all pairs is held by one task or the driver.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved
from riboframe.llm.words import slices, utf8

# How the byte-level vocabulary splits text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"
WIDE_GROUP = 1 << 12  # links in one group beyond which equal ids are counted before they are paired
BLOCK_BYTES = 4 << 20
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class Vocabulary:
    """The bytes of every token of one tokenizer, and its ids for texts."""

    def __init__(self, pieces: list[bytes], encode):
        self.encode = encode
        self.size = len(pieces)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        width = len(str(self.size))
        digits = [str(i).encode().rjust(width, b"\0") for i in range(self.size)]
        self.digits = np.frombuffer(b"".join(digits), np.uint8).reshape(self.size, width)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        found = self.encode(texts)
        counts = np.array([len(ids) for ids in found], np.int64)
        return np.concatenate([np.asarray(ids, np.int64) for ids in found] or [np.zeros(0, np.int64)]), counts

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.arange(lengths.sum()) + np.repeat(shift, lengths)]


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE whose ids follow the order of its merges.

    Special tokens are no part of it: their strings in a text are plain text.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    special = {token["id"] for token in parts["added_tokens"] if token["special"]}
    letters, ids = byte_letters(), parts["model"]["vocab"]
    ranks = {bytes(letters[c] for c in token): i for token, i in ids.items() if i not in special}
    merged = [ids["".join(m).replace(" ", "")] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    coder = tiktoken.Encoding("aligned", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return Vocabulary(pieces, lambda texts: [coder.encode_ordinary(" " + t) for t in texts])


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model that puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else b"" if model.is_control(i) or model.is_unknown(i)
              else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary(pieces, lambda texts: model.encode(texts, num_threads=1))


def _row_of(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


def _span_ends(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    return np.cumsum(vocabulary.lengths[ids])


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, data: np.ndarray,
                offsets: np.ndarray) -> np.ndarray:
    """Which texts their own tokens spell out exactly."""
    sizes = np.bincount(_row_of(counts), vocabulary.lengths[ids], len(counts)).astype(np.int64)
    right = sizes == np.diff(offsets)
    spelled = vocabulary.bytes_of(ids[np.repeat(right, counts)])
    expected = data[np.repeat(right, np.diff(offsets))]
    wrong = _row_of(np.where(right, sizes, 0))[spelled != expected]
    right[wrong] = False
    return right


def groups_of(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group that each A and each B token belongs to, from 0."""
    starts, ends = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((ends, starts))
    highest = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= highest[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[:len(start_a)], group[len(start_a):]


def _group_digests(a: np.ndarray, b: np.ndarray, ga: np.ndarray, gb: np.ndarray, in_a: np.ndarray, in_b: np.ndarray,
                   va: Vocabulary, vb: Vocabulary, rows: np.ndarray, n_rows: int) -> list[str]:
    """Digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    place_a = np.arange(len(a)) + before_b[ga]
    place_b = np.arange(len(b)) + (before_a + in_a)[gb]
    width = max(va.digits.shape[1], vb.digits.shape[1])
    letters = np.zeros((len(a) + len(b), width + 1), np.uint8)
    letters[place_a, width - va.digits.shape[1]:width] = va.digits[a]
    letters[place_b, width - vb.digits.shape[1]:width] = vb.digits[b]
    letters[:, width] = ord(",")
    last_a = before_a + in_a + before_b - 1
    letters[last_a, width] = ord("|")
    letters[last_a + in_b, width] = ord(";")
    tokens = np.bincount(rows, in_a + in_b, n_rows).astype(np.int64)
    out, at = [], 0
    for n in tokens:
        part = letters[at:at + n].ravel()
        out.append(hashlib.sha256(part[part != 0][:-1].tobytes()).hexdigest() if n else "")
        at += n
    return out


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, rows: np.ndarray,
           size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of links of each pair of ids that a row links."""
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    wide = in_a * in_b > WIDE_GROUP
    sizes = np.where(wide, 0, in_a * in_b)
    group = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pairs = [a[first_a[group] + inner // in_b[group]] * size_b + b[first_b[group] + inner % in_b[group]]]
    owners, weights = [rows[group]], [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(wide):
        ids_a, times_a = np.unique(a[first_a[g]:first_a[g] + in_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g]:first_b[g] + in_b[g]], return_counts=True)
        pairs.append((ids_a[:, None] * size_b + ids_b).ravel())
        weights.append((times_a[:, None] * times_b).ravel())
        owners.append(np.full(len(pairs[-1]), rows[g]))
    pair, owner, weight = map(np.concatenate, (pairs, owners, weights))
    order = np.lexsort((pair, owner))
    pair, owner, weight = pair[order], owner[order], weight[order]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], pair[at], np.add.reduceat(weight, at) if len(at) else weight


def _packed(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
    pack = zstandard.ZstdCompressor(level=1)
    ends = np.cumsum(counts)
    return [pack.compress(values[end - n:end].tobytes()) for n, end in zip(counts, ends)]


def _unpacked(column: pa.ChunkedArray | pa.Array, kind) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor()
    return [np.frombuffer(unpack.decompress(value), kind) for value in column.to_pylist()]


def align(texts: pa.Array, va: Vocabulary, vb: Vocabulary) -> dict[str, list]:
    """Counts, digest and linked pairs of every text of a column."""
    data, offsets = utf8(texts)
    n_rows = len(offsets) - 1
    filled = np.flatnonzero(np.diff(offsets))
    words = texts.take(pa.array(filled)).to_pylist()
    spaced = np.insert(data, offsets[filled], ord(" "))
    sizes = np.diff(offsets)[filled] + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    a, count_a = va.tokens(words)
    b, count_b = vb.tokens(words)
    right = _same_bytes(va, a, count_a, spaced, bounds) & _same_bytes(vb, b, count_b, spaced, bounds)
    a, b = a[np.repeat(right, count_a)], b[np.repeat(right, count_b)]
    rows = filled[right]
    end_a, end_b = _span_ends(va, a), _span_ends(vb, b)
    ga, gb = groups_of(end_a - va.lengths[a], end_a, end_b - vb.lengths[b], end_b)
    n_groups = int(ga[-1]) + 1 if len(ga) else 0
    in_a, in_b = np.bincount(ga, minlength=n_groups), np.bincount(gb, minlength=n_groups)
    owner = np.repeat(rows, count_a[right])[np.cumsum(in_a) - 1] if n_groups else np.zeros(0, np.int64)
    link_row, pair, times = _links(a, b, in_a, in_b, owner, vb.size)
    per_row = np.bincount(link_row, minlength=n_rows)

    def total(weights):
        return np.bincount(owner, weights, n_rows).astype(np.int64)

    return {"n_a": total(in_a), "n_b": total(in_b), "n_groups": np.bincount(owner, minlength=n_rows),
            "n_links": total(in_a * in_b),
            "groups_sha256": _group_digests(a, b, ga, gb, in_a, in_b, va, vb, owner, n_rows),
            "pairs": _packed(pair, per_row), "times": _packed(times, per_row)}


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Align both tokenizations of every text of ``docs``, which has ``text`` and at least one more column.

    Returns ``row`` (the other columns of the input row, as a struct), ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``groups_sha256`` (digest of the groups as ``a1,a2|b1;a3|b2,b3``),
    ``n_best`` (links whose pair is the one that most documents hold for its A id, ties
    included) and ``count_sum`` (documents that hold each link's pair, summed over links).

    Null and empty texts, and texts that a tokenizer changes (such as those with the letter
    that SentencePiece writes for a space), have no tokens: zeros and an empty digest.
    Repeated rows count as documents of their own. An empty table gives an empty result.
    """
    row = docs.select(F.struct("*").dropFields("text").alias("row"), F.col("text"))
    schema = row.select("row").schema
    for name, kind in (("block", "long"), *(f.split(" ") for f in COUNTS.split(", ")), ("pairs", "binary"), ("times", "binary")):
        schema = schema.add(name, kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        va, vb = byte_vocabulary(byte_model), piece_vocabulary(piece_model)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES, 1 << 16)):
            found = align(batch.column("text"), va, vb)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "block": np.full(batch.num_rows, first + number)}
                                             | found)

    def pairs_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            keys = _unpacked(batch.column("pairs"), np.int64)
            for block in np.unique(blocks):
                inside = np.concatenate([keys[i] for i in np.flatnonzero(blocks == block)])
                pair, documents = np.unique(inside, return_counts=True)
                yield pa.RecordBatch.from_pydict({"block": np.full(len(pair), block), "pair": pair, "documents": documents})

    width = piece_vocabulary(piece_model).size
    encoded = saved(row.mapInArrow(encode, schema), "aligned")
    held = saved(encoded.select("block", "pairs").mapInArrow(pairs_of_blocks, "block long, pair long, documents long"),
                 "block_pairs")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    id_a = F.floor(F.col("pair") / width)
    counts = saved(counts.withColumn("id_a", id_a), "pair_counts")
    # One row for each id of tokenizer A at most, so the size is bounded by its vocabulary.
    highest = counts.groupBy("id_a").agg(F.max("documents").alias("highest"))
    counts = counts.join(F.broadcast(highest), "id_a").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    known = held.select("block", "pair").join(counts, "pair")

    result = encoded.drop("block", "pairs", "times").schema.add("n_best", "long").add("count_sum", "long")

    def total(rows: pa.Table, known: pa.Table) -> pa.Table:
        pair = known.column("pair").to_numpy()
        order = np.argsort(pair)
        pair, documents = pair[order], known.column("documents").to_numpy()[order]
        best = known.column("best").to_numpy()[order]
        n_best, count_sum = [], []
        for keys, times in zip(_unpacked(rows.column("pairs"), np.int64), _unpacked(rows.column("times"), np.int64)):
            at = np.searchsorted(pair, keys)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * documents[at]).sum()))
        return rows.drop_columns(["block", "pairs", "times"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column(
            "count_sum", pa.array(count_sum, pa.int64()))

    return encoded.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(total, result)
