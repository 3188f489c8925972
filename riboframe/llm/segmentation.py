"""Sampled subword segmentations, and their decoding.

Every text has many segmentations into pieces of a SentencePiece vocabulary.
Adding Gumbel noise to their log-probabilities and taking the k largest draws k
distinct ones without replacement. The largest is an ordinary sample; the rest
of the space splits into the segmentations that first differ from it at each
step. The mass of every such part is known from the lattice, so an A-star search
draws the best perturbed value of each part and opens only the best part next.

Pieces do not cross the start of a word, which includes the spaces before it, so
equal words share one lattice, and a slice of texts is searched with array
operations. Runs of more than 64 spaces are cut after every 64.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import with_fields
from riboframe.llm.words import mix, slices

SPACE = "▁"
SLICE = 4 << 20  # most entries of a lattice: bytes of text times bytes of the longest piece
SLOTS = 18
BEGINNING = -2
SPACES = 64
BASE = np.uint64(0xD1342543DE82EF95)


def load_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces of a model by a hash of their bytes.

    Byte-pair models store merge ranks instead of probabilities; a piece of
    rank r then counts with a weight proportional to 1 / (r + 2).
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.bytes = np.full(256, self.processor.unk_id(), np.int32)
        pieces: dict[bytes, int] = {}
        for i in range(size):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (self.processor.is_control(i) or self.processor.is_unknown(i)) and SPACE not in piece.lstrip(SPACE):
                plain = piece.replace(SPACE, " ").encode()
                pieces[plain] = i
        self.longest = max(4, *map(len, pieces)) if pieces else 4  # bytes; a character has up to 4
        scores = np.array([self.processor.get_score(i) for i in range(size)])
        self.weight = -np.log(2 - np.minimum(scores, 0)) if (scores == np.round(scores)).all() else scores
        self.letters = mix(np.arange(1, 257, dtype=np.uint64))
        known: dict[int, int] = {}  # piece ids by hash, BEGINNING for what only begins a piece
        letters = self.letters.tolist()
        for piece, i in pieces.items():
            value = 0
            for byte in piece:
                value = (value * int(BASE) + letters[byte]) & 0xFFFFFFFFFFFFFFFF
                known.setdefault(value, BEGINNING)
            known[value] = i
        self.hashes, self.ids = mix(np.array(list(known), np.uint64)), np.array(list(known.values()), np.int32)
        self.tables = []
        left = np.arange(len(known))
        while len(left):  # pieces whose place is taken go to the next table
            table = np.full(1 << SLOTS, -1, np.int32)
            slot = self._slot(self.hashes[left], len(self.tables))
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slot(hashes: np.ndarray, number: int) -> np.ndarray:
        return ((hashes >> np.uint64(7 * number)) & np.uint64((1 << SLOTS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids by hash, BEGINNING for the first bytes of longer pieces only, else -1."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.arange(len(hashes))
        for number, table in enumerate(self.tables):
            place = table[self._slot(hashes[at], number)]
            at, place = at[place >= 0], place[place >= 0]
            hit = self.hashes[place] == hashes[at]
            out[at[hit]] = self.ids[place[hit]]
            at = at[~hit]
        return out


class Lattice:
    """Piece ids and conditional probabilities for every different rest of a unit."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, at: np.ndarray, room: np.ndarray, place: np.ndarray,
                 rests: np.ndarray, temperature: float):
        """A rest begins at byte ``at`` and has ``room`` bytes. Rests come in order of
        ``room``; ``rests`` at ``place`` + 1, 2, ... gives the rest that follows so many of its bytes."""
        n = len(at)
        columns, width = [], 4
        open_rests, value = np.arange(n), np.zeros(n, np.uint64)
        for k in range(vocabulary.longest):
            # Only rests that are long enough and begin like some longer piece go on.
            low = int(np.searchsorted(room[open_rests], k, "right"))
            open_rests, value = open_rests[low:], value[low:]
            if not len(open_rests):
                break
            value = value * BASE + vocabulary.letters[data[at[open_rests] + k]]
            found = vocabulary.find(mix(value))
            piece = found >= 0
            if piece.any():
                columns.append((k, open_rests[piece], found[piece]))
                width = max(width, k + 1)
            more = found != -1
            open_rests, value = open_rests[more], value[more]
        width = -(-width // 8) * 8  # sums over whole eights do not depend on how many empty ones follow
        self.ids = np.full((n, width), -1, np.int32)
        for k, rows, found in columns:
            self.ids[rows, k] = found
        del columns
        weight = np.append(vocabulary.weight / temperature, -np.inf).astype(np.float32)  # the last for no piece
        scores = weight[self.ids]
        first = data[at]
        letter = 1 + (first >= 0xC0).astype(int) + (first >= 0xE0) + (first >= 0xF0)
        single = ((first & 0xC0) == 0x80) | (self.ids[np.arange(n), letter - 1] < 0)
        self.ids[single, 0] = vocabulary.bytes[first[single]]  # characters without a piece go byte by byte
        scores[single, 0] = -12.0 / temperature
        mass = np.zeros(n, np.float32)
        cuts = np.searchsorted(room, np.arange(1, room.max(initial=0) + 2))
        for size, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
            if low == high:
                continue
            total = scores[low:high, :size]
            following = np.arange(1, min(size - 1, width) + 1)
            total[:, :size - 1] += mass[rests[place[low:high, None] + following]]
            top = total.max(axis=1)
            mass[low:high] = top + np.log(np.exp(total - top[:, None]).sum(axis=1))
            total -= mass[low:high, None]
        self.chance = np.exp(scores, out=scores)
        self.passed = np.cumsum(self.chance, axis=1)


def _uniform(key: np.ndarray, place: np.ndarray, turn: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the row's key, the place and the turn only."""
    mixed = mix(mix(key + np.uint64(1 + (turn << 20))) ^ (place.astype(np.uint64) * BASE))
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _gumbel(uniform: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform))


def _choose(passed: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """A column of each row, drawn in proportion to the entries that add up to ``passed``."""
    return (passed <= (uniform * passed[:, -1])[:, None]).sum(axis=1)


class Search:
    """Samples for a slice of texts, given as the bytes of their marked-up form."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, temperature: float):
        marked = [(" " + text.replace(SPACE, " ")).encode() if text else b"" for text in texts]
        self.data = np.frombuffer(b"".join(marked), np.uint8)
        self.first = np.concatenate([[0], np.cumsum([len(m) for m in marked], dtype=np.int64)])
        data, n = self.data, len(self.data)
        is_unit = np.zeros(n + 1, bool)
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[self.first[:-1][np.diff(self.first) > 0]] = True
        since = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        is_unit[:-1] = space & (since % SPACES == 0)
        self.units = np.flatnonzero(is_unit)
        self.unit_ends = np.append(self.units[1:], n)[:len(self.units)]
        powers, inverse = np.full(n + 1, BASE), np.full(n + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))
        powers[0] = inverse[0] = 1
        powers, inverse = np.cumprod(powers), np.cumprod(inverse)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(vocabulary.letters[data] * powers[:n], out=sums[1:])
        # Sums scaled to the same power are equal for equal units.
        self.unit_of = np.cumsum(is_unit[:-1]) - 1
        ends = self.unit_ends[self.unit_of]
        # The lattice at a byte depends only on the rest of its unit, so equal
        # units are built once, and so are equal ends of different units.
        hashes = (sums[self.unit_ends] - sums[self.units]) * inverse[self.units]
        _, which, same = np.unique(hashes, return_index=True, return_inverse=True)
        size = (self.unit_ends - self.units)[which]
        begin = np.concatenate([[0], np.cumsum(size)])
        inside = np.arange(begin[-1]) + np.repeat(self.units[which] - begin[:-1], size)
        rest, place, index = np.unique((sums[ends[inside]] - sums[inside]) * inverse[inside], return_index=True,
                                       return_inverse=True)
        order = np.argsort((ends[inside] - inside)[place], kind="stable")  # short rests first
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.places = rank[index]
        place = place[order]
        self.lattice = Lattice(vocabulary, data, inside[place], (ends[inside] - inside)[place], place,
                               self.places.astype(np.int32), temperature)
        self.shift = begin[:-1][same] - self.units  # from a unit's place in the texts to its own bytes
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.keys = keys

    def _follow(self, at: np.ndarray, cuts: np.ndarray, turn: int) -> None:
        """Draw pieces from each place to the end of its unit, marking where they start."""
        ends, shift = self.unit_ends[self.unit_of[at]], self.shift[self.unit_of[at]]
        while len(at):
            cuts[at] = True
            passed = self.lattice.passed[self.places[at + shift]]
            row = self.row[at]
            at = at + _choose(passed, _uniform(self.keys[row], at - self.first[row], turn)) + 1
            more = at < ends
            at, ends, shift = at[more], ends[more], shift[more]

    def _path(self, cuts: np.ndarray):
        """Places, lengths and log-probabilities of the pieces of a segmentation."""
        at = np.flatnonzero(cuts)
        length = np.minimum(np.append(at[1:], len(cuts)), self.unit_ends[self.unit_of[at]]) - at
        place = self.places[at + self.shift[self.unit_of[at]]]
        return at, length, self.lattice.chance[place, length - 1].astype(np.float64), place

    def samples(self, k: int):
        """For each turn: piece ids, the texts' offsets in them, log-probability and perturbed value."""
        rows = len(self.first) - 1
        full = np.flatnonzero(np.diff(self.first))
        parts = []  # what is left to open: (places, perturbed values, cuts, choices used up at the first place)
        top = np.full(rows, np.nan)
        top[full] = _gumbel(_uniform(self.keys[full], np.full(len(full), -1), 0))
        opened, used = self.first[:-1].copy(), np.zeros((rows, self.lattice.ids.shape[1]), bool)
        cuts = np.zeros(len(self.data), bool)
        self._follow(self.units, cuts, 0)
        alive = np.diff(self.first) > 0
        for turn in range(k):
            at, length, chance, place = self._path(cuts)
            row = self.row[at]
            ends = np.searchsorted(at, self.first)
            logs = np.concatenate([[0], np.cumsum(np.log(np.maximum(chance, 1e-30)))])
            yield (self.lattice.ids[place, length - 1], ends, np.where(alive, logs[ends[1:]] - logs[ends[:-1]], np.nan),
                   np.where(alive, top, np.nan), alive)
            if turn + 1 == k:
                return
            # Parts that first differ from this segmentation at each of its steps.
            start = at == opened[row]
            used[row[start], length[start] - 1] = True
            other = 1 - chance
            other[start] = (self.lattice.chance[place[start]] * ~used[row[start]]).sum(axis=1)
            other = np.where(other > 1e-6, other, 0)
            with np.errstate(divide="ignore", over="ignore"):
                value = (logs[:-1] - logs[ends[:-1]][row] + np.log(other)
                         + _gumbel(_uniform(self.keys[row], at - self.first[row], 1000 + turn)))
                bound = top[row]
                value = -np.logaddexp(-bound, -value)  # no part may exceed what holds it
            value[(at < opened[row]) | ~alive[row] | (other == 0)] = -np.inf
            parts.append((at, value, cuts, opened, used))
            # The best part of each text over all segmentations so far.
            best, source, where = np.full(rows, -np.inf), np.zeros(rows, int), np.zeros(rows, np.int64)
            for number, (at, value, *_rest) in enumerate(parts):
                ends = np.searchsorted(at, self.first)
                own = np.flatnonzero(np.diff(ends))
                if not len(own):
                    continue
                most = np.full(rows, -np.inf)
                most[own] = np.maximum.reduceat(value, ends[:-1][own])
                hit = np.flatnonzero((value == most[self.row[at]]) & (value > best[self.row[at]]))
                better = self.row[at[hit]]
                best[better], source[better], where[better] = value[hit], number, hit
            alive = best > -np.inf
            top = best
            new_cuts, new_used = np.zeros_like(cuts), np.zeros_like(used)
            opened = np.full(rows, len(self.data))
            for number, (at, value, old, old_open, old_used) in enumerate(parts):
                mine = np.flatnonzero(alive & (source == number))
                if not len(mine):
                    continue
                opened[mine] = at[where[mine]]
                value[where[mine]] = -np.inf
                chosen = np.zeros(rows, bool)
                chosen[mine] = True
                before = chosen[self.row[at]] & (at < opened[self.row[at]])
                new_cuts[at[before]] = True
                following = np.append(at[1:], len(old))[where[mine]]
                new_used[mine] = old_used[mine] & (old_open[mine] == opened[mine])[:, None]
                new_used[mine, following - opened[mine] - 1] = True
            live = np.flatnonzero(alive)
            at = opened[live]
            new_cuts[at] = True
            chance = self.lattice.chance[self.places[at + self.shift[self.unit_of[at]]]] * ~new_used[live]
            after = at + _choose(np.cumsum(chance, axis=1), _uniform(self.keys[live], at - self.first[live], 2000 + turn)) + 1
            inside = after < self.unit_ends[self.unit_of[at]]
            self._follow(after[inside], new_cuts, turn + 1)
            later = self.units[(self.units > opened[self.row[self.units]]) & alive[self.row[self.units]]]
            self._follow(later, new_cuts, turn + 1)
            cuts, used = new_cuts, new_used


SAMPLE = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("score", pa.float64())])


def _encode(model, k: int, temperature: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        for batch in slices(batches, "text", most_bytes=SLICE // vocabulary.longest):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            search = Search(vocabulary, texts, batch.column("key").to_numpy().view(np.uint64), temperature)
            columns = []
            for ids, ends, log_prob, score, alive in search.samples(k):
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                columns.append(pa.StructArray.from_arrays(
                    [lists, pa.array(log_prob), pa.array(score)], fields=list(SAMPLE), mask=pa.array(~alive)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *(f"s{i}" for i in range(k))])

    return run


def sample_segmentations(docs: DataFrame, model: bytes, key_col: str = "doc_id", text_col: str = "text", k: int = 2,
                         temperature: float = 1.0) -> DataFrame:
    """``docs`` without the text as a struct column ``row``, and up to ``k`` distinct ``samples``.

    A sample has the piece ``ids``, its log-probability and its perturbed value
    ``score``, by which samples are ordered: a segmentation is drawn exactly if
    its score is among the k highest. Equal keys and texts give equal samples.
    Null and empty texts have none, and texts with fewer than ``k``
    segmentations have fewer.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text_col]
    source = docs.select(F.struct(*rest).alias("row"), F.col(text_col).alias("text"), F.xxhash64(key_col).alias("key"))
    one = "struct<ids:array<int>,log_prob:double,score:double>"
    found = source.mapInArrow(_encode(shared, k, temperature),
                              with_fields(source.select("row"), ", ".join(f"s{i} {one}" for i in range(k))))
    return found.select("row", F.filter(F.array(*(f"s{i}" for i in range(k))), lambda s: s.isNotNull()).alias("samples"))


def _decode(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [None if ids is None else processor.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return run


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``encoded`` as a struct column ``row``, and the ``text`` of its piece ids; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    source = encoded.select(F.struct("*").alias("row"), F.col(ids_col).alias("ids"))
    return source.mapInArrow(_decode(shared), with_fields(source.select("row"), "text string"))
