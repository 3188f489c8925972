"""Removal of repeated passages by recompression.

Words are renamed round after round: first runs of one word, then pairs of
neighbours, get a new symbol. A symbol's name is a hash of what it stands for,
so all tasks agree on every name without a shared dictionary. Which neighbours
merge depends on their names alone, so equal passages get equal symbols except
near their ends. Every symbol knows how far its surroundings decided it; a
window that contains all of that has the same symbol wherever it is repeated.

Each window is represented by its longest such symbol. Only windows whose
symbol turns up elsewhere can be repeated; those are then verified by
fingerprints of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.words import Words, mix, sequence_hashes, slices

WINDOW = 20
ROUNDS = 5
FIRST_ROUND = 3  # earlier symbols are too short to tell passages apart
FAR = 1 << 40
# A row asks whether the passage with this hash is met elsewhere, or states a
# known place. To keep the shuffle small, ``place`` packs the first window's word
# number with 31 more bits of hash, or, if negative, with the number of further windows.
PLACES = pa.schema([("route", pa.int64()), ("id", pa.int64()), ("place", pa.int64())])
PLACES_DDL = "route long, id long, place long"


class Symbols:
    """The parse of a slice of texts; positions are word numbers in the slice."""

    def __init__(self, words: Words):
        row = np.repeat(np.arange(len(words.first) - 1), words.counts())
        n = len(row)
        joined = row[1:] == row[:-1]  # whether a word and the next are in one text
        new = np.ones(n, bool)
        new[1:] = ~(joined & (words.hashes[1:] == words.hashes[:-1]))
        self.start = np.flatnonzero(new)
        self.end = np.append(self.start[1:], n)
        size = self.end - self.start
        self.name = np.where(size > 1, mix(words.hashes[self.start] + size.astype(np.uint64)), words.hashes[self.start])
        self.joined = np.append(joined, False)[self.end - 1] if n else np.zeros(0, bool)
        # A run ends where its neighbours differ, so they belong to what decided it.
        before = np.concatenate([[False], self.joined[:-1]])[:len(self.start)]
        self.low = np.where(before, self.start - 1, -FAR)
        self.high = np.where(self.joined, self.end + 1, FAR)

    def merge_pairs(self, turn: int) -> None:
        """Merge every left symbol with a right symbol that follows it; names decide the side."""
        right = (mix(self.name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        pair = np.zeros(len(right), bool)
        pair[:-1] = ~right[:-1] & right[1:] & self.joined[:-1]
        second = np.concatenate([[False], pair[:-1]])[:len(pair)]
        next_high = np.where(self.joined, np.append(self.high[1:], FAR)[:len(pair)], FAR)
        before = np.concatenate([[False], self.joined[:-1]])[:len(pair)]
        last_low = np.where(before, np.concatenate([[-FAR], self.low[:-1]])[:len(pair)], -FAR)
        next_low = np.where(pair, np.append(self.low[1:], FAR)[:len(pair)], FAR)
        self.low = np.where(right, np.minimum(self.low, last_low), np.minimum(self.low, next_low))
        self.high = np.where(right, self.high, np.maximum(self.high, next_high))
        following = np.append(self.name[1:], np.uint64(0))[:len(pair)]
        self.name = np.where(pair, mix(self.name * np.uint64(0xD1342543DE82EF95) + following), self.name)
        self.end = np.where(pair, np.append(self.end[1:], 0)[:len(pair)], self.end)
        self.joined = np.where(pair, np.append(self.joined[1:], False)[:len(pair)], self.joined)
        for field in ("start", "end", "name", "low", "high", "joined"):
            setattr(self, field, getattr(self, field)[~second])


def representatives(words: Words, window: int) -> np.ndarray:
    """For the window at each word, a key of the longest symbol that it decides
    alone; the largest integer where there is none."""
    keys = np.full(len(words.starts), np.iinfo(np.uint64).max)
    symbols = Symbols(words)
    for turn in range(1, ROUNDS + 1):
        symbols.merge_pairs(turn)
        if turn < FIRST_ROUND:
            continue
        slack = window - (symbols.high - symbols.low)
        fits = np.flatnonzero(slack >= 0)
        length = np.minimum(symbols.end - symbols.start, 31)[fits].astype(np.uint64)
        key = ((np.uint64(31) - length) << np.uint64(59)) | (symbols.name[fits] >> np.uint64(5))
        low, slack = symbols.low[fits], slack[fits]
        while len(low):  # symbols of different places first, as an index must not repeat below
            repeats = np.concatenate([[False], low[1:] == low[:-1]])
            at, room, own = low[~repeats], slack[~repeats], key[~repeats]
            for step in range(int(room.max()) + 1):
                if step:
                    more = room >= step
                    at, room, own = at[more] - 1, room[more], own[more]
                keys[at] = np.minimum(keys[at], own)
            low, slack, key = low[repeats], slack[repeats], key[repeats]
    return keys


def _starts(words: Words, window: int) -> np.ndarray:
    """Whether a window of one text starts at each word."""
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.starts))
    return left >= window


def _asked(prints: np.ndarray, more: np.ndarray, ids: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
    place = ((more >> np.uint64(33)).astype(np.int64) << 32) | low
    return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(ids), pa.array(place)], schema=PLACES)


def _known(ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    place = ((high - low) << 32) | low | np.int64(-1 << 63)
    return pa.RecordBatch.from_arrays([pa.array(mix(ids.view(np.uint64)).view(np.int64)), pa.array(ids), pa.array(place)],
                                      schema=PLACES)


def _suspects(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            place = np.flatnonzero(_starts(words, window))
            if not len(place):
                continue
            keys = representatives(words, window)[place]
            prints = sequence_hashes(words.hashes, window)[place]
            row = np.searchsorted(words.first, place, "right") - 1
            certain = keys == np.iinfo(np.uint64).max  # no symbol speaks for the window
            for lag in range(1, min(window, len(place))):  # periodic text
                same = (prints[lag:] == prints[:-lag]) & (row[lag:] == row[:-lag])
                certain[lag:] |= same
                certain[:-lag] |= same
            new = np.ones(len(place), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]) | (certain[1:] != certain[:-1])
            low = np.flatnonzero(new)
            high = np.append(low[1:], len(place)) - 1
            key, certain = keys[low], certain[low]
            # Of the places in this slice that share a key, one asks the others' slices.
            _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            shared = count[which] > 1
            ids = batch.column("id").to_numpy()[row[low]]
            start, last = place[low] - words.first[row[low]], place[high] - words.first[row[low]]
            known = certain | shared
            yield _known(ids[known], start[known], last[known])
            # What is only asked needs its number of windows back, in place of further hash bits.
            asks = first[~certain[first]]
            size = ((last - start)[asks].astype(np.uint64)) << np.uint64(33)
            yield _asked(key[asks], size, ids[asks], start[asks])

    return run


def _met(verify: bool):
    """Places (low, high) that are known, or whose hash occurs again.

    Rows are sorted by hash. With ``verify`` the further bits must agree too, and
    the first place of a passage is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks()
            route, ids, place = (table.column(c).to_numpy() for c in PLACES.names)
            keep = place < 0
            again = (route[1:] == route[:-1]) & ~keep[1:] & ~keep[:-1]
            if verify:
                again &= (place[1:] >> 32) == (place[:-1] >> 32)
            keep[1:] |= again
            if not verify:
                keep[:-1] |= again
            if held is not None:  # already passed on with its own batch, unless only now met
                keep[0] = not verify and len(again) > 0 and again[0]
            low = place[keep] & 0x7FFFFFFF
            more = np.where(verify & (place[keep] >= 0), 0, (place[keep] >> 32) & 0x7FFFFFFF)
            yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(low), pa.array(low + more)], ["id", "low", "high"])
            held = batch.slice(batch.num_rows - 1)

    return run


def _windows(row_low: np.ndarray, places) -> np.ndarray:
    """Word numbers of all windows in the lists of (low, high) places of each text."""
    offsets = places.offsets.to_numpy()
    low, high = (places.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    low, high = low[offsets[0]:offsets[-1]], high[offsets[0]:offsets[-1]]
    base = np.repeat(row_low, np.diff(offsets))
    size = high - low + 1
    first = np.repeat(low + base - np.concatenate([[0], np.cumsum(size)[:-1]]), size) if len(size) else np.zeros(0, np.int64)
    return np.unique(first + np.arange(len(first)))


def _verify(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            place = _windows(words.first[:-1], batch.column("places"))
            if not len(place):
                continue
            row = np.searchsorted(words.first, place, "right") - 1
            ids = batch.column("id").to_numpy()[row]
            start = place - words.first[row]
            prints = [sequence_hashes(words.hashes, window, seed)[place] for seed in (0, 1)]
            order = np.lexsort((start, ids, prints[1] >> np.uint64(33), prints[0]))
            first = np.ones(len(order), bool)
            first[1:] = (prints[0][order][1:] != prints[0][order][:-1]) | (prints[1][order][1:] >> np.uint64(33) != prints[1][order][:-1] >> np.uint64(33))
            asks = order[first]
            yield _asked(prints[0][asks], prints[1][asks], ids[asks], start[asks])
            later = np.sort(order[~first])
            if len(later):
                new = np.ones(len(later), bool)
                new[1:] = (place[later][1:] != place[later][:-1] + 1) | (row[later][1:] != row[later][:-1])
                low = np.flatnonzero(new)
                high = later[np.append(low[1:], len(later)) - 1]
                low = later[low]
                yield _known(ids[low], start[low], start[high])

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            change = np.zeros(len(words.starts) + 1, np.int64)
            place = _windows(words.first[:-1], batch.column("places"))
            np.add.at(change, place, 1)
            np.add.at(change, place + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            texts = []
            # Kept words with one space each: blank out the rest, then make white space single.
            edge = np.zeros(len(words.data) + 1, np.int8)
            edge[words.starts[~gone]] += 1
            edge[words.ends[~gone]] -= 1
            shown = np.where(np.cumsum(edge[:-1], dtype=np.int8) > 0, words.data, np.uint8(32)).tobytes()
            for low, high in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                texts.append(b" ".join(shown[low:high].split(b" ")) if b"  " not in shown[low:high]
                             else b" ".join(filter(None, shown[low:high].split(b" "))))
            texts = [text.strip(b" ") for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([t.decode() for t in texts], pa.string()), pa.array(words.counts()),
                 pa.array(removed)], ["row", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` without its text as a struct column ``row``, with the
    remaining ``text``, ``n_words`` and ``n_removed``.

    A word goes if some window of ``window`` consecutive words covers it whose
    words also start earlier: in a document of smaller id, or earlier in the
    same one. Remaining words are joined by one space. Null texts hold no words.
    Ids are expected to be unique; of rows that repeat an id, passages count as
    one document's. Rows without an id keep all their words.
    """
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*rest).alias("row"))

    def by_document(places: DataFrame, verify: bool) -> DataFrame:
        order = [F.col("route"), *([F.shiftright("place", 32), F.col("id"), F.col("place")] if verify else [])]
        met = places.repartition("route").sortWithinPartitions(*order).mapInArrow(_met(verify), "id long, low long, high long")
        return met.groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("places"))

    def placed(places: DataFrame) -> DataFrame:
        """All rows with their places; both uses have the same columns, so they share one shuffle of the texts."""
        return rows.join(places, "id", "left").select("id", "text", "row", F.coalesce("places", none).alias("places"))

    source = rows.select("id", "text").where("id is not null and text is not null")
    suspects = by_document(source.mapInArrow(_suspects(window), PLACES_DDL), False)
    repeated = by_document(placed(suspects).mapInArrow(_verify(window), PLACES_DDL), True)
    result = placed(repeated)
    kind = rows.schema["row"].dataType.simpleString()
    return result.mapInArrow(_remove(window), f"row {kind}, text string, n_words long, n_removed long")
