"""Near-duplicate documents by min-max hashing.

Each hash function is evaluated once per shingle and gives two signature
values, the smallest and the largest hash of the document, so a signature of
2K values costs K evaluations. Bands of signature values propose candidates,
and every link is confirmed on the full shingle sets.

Documents with equal shingle sets are one class from the start; only class
representatives are banded and compared. Within a bucket the members are first
compared with one member, which joins a group of copies in linear work. After
``passes`` such passes, each with another member, buckets whose members are
still in different components are packed into blocks of bounded size. Blocks are
compared as a whole, unless all their members are known to be connected, and
send on a spanning forest of their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.graph import connected_components, local_roots
from riboframe.llm.tables import saved
from riboframe.llm.words import Words, mix, sequence_hashes, slices

SHINGLE = 5
ROWS_PER_BAND = 6
BANDS = 24
ID_BITS = 12  # rows of one slice; shingles keep the other 52 bits
BLOCK_ROWS = 256
BLOCK_SHINGLES = 1 << 18


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts.

    A text with fewer than ``length`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = Words(texts, fold_case=True)
    counts = words.counts()
    runs = sequence_hashes(words.hashes, length)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    inside = row[:len(runs)] == row[length - 1:]
    keys, rows = [runs[inside]], [row[:len(runs)][inside]]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = words.first[short]
            whole = np.full(len(short), np.uint64(n))
            for k in range(n):
                whole = mix(whole * np.uint64(0xD1342543DE82EF95) + words.hashes[at + k])
            keys.append(whole)
            rows.append(short.astype(np.uint64))
    key = np.concatenate(keys) >> np.uint64(ID_BITS)
    both = np.sort((np.concatenate(rows) << np.uint64(64 - ID_BITS)) | key)
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    row = (both >> np.uint64(64 - ID_BITS)).astype(np.int64)
    return both & np.uint64((1 << (64 - ID_BITS)) - 1), np.searchsorted(row, np.arange(len(counts) + 1))


def _signatures(bands: int, rows: int):
    half = (rows + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * bands * half + 1, dtype=np.uint64))
        for batch in slices(batches, "text", 1 << 20):
            shingles, offsets = shingle_sets(batch.column("text"))
            size = np.diff(offsets)
            full = np.flatnonzero(size)
            keys = np.zeros((len(size), bands), np.uint64)
            total = np.zeros((len(size), 2), np.uint64)
            if len(full):
                at = offsets[full]
                spread = mix(shingles)
                total[full, 0] = np.add.reduceat(spread, at)
                total[full, 1] = np.add.reduceat(mix(spread), at)
                for band in range(bands):
                    key = np.full(len(full), np.uint64(band))
                    for k in range(half):
                        a, b = seeds[2 * (band * half + k):][:2]
                        hashed = (spread ^ b) * (a | np.uint64(1))
                        key = mix(key * np.uint64(31) + np.minimum.reduceat(hashed, at))
                        if 2 * k + 1 < rows:
                            key = mix(key * np.uint64(31) + np.maximum.reduceat(hashed, at))
                    keys[full, band] = key
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(size) + 1, dtype=np.int32) * bands), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), *(pa.array(total[:, k].view(np.int64)) for k in (0, 1)), lists],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        shingles, offsets = shingle_sets(batch.column("text"))
        column = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1,
            [None, pa.py_buffer(offsets * 8), pa.py_buffer(np.ascontiguousarray(shingles))])
        yield pa.RecordBatch.from_arrays([batch.column("id"), column.cast(pa.binary())], ["id", "shingles"])


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("set_x"), batch.column("set_y"), strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))

    return run


BLOCK = pa.schema([("bucket", pa.int64()), ("group", pa.int64()),
                   *((name, pa.binary()) for name in ("ids", "components", "sizes", "sets"))])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of bounded size from rows sorted by bucket, group and part."""
    held, place, total = [], None, 0

    def block():
        ids, components, sets = zip(*held, strict=True)
        return pa.RecordBatch.from_pydict({
            "bucket": [place[0]], "group": [place[1]], "ids": [np.array(ids, np.int64).tobytes()],
            "components": [np.array(components, np.int64).tobytes()],
            "sizes": [np.array([len(x) // 8 for x in sets], np.int64).tobytes()], "sets": [b"".join(sets)]}, BLOCK)

    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("bucket", "group", "part")), strict=True)
        rows = zip(*(batch.column(c).to_pylist() for c in ("x", "component", "shingles")), strict=True)
        for now, row in zip(keys, rows, strict=True):
            if held and (now != place or len(held) == BLOCK_ROWS or total + len(row[2]) > 8 * BLOCK_SHINGLES):
                yield block()
                held, total = [], 0
            place = now
            held.append(row)
            total += len(row[2])
    if held:
        yield block()


def shared_counts(x: np.ndarray, x_sizes: np.ndarray, y: np.ndarray, y_sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of every set of x with every set of y.

    ``x`` and ``y`` hold the distinct elements of their sets back to back.
    """
    common = np.intersect1d(x, y)
    out = np.zeros((len(x_sizes), len(y_sizes)), np.float64)
    sides = []
    for values, sizes in ((x, x_sizes), (y, y_sizes)):
        at = np.minimum(np.searchsorted(common, values), max(0, len(common) - 1))
        known = common[at] == values if len(common) else np.zeros(len(values), bool)
        row, at = np.repeat(np.arange(len(sizes)), sizes)[known], at[known]
        order = np.argsort(at, kind="stable")
        sides.append((row[order], at[order], len(sizes)))
    width = 4096
    for low in range(0, len(common), width):
        flags = []
        for row, at, rows in sides:
            start, end = np.searchsorted(at, [low, low + width])
            flag = np.zeros((rows, width), np.float32)
            flag[row[start:end], at[start:end] - low] = 1
            flags.append(flag)
        out += flags[0] @ flags[1].T
    return out


def _compare(percent: int):
    """Links between the sets of two blocks, or within one block, as a spanning forest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (a, ca, na, sa), (b, cb, nb, sb) = (
                    [np.frombuffer(batch.column(f"{side}_{field}")[k].as_buffer(), kind) for field, kind in
                     (("ids", np.int64), ("components", np.int64), ("sizes", np.int64), ("sets", np.uint64))]
                    for side in "xy")
                shared = shared_counts(sa, na, sb, nb)
                i, j = np.nonzero((100 * shared >= percent * (na[:, None] + nb - shared)) & (ca[:, None] != cb))
                nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
                root = nodes[local_roots(at[i], at[len(a) + j], len(nodes))]
                moved = root != nodes
                yield pa.RecordBatch.from_arrays([pa.array(root[moved]), pa.array(nodes[moved])], ["a", "b"])

    return run


def _compare_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components.

    A component that fills a block of its own is a group, as are all smaller
    ones together; a group of one component is not compared with itself.
    """
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
    mixed = parts.groupBy("bucket").agg(F.count("*").alias("components")).where("components > 1").select("bucket")
    parts = parts.join(mixed, "bucket").withColumn("group", F.when(F.col("rows") >= BLOCK_ROWS, F.col("component")))
    whole = parts.groupBy("bucket", "group").agg(F.ceil(F.greatest(
        F.sum("rows") / BLOCK_ROWS, F.sum("shingles") / BLOCK_SHINGLES)).alias("parts"))
    parts = parts.select("bucket", "component", "group").join(
        whole.withColumnRenamed("group", "same"), ["bucket"]).where(F.col("group").eqNullSafe(F.col("same"))).drop("same")
    member = (placed.join(parts, ["bucket", "component"]).withColumn("part", F.pmod(F.xxhash64("x"), F.col("parts")))
              .join(sets.withColumnRenamed("id", "x"), "x")
              .select("bucket", "group", "part", "x", "component", "shingles"))
    order = ["bucket", "group", "part"]
    blocks = saved(member.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _pack, "bucket long, group long, ids binary, components binary, sizes binary, sets binary"), "blocks")
    fields = ["ids", "components", "sizes", "sets"]
    alone = blocks.where("group is null").select(*(F.col(c).alias(f"{side}_{c}") for side in "xy" for c in fields))
    several = blocks.groupBy("bucket").agg(F.count("*").alias("blocks")).where("blocks > 1").select("bucket")
    x, y = (blocks.join(several, "bucket").select(
        "bucket", F.col("group").alias(f"{side}_group"), *(F.col(c).alias(f"{side}_{c}") for c in fields)) for side in "xy")
    pairs = x.join(y, "bucket").where("x_ids < y_ids and (x_group is null or y_group is null or x_group <> y_group)")
    result = "a long, b long"
    return alone.mapInArrow(_compare(percent), result).union(
        pairs.select(alone.columns).mapInArrow(_compare(percent), result)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    bands: int = BANDS, rows: int = ROWS_PER_BAND, passes: int = 2) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their sets of five-word shingles (A-Z lower-cased). ``component_id`` is the
    smallest id that links reach, and ``kept`` marks that document. Texts that
    are null or hold no word have no shingles and link with nothing. Ids are
    expected to be unique; rows that repeat an id count as one document. Rows
    without an id link with nothing and are kept. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(source.mapInArrow(
        _signatures(bands, rows), "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = saved(signed.where("id is not null and n_shingles > 0").groupBy(*same_set)
                    .agg(F.min("id").alias("rep"), F.min("bands").alias("bands")), "classes")

    member = classes.select(F.explode("bands").alias("bucket"), F.col("rep").alias("x"), F.col("n_shingles").alias("n"))
    crowded = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    member = saved(member.join(crowded, "bucket"), "buckets")
    # Written first, so that Spark knows the size of the ids before it decides whether texts must be shuffled.
    compared = saved(member.select(F.col("x").alias("id")).distinct(), "compared")
    sets = saved(source.join(compared, "id").mapInArrow(_sets, "id long, shingles binary").dropDuplicates(["id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs; sizes alone rule out many."""
        pairs = saved(pairs.where(f"100 * least(n, m) >= {percent} * greatest(n, m)").select("a", "b").distinct(), "pairs")
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_x"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_y"))
        return pairs.join(left, "a").join(right, "b").mapInArrow(_confirm(percent), "a long, b long")

    links = linked = None
    nodes = member.select(F.col("x").alias("node"), F.col("x").alias("component")).distinct()
    for turn in range(passes + 1):
        placed = saved(member.join(nodes.withColumnRenamed("node", "x"), "x"), "placed")
        if turn < passes:
            choice = F.struct(F.xxhash64("x", F.lit(turn)), "x", "n", "component")
            centre = placed.groupBy("bucket").agg(F.min(choice).alias("c")).select(
                "bucket", F.col("c.x").alias("b"), F.col("c.n").alias("m"), F.col("c.component").alias("other"))
            found = confirmed(placed.join(centre, "bucket").where("component <> other").withColumnRenamed("x", "a"))
        else:
            found = _compare_blocks(placed, sets, percent)
        found = saved(found, "confirmed")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            linked = connected_components(links)
            nodes = member.select(F.col("x").alias("node")).distinct().join(linked, "node", "left").select(
                "node", F.coalesce("component", "node").alias("component"))

    if linked is None:
        linked = nodes.limit(0)
    reached = classes.select(*same_set, F.col("rep").alias("node")).join(linked, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component_id"))
    out = signed.drop("bands").join(reached, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
