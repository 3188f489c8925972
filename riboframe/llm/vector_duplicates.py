"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits space again and again along random directions at sampled
medians. Vectors close to a split go to both sides, so close pairs rarely part,
and many trees make it very unlikely that a pair parts in all of them. Vectors
are compared with those of their leaf in blocks of bounded size: a block sends
on counts and a spanning forest of its links, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.graph import connected_components, local_roots
from riboframe.llm.tables import saved

SAMPLE_ROWS = 100_000
BLOCK_ROWS = 1024


def usable(vector: str):
    """True for vectors that are not null and hold only finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def units_of(column: pa.Array) -> pa.Array:
    """Vectors scaled to length one, as the bytes of their doubles; null where that is impossible."""
    out = [None] * len(column)
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    size = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    for length in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == length)
        vectors = flat[offsets[rows][:, None] + np.arange(length)]
        largest = np.abs(vectors).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        vectors = vectors[good] / largest[good, None]
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) + 0.0
        for row, vector in zip(rows[good], vectors, strict=True):
            out[row] = vector.tobytes()
    return pa.array(out, pa.binary())


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("id"), units_of(batch.column("v"))], ["id", "unit"])


def unpacked(column: pa.Array) -> np.ndarray:
    """Rows of packed doubles of one length as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


class Forest:
    """Split directions and thresholds of all trees, fitted on a sample."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int):
        random = np.random.default_rng(seed)
        self.depth, self.spill = depth, spill
        self.directions = random.standard_normal((trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.thresholds = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                along = sample @ self.directions[tree, level]
                order = np.lexsort((along, node))
                nodes, start, size = np.unique(node[order], return_index=True, return_counts=True)
                self.thresholds[tree, nodes] = along[order][start + size // 2]
                node = 2 * node + (along >= self.thresholds[tree, node])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row belongs to."""
        rows, leaves = [], []
        for tree in range(len(self.directions)):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                side = vectors @ self.directions[tree, level]
                side = side[row] - self.thresholds[tree, node]
                left, right = side < self.spill, side >= -self.spill
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (tree << (self.depth + 1)))
        return np.concatenate(rows), np.concatenate(leaves)


def _place(forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row, leaf = forest.value.leaves(unpacked(batch.column("unit")))
            order = np.lexsort((leaf, row))
            ends = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

    return run


def _first_shared(x: list[np.ndarray], y: list[np.ndarray], i: np.ndarray, j: np.ndarray, leaf: int) -> np.ndarray:
    """Whether ``leaf`` is the first leaf that the rows i of x and j of y share."""
    known = np.unique(np.concatenate([leaves[leaves < leaf] for leaves in (*x, *y)] or [np.zeros(0, np.int64)]))
    shared = np.zeros(len(i), bool)
    if len(known):
        def flags(side):
            out = np.zeros((len(side), len(known)), np.uint8)
            for k, leaves in enumerate(side):
                out[k, np.searchsorted(known, leaves[leaves < leaf])] = 1
            return np.packbits(out, axis=1)

        a, b = flags(x), flags(y)
        for at in range(0, len(i), 1 << 16):
            part = slice(at, at + (1 << 16))
            shared[part] = (a[i[part]] & b[j[part]]).any(axis=1)
    return ~shared


def _compare(least: float):
    """Compare two blocks of one leaf, or a block with itself; then the second side is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # blocks are large: take one at a time out of the batch
                row = batch.slice(k, 1).to_pylist()[0]
                blocks = []
                for side in ("x", "x" if row["same"] else "y"):
                    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
                    units = np.frombuffer(row[f"{side}_units"], np.float64).reshape(len(ids), -1)
                    ends = np.cumsum(np.frombuffer(row[f"{side}_sizes"], np.int32))
                    leaves = np.split(np.frombuffer(row[f"{side}_leaves"], np.int64), ends[:-1])
                    blocks.append((ids, np.frombuffer(row[f"{side}_copies"], np.int64), units, leaves))
                (a, wa, ua, la), (b, wb, ub, lb) = blocks
                close = ua @ ub.T >= least
                if row["same"]:
                    close &= np.triu(np.ones(close.shape, bool), 1)
                i, j = np.nonzero(close)
                if not len(i):
                    continue
                new = _first_shared(la, lb, i, j, row["leaf"])
                i, j = i[new], j[new]
                nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
                p, q = at[i], at[len(a) + j]
                links = np.bincount(p, wb[j], len(nodes)) + np.bincount(q, wa[i], len(nodes))
                root = local_roots(p, q, len(nodes))
                used = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[used]), pa.array(links[used].astype(np.int64)), pa.array(nodes[root][used])],
                    ["id", "n", "root"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK_ROWS rows of one leaf, from rows sorted by leaf."""
    names = ["leaf", "parts", "ids", "copies", "units", "sizes", "leaves"]
    held, leaf = [], None

    def block():
        ids, copies, units, leaves = zip(*held, strict=True)
        sizes = np.array([len(x) for x in leaves], np.int32)
        return pa.RecordBatch.from_pydict(dict(zip(names, [
            [leaf[0]], [leaf[1]], [np.array(ids, np.int64).tobytes()], [np.array(copies, np.int64).tobytes()],
            [np.stack(units).tobytes()], [sizes.tobytes()], [np.concatenate(leaves).tobytes()]], strict=True)))

    for batch in batches:
        if not batch.num_rows:
            continue
        units = unpacked(batch.column("unit"))
        offsets = batch.column("leaves").offsets.to_numpy()
        values = batch.column("leaves").values.to_numpy()
        places = zip(*(batch.column(c).to_pylist() for c in ("leaf", "parts", "part")), strict=True)
        rows = zip(places, batch.column("id").to_numpy(), batch.column("copies").to_numpy(),
                   units, offsets[:-1], offsets[1:], strict=True)
        for now, one, copies, unit, start, end in rows:
            if held and (now != leaf or len(held) == BLOCK_ROWS):
                yield block()
                held = []
            leaf = now
            held.append((one, copies, unit, values[start:end]))
    if held:
        yield block()


def vector_near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.9, trees: int = 8, leaf_rows: int = 256, spill: float = 0.02,
                           sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows whose cosine reaches ``least_cosine``,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks
    that row. The trees are fitted on at most about ``sample_rows`` vectors;
    every vector is placed in every tree. Equal vectors are placed once, with
    their number. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, as do rows without an id. Vectors of another
    length than the most common one link only with nothing as well. Ids are
    expected to be unique; other columns are ignored.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    units = saved(source.mapInArrow(_units, "id long, unit binary"), "units")
    classes = units.where("unit is not null and id is not null").groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    lengths = classes.groupBy(F.length("unit").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"),
                              F.lit(True).alias("kept"))
    classes = saved(classes.where(F.length("unit") == lengths["length"]), "vectors")
    total = classes.count()
    sample = classes.select("unit").sample(min(1.0, sample_rows / total), seed=seed).toPandas()["unit"]
    depth = max(0, int(np.ceil(np.log2(max(1, min(total / leaf_rows, len(sample) / 8))))))
    fitted = np.stack([np.frombuffer(x) for x in sample]) if len(sample) else np.zeros((1, lengths["length"] // 8))
    forest = spark.sparkContext.broadcast(Forest(fitted, trees, depth, spill, seed))
    placed = saved(classes.mapInArrow(_place(forest), "unit binary, id long, copies long, leaves array<long>"), "leaves")
    # A few thousand leaves a tree at most, as each needs eight sampled vectors.
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    member = placed.withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")))
    blocks = saved(member.repartition("leaf", "part").sortWithinPartitions("leaf", "part").mapInArrow(
        _pack, "leaf long, parts long, ids binary, copies binary, units binary, sizes binary, leaves binary"), "blocks")
    fields = ["ids", "copies", "units", "sizes", "leaves"]
    x, y = (blocks.select("leaf", "parts", *(F.col(c).alias(f"{side}_{c}") for c in fields)) for side in "xy")
    alone = blocks.select("leaf", *(F.col(c).alias(f"x_{c}") for c in fields),
                          *(F.lit(None).cast("binary").alias(f"y_{c}") for c in fields), F.lit(True).alias("same"))
    # Only leaves of several blocks have blocks to compare with others.
    pairs = x.where("parts > 1").drop("parts").join(y.where("parts > 1").drop("parts"), "leaf").where("x_ids < y_ids")
    pairs = pairs.repartition(F.xxhash64("leaf", "x_ids", "y_ids")).withColumn("same", F.lit(False))
    result = "id long, n long, root long"
    found = saved(alone.mapInArrow(_compare(least_cosine), result).union(
        pairs.select(alone.columns).mapInArrow(_compare(least_cosine), result)), "found")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    linked = connected_components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    reached = (classes.join(counts, "id", "left").join(linked.withColumnRenamed("node", "id"), "id", "left")
               .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    out = units.join(reached, "unit", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
