"""Exact top-k search by segment statistics of several resolutions.

Vectors are turned so that the first components differ most between rows, and
cut into segments, each described by its mean and its deviation. By the
Cauchy-Schwarz inequality the statistics bound the squared distance of two
vectors from below, and so their inner product from above. Rows are taken in
groups of similar ones and bounded coarse to fine; exact scores are computed only
for the rows and queries whose bounds still reach the k-th best score known.
Where no vector is much closer than the others, bounds rule out nothing; a
resolution that ruled out little is then passed over for the next groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riboframe.llm.tables import saved
from riboframe.llm.vector_duplicates import usable

QUERY_BLOCK = 4096
ROW_BLOCK = 8192
GROUP = 512
RESOLUTIONS = (8, 16, 32)


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means and deviations; their inner product bounds that of the vectors.

    All segments but the last have one component, whose deviation is zero.
    """
    first, rest = vectors[:, :segments - 1], vectors[:, segments - 1:]
    weight = np.sqrt(rest.shape[1])
    return np.column_stack([first, rest.mean(axis=1) * weight, rest.std(axis=1) * weight])


def _groups(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers in groups of similar rows, and for each query the group most like it."""
    pivots = rows[:: max(len(rows) // 32, 1)]
    near_query, near_row = (np.argmax(x @ pivots.T - (pivots**2).sum(axis=1) / 2, axis=1) for x in (queries, rows))
    order = np.argsort(near_row, kind="stable")
    groups = np.array_split(order, -(-len(rows) // GROUP))
    middle = (np.searchsorted(near_row[order], near_query) + np.searchsorted(near_row[order], near_query, "right")) // 2
    ends = np.cumsum([len(g) for g in groups])
    return np.minimum(np.searchsorted(ends, middle, "right"), len(groups) - 1), groups


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best of (query, row id, score) for each query, ties to smaller ids."""
    order = np.lexsort((found[1], -found[2], found[0]))
    query, ids, scores = (x[order] for x in found)
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[rank < k] for x in (query, ids, scores)]


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
                 resolutions: tuple[int, ...] = RESOLUTIONS):
    """(query id, row id, score) of the k best rows of a block for each query, and the share of exact scores computed."""
    # Products of doubles are exact up to 2**53.
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0))
    kind = np.float64 if largest * rows.shape[1] < 2**53 else np.int64
    exact_queries, exact_rows = queries.astype(kind), rows.astype(kind)
    turn = np.linalg.eigh(np.cov(rows.astype(float), rowvar=False, ddof=0).reshape(rows.shape[1], -1))[1][:, ::-1]
    turned_queries, turned_rows = queries @ turn, rows @ turn
    levels = [(statistics(turned_queries, s), statistics(turned_rows, s)) for s in resolutions if s < rows.shape[1]]
    slack = 1e-9 * (1 + np.linalg.norm(turned_queries, axis=1) * np.linalg.norm(turned_rows, axis=1).max(initial=0))
    reach = np.full(len(queries), -np.inf)
    useful, computed = [True] * len(levels), 0
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)]
    own_group, groups = _groups(turned_queries, turned_rows)
    # Each query meets the group most like it first, for a good k-th best score, and then all others.
    for visit in range(2 * len(groups)):
        later, at = divmod(visit, len(groups))
        group, asked = groups[at], np.flatnonzero((own_group != at) == later)
        for level, (of_queries, of_rows) in enumerate(levels if later else []):
            if not (useful[level] or at % 8 == 0) or not len(group) or not len(asked):
                continue
            possible = of_queries[asked] @ of_rows[group].T >= (reach - slack)[asked, None]
            before = len(asked) * len(group)
            asked, group = asked[possible.any(axis=1)], group[possible.any(axis=0)]
            useful[level] = len(asked) * len(group) < 0.7 * before
        if not len(group) or not len(asked):
            continue
        scores = exact_queries[asked] @ exact_rows[group].T
        computed += scores.size
        least = reach[asked]
        if len(group) > k:  # one of the k + 1 best may be the query itself
            first = np.isneginf(least)
            least[first] = np.partition(scores[first], -k - 1, axis=1)[:, -k - 1]
        query, row = np.nonzero(scores >= least[:, None])
        new = [asked[query], row_ids[group[row]], scores[query, row]]
        other = new[1] != query_ids[new[0]]
        best = _best([np.concatenate([x, y[other]]) for x, y in zip(best, new, strict=True)], k)
        ends = np.searchsorted(best[0], np.arange(len(queries)), "right")
        full = np.bincount(best[0], minlength=len(queries)) == k
        reach[full] = best[2][ends[full] - 1]
    return (query_ids[best[0]], best[1], best[2].astype(np.int64)), computed / max(len(queries) * len(rows), 1)


def _integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one block id, which are sorted by it, as one packed row."""
    held, block = [], None

    def packed():
        ids, values = (np.concatenate(x) for x in zip(*held, strict=True))
        values = values.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64)
                                    if np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max))
        return pa.RecordBatch.from_pydict({"block": [block], "ids": [ids.tobytes()], "rows": [values.tobytes()]})

    for batch in batches:
        if not batch.num_rows:
            continue
        blocks, ids, values = batch.column("block").to_numpy(), batch.column("id").to_numpy(), _integers(batch.column("v"))
        cuts = np.flatnonzero(np.diff(blocks)) + 1
        for one, part, rows in zip(np.split(blocks, cuts), np.split(ids, cuts), np.split(values, cuts), strict=True):
            if held and one[0] != block:
                yield packed()
                held = []
            block = int(one[0])
            held.append((part, rows))
    if held:
        yield packed()


def _search(k: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for side in ("q", "r"):
                    ids = np.frombuffer(row[f"{side}_ids"], np.int64)
                    values = row[f"{side}_rows"]
                    sides += [np.frombuffer(values, f"i{len(values) // (len(ids) * length)}").reshape(len(ids), length), ids]
                found, _ = search_block(*sides, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    return run


def top_k(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64) -> DataFrame:
    """``(query_id, rank, id, score)``: the k rows of highest inner product for each query row.

    Components count as ``floor(scale * x)`` and scores are integers. A row is
    never a result of its own query; ties go to the smaller id. ``is_query`` is
    a condition on the id column. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do those of another length than the
    most common one or rows without an id. Ids are expected to be unique; of
    rows that repeat an id, one takes part. Other columns are ignored.
    """
    numbers = saved(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                                   F.coalesce(is_query, F.lit(False)).alias("is_query"))
                    .where(usable("v") & (F.size("v") > 0) & F.col("id").isNotNull())
                    .select(F.col("id").cast("long"), "is_query", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
                    .dropDuplicates(["id"]), "numbers")
    sizes = numbers.groupBy(F.size("v").alias("length")).agg(
        F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).orderBy(F.desc("rows"), "length").first()
    length, rows, queries = sizes or (0, 0, 0)
    numbers = numbers.where(F.size("v") == length)
    row_blocks, query_blocks = -(-rows // ROW_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1

    def blocks(part: DataFrame, count: int, side: str) -> DataFrame:
        part = part.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias("block"), "id", "v")
        packed = part.repartition("block").sortWithinPartitions("block").mapInArrow(
            _blocks, "block long, ids binary, rows binary")
        return saved(packed.toDF(f"{side}_block", f"{side}_ids", f"{side}_rows"), "blocks")

    # Every block of queries meets every block of rows once, in a task of its own.
    asked = blocks(numbers.where("is_query"), query_blocks, "q").withColumn(
        "r_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1).cast("long"))))
    met = asked.join(blocks(numbers, row_blocks, "r"), "r_block").repartition("q_block", "r_block")
    found = met.mapInArrow(_search(k, length), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
