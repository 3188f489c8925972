"""Features that nearly repeat one another, by their pairwise correlation.

Correlations of all pairs come from one pass of summed products in which missing values count
as absent for their pair only. They are judged strip by strip, so no task needs the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riboframe.operators.packed import FEATURES, STRIP, feature_means, matrix, positions, summed_products

TIE = 1e-9        # absolute correlations closer than this are equal
FLAT = 1e-12      # variance of a constant side, as a share of its mean square
SUMMED = 20_000   # rows in a task; its sums of all pairs are as large as 7,000 rows


def correlations(sums: np.ndarray) -> np.ndarray:
    """Correlation of some features with all, from the six sums of each pair; NaN if a side is constant."""
    n, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x, var_y = xx - x * x / n, yy - y * y / n
        out = (xy - x * y / n) / np.sqrt(var_x * var_y)
    return np.where((var_x > FLAT * xx) & (var_y > FLAT * yy), np.clip(out, -1, 1), np.nan)


def group_members(links: list[tuple[int, int]], size: int) -> np.ndarray:
    """The earliest feature that each feature reaches over ``links``."""
    first = np.arange(size)
    a, b = np.array(links, int).reshape(-1, 2).T
    while True:
        low = np.minimum(first[a], first[b])
        before = first.copy()
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        if (first == before).all():
            return first


def redundant_features(rows: DataFrame, apart: tuple[str, ...] = (), limit: float = 0.95) -> DataFrame:
    """One row per feature of the packed, stored ``rows``: its ``nearest`` other feature with their
    ``pearson``, the earliest member ``group_feature`` of its group, and ``group_size``.

    Features with an absolute correlation of ``limit`` or more share a group, also through
    others. Those named in ``apart`` are nobody's nearest and stay alone.
    """
    shift, present = feature_means(rows)
    alone, width = positions(list(apart)) if apart else np.zeros(0, int), len(FEATURES)

    def products(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        x = matrix(batch.column("features"), width) - shift
        seen = np.isfinite(x).astype(float)
        x = np.nan_to_num(x)
        gaps = np.flatnonzero(seen.min(0) == 0)

        def where_seen(values: np.ndarray) -> np.ndarray:
            """Sums of each column of ``values`` over the rows in which each feature is present."""
            sums = np.repeat(values.sum(0)[:, None], width, axis=1)
            sums[:, gaps] = values.T @ seen[:, gaps]
            return sums

        of_x, of_squares = where_seen(x), where_seen(x * x)
        yield 0, np.stack([where_seen(seen), of_x, of_x.T, of_squares, of_squares.T, x.T @ x], axis=1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for strip, values in zip(batch.column("strip").to_pylist(), batch.column("values").to_pylist()):
                sums = np.frombuffer(values).reshape(-1, 6, width).swapaxes(0, 1)
                found = correlations(sums)
                here = strip * STRIP + np.arange(len(found))
                found[np.arange(len(found)), here] = np.nan
                found[:, alone] = np.nan
                size = np.nan_to_num(np.abs(found), nan=-1.0)
                nearest = np.argmax(size > size.max(1)[:, None] - TIE, axis=1)
                known = size.max(1) >= 0
                linked = [np.flatnonzero(row >= limit) if i not in alone else [] for i, row in zip(here, size)]
                yield pa.RecordBatch.from_pydict({
                    "at": pa.array(here, pa.int32()), "nearest": pa.array(nearest, pa.int32(), mask=~known),
                    "pearson": pa.array(found[np.arange(len(found)), nearest], mask=~known),
                    "linked": pa.array([list(map(int, row)) for row in linked], pa.list_(pa.int32()))})

    # The most complete feature tells how many rows there are.
    together = rows.select("features").coalesce(max(-(-int(present.max()) // SUMMED), 1))
    judged = summed_products(together, products).mapInArrow(
        judge, "at int, nearest int, pearson double, linked array<int>").collect()
    judged = {r["at"]: r for r in judged}
    group = group_members([(i, j) for i, r in judged.items() for j in r["linked"]], width)
    sizes = np.bincount(group, minlength=width)
    out = []
    for i, name in enumerate(FEATURES):
        r = judged.get(i)
        near = None if r is None or r["nearest"] is None else FEATURES[r["nearest"]]
        out.append((name, near, r["pearson"] if near else None, FEATURES[group[i]], int(sizes[group[i]])))
    schema = "feature string, nearest string, pearson double, group_feature string, group_size int"
    return rows.sparkSession.createDataFrame(out, schema)
