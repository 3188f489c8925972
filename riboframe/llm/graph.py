"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved


def local_roots(p: np.ndarray, q: np.ndarray, size: int) -> np.ndarray:
    """Smallest node that each of ``size`` nodes reaches by the links p-q."""
    root = np.arange(size)
    while len(p):
        low = np.minimum(root[p], root[q])
        before = root.copy()
        np.minimum.at(root, root[p], low)
        np.minimum.at(root, root[q], low)
        root = root[root]
        if (before == root).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Every round joins
    each component to its smallest neighbour and follows that choice one step
    further, on a table of links that only holds those still between two
    components. Minima are combined before the shuffle, so a node with very
    many links is no heavier than others.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                  "components")
    open_links = links.select("a", "b")
    while True:
        left = nodes.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        right = nodes.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        open_links = saved(open_links.join(left, "a").join(right, "b").where("ca <> cb")
                           .select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct(), "links")
        if open_links.isEmpty():
            return nodes
        up = (open_links.union(open_links.select("b", "a")).groupBy(F.col("a").alias("component"))
              .agg(F.min("b").alias("next")).where("next < component"))
        up = saved(up, "steps")
        far = up.select(F.col("component").alias("next"), F.col("next").alias("far"))
        jump = up.join(far, "next", "left").select("component", F.coalesce("far", "next").alias("to"))
        nodes = saved(nodes.join(jump, "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")), "components")
