"""Connected components of a graph held in Spark: the smallest id each node can reach."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that join the same nodes as the links (a[i], b[i]): each node with the smallest one it reaches."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = where[: len(a)], where[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _meet_at_smallest(links: DataFrame, towards_larger: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest among them and ``a`` itself.

    ``towards_larger`` moves only the neighbours above ``a`` and expects links
    in both directions; otherwise every link must point from larger to smaller
    and ``a`` moves too.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    if towards_larger:
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        return links.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b")))


def component_roots(links: DataFrame) -> DataFrame:
    """For links between ids ``a`` and ``b``: (node, root) for every node that reaches a smaller one.

    Alternates two steps until nothing changes: neighbours above a node, then
    neighbours below it, are linked to the smallest id in sight.  The number of
    rounds grows with the logarithm of the longest path.  Each round reads and
    writes links only, and its state lies in the session's checkpoint folder.
    NULL ids and links of a node to itself count for nothing.
    """
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _meet_at_smallest(_meet_at_smallest(both, True).distinct(), False).distinct().checkpoint()
