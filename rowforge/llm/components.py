"""Connected components of a link table, by alternating star contractions.

Every step is a partially aggregated minimum and a join, so neither the links
nor a component is ever gathered in one task or on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.tables import stored


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Lower ``labels`` in place until each linked pair of positions shares one.

    ``labels[i]`` is a position not above ``i``; a position that labels itself
    stands for its group.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels[:] = shorter


def _star(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Hang each ``v`` of ``links`` (u, v) on the least node around its ``u``."""
    return (
        links.join(centres, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def component_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node that is not its component's least.

    ``links`` has two long columns ``a`` and ``b``; null or self links are
    ignored.  The root is the smallest node id reachable.  An empty link table
    gives an empty result.  Each round is written to the shared folder.
    """
    ordered = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges, seen = stored(ordered.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        # Larger neighbours of every node move to the least node around it ...
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = _star(both.where("v > u"), least)
        # ... then each node and its smaller neighbours move to the least of those.
        down = larger.select(F.col("a").alias("u"), F.col("b").alias("v"))
        lowest = down.groupBy("u").agg(F.min("v").alias("m"))
        own = lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        edges = stored(_star(down, lowest).union(own).distinct(), "links")
