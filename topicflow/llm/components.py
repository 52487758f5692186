"""Connected components: of a graph held as a DataFrame of edges, and of a small set held in one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.hot_keys import join_groups
from topicflow.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node of (node, other) the smallest of the node and all its others, and how many these are."""
    return pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"), F.count("*").alias("others"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); component is the smallest node reachable.

    Alternates two steps until nothing changes: link the larger neighbours of each node to the
    smallest one, then link the smaller neighbours and the node itself to it.  Both keep components
    whole and never add edges, and the paths shrink to stars around the smallest node.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).filter("node != other").distinct()
    edges = materialize(edges)
    size, before = edges.count(), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # The smallest node of a large component is a neighbour of nearly all others there.
        large = (join_groups(both, _smallest(both), "node", "others", 2 * size).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct())
        small = large.join(_smallest(large), "node")
        edges = materialize(small.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
                            .filter("node != other").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        size, before = state[0], state
    centres = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(centres)


def local_components(count: int, linked: Callable[[int, np.ndarray], np.ndarray], known: np.ndarray | None = None) -> np.ndarray:
    """Component number of each of ``count`` items, where ``linked(i, others)`` tells which of ``others`` item i links to.

    Items that have been reached are compared only with those that have not, so a dense
    group costs little more than one pass.  Items with equal numbers in ``known`` are connected from the start.
    """
    component = np.full(count, -1)
    rest = np.arange(count)
    while len(rest):
        start = int(rest[0])
        first = known[rest] == known[start] if known is not None else rest == start
        reached, rest = rest[first].tolist(), rest[~first]
        component[reached] = start
        while reached and len(rest):
            hit = linked(reached.pop(), rest)
            if hit.any():
                if known is not None:
                    hit = np.isin(known[rest], known[rest[hit]])
                component[rest[hit]] = start
                reached += rest[hit].tolist()
                rest = rest[~hit]
    return component
