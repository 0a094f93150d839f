"""Connected components of link tables that no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcast.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link.

    ``links`` has the integer columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Each round hangs a node's larger neighbours, then all its neighbours, under
    its smallest one, until every node hangs under its component's smallest. Rounds are
    written to the shared work folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, turn = None, 0
    while True:
        path = f"{root}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state, turn = now, turn + 1
        edges = _hang_all(_hang_larger(edges))


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_all(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()


class Labels:
    """Component labels of the items 0 .. size-1 inside one task: each item's smallest index."""

    def __init__(self, size: int):
        self.low = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link items ``a[i]`` and ``b[i]``."""
        while len(a):
            left, right = self.low[a], self.low[b]
            apart = left != right
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            np.minimum.at(self.low, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(higher := self.low[self.low], self.low):
                self.low = higher
