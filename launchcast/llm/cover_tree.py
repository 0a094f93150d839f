"""Exact links between embeddings of high cosine similarity, found with cover trees.

Vectors are dealt by hash into shards of bounded size. Each shard gets a cover tree: nested
levels of centres whose covering radii halve, from one half to one eighth. Every pair of shards is
then traversed together, and two nodes are dropped as soon as the distance of their
centres less both covering radii exceeds the threshold distance. Each task holds two shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.components import Labels, connected_components
from launchcast.llm.runs import whole_groups
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

#: Above one half, nodes are too wide to be told apart at the distances that matter here.
RADII = (0.5, 0.25, 0.125)
#: Covers rounding in distances, so that no pair at the threshold is pruned.
SLACK = 1e-6


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = column.combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def pick_centres(points: np.ndarray, radius: float, block: int = 256) -> np.ndarray:
    """For each point, the index of a centre within ``radius``; centres lie further apart."""
    closest = np.full(len(points), -1)
    reach = 1 - radius * radius / 2  # the cosine at that distance
    waiting = np.arange(len(points))
    while len(waiting):
        head = waiting[:block]
        covered = points[head] @ points[head].T >= reach
        centres, free = [], np.ones(len(head), bool)
        for i in range(len(head)):
            if free[i]:
                centres.append(i)
                free &= ~covered[i]
        centres = head[centres]
        near = points[waiting] @ points[centres].T
        best = near.argmax(axis=1)
        inside = near[np.arange(len(waiting)), best] >= reach
        closest[waiting[inside]] = centres[best[inside]]
        closest[centres] = centres
        waiting = waiting[closest[waiting] < 0]
    return closest


def tree_paths(points: np.ndarray) -> np.ndarray:
    """The centre of each point at every level, as row indexes; a centre stays one further down."""
    paths = np.zeros((len(points), len(RADII)), np.int32)
    groups = [np.arange(len(points))]
    for level, radius in enumerate(RADII):
        below = []
        for members in groups:
            centre = members[pick_centres(points[members], radius)] if len(members) > 1 else members
            paths[members, level] = centre
            order = np.argsort(centre, kind="stable")
            below += np.split(members[order], np.flatnonzero(np.diff(centre[order])) + 1)
        groups = below
    return paths


class CoverTree:
    """Nodes of all levels over points sorted by path; a node is a range of points."""

    def __init__(self, points: np.ndarray, paths: np.ndarray, rows: np.ndarray):
        """``rows`` has each point's index in its shard, to which ``paths`` refer."""
        order = np.lexsort(paths.T[::-1])
        self.order, self.points = order, points[order]
        place = np.empty(rows.max() + 1, np.int64)
        place[rows[order]] = np.arange(len(rows))
        self.levels = []
        changed = np.zeros(len(rows), bool)
        changed[0] = True
        for centres in paths[order].T:
            changed[1:] |= centres[1:] != centres[:-1]
            start = np.flatnonzero(changed)
            end, centre = np.r_[start[1:], len(rows)], place[centres[start]]
            cosine = np.einsum("ij,ij->i", self.points, self.points[np.repeat(centre, end - start)])
            radius = np.maximum.reduceat(np.sqrt(np.maximum(2 - 2 * cosine, 0)), start)
            self.levels.append((start, end, centre, np.where(end - start > 1, radius, 0)))
        self.size = len(rows)

    def children(self, level: int, start: int, end: int) -> tuple[np.ndarray, ...]:
        """Nodes (start, end, centre, radius) of ``level`` in a range of points; single points below the last."""
        if level == len(RADII):
            own = np.arange(start, end)
            return own, own + 1, own, np.zeros(len(own))
        starts = self.levels[level][0]
        part = slice(*np.searchsorted(starts, [start, end]))
        return tuple(column[part] for column in self.levels[level])


class Traversal:
    """Counts links between two trees and joins linked points into components."""

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self.left, self.right, self.threshold = left, right, threshold
        self.far = np.sqrt(2 - 2 * threshold)
        self.of_left, self.of_right = np.zeros(left.size, np.int64), np.zeros(right.size, np.int64)
        self.shift = 0 if left is right else left.size
        self.labels = Labels(self.shift + right.size)
        self.visit(0, 0, left.size, 0, right.size)

    def visit(self, level: int, a: int, a_end: int, b: int, b_end: int, block: int = 256) -> None:
        starts, ends, centres, radii = self.left.children(level, a, a_end)
        others, other_ends, other_centres, other_radii = self.right.children(level, b, b_end)
        for k in range(0, len(starts), block):
            own = slice(k, k + block)
            cosine = self.left.points[centres[own]] @ self.right.points[other_centres].T
            single = (ends[own] - starts[own] == 1)[:, None] & (other_ends - others == 1)
            linked = single & (cosine >= self.threshold)
            self.of_left[starts[own]] += linked.sum(axis=1)
            self.of_right[others] += linked.sum(axis=0)
            rows, columns = np.nonzero(linked)
            self.labels.join(starts[own][rows], others[columns] + self.shift)
            apart = radii[own][:, None] + other_radii
            reach = np.minimum(self.far + SLACK + apart, 2)
            rows, columns = np.nonzero(~single & (cosine >= 1 - reach * reach / 2 - SLACK))
            distance = np.sqrt(np.maximum(2 - 2 * cosine[rows, columns], 0))
            inside = distance + apart[rows, columns] < self.far - SLACK
            for i, j, whole in zip(rows + k, columns, inside):
                if whole:
                    self.link_all(starts[i], ends[i], others[j], other_ends[j])
                else:
                    self.visit(level + 1, starts[i], ends[i], others[j], other_ends[j])

    def link_all(self, a: int, a_end: int, b: int, b_end: int) -> None:
        self.of_left[a:a_end] += b_end - b
        self.of_right[b:b_end] += a_end - a
        self.labels.join(np.arange(a, a_end), np.full(a_end - a, b + self.shift))
        self.labels.join(np.arange(b, b_end) + self.shift, np.full(b_end - b, a))


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's row number in its shard and its path through the shard's tree."""
    for table in whole_groups(batches, "shard", rows=1):
        shard = table["shard"].to_numpy()
        for part in np.split(np.arange(len(shard)), np.flatnonzero(np.diff(shard)) + 1):
            own = table.slice(part[0], len(part))
            paths = tree_paths(unit_rows(own["embedding"]))
            path = pa.ListArray.from_arrays(np.arange(0, paths.size + 1, len(RADII), dtype=np.int32), paths.ravel())
            own = own.append_column("row", pa.array(range(len(part)), pa.int32())).append_column("path", path)
            yield from own.combine_chunks().to_batches()


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair", rows=1):
            pair = table["pair"].to_numpy()
            for part in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(pair)) + 1):
                both = table.slice(part[0], len(part))
                yield _linked(both, threshold)

    return compare


def _linked(both: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links of each vector within one pair of shards, and a vector standing for its component."""
    shard, ids = both["shard"].to_numpy(), both["vec_id"].to_numpy()
    points, rows = unit_rows(both["embedding"]), both["row"].to_numpy()
    paths = both["path"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    border = int(np.searchsorted(shard, shard[0], side="right"))
    left = CoverTree(points[:border], paths[:border], rows[:border])
    if border == len(ids):
        right, own = left, ids[left.order]
    else:
        right = CoverTree(points[border:], paths[border:], rows[border:])
        own = np.r_[ids[:border][left.order], ids[border:][right.order]]
    found = Traversal(left, right, threshold)
    links = found.of_left - 1 if right is left else np.r_[found.of_left, found.of_right]
    kept = links > 0
    return pa.record_batch({"vec_id": own[kept], "links": links[kept], "joined": own[found.labels.low][kept]})


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, shard_rows: int = 8192) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    Returns one row per ``vec_id``: ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` that links reach) and ``kept`` (it is that one itself). Vectors that are
    null, all zero, or hold null or non-finite components link with nothing, and so do vectors
    of different lengths. Of several rows with one ``vec_id`` the smallest vector counts; rows
    without ``vec_id`` are left out, and other columns are ignored.

    All pairs of shards are compared, so the work grows with the square of the number of
    vectors that have no neighbour to share a node with.
    """
    spark = vectors.sparkSession
    root = work_dir(spark, "cover_tree")
    one_each = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    one_each.write.parquet(f"{root}/vectors")
    vectors = spark.read.parquet(f"{root}/vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    shards = max(1, -(-usable.count() // shard_rows))
    kind = dict(vectors.dtypes)["embedding"]
    length, shard = F.size("embedding").cast("long"), F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    usable.withColumn("shard", length * shards + shard).repartition("shard").sortWithinPartitions("shard", "vec_id").mapInArrow(
        _plant, f"vec_id long, embedding {kind}, shard long, row int, path array<int>").write.parquet(f"{root}/trees")
    other = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    own = F.col("shard") % shards
    links = (
        spark.read.parquet(f"{root}/trees").withColumn("other", other)
        .withColumn("pair", (F.col("shard") - own + F.least(own, "other")) * shards + F.greatest(own, "other")).drop("other")
        .repartition("pair").sortWithinPartitions("pair", "shard", "row")
        .mapInArrow(_compare(threshold), "vec_id long, links long, joined long")
    )
    links.write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").join(links.groupBy("vec_id").agg(F.sum("links").alias("n")), "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                (component == F.col("vec_id")).alias("kept"))
    )


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
