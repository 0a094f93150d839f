"""Trie of conversations by their turns: which openings are shared, and what sharing them saves.

Serving or training on conversations that begin alike repeats work for their common turns. The trie has
one node for each distinct opening.

Tasks insert their conversations batch by batch into a z-fast trie: nodes without a branch are compacted
into edges, each hashed at its two-fattest depth, and a conversation finds where it leaves the trie by a
binary search over those depths. Edges are then expanded into one row per opening. Rows of all
batches meet by a digest of the opening, so an opening that most conversations share is one row per
batch, however common it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcast.session import work_dir

#: Turns whose conversations are inserted into one trie.
BATCH = 200_000
#: Node of the empty opening.
ROOT = bytes(16)
#: Conversation ids that are listed in one row before they are digested.
LISTED = 10_000


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True, eq=False)
class Node:
    """A compacted node: the openings of ``path`` from just after ``above`` up to ``depth`` turns."""

    path: list[bytes]
    sizes: list[int]
    above: int
    depth: int
    parent: Node | None
    n_convs: int = 0
    low: int | None = None
    reach: int = 0
    below: int = 0


class ZFastTrie:
    """Compacted trie of paths; ``path[d]`` is the digest of a path's first d steps, ``path[0]`` is ROOT."""

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {ROOT: self.root}
        self.branches: dict[bytes, Node] = {}

    def _file(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.above, node.depth)]] = node
        self.branches[node.path[node.above + 1]] = node

    def exit_node(self, path: list[bytes]) -> tuple[Node, int]:
        """The deepest node that shares steps with ``path`` beyond its parent, and how many are shared in all."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            if found := self.handles.get(path[middle]):
                node, low = found, found.depth
            else:
                high = middle - 1
        # The search may end one node early, if the path leaves the next node's edge above its handle.
        if node.depth < len(path) - 1 and node.path[node.depth] == path[node.depth]:
            node = self.branches.get(path[node.depth + 1], node)
        shared, high = max(node.above, 0), min(node.depth, len(path) - 1)
        while shared < high:
            middle = (shared + high + 1) // 2
            shared, high = (middle, high) if node.path[middle] == path[middle] else (shared, middle - 1)
        return node, shared

    def insert(self, key: int, path: list[bytes], sizes: list[int]) -> None:
        node, shared = self.exit_node(path)
        if shared < node.depth:  # part the edge
            upper = Node(node.path, node.sizes, node.above, shared, node.parent)
            node.above, node.parent = shared, upper
            self._file(upper)
            self._file(node)
            node = upper
        if shared < len(path) - 1:
            leaf = Node(path, sizes, shared, len(path) - 1, node)
            self._file(leaf)
            node = leaf
        node.n_convs += 1
        node.low = key if node.low is None else min(key, node.low)

    def openings(self) -> Iterator[tuple]:
        """Every opening: digest, steps, paths with it, smallest key, longest path, and their sizes from its last step on."""
        for node in sorted({self.root, *self.branches.values()}, key=lambda node: -node.depth):  # children first
            node.reach = max(node.reach, node.depth)
            size = node.below
            for depth in range(node.depth, node.above, -1):
                size += node.n_convs * node.sizes[depth]
                yield node.path[depth], depth, node.n_convs, node.low, node.reach, size
            if parent := node.parent:
                parent.n_convs += node.n_convs
                parent.low = node.low if parent.low is None else min(node.low, parent.low)
                parent.reach = max(node.reach, parent.reach)
                parent.below += size


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``nodes`` (digests of the first 0, 1, .. turns) and ``sizes`` (UTF-8 bytes of each turn's text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns without a number come first, and those of
    one number are ordered by role, then by a digest of the text. Null roles and texts are empty ones.
    ``conversations`` may list ids (``conv_id``), also of conversations without turns.
    Texts are reduced to digests before they are exchanged; a conversation takes about 24 bytes a turn in its task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)).alias("step"),
        F.octet_length(text).alias("size"), F.lit(1).alias("listed"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("listed")).distinct(), True)
    order = [F.col("conv_id"), F.col("listed"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("step")]
    return steps.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "step", "size").mapInArrow(
        _chain, "conv_id long, nodes array<binary>, sizes array<int>")


PATHS = pa.schema([("conv_id", pa.int64()), ("nodes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32()))])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, size, last, path, sizes = [], 0, None, [], []
    for batch in batches:
        for conv_id, step, length in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != last:
                if last is not None:
                    done.append((last, path, sizes))
                    size += len(path)
                if size > 20_000:
                    yield pa.record_batch(list(zip(*done)), PATHS)
                    done, size = [], 0
                last, path, sizes = conv_id, [ROOT], [0]
            if step is not None:
                path.append(hashlib.blake2b(path[-1] + step, digest_size=16).digest())
                sizes.append(length)
    if last is not None:
        yield pa.record_batch(list(zip(*done, (last, path, sizes))), PATHS)


OPENINGS = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("reach", pa.int64()), ("bytes", pa.int64())])


def _insert(turns: int):
    """Openings of all conversations, from tries of at least ``turns`` turns each."""
    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, size = ZFastTrie(), 0
        for batch in batches:
            for key, path, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                trie.insert(key, path, sizes)
                size += len(path)
                if size >= turns:
                    yield from pa.table(list(zip(*trie.openings())), OPENINGS).to_batches(10_000)
                    trie, size = ZFastTrie(), 0
        if size:
            yield from pa.table(list(zip(*trie.openings())), OPENINGS).to_batches(10_000)

    return insert


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the openings on its path, from the part of the path that it owns."""
    for batch in batches:
        node, once, leaves, children = [], [], [], []
        for first, leaf, path, sizes in zip(*(batch.column(name).to_pylist() for name in ("first", "leaf", "nodes", "sizes"))):
            own = 0
            for depth in range(len(path) - 1, -1, -1):
                own += sizes[depth] if depth >= first else 0
                node.append(path[depth])
                once.append(own)
                leaves.append(leaf)
                children.append(int(first <= depth + 1 < len(path)))
        yield pa.record_batch({"node": pa.array(node, pa.binary()), "once": pa.array(once, pa.int64()), "leaves": pa.array(leaves, pa.int64()), "children": pa.array(children, pa.int64())})


def prefix_trie(paths: DataFrame, batch: int = BATCH) -> DataFrame:
    """One row per distinct opening of the given ``conversation_paths``, the empty one included.

    * ``node``: digest of the opening; ``depth``: its turns
    * ``n_convs`` conversations start with it; ``conv_id`` is the smallest of these. No other opening
      has the same ``conv_id`` and ``depth``.
    * ``parent_conv_id``: ``conv_id`` of the opening without the last turn (null for the empty one)
    * ``n_children``, ``n_leaves``: openings one turn longer; openings at or below it that nothing continues
    * ``saved_bytes``: text saved at and below it if every opening's last turn is kept only once

    Each opening belongs to its smallest conversation, which thus owns the end of its own path. Sums over
    distinct openings are sums over these ends, so they take one pass whatever the depth. ``paths``
    should be a stored table, as it is read twice. ``batch`` turns are inserted into one trie, which bounds
    memory and does not change the result. Without conversations there are no rows.
    """
    spark = paths.sparkSession
    root = work_dir(spark, "trie")
    paths.mapInArrow(_insert(batch), "node binary, depth long, n_convs long, conv_id long, reach long, bytes long").groupBy("node").agg(
        F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max("reach").alias("reach"), F.sum("bytes").alias("bytes")).write.parquet(f"{root}/nodes")
    nodes = spark.read.parquet(f"{root}/nodes")
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("reach") == F.col("depth")).cast("long")).alias("leaf"))
    paths.join(owners, "conv_id").write.parquet(f"{root}/ends")
    ends = spark.read.parquet(f"{root}/ends")
    sums = ends.mapInArrow(_walk, "node binary, once long, leaves long, children long").groupBy("node").agg(
        F.sum("once").alias("once"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"))
    parents = ends.where("first > 0").select("conv_id", "first", F.expr("nodes[int(first) - 1]").alias("node")).join(
        nodes.select("node", F.col("conv_id").alias("above")), "node").drop("node")
    parent = F.when(F.col("depth") == F.col("first"), F.col("above")).when(F.col("depth") > 0, F.col("conv_id"))
    return nodes.join(sums, "node").join(parents, "conv_id", "left").select(
        "node", "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", (F.col("bytes") - F.col("once")).alias("saved_bytes"))


def _list(most: int):
    """Sorted ids of each node as comma-joined text, in parts of at most ``most`` ids."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size, last, ids = [], 0, None, []
        for batch in batches:
            for node, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if ids and (node != last or len(ids) == most):
                    done.append((last, ids[0], ",".join(map(str, ids))))
                    size, ids = size + len(ids), []
                    if size >= most:
                        yield pa.record_batch(list(map(pa.array, zip(*done))), ["node", "start", "ids"])
                        done, size = [], 0
                last = node
                ids.append(conv_id)
        if ids:
            yield pa.record_batch(list(map(pa.array, zip(*done, (last, ids[0], ",".join(map(str, ids)))))), ["node", "start", "ids"])

    return listed


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == last:
                digest.update(b",")
            else:
                done += [(last, digest.hexdigest())] if digest else []
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.record_batch(list(map(pa.array, zip(*done))), ["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([[last], [digest.hexdigest()]], ["node", "ends_sha256"])


def end_digests(paths: DataFrame, listed: int = LISTED) -> DataFrame:
    """``node`` and ``ends_sha256`` of openings that are whole conversations.

    The digest is over the ids of these conversations, ascending and comma-joined. However many copies a
    conversation has, tasks list their ids in parts of at most ``listed``, and one task digests the parts as they come.
    """
    ends = paths.select(F.element_at("nodes", -1).alias("node"), "conv_id")
    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_list(listed), "node binary, start long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "start").mapInArrow(_digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, batch: int = BATCH, listed: int = LISTED) -> DataFrame:
    """``prefix_trie`` of the given turns, with ``ends_sha256`` (that of an empty list where no conversation ends)."""
    spark = turns.sparkSession
    path = work_dir(spark, "paths")
    conversation_paths(turns, conversations).write.parquet(path)
    paths = spark.read.parquet(path)
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return prefix_trie(paths, batch).join(end_digests(paths, listed), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), ends.alias("ends_sha256"))
