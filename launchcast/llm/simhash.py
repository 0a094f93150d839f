"""SimHash fingerprints of documents and groups of documents with close fingerprints.

Two fingerprints within ``distance`` bits agree on at least two of ``distance + 2`` blocks of
bits. Fingerprints are therefore dealt out by each pair of blocks; every such shard gets a
BK-tree, whose children are keyed by their distance to the parent, and a search follows
only edges within the radius. Shards hold few fingerprints however large the corpus, and
no fingerprint within reach is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.components import Labels, connected_components
from launchcast.llm.runs import whole_groups
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

SEED = 42
BITS = 64


def fingerprint(text: str, length: int) -> int:
    """Majority bits of the XXH64 values of the text's word shingles, as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer than
    ``length`` words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(length))) if len(words) >= length else [words]
    count = max(1, len(words) - length + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, count)
    ones = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, 1 + count // 50_000))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, length: int) -> Column:
    """64-bit fingerprint of ``text``; null counts as empty."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, length)).astype("int64")

    return compute(F.coalesce(text, F.lit("")))


class BKTrees:
    """One BK-tree for each group of distinct fingerprints, all built and searched together.

    Fingerprints are inserted level by level: those that reach a node at the same distance
    go to the same child, and the first of them becomes that child.
    """

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        """``groups`` is sorted; ``values`` holds the fingerprints as unsigned integers."""
        self.values = values
        first = np.r_[True, groups[1:] != groups[:-1]]
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        waiting, at = np.flatnonzero(~first), self.root[~first]
        slots, children = [], []
        while len(waiting):
            slot = at * (BITS + 1) + np.bitwise_count(values[waiting] ^ values[at])
            taken, leader, of = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(waiting[leader])
            rest = np.ones(len(waiting), bool)
            rest[leader] = False
            waiting, at = waiting[rest], waiting[leader][of][rest]
        order = np.argsort(slot := np.concatenate([*slots, np.empty(0, np.int64)]), kind="stable")
        self.slots = slot[order]
        self.children = np.concatenate([*children, np.empty(0, np.int64)]).astype(np.int64)[order]

    def near(self, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (asked item, item of its tree) within ``radius`` bits, found level by level."""
        query, node = asked, self.root[asked]
        while len(query):
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            hit = (distance <= radius) & (query != node)
            yield query[hit], node[hit]
            base = node * (BITS + 1)
            start = np.searchsorted(self.slots, base + np.maximum(distance - radius, 0))
            end = np.searchsorted(self.slots, base + np.minimum(distance + radius, BITS), side="right")
            count = end - start
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), self.children[np.repeat(start, count) + offset]


def _shard_links(distance: int, block: int = 2_000):
    """Links from each fingerprint to the smallest one of its group inside a shard."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard = table["shard"].to_numpy()
            same = shard[1:] == shard[:-1]
            shared = np.r_[False, same] | np.r_[same, False]
            if not shared.any():
                continue
            ids = table["first_doc"].to_numpy()[shared]
            trees = BKTrees(shard[shared], table["fp"].to_numpy()[shared].view(np.uint64))
            labels = Labels(len(ids))
            for start in range(0, len(ids), block):
                for a, b in trees.near(np.arange(start, min(start + block, len(ids))), distance):
                    labels.join(a, b)
            moved = np.flatnonzero(labels.low != np.arange(len(ids)))
            yield pa.record_batch({"a": ids[moved], "b": ids[labels.low[moved]]})

    return link


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct fingerprints ``fp`` with the id ``first_doc`` standing for each.
    Groups get a spanning set of links, not every pair.
    """
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(edges, edges[1:])]
    shards = [F.xxhash64(F.lit(k), *pair) for k, pair in enumerate(combinations(blocks, 2))]
    return (
        prints.select(F.explode(F.array(*shards)).alias("shard"), "fp", "first_doc")
        .repartition("shard").sortWithinPartitions("shard", "first_doc")
        .mapInArrow(_shard_links(distance), "a long, b long")
    )


def near_duplicates(docs: DataFrame, length: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. One row per input row:
    repeated rows repeat, null and wordless texts share fingerprint 0, and a row without
    ``doc_id`` gets the component of its fingerprint, if that has one. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "simhash")
    docs.select("doc_id", fingerprint_column(F.col("text"), length).alias("fp")).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    distinct = prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(close_fingerprints(distinct, distance))
    groups = distinct.join(components, F.col("first_doc") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
