"""Finds benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.postings import Segment, build_index, read_segments, text_words
from launchcast.sources.tables import read_table

#: A word: letters and digits of ASCII, and all characters beyond it.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items (id, words) in blocks of about ``block_words`` words; at least one block."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if words := text_words(row.text):
            block.append((row.item_id, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def item_hits(segment: Segment, words: list[bytes], window: int) -> np.ndarray:
    """First positions, with repeats, of all windows of an item that occur in the segment."""
    window = min(window, len(words))
    missing = np.cumsum([0, *(word not in segment.places for word in words)])
    whole = np.flatnonzero(missing[window:] == missing[:-window])
    return np.concatenate([segment.positions[:0], *(segment.phrase(words[i:i + window]) for i in whole)])


def _contamination(blocks, window: int):
    """A row per document: its number of words, and per item the stretches of hit words."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, doc_ids, segment in read_segments(batches):
            hits: list[list[dict]] = [[] for _ in doc_ids]
            for item_id, words in blocks.value:
                found = np.unique(item_hits(segment, words, window))
                if not len(found):
                    continue
                size = min(window, len(words))
                apart = np.flatnonzero(np.diff(found) > size)
                firsts, lasts = found[np.r_[0, apart + 1]], found[np.r_[apart, len(found) - 1]] + size - 1
                for doc, first, last in zip(segment.document(firsts), firsts, lasts):
                    start = segment.starts[doc]
                    hits[doc].append({"item_id": item_id, "first": first - start, "last": last - start})
            yield pa.record_batch({
                "segment": [name] * len(doc_ids), "place": pa.array(range(len(doc_ids)), pa.int32()),
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_words": pa.array(np.diff(segment.starts) - 1, pa.int64()), "hits": pa.array(hits, kind)})

    return find


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 500_000) -> DataFrame:
    """Benchmark passages in each document: ``doc_id``, ``n_words`` and ``hits``.

    ``hits`` lists, per item, the stretches of document words (``first`` to ``last``) covered by
    occurrences of ``window`` consecutive item words; an item of fewer words counts whole, one
    without words never. One row per document row, also for repeated rows and null texts.
    The benchmark is searched in blocks of ``block_words`` words, so it may have any size.
    """
    index = build_index(docs)
    context = docs.sparkSession.sparkContext
    schema = "segment string, place int, doc_id long, n_words long, hits array<struct<item_id: long, first: int, last: int>>"
    found = None
    for block in benchmark_blocks(benchmark, block_words):
        part = index.mapInArrow(_contamination(context.broadcast(block), window), schema)
        found = part if found is None else found.union(part)
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits")
    ).drop("segment", "place")


def telling_items(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Items of at least ``window`` words. Shorter ones, such as a lone name, occur in texts by chance."""
    return benchmark.where(F.regexp_count("text", F.lit(WORD)) >= window)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document a benchmark covers.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items``,
    ``items_sha256`` (of the sorted item ids joined by commas) and ``contaminated``. Items are told
    apart by ``item_id``; one without an id counts as an item but has no place in the digest.
    """
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end")),
        lambda done, h: F.struct(
            (done["n"] + F.greatest(F.lit(0), h["last"] - F.greatest(done["end"], h["first"] - 1))).alias("n"),
            F.greatest(done["end"], h["last"]).alias("end")),
        lambda done: done["n"])
    items = F.array_distinct(F.transform("hits", lambda h: h["item_id"]))
    return (
        find_contamination(docs, benchmark, window)
        .select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items"))
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",").cast("binary"), 256).alias("items_sha256"),
                (F.col("n_hit") > 0).alias("contaminated"))
    )


def contamination_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of all stored documents by the stored benchmark."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
