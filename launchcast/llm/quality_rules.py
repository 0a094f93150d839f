"""Document quality rules whose thresholds follow the documents.

What is normal differs by language and source, so no cutoff suits all. Each measure of each
(language, source) group is summarised in a quantile sketch; a document fails a rule when it lies
far outside the middle half of its own group. Sketches merge: those of earlier crawls can be stored
and added to those of new documents, without reading the old texts again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcast.session import work_dir
from launchcast.sources.tables import read_table

SPACE = " \t\n\v\f\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: Documents with fewer words, or a larger share of words in repeated phrases, fail without a comparison.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: What is compared within a group, and the least distance between quartiles that is assumed: without it, a
#: single symbol would stand out wherever nearly all documents have none.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.3),
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeated_share": ("n_repeat_words / n_words", 0.1),
}
#: A document is an outlier beyond the quartiles by this many times their distance.
REACH = 4.0
#: Accuracy of the sketches: groups of up to this many documents have exact quartiles.
SKETCH_SIZE = 800


def repeated_words(words: list[str]) -> int:
    """Words inside windows of three words that occur more than once."""
    if len(words) < 4:
        return 0
    place: defaultdict[str, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(place) + ids[1:]
    if len(place) > 2_000_000:  # three word numbers no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(place) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    start = order[np.r_[False, same] | np.r_[same, False]]
    inside = np.zeros(len(words), bool)
    for step in range(3):
        inside[start + step] = True
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The numbers named in COUNTS for one text; a null text has none of anything."""
    words = WORDS.findall(text or "")
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated_words(words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([count_text(text.as_py()) for text in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
        for name, values in zip(COUNTS, counts.T):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of COUNTS, ``base_failed`` and the shares of MEASURES (null if ``base_failed``)."""
    docs = docs.drop(*COUNTS, "base_failed", *MEASURES)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.LongType()) for name in COUNTS)])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return docs.mapInArrow(_count, schema).withColumn("base_failed", failed).withColumns(
        {name: F.when(~F.col("base_failed"), F.expr(share)) for name, (share, _) in MEASURES.items()})


def sketch_measures(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` a quantile sketch of each measure, over documents that did not fail already."""
    return measured.where("NOT base_failed").groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(name, F.lit(SKETCH_SIZE)).alias(name) for name in MEASURES))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Sketches of several sets of documents as if they had been made from all of them."""
    return reduce(DataFrame.unionByName, sketches).groupBy("lang", "source").agg(
        *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES))


def thresholds(sketches: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` the columns ``<measure>_low`` and ``<measure>_high``."""
    columns = []
    for name, (_, least) in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(rank)) for rank in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(least))
        columns += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return sketches.select("lang", "source", *columns)


def judge(measured: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``measure``'s rows with ``kept``: whether a document lies inside all thresholds of its language and source.

    ``earlier`` are stored sketches that count towards the thresholds. Documents without language or
    source form groups of their own.
    """
    spark, path = measured.sparkSession, work_dir(measured.sparkSession, "quality")
    measured.drop("kept").write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    sketches = sketch_measures(measured)
    # Written, since sketches made anew for a lost task could differ slightly.
    thresholds(sketches if earlier is None else merge_sketches(sketches, earlier)).write.parquet(f"{path}/thresholds")
    limits = spark.read.parquet(f"{path}/thresholds")
    inside = reduce(lambda a, b: a & b, (measured[name].between(limits[f"{name}_low"], limits[f"{name}_high"]) for name in MEASURES))
    kept = ~measured["base_failed"] & F.coalesce(inside, F.lit(False))
    same = measured["lang"].eqNullSafe(limits["lang"]) & measured["source"].eqNullSafe(limits["source"])
    return measured.join(limits, same, "left").select(*map(measured.__getitem__, measured.columns), kept.alias("kept"))


def rate_documents(docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``docs`` with their counts, shares, ``base_failed`` and ``kept``; filter by ``kept`` to clean a corpus.

    All rows stay, repeated ones included. Columns of ``docs`` that have the name of a result are
    replaced. ``earlier`` is passed on to ``judge``.
    """
    return judge(measure(docs), earlier)


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document, without the texts."""
    return judge(measure(docs.select("doc_id", "lang", "source", "text")).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all stored documents."""
    return quality_report(read_table(spark, folder, "documents"))
