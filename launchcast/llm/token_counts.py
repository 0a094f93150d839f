"""Token counts of texts under a byte-level byte-pair vocabulary, without encoding them.

The number of tokens of a word is its number of bytes less the merges that apply, so only
merges are counted and no token ids are produced.
"""

from __future__ import annotations

import os

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.byte_pairs import Vocabulary, WordCache, merge_pairs
from launchcast.sources.tables import read_table

#: How the vocabulary splits a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Counts tokens of single texts; special strings inside a text count as one token each."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._prepare()

    def _prepare(self) -> None:
        self.words = regex.compile(WORDS)
        self.counts = WordCache(self.count_word)
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __getstate__(self):
        return self.vocabulary

    def __setstate__(self, vocabulary):
        self.vocabulary = vocabulary
        self._prepare()

    def count_word(self, word: str) -> int:
        symbols = self.vocabulary.symbols(word)
        return len(symbols) - merge_pairs(symbols, self.vocabulary.merges)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        found = (word for part in parts for word in self.words.findall(part))
        return len(parts) - 1 + sum(map(self.counts.__getitem__, found))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text``; null and empty texts have none.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` readable by the session;
    it is broadcast, so executors need no copy of it.
    """
    counter = spark.sparkContext.broadcast(TokenCounter(vocabulary))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter.value.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Size of every document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    One row per input row, repeated rows included. A null text is an empty one. Other
    columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(docs.sparkSession, F.col("text"), vocabulary).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_counts_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all stored documents; ``vocabulary`` defaults to the 50k one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
