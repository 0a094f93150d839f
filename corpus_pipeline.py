"""Cleans a document corpus for language-model training and encodes it, stage by stage.

Each stage works on everything the one before kept and is written to the shared work
folder, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.bpe_codec import encode_documents
from launchcast.llm.decontamination import contamination_report, telling_items
from launchcast.llm.language_id import UNDETERMINED, fit_classifier, language_column
from launchcast.llm.repeats import remove_repeats
from launchcast.llm.simhash import near_duplicates
from launchcast.session import work_dir
from launchcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language (null texts and texts without a letter); ``lang`` becomes the language found."""
    # Through a generator, so that the filter does not make Spark classify every text twice.
    found = F.inline(F.array(language_column(spark, F.col("text"), fit_classifier(docs)))).alias("_found", "_score")
    return docs.select("*", found).where(F.col("_found") != UNDETERMINED).withColumn("lang", F.col("_found")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    extra = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts long passages that an earlier document has, and drops documents left without text.

    Characters that a cut would split go too; ``n_chars`` follows the new text.
    """
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (
        remove_repeats(docs, characters=True).withColumn("text", text).where("n_removed = 0 OR trim(text) != ''")
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten words in a row of the stored benchmark; shorter items are no sign of a leak."""
    leaks = contamination_report(docs, telling_items(read_table(spark, folder, "benchmark"))).where("contaminated").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``decoded``, the text as the vocabulary spells it."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(docs, vocabulary)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made from the documents stored under ``folder``."""
    docs, root = read_table(spark, folder, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
