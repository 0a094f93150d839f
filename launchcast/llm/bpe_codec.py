"""Byte-pair encoding of documents to token ids, and decoding of ids back to text.

Words are merged with a queue of merge ranks over a linked list of symbols; decoding
concatenates vocabulary strings.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcast.llm.byte_pairs import Vocabulary, WordCache, merge_pairs
from launchcast.sources.tables import read_table

#: How the vocabulary picks words from a normalised text; white space between them is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class Codec:
    """Encodes and decodes single texts with a lower-casing vocabulary with word ends."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._prepare()

    def _prepare(self) -> None:
        self.words = regex.compile(WORDS)
        self.packed = WordCache(self.pack_word)
        special = self.vocabulary.special
        self.special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        size = 1 + max([*self.vocabulary.ids.values(), *special.values()])
        self.strings = [""] * size
        for string, i in (self.vocabulary.ids | special).items():
            self.strings[i] = string

    def __getstate__(self):
        return self.vocabulary

    def __setstate__(self, vocabulary):
        self.vocabulary = vocabulary
        self._prepare()

    def pack_word(self, word: str) -> bytes:
        symbols = self.vocabulary.symbols(word)
        merge_pairs(symbols, self.vocabulary.merges)
        ids = [i for i in symbols if i >= 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.special:
            return b"".join(map(self.packed.__getitem__, self.words.findall(normalise(text))))
        out = []
        for k, part in enumerate(self.special.split(text)):
            if k % 2:
                out.append(struct.pack("<I", self.vocabulary.special[part]))
            else:
                out.extend(map(self.packed.__getitem__, self.words.findall(normalise(part))))
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """Vocabulary strings of the packed ids, separated by single spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def normalise(text: str) -> str:
    """Canonical composition, then lower case letter by letter (no special final sigma)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _code(codec, rows: int = 500):
    """Adds ids, their number and the decoded text, a few rows at a time to bound memory."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = [codec.value.encode(text.as_py()) for text in part.column("text")]
                yield (part.append_column("token_ids", pa.array(ids, pa.binary()))
                       .append_column("n_tokens", pa.array([len(i) // 4 for i in ids], pa.int64()))
                       .append_column("decoded", pa.array([codec.value.decode(i) for i in ids], pa.string())))

    return code


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids`` (packed, little-endian 32-bit), ``n_tokens`` and ``decoded``.

    ``vocabulary`` is the path of a ``tokenizer.json`` readable by the session; it is broadcast.
    ``decoded`` is the text as the vocabulary spells it. Rows and other columns stay as they
    are; a column of ``docs`` with one of the three names is replaced. A null or empty text has
    no tokens.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    kept = docs.drop("token_ids", "n_tokens", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.BinaryType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType())])
    return kept.mapInArrow(_code(codec), schema)


def encoding_digest(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode, decode and fingerprint every document, for comparing corpora across runs."""
    return encode_documents(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encoding_digest_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encoding digests of all stored documents; ``vocabulary`` defaults to the 49k one in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digest(read_table(spark, folder, "documents"), path)
