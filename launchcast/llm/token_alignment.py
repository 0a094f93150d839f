"""Alignment of the tokens that two vocabularies make of the same texts.

Two token sequences of one text are cut wherever a token of both ends at the same byte. Within
such a group every token is linked with the tokens of the other side whose bytes it overlaps.
Links are counted over the corpus, which shows the usual counterpart of each token, for example
to carry embeddings over to a new vocabulary.

Both tokenizers work word by word, so words are aligned once and texts are put together from them.
Documents are handled in blocks. A block keeps its words and their links as numbers; only
each block's distinct links are exchanged, never a row for every token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchcast.llm.byte_pairs import byte_characters
from launchcast.llm.token_counts import WORDS as SPLIT
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

#: Words with the white space before them. No vocabulary joins a word to a space or line feed after it.
WORDS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+\Z")
#: Bytes of text in a block, and words whose alignment a Python worker remembers.
BLOCK, REMEMBERED = 1_000_000, 100_000
#: A link is stored as one number: the first id times this, plus the second.
SIDE = 1 << 32


def _expand(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start[i] .. start[i] + size[i] - 1, one range after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _sum_runs(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes; an empty run gives 0."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    end = np.cumsum(size)
    return total[end] - total[end - size]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.astype("<i4").tobytes(), 1)


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i4").astype(np.int64)


def common_cuts(first: Iterable[int], second: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut both sequences: after these many tokens of each, the same bytes are covered.

    ``first`` and ``second`` are the tokens' lengths in bytes.
    """
    after_first = dict(zip(accumulate(first), count(1)))
    after_second = dict(zip(accumulate(second), count(1)))
    ends = sorted(after_first.keys() & after_second.keys())
    return tuple(np.fromiter(map(after.__getitem__, ends), np.int64, len(ends)) for after in (after_first, after_second))


def overlaps(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions whose bytes overlap, of two token slices that cover the same bytes."""
    i = j = 0
    end, other = first[0], second[0]
    pairs = [(0, 0)]
    while end != other:
        if end < other:
            i += 1
            end += first[i]
        else:
            j += 1
            other += second[j]
        pairs.append((i, j))
    return pairs


def group_links(first: np.ndarray, second: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all linked tokens, group by group.

    In a group with one token on a side, that token has a link with each of the other side.
    """
    (i, n), (j, m) = ((np.r_[0, cut[:-1]], np.diff(cut, prepend=0)) for cut in cuts)
    size = n + m - 1
    within = _expand(np.zeros_like(size), size)
    a, b = np.repeat(i, size) + within * np.repeat(n > 1, size), np.repeat(j, size) + within * np.repeat(m > 1, size)
    start = np.cumsum(size) - size
    for k in np.flatnonzero((n > 1) & (m > 1)).tolist():
        pairs = np.array(overlaps(first[i[k]:i[k] + n[k]].tolist(), second[j[k]:j[k] + m[k]].tolist()))
        a[start[k]:start[k] + size[k]], b[start[k]:start[k] + size[k]] = i[k] + pairs[:, 0], j[k] + pairs[:, 1]
    return a, b


class Aligner:
    """Aligns words under a byte-level vocabulary and a sentence-piece model."""

    def __init__(self, vocabulary: str, model: bytes):
        self.stored = vocabulary, model
        stored = json.loads(vocabulary)
        special = {token["content"] for token in stored["added_tokens"]}
        values = {character: byte for byte, character in byte_characters().items()}
        ids = {bytes(values[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        # Ids follow the order of the merges, so they serve as merge ranks.
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_bytes = [b""] * (1 + max(ids.values()))
        for token, i in ids.items():
            self.first_bytes[i] = token
        self.second_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        # Each id as text, with what follows it inside a group and at the end of its side.
        self.first_text = np.array([[f"{i}{after}" for i in range(len(self.first_bytes))] for after in ",|"], object)
        self.second_text = np.array([[f"{i}{after}" for i in range(len(self.second_bytes))] for after in ",;"], object)
        self.first_size, self.second_size = (np.array(list(map(len, side))) for side in (self.first_bytes, self.second_bytes))
        self.known: dict[str, tuple | None] = {}

    def __reduce__(self):
        return Aligner, self.stored

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each word under both vocabularies."""
        first = list(map(self.first.encode_ordinary, words))
        # The line feed keeps the model from adding a space to the word; its pieces are the first two.
        return first, [ids[2:] for ids in self.second.encode(["\n" + word for word in words], num_threads=1)]

    def unaltered(self, words: list[str], first: list[list[int]], second: list[list[int]]) -> bool:
        """Whether the tokens of both sides spell each of the words."""
        ends = np.cumsum([len(word.encode()) for word in words])
        spelt = "".join(words).encode()
        for side, strings, size in ((first, self.first_bytes, self.first_size), (second, self.second_bytes, self.second_size)):
            ids = list(chain.from_iterable(side))
            if b"".join(map(strings.__getitem__, ids)) != spelt:
                return False
            if not np.array_equal(np.cumsum(_sum_runs(size[np.array(ids, np.int64)], np.array(list(map(len, side)), np.int64))), ends):
                return False
        return True

    def align(self, words: list[str]) -> dict[str, tuple | None]:
        """For each word its token counts, number of groups, groups as text, and links (8 bytes each).

        None stands for a word that one of the vocabularies alters.
        """
        first, second = self.encode(words)
        if not self.unaltered(words, first, second):
            same = [word for word, a, b in zip(words, first, second) if self.unaltered([word], [a], [b])]
            return dict.fromkeys(words) | (self.align(same) if same else {})
        # Words are aligned end to end, as one text: both sides end together after each of them.
        n_a, n_b = (np.cumsum(list(map(len, side))) for side in (first, second))
        a, b = (np.array(list(chain.from_iterable(side)), np.int64) for side in (first, second))
        lengths = self.first_size[a], self.second_size[b]
        cuts = common_cuts(*(side.tolist() for side in lengths))
        i, j = group_links(*lengths, cuts)
        links = (a[i] * SIDE + b[j]).tobytes()
        # A group's tokens stand one side after the other, followed by a comma or what ends the side.
        text = np.empty(len(a) + len(b), object)
        for ids, cut, other, strings in ((a, cuts[0], np.r_[0, cuts[1]], self.first_text), (b, cuts[1], cuts[0], self.second_text)):
            last = np.zeros(len(ids), np.int64)
            last[cut - 1] = 1
            text[np.arange(len(ids)) + other[np.cumsum(last) - last]] = strings[last, ids]
        text = text.tolist()
        groups = np.searchsorted(cuts[0], n_a, side="right")
        ends = zip(*(x.tolist() for x in (n_a, n_b, groups)))
        i = j = k = 0
        found = {}
        for word, (x, y, z) in zip(words, ends):
            found[word] = x - i, y - j, z - k, "".join(text[i + j:x + y]), links[8 * (i + j - k):8 * (x + y - z)]
            i, j, k = x, y, z
        return found

    def words(self, words: list[str]) -> list[tuple | None]:
        """``align`` for many words, most of which were seen before."""
        known = self.known
        new = [word for word in words if word not in known]
        found = self.align(new) if new else {}
        aligned = [known[word] if word in known else found[word] for word in words]
        known.update((word, found[word]) for word in new[:max(0, REMEMBERED - len(known))])
        return aligned


BLOCK_TYPE = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())), ("sizes", pa.binary()), ("words", pa.binary()),
    ("word_sizes", pa.binary()), ("word_links", pa.binary()), ("link", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))])
BLOCK_SCHEMA = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
                "sizes binary, words binary, word_sizes binary, word_links binary, link array<long>, docs array<long>")


def align_block(aligner: Aligner, number: int, doc_ids: list, texts: list[str | None]) -> dict[str, list]:
    """One row of BLOCK_TYPE: results per document, and what is needed to weigh its links later."""
    place: defaultdict[str, int] = defaultdict(count().__next__)
    split = [list(map(place.__getitem__, WORDS.findall(" " + text))) if text else [] for text in texts]
    aligned = aligner.words(list(place))
    broken = {i for i, found in enumerate(aligned) if found is None}
    if broken:
        split = [words if broken.isdisjoint(words) else [] for words in split]
    n_a, n_b, n_groups, groups, links = zip(*(found or (0, 0, 0, "", b"") for found in aligned)) if aligned else ([],) * 5
    size = np.array(list(map(len, split)), np.int64)
    words = np.array(list(chain.from_iterable(split)), np.int64)
    link_size = np.array(list(map(len, links)), np.int64) // 8
    link, of = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
    # Every distinct word of a document once, then every distinct link of these once.
    doc, word = np.divmod(_distinct(np.repeat(np.arange(len(size)), size) * (len(place) + 1) + words), len(place) + 1)
    held = _distinct(np.repeat(doc, link_size[word]) * (len(link) + 1) + of[_expand((np.cumsum(link_size) - link_size)[word], link_size[word])])
    per_doc = lambda values: _sum_runs(np.array(values, np.int64)[words], size).tolist()
    digest = lambda each: hashlib.sha256("".join([groups[word] for word in each])[:-1].encode()).hexdigest() if each else ""
    return {
        "block": [number], "doc_id": [doc_ids], "n_a": [per_doc(n_a)], "n_b": [per_doc(n_b)], "n_groups": [per_doc(n_groups)],
        "groups_sha256": [list(map(digest, split))], "sizes": [_packed(size)], "words": [_packed(words)],
        "word_sizes": [_packed(link_size)], "word_links": [_packed(of)], "link": [link],
        "docs": [np.bincount(held % (len(link) + 1), minlength=len(link))]}


def _blocks(aligner):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId() << 32, 0
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                doc_ids.append(doc_id)
                texts.append(text)
                size += len(text or "") + 100
                if size >= BLOCK:
                    yield pa.record_batch(align_block(aligner.value, task + made, doc_ids, texts), BLOCK_TYPE)
                    doc_ids, texts, size, made = [], [], 0, made + 1
        if doc_ids:
            yield pa.record_batch(align_block(aligner.value, task + made, doc_ids, texts), BLOCK_TYPE)

    return blocks


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums what the corpus says about each document's links."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            told = row.column("told")[0].values.flatten()
            order = np.argsort(told[0].to_numpy())
            size, words, word_sizes, of = (_unpacked(row.column(name)[0].as_buffer()) for name in ("sizes", "words", "word_sizes", "word_links"))
            n_best, count_sum = (
                _sum_runs(_sum_runs(values.to_numpy()[order][of], word_sizes)[words], size) for values in (told[2], told[1]))
            n_a, n_b, n_groups = (row.column(name)[0].values for name in ("n_a", "n_b", "n_groups"))
            n_links = np.array(n_a) + np.array(n_b) - np.array(n_groups)  # each further token of a group adds one link
            yield pa.record_batch({
                "doc_id": row.column("doc_id")[0].values, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                "n_best": n_best, "count_sum": count_sum, "groups_sha256": row.column("groups_sha256")[0].values})


def link_counts(blocks: DataFrame) -> DataFrame:
    """``link``, ``n`` documents that hold it, and ``best``: 1 if no other link of its first token has more."""
    found = blocks.select(F.explode(F.arrays_zip("link", "docs")).alias("one")).groupBy("one.link").agg(F.sum("one.docs").alias("n"))
    first = Window.partitionBy(F.shiftright("link", 32))
    return found.withColumn("best", (F.col("n") == F.max("n").over(first)).cast("long"))


def align_tokens(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Per document, how its tokens under two vocabularies (A and B) correspond.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` and ``model`` that of a sentence-piece
    model; both are broadcast, so executors need no copy. A encodes the text after a space, since B adds one.
    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links that
    are the most widespread of their A token, ties included), ``count_sum`` (documents that hold
    each link, summed) and ``groups_sha256``, a digest of the groups in order. Null and empty
    texts, and texts that either vocabulary alters, have no tokens: zeros and an empty digest. Every
    input row is a document of its own, also where ids repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as first, open(model, "rb") as second:
        aligner = spark.sparkContext.broadcast(Aligner(first.read(), second.read()))
    path = work_dir(spark, "alignment")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_blocks(aligner), BLOCK_SCHEMA).write.parquet(path)
    blocks = spark.read.parquet(path)
    told = (
        blocks.select("block", F.posexplode("link").alias("at", "link")).join(link_counts(blocks), "link")
        .groupBy("block").agg(F.collect_list(F.struct("at", "n", "best")).alias("told")))
    none = F.array().cast("array<struct<at:int,n:long,best:long>>")
    weighed = blocks.drop("link", "docs").join(told, "block", "left").withColumn("told", F.coalesce("told", none))
    return weighed.mapInArrow(
        _weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def token_alignment_job(spark: SparkSession, folder: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Alignment of all stored documents under the 50k byte-level and the 32k sentence-piece vocabulary."""
    files = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
