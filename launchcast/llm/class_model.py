"""Perplexity of documents under a class-based bigram model.

A word's probability is that of its class after the previous word's class, times the word's
share of its class. The most frequent words, and all others pooled by their last two bytes, are
clustered by exchange: each is moved to the class that raises the likelihood of the training
text most. Then every other word gets a class of its own by the same measure, from all places
where it occurs; the pools only stand for its rarer neighbours there, and for unseen words.

Words, counts and classes of the whole training text stay in a table. Its frequent head, of bounded
size, is broadcast for scoring; only the rarer words of each document are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchcast.session import work_dir
from launchcast.sources.tables import read_table

#: The end of a text counts as a token; no word is empty.
END = b""
#: Added to every count, also that of one unseen word per vocabulary.
PRIOR = 0.1


def text_tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def _count_words(bound: int = 300_000):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text_tokens(text.as_py()))
                if len(counts) > bound:
                    yield _rows(counts)
                    counts.clear()
        yield _rows(counts)

    return count


def _rows(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})


class Items:
    """What is clustered: the end of text, frequent words, endings of other words, and the rest."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        self.words = {word: i for i, word in enumerate(dict.fromkeys([END, *words]))}
        self.endings = {ending: i + len(self.words) for i, ending in enumerate(endings)}
        self.size = len(self.words) + len(self.endings) + 1

    def of(self, word: bytes) -> int:
        known = self.words.get(word)
        return self.endings.get(word[-2:], self.size - 1) if known is None else known


def _count_pairs(items):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from launchcast.llm.byte_pairs import WordCache

        number, size = WordCache(items.value.of), items.value.size
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            tokens = [END]
            for text in batch.column(0):
                tokens += text_tokens(text.as_py())
                if len(tokens) > 500_000:
                    _add_pairs(pairs, tokens, number, size)
                    tokens = [END]
            _add_pairs(pairs, tokens, number, size)
        seen = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": seen, "n": pairs[seen]})

    return count


def _add_pairs(pairs: np.ndarray, tokens: list[bytes], number, size: int) -> None:
    of = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
    pairs += np.bincount(of[:-1] * size + of[1:], minlength=len(pairs))


def exchange_clusters(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each item, given how often item b follows item a in ``pairs[a, b]``.

    The most frequent items start in classes of their own, all others in the last. In each round every item, most frequent first, moves
    to the class with the highest likelihood of the text; rounds end when none moves.
    """
    log = lambda x: x * np.log(np.maximum(x, 1))
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.minimum(np.arange(len(pairs)), classes - 1)
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member  # counts of each class after and before an item
    joint = member.T @ after
    least = 1e-9 * max(pairs.sum(), 1)  # smaller gains can be rounding errors, which would never end
    moved = True
    while moved:
        moved = False
        for item in order:
            old, twice = of[item], pairs[item, item]
            right, left = after[item].copy(), before[item].copy()
            right[old] -= twice
            left[old] -= twice
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= twice
            gain = (log(joint + right) - log(joint)).sum(axis=1) + (log(joint.T + left) - log(joint.T)).sum(axis=1)
            own = np.diagonal(joint)
            gain += log(own + right + left + twice) - log(own + right) - log(own + left) + log(own)
            for total, more in ((joint.sum(axis=1) + left, right.sum() + twice), (joint.sum(axis=0) + right, left.sum() + twice)):
                gain -= log(total + more) - log(total)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                new = old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += twice
            if new != old:
                moved = True
                of[item] = new
                for table, column in ((after, pairs[:, item]), (before, pairs[item])):
                    table[:, old] -= column
                    table[:, new] += column
    return of


def class_steps(joint: np.ndarray) -> np.ndarray:
    """Probability of each class after each other, smoothed by how frequent it is, from counts of class pairs."""
    tokens = joint.sum(axis=0)
    share = (tokens + 1) / (tokens.sum() + len(tokens))
    return (joint + share) / (joint.sum(axis=1, keepdims=True) + 1)


class Clusters:
    """Classes of the clustered items, and what each neighbour of a word says for each class."""

    def __init__(self, items: Items, pairs: np.ndarray, classes: int):
        self.items, self.classes = items, classes
        self.of = exchange_clusters(pairs, classes).astype(np.uint8)
        member = np.eye(classes)[self.of]
        joint = member.T @ pairs @ member
        step = np.log(class_steps(joint))
        self.evidence = np.concatenate([step - np.log(joint.sum(axis=0) + 1), step.T])  # of the word before, of the word after

    def best(self, neighbours: list[bytes]) -> np.ndarray:
        """The likeliest class of each word, given the classes before and after it at each of its places."""
        row = np.repeat(np.arange(len(neighbours)), [len(n) for n in neighbours])
        seen = np.frombuffer(b"".join(neighbours), np.uint8).reshape(-1, 2) + np.array([0, self.classes])
        width = 2 * self.classes
        counts = np.bincount(row * width + seen.ravel(), minlength=len(neighbours) * width)
        return (counts.reshape(-1, width) @ self.evidence).argmax(axis=1)


def _find_neighbours(clusters, bound: int = 1_000_000):
    """Counts of words, with the classes before and after each place of those not clustered yet."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from launchcast.llm.byte_pairs import WordCache

        items, of = clusters.value.items, clusters.value.of
        number, clustered = WordCache(items.of), list(items.words)

        def rows(tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
            item = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
            n = np.bincount(item[1:], minlength=items.size)[:len(clustered)]
            yield pa.record_batch({"word": pa.array(clustered, pa.binary()), "n": n, "neighbours": pa.array([b""] * len(n), pa.binary())})
            at = np.flatnonzero(item >= len(clustered))
            first: dict[bytes, int] = {}  # words in the order of their first places
            place = np.fromiter(map(first.setdefault, map(tokens.__getitem__, at.tolist()), range(len(at))), np.int64, len(at))
            at = at[np.argsort(place, kind="stable")]
            n = np.bincount(place, minlength=len(at))
            n = n[n > 0]
            beside = np.stack([of[item[at - 1]], of[item[at + 1]]], axis=1).tobytes()
            ends = (2 * np.cumsum(n)).tolist()
            yield pa.record_batch({"word": pa.array(first, pa.binary()), "n": n,
                                   "neighbours": pa.array([beside[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})

        tokens = [END]
        for batch in batches:
            for text in batch.column(0):
                tokens += text_tokens(text.as_py())
                if len(tokens) > bound:
                    yield from rows(tokens)
                    tokens = [END]
        yield from rows(tokens)

    return find


def _choose_classes(clusters):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, of = clusters.value.items, clusters.value.of
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                words = part.column("word").to_pylist()
                chosen = clusters.value.best(part.column("neighbours").to_pylist())
                classes = [of[items.words[word]] if word in items.words else c for word, c in zip(words, chosen)]
                yield pa.record_batch({"word": part.column("word"), "n": part.column("n"), "class": pa.array(classes, pa.int32())})

    return choose


def classify_words(training: DataFrame, clusters) -> DataFrame:
    """Every word of the training texts with its count ``n`` and its ``class``; ``clusters`` is broadcast."""
    found = training.mapInArrow(_find_neighbours(clusters), "word binary, n long, neighbours binary")
    # Few words repeat within a task's rows, so they are brought together before they are aggregated.
    words = found.repartition("word").groupBy("word").agg(F.sum("n").alias("n"), F.listagg("neighbours").alias("neighbours")).where("n > 0")
    return words.mapInArrow(_choose_classes(clusters), "word binary, n long, class int")


class Head:
    """Classes and log counts of the most frequent words; other words have the class of their ending."""

    def __init__(self, clusters: Clusters, rows: list):
        self.items, self.of = clusters.items, clusters.of
        self.place = {bytes(r.word): i for i, r in enumerate(rows)}
        self.classes = np.array([r["class"] for r in rows], np.uint8)
        self.logs = np.log10(np.array([r.n for r in rows], float) + PRIOR)

    def measure(self, text: str | None) -> tuple[int, float, bytes, np.ndarray, list[bytes]]:
        """Number of tokens, log counts of those in the head, classes of all, and places and words of the others."""
        tokens = text_tokens(text)
        place = np.fromiter(map(self.place.get, tokens, repeat(-1)), np.int64, len(tokens))
        known, others = place[place >= 0], np.flatnonzero(place < 0)
        words = [tokens[i] for i in others]
        classes = np.empty(len(tokens), np.uint8)
        classes[place >= 0] = self.classes[known]
        classes[others] = [self.of[self.items.of(word)] for word in words]
        return len(tokens), self.logs[known].sum(), classes.tobytes(), others, words


def _measure(head):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                n, counts, classes, places, words = zip(*(head.value.measure(text.as_py()) for text in part.column("text")))
                yield pa.record_batch({
                    "row": pa.array(range(row, row + len(n)), pa.int64()), "doc_id": part.column("doc_id"), "n_tokens": n,
                    "head_counts": counts, "classes": pa.array(classes, pa.binary()),
                    "places": pa.array(places, pa.list_(pa.int32())), "words": pa.array(words, pa.list_(pa.binary()))})
                row += len(n)

    return measure


@F.pandas_udf(T.BinaryType())
def _with_found(classes: pd.Series, places: pd.Series, found: pd.Series) -> pd.Series:
    """The classes of a text, with those found for its rarer words put in their places."""
    def put(own, at, new):
        if at is None:
            return own
        whole = np.frombuffer(own, np.uint8).copy()
        whole[at] = new
        return whole.tobytes()

    return pd.Series([put(*row) for row in zip(classes, places, found)], dtype=object)


def _after(classes: bytes, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Class before each token of a text, and its own; the end of another text stands before the first."""
    own = np.frombuffer(classes, np.uint8).astype(np.int64)
    return np.r_[end, own[:-1]], own


def _count_steps(classes: int, end: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(classes**2, np.int64)
        for batch in batches:
            for text in batch.column(0):
                before, own = _after(text.as_py(), end)
                pairs += np.bincount(before * classes + own, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.record_batch({"pair": seen, "n": pairs[seen]})

    return count


def _frequent(vocabulary: DataFrame, bound: int) -> list:
    """The rows of the most frequent words, at most ``bound``, down to one level of counts."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(vocabulary.groupBy(level.alias("level")).count().collect(), reverse=True)
    total = np.cumsum([s[1] for s in sizes])
    kept = [s.level for s, t in zip(sizes, total) if t <= bound]
    return vocabulary.where(level >= min(kept)).collect() if kept else []


def _pair_counts(counted: DataFrame, size: int) -> np.ndarray:
    pairs = np.zeros(size**2)
    for r in counted.groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[r.pair] = r.n
    return pairs.reshape(size, size)


def held_out(folds: int = 10, fold: int = 0) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def score_documents(docs: DataFrame, classes: int = 64, words: int = 600, endings: int = 400, head: int = 200_000) -> DataFrame:
    """Log10 probability of every text under a class-based model of the other documents.

    Learns from the documents that are not held out. Returns per document ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone), ``score`` and ``perplexity`` per token.
    There are at most 256 ``classes``. ``words`` and ``endings`` bound what is clustered by exchange, ``head`` what is
    broadcast; neither bounds the words that are counted and get a class of their own. A null text is an empty one and has one
    token, its end. One row per input row; a row without ``doc_id`` is scored but not learned from. Other columns are ignored.
    """
    spark = docs.sparkSession
    context, root = spark.sparkContext, work_dir(spark, "class_model")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    training = docs.where(~held_out()).select("text")
    counted = stored(training.mapInArrow(_count_words(), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "counted")
    ending = F.when(F.octet_length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word"))
    common = counted.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(endings)
    single = counted.orderBy(F.desc("n"), "word").limit(words)
    items = Items([bytes(r.word) for r in single.collect()], [bytes(r.ending) for r in common.collect()])
    pairs = _pair_counts(training.mapInArrow(_count_pairs(context.broadcast(items)), "pair long, n long"), items.size)
    clusters = Clusters(items, pairs, classes)
    end = int(clusters.of[items.of(END)])

    vocabulary = stored(classify_words(training, context.broadcast(clusters)), "vocabulary")
    tokens, types = np.zeros(classes), np.zeros(classes)
    for r in vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        tokens[r["class"]], types[r["class"]] = r.n, r.types
    shared = context.broadcast(Head(clusters, _frequent(vocabulary, head)))
    measured = stored(docs.select("doc_id", "text").mapInArrow(_measure(shared), (
        "row long, doc_id long, n_tokens long, head_counts double, classes binary, places array<int>, words array<binary>")), "measured")
    found = (
        measured.select("row", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("words").alias("word"))))
        .join(vocabulary, "word").groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + PRIOR)).alias("counts"), F.collect_list(F.struct("place", "class")).alias("found"))
    )
    rare = F.size("words")
    known = F.coalesce(F.size("found"), F.lit(0))
    placed = stored(measured.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - rare + known).alias("n_known"),
        (F.col("head_counts") + F.coalesce("counts", F.lit(0.0)) + (rare - known) * F.log10(F.lit(PRIOR))).alias("counts"),
        _with_found("classes", "found.place", "found.class").alias("classes")), "placed")

    joint = _pair_counts(placed.where(~held_out()).select("classes").mapInArrow(_count_steps(classes, end), "pair long, n long"), classes)
    step = context.broadcast(np.log10(class_steps(joint)) - np.log10(tokens + PRIOR * (types + 1)))

    @F.pandas_udf("double")
    def steps(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: step.value[_after(text, end)].sum()).astype(float)

    total = float(tokens.sum())
    base = F.col("counts") - F.col("n_tokens") * float(np.log10(total + PRIOR * (types.sum() + 1)))
    return (
        placed.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                      F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"),
                      (F.col("counts") + steps("classes")).alias("score"))
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model scores of all stored documents."""
    return score_documents(read_table(spark, folder, "documents"))
