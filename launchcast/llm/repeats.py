"""Removal of long passages that repeat across a corpus, byte for byte.

Every string of ``LENGTH`` bytes is represented by one short gram inside it, picked by
content, so equal strings have equal grams. Stretches of text are dealt out by their gram:

* a stretch that occurs again as a whole is settled by a 128-bit digest of all its bytes,
* stretches that share a gram but differ, as at the edges of a copied passage, are parted by where their
  strings hold the gram. Strings of one part have most of their bytes in common: its core. Parts are
  dealt out by their cores, once for wide parts and once for narrow ones. Those whose core does not
  recur are dropped, and those that recur as a whole are settled as above,
* what remains are narrow parts with equal cores whose outermost bytes differ. Their suffixes are
  sorted, and the Burrows-Wheeler transform is extended backward breadth first: intervals of
  suffixes with a common prefix of one length give those of the next, until only suffixes with
  the minimum length in common stay together.

Different parts with one core of ``LENGTH`` - 1 bytes differ in a byte at either end, so there are at most 65,536
of them, however often the core occurs. No block to sort grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchcast.llm.runs import whole_groups
from launchcast.session import work_dir
from launchcast.sources.tables import read_table

#: Bytes that must repeat, and bytes of the gram that represents them.
LENGTH, GRAM = 100, 32
#: Strings in a wide and in a narrow part of a stretch.
WIDTHS = (10, 2)
#: Bytes handled at once when grams are picked.
PIECE = 1_000_000
_BYTE_VALUES = np.random.default_rng(2024).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.default_rng(7).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _doubled(values: np.ndarray, size: int, step: int) -> np.ndarray:
    """Fingerprints of strings twice as long, from those of strings of ``size`` bytes."""
    return values[:-size] * _FACTORS[step] + values[size:]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _digests(data: bytes, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """128-bit digests of parts of ``data``, two integers each."""
    ends = (first + length).tolist()
    return np.frombuffer(b"".join(blake2b(data[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), ends)), np.int64).reshape(-1, 2)


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``LENGTH`` bytes that share a representative gram.

    ``data`` holds texts end to end, ``starts`` their first bytes and the end. Returns for each
    run its first byte, its length in bytes, its gram, a digest of all its bytes and where the gram starts in it.
    """
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.reshape(0, 2), none
    with np.errstate(over="ignore"):
        prints, size, step = _BYTE_VALUES[data], 1, 0
        while size < GRAM:
            prints, size, step = _doubled(prints, size, step), 2 * size, step + 1
        grams = prints
        bits = np.uint64(len(data).bit_length())
        ranked = (grams ^ (grams >> np.uint64(31))) * _FACTORS[6] >> bits << bits | np.arange(len(grams), dtype=np.uint64)
        lowest = _window_minimum(ranked, LENGTH - GRAM + 1)
        inside = np.zeros(len(data) + 1, np.int64)
        long = np.diff(starts) >= LENGTH
        np.add.at(inside, starts[:-1][long], 1)
        np.add.at(inside, starts[1:][long] - LENGTH + 1, -1)
        at = np.flatnonzero(np.cumsum(inside)[:len(lowest)])
        if not len(at):
            return none, none, none, none.reshape(0, 2), none
        change = np.flatnonzero(np.diff(lowest[at])) + 1
        first, last = at[np.r_[0, change]], at[np.r_[change - 1, len(at) - 1]]
        length = last - first + LENGTH
        place = (lowest[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, length, grams[place].view(np.int64), _digests(data.tobytes(), first, length), place - first


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts, long texts piece by piece.

    Those that repeat one of the same piece are settled at once (``later``) and dealt out
    evenly, so a passage that most documents have does not gather in one task.
    """
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = text.as_buffer()
            for offset in range(0, max(1, data.size - LENGTH + 1), PIECE):
                part = data.slice(offset, min(PIECE + LENGTH - 1, data.size - offset))
                held.append((doc_id, offset, part))
                size += part.size
                if size >= PIECE:
                    yield _picked(held)
                    held, size = [], 0
    if held:
        yield _picked(held)


def _picked(held: list[tuple[int, int, pa.Buffer]]) -> pa.RecordBatch:
    doc_ids, offsets, parts = zip(*held)
    starts = np.cumsum([0, *(part.size for part in parts)])
    at, length, gram, whole, place = stretches(np.frombuffer(b"".join(parts), np.uint8), starts)
    of = np.searchsorted(starts, at, side="right") - 1
    return _dealt(np.array(doc_ids, np.int64)[of], at - starts[of] + np.array(offsets, np.int64)[of], length, gram, whole, place)


def _dealt(doc_id: np.ndarray, first: np.ndarray, length: np.ndarray, gram: np.ndarray, whole: np.ndarray,
           place: np.ndarray, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """Stretches with the key by which they are dealt out; those known to repeat are spread evenly."""
    high, low = whole.T
    order = np.lexsort((first, doc_id, low, high, gram))
    doc_id, first, length, gram, high, low, place = (column[order] for column in (doc_id, first, length, gram, high, low, place))
    later = _repeats_earlier(_leads(gram, high, low), doc_id, first)
    dealt = pa.record_batch({
        "gram": np.where(later, doc_id ^ order << 32, gram), "high": np.where(later, 0, high), "low": np.where(later, 0, low),
        "doc_id": doc_id, "first": first.astype(np.int32), "length": length.astype(np.int32), "place": place.astype(np.int32), "later": pa.array(later)})
    if texts is None:
        return dealt
    return dealt.append_column("bytes", pa.array([None if known else texts[i] for i, known in zip(order.tolist(), later.tolist())], pa.binary()))


def _leads(*keys: np.ndarray) -> np.ndarray:
    """Whether each of the sorted rows is the first with its keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def _repeats_earlier(leads: np.ndarray, doc_id: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each of the sorted stretches equals one further ahead in the corpus.

    A stretch stored twice, at the same place of the same document, does not repeat itself.
    """
    if not len(leads):
        return leads
    earliest = np.flatnonzero(leads)[np.cumsum(leads) - 1]
    return (doc_id != doc_id[earliest]) | (first != first[earliest])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat an earlier one whole (``gram`` null), and those still to compare."""
    for table in whole_groups(batches, "gram"):
        known = table.filter(table["later"])
        table = table.filter(pc.invert(table["later"]))
        gram, high, low, doc_id, first = (table[name].to_numpy() for name in ("gram", "high", "low", "doc_id", "first"))
        leads = _leads(gram, high, low)
        later = _repeats_earlier(leads, doc_id, first)
        group = np.cumsum(_leads(gram)) - 1
        differing = np.bincount(group, weights=leads)[group]
        kept = np.flatnonzero(later | leads & (differing > 1))
        for rows, grams in ((known, pa.nulls(len(known), pa.int64())), (table.take(kept), pa.array(gram[kept], mask=later[kept]))):
            found = rows.drop_columns(["gram", "high", "low", "later"]).append_column("gram", grams)
            yield from found.combine_chunks().to_batches()


def _part(width: int):
    """Stretches parted into runs of strings that hold the gram at ``width`` neighbouring places, dealt out by core.

    Whatever the stretch, equal strings have the gram at one place, and so come into parts with equal cores.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 5_000):
                rows = batch.slice(start, 5_000)
                size, place, doc_id, first = (values.astype(np.int64) for values in (
                    pc.binary_length(rows.column("bytes")).to_numpy(), *(rows.column(name).to_numpy() for name in ("place", "doc_id", "first"))))
                least = place - (size - LENGTH)  # of the last string; the first has the gram at ``place``
                count = place // width - least // width + 1
                of = np.repeat(np.arange(len(size)), count)
                low = (least // width)[of] * width + (np.arange(len(of)) - (np.cumsum(count) - count)[of]) * width
                begin = place[of] - np.minimum(place[of], low + width - 1)
                length = place[of] - np.maximum(least[of], low) - begin + LENGTH
                data, offset = b"".join(rows.column("bytes").to_pylist()), (np.cumsum(size) - size)[of]
                core = _digests(data, offset + place[of] - low, np.full(len(of), LENGTH - width + 1))[:, 0]
                whole = _digests(data, offset + begin, length)
                texts = [data[a:b] for a, b in zip((offset + begin).tolist(), (offset + begin + length).tolist())]
                yield _dealt(doc_id[of], first[of] + begin, length, core, whole, place[of] - begin, texts)

    return part


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Start positions sorted by at least the ``length`` bytes that follow, cyclically."""
    rank, size = np.zeros(len(data), np.uint64), 8
    for step in range(size):
        rank = rank << np.uint64(8) | np.roll(data, -step)
    while True:
        order = np.argsort(rank)
        if size >= length:
            return order
        ordered = rank[order]
        place = np.empty(len(data), np.int64)
        place[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        rank, size = place * len(data) + np.roll(place, -size), 2 * size


def common_prefix_classes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and a class number per suffix; a class has ``length`` bytes in common.

    Works on the Burrows-Wheeler transform. Suffixes with a common prefix of n bytes form
    an interval; those intervals extended by the byte before give the intervals for n + 1.
    Borders are thus found by increasing length of the common prefix.
    """
    order = suffix_order(data, length)
    before = data[order - 1]
    source = np.argsort(before, kind="stable")  # the suffix that each suffix extends by one byte
    leading = before[source]
    border = np.r_[True, leading[1:] != leading[:-1]]
    together = np.flatnonzero(~border)
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)
        parted = interval[source[together]] != interval[source[together - 1]]
        border[together[parted]] = True
        together = together[~parted]
    return order, np.cumsum(border)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of stretches that repeat an earlier string of ``LENGTH`` bytes."""
    for table in whole_groups(batches, "gram", rows=8_000):
        doc_id, first = table["doc_id"].to_numpy(), table["first"].to_numpy().astype(np.int64)
        parts = table["bytes"].combine_chunks()
        sizes = pc.binary_length(parts).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
        order, group = common_prefix_classes(data, LENGTH)
        starts = np.cumsum(sizes) - sizes
        part = np.repeat(np.arange(len(sizes)), sizes)[order]
        offset = order - starts[part]
        whole = offset <= sizes[part] - LENGTH
        part, offset, group = part[whole], offset[whole], group[whole]
        at = first[part] + offset
        by_age = np.lexsort((at, doc_id[part], group))
        later = np.r_[False, group[by_age][1:] == group[by_age][:-1]]
        marks = np.zeros(len(data) + 1, bool)
        marks[(starts[part] + offset)[by_age[later]]] = True
        run = np.flatnonzero(np.diff(np.r_[False, marks].astype(np.int8)))
        low, high = run[::2], run[1::2]
        of = np.searchsorted(starts, low, side="right") - 1
        yield pa.record_batch({"doc_id": doc_id[of], "first": (first[of] + low - starts[of]).astype(np.int32),
                               "length": (high - low + LENGTH - 1).astype(np.int32)})


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Parts of texts covered by strings of ``LENGTH`` bytes that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same one.
    Returns ``doc_id``, ``first`` (byte) and ``length``; parts may overlap.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "repeats")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    span = "doc_id long, first int, length int"
    dealt = f"gram long, high long, low long, {span}, place int, later boolean"

    def settle(rows: DataFrame, name: str, more: str = "") -> DataFrame:
        rows = rows.repartition("gram").sortWithinPartitions("gram", "high", "low", "doc_id", "first")
        rows.mapInArrow(_settle, f"{span}, place int{more}, gram long").write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    settled = [settle(texts.mapInArrow(_pick, dealt), "stretches")]
    open_parts = settled[0].where("gram IS NOT NULL").groupBy("doc_id").agg(F.collect_list(F.struct("place", "first", "length")).alias("parts"))
    cut = F.transform("parts", lambda p: F.struct(
        p["place"].alias("place"), p["first"].alias("first"), F.substring(F.col("text").cast("binary"), p["first"] + 1, p["length"]).alias("bytes")))
    parts = texts.join(open_parts, "doc_id").select("doc_id", F.explode(cut).alias("part")).select("doc_id", "part.*")
    for width in WIDTHS:
        settled.append(settle(parts.mapInArrow(_part(width), f"{dealt}, bytes binary"), f"parts_{width}", ", bytes binary"))
        parts = settled[-1].where("gram IS NOT NULL")
    parts.select("gram", "doc_id", "first", "bytes").repartition("gram").sortWithinPartitions("gram").mapInArrow(_compare, span).write.parquet(f"{root}/compared")
    found = [step.where("gram IS NULL").select("doc_id", "first", "length") for step in settled]
    return reduce(DataFrame.union, found, spark.read.parquet(f"{root}/compared"))


def _cut(text: str, first: np.ndarray | None, length: np.ndarray | None, characters: bool) -> tuple[bytes, int, int]:
    """Remaining bytes, bytes removed, and stretches removed once overlapping parts are merged.

    With ``characters``, a character that a cut would split goes as a whole.
    """
    data = text.encode("utf-8")
    if first is None or not len(first):
        return data, 0, 0
    order = np.argsort(first)
    start, end = first[order], np.maximum.accumulate(first[order] + length[order])
    gap = np.flatnonzero(start[1:] > end[:-1])
    start, end = start[np.r_[0, gap + 1]], np.minimum(end[np.r_[gap, len(end) - 1]], len(data))
    if characters:
        inner = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
        for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
            start[i] -= next(n for n in range(4) if not inner(a - n))
            end[i] += next(n for n in range(4) if not inner(b + n))
        start[1:] = np.maximum(start[1:], end[:-1])
    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))
    return kept, len(data) - len(kept), len(start)


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (remaining bytes), ``n_removed`` (bytes) and ``n_spans`` (stretches cut).

    The first occurrence of a passage stays. A null text is an empty one. Rows that repeat
    both ``doc_id`` and text are one document and all keep what it keeps; where different
    texts share a ``doc_id``, each loses the bytes at the places found in any of them. A row
    without ``doc_id`` stays whole and is not compared. Columns of ``docs`` with one of the three
    names are replaced. Cuts may split a multi-byte character; with ``characters`` its other bytes go too.
    """
    parts = repeated_stretches(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "length")).alias("_parts"))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def without(texts: pd.Series, firsts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_cut, texts, firsts, lengths, repeat(characters)), columns=["kept", "n_removed", "n_spans"])

    # Declared nondeterministic so that a filter on its results does not make Spark cut every text twice.
    kept = without.asNondeterministic()(F.coalesce("text", F.lit("")), F.col("_parts.first"), F.col("_parts.length"))
    docs = docs.drop("kept", "n_removed", "n_spans")
    return docs.join(parts, "doc_id", "left").withColumn("_cut", kept).select(*docs.columns, "_cut.*")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def repeats_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in all stored documents."""
    return repeats_report(read_table(spark, folder, "documents"))
