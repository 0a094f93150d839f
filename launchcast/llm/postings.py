"""A positional inverted index over documents, with exact phrase and proximity search.

Each row of the index is a segment: the postings of some hundred documents, packed as
sorted position lists by term. A search intersects position lists shifted by their offset
in the phrase, from the rarest term on, so most phrases end after one look-up. Segments
are independent of each other; neither building nor searching moves texts between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchcast.session import work_dir

#: Bytes that are part of a word, lower-cased: digits, letters and everything beyond ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SEGMENT = "segment string, doc_ids array<long>, starts array<int>, terms binary, ends binary, positions binary"


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text``: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


class Segment:
    """Sorted positions of every term in a run of documents.

    Documents are laid end to end with one empty position between them, so no phrase
    crosses a border. ``starts`` has the first position of each document and the end.
    """

    def __init__(self, terms: list[bytes], ends: np.ndarray, positions: np.ndarray, starts: np.ndarray):
        self.places = {term: k for k, term in enumerate(terms)}
        self.ends, self.positions, self.starts = ends, positions, starts

    def postings(self, term: bytes) -> np.ndarray:
        k = self.places.get(term)
        return self.positions[:0] if k is None else self.positions[self.ends[k - 1] if k else 0:self.ends[k]]

    def phrase(self, words: list[bytes]) -> np.ndarray:
        """First positions of all exact occurrences of ``words``."""
        if not all(word in self.places for word in words):
            return self.positions[:0]
        lists = sorted(((self.postings(word), offset) for offset, word in enumerate(words)), key=lambda x: len(x[0]))
        found = lists[0][0] - lists[0][1]
        for positions, offset in lists[1:]:
            if not len(found):
                break
            at = np.searchsorted(positions, found + offset)
            found = found[positions[np.minimum(at, len(positions) - 1)] == found + offset]
        return found

    def near(self, words: list[bytes], within: int) -> np.ndarray:
        """First positions of the tightest stretches of ``within`` words that hold all ``words``.

        Stretches are reported once for each last word they can end with.
        """
        lists = sorted((self.postings(word) for word in set(words)), key=len)
        if not lists or not len(lists[0]):
            return self.positions[:0]
        last = np.unique(np.concatenate(lists))
        after = np.searchsorted(lists[0], last, side="right")
        last = last[(after > 0) & (last - lists[0][np.maximum(after - 1, 0)] < within)]
        first = last.copy()
        for positions in lists:
            at = np.searchsorted(positions, last, side="right") - 1
            first = np.where(at < 0, -1, np.minimum(first, positions[np.maximum(at, 0)]))
        good = (first >= 0) & (last - first < within) & (self.document(first) == self.document(last))
        return np.unique(first[good])

    def document(self, positions: np.ndarray) -> np.ndarray:
        """Index of the document that holds each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def _pack(words: list[bytes], positions: list[int], doc_ids: list, starts: list[int], name: str) -> pa.RecordBatch:
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    columns = [[name], [doc_ids], [starts], [b" ".join(coded.dictionary.to_pylist())],
               [ends.astype("<i4").tobytes()], [np.array(positions, "<i4")[order].tobytes()]]
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                           names=["segment", "doc_ids", "starts", "terms", "ends", "positions"])


def _index(segment_words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, number = TaskContext.get().partitionId(), 0
        words, positions, doc_ids, starts, at = [], [], [], [0], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = text_words(text.as_py())
                words += found
                positions += range(at, at + len(found))
                at += len(found) + 1
                doc_ids.append(doc_id.as_py())
                starts.append(at)
                if at >= segment_words:
                    yield _pack(words, positions, doc_ids, starts, f"{task}-{number}")
                    words, positions, doc_ids, starts, at, number = [], [], [], [0], 0, number + 1
        if doc_ids:
            yield _pack(words, positions, doc_ids, starts, f"{task}-{number}")

    return build


def build_index(docs: DataFrame, segment_words: int = 400_000) -> DataFrame:
    """The stored index of all words of ``docs`` (``doc_id``, ``text``), one row per segment.

    A segment ends with the document that brings it to ``segment_words`` words. Null texts
    are documents without words. The index is written to the shared work folder.
    """
    path = work_dir(docs.sparkSession, "postings") + "/index"
    docs.select("doc_id", "text").mapInArrow(_index(segment_words), SEGMENT).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list, Segment]]:
    """Name, document ids and postings of each stored segment."""
    for batch in batches:
        for row in range(batch.num_rows):
            name, doc_ids, starts, terms, ends, positions = (column[row].as_py() for column in batch.columns)
            yield name, doc_ids, Segment(terms.split(b" ") if terms else [], np.frombuffer(ends, "<i4"),
                                         np.frombuffer(positions, "<i4"), np.array(starts))


def search(index: DataFrame, phrases: list[tuple[int, list[bytes]]], within: int | None = None) -> DataFrame:
    """Occurrences of each phrase (number, words): ``doc_id``, ``phrase`` and word ``position``.

    Phrases match exactly, or with ``within`` wherever all their words, in any order, fall
    into so many consecutive words.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, segment in read_segments(batches):
            for number, words in shared.value:
                found = segment.near(words, within) if within else segment.phrase(words)
                if len(found):
                    doc = segment.document(found)
                    yield pa.record_batch({"doc_id": pa.array([doc_ids[d] for d in doc], pa.int64()),
                                           "phrase": pa.array([number] * len(found), pa.int64()),
                                           "position": pa.array(found - segment.starts[doc], pa.int64())})

    return index.mapInArrow(find, "doc_id long, phrase long, position long")
