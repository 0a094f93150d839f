"""Removal of repeated passages against a table of all strings of 100 bytes."""

import hashlib
import random

import numpy as np

from launchcast.llm.repeats import LENGTH, PIECE, common_prefix_classes, remove_repeats, repeats_report, stretches


def slow_report(texts):
    """Per document: bytes, removed bytes, removed stretches and digest of the rest."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            part = data[i:i + LENGTH]
            if part in seen:
                covered[i:i + LENGTH] = b"\x01" * LENGTH
            seen.add(part)
        spans = len(bytes(covered).replace(b"\x00", b" ").split())
        kept = bytes(b for b, c in zip(data, covered) if not c)
        out[doc_id] = (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choices("abcdefghij é", k=n))
    passages = [draw(n) for n in (99, 100, 101, 130, 400, 3000)]
    texts = []
    for _ in range(60):
        body = "".join(draw(rng.randrange(60)) + rng.choice(passages)[rng.randrange(3):] for _ in range(rng.randrange(6)))
        texts.append(body)
    for i in range(8):  # near copies: one character changed now and then
        copy = list(passages[5])
        for at in rng.sample(range(3000), 12):
            copy[at] = "Z"
        texts.append("".join(copy))
    texts += [None, "", "short", "ab" * 400, "x" * 99, "x" * 100, "x" * 5000, texts[3], passages[1], passages[1]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return dict(zip(order, texts))


def test_report_equals_a_table_of_all_strings(spark):
    texts = corpus()
    rows = [(i, t, b"") for i, t in texts.items()]
    found = {r.doc_id: tuple(r)[1:] for r in repeats_report(spark.createDataFrame(rows, "doc_id long, text string, kept binary")).collect()}
    assert found == slow_report(texts)


def test_stored_twice_and_without_id(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 500)]
    assert remove_repeats(docs.limit(0)).columns == ["doc_id", "text", "kept", "n_removed", "n_spans"]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_classes_share_exactly_the_given_length():
    data = np.random.default_rng(3).integers(97, 99, 3000).astype(np.uint8)
    order, group = common_prefix_classes(data, 9)
    prefixes = [np.roll(data, -i)[:9].tobytes() for i in order]
    same = [a == b for a, b in zip(prefixes, prefixes[1:])]
    assert same == [a == b for a, b in zip(group, group[1:])]


def test_different_stretches_have_different_digests():
    rng, starts = np.random.default_rng(5), np.arange(0, 1_000_001, LENGTH)
    found = [stretches(rng.integers(0, 256, 1_000_000).astype(np.uint8), starts)[3] for _ in range(40)]
    found = np.concatenate(found)
    assert len(np.unique(found, axis=0)) == len(found) == 400_000


def test_a_common_line_between_different_texts(spark):
    rng = random.Random(4)
    line = "".join(rng.choices("abcdefgh", k=90))
    texts = {i: "".join(rng.choices("ijklmnop", k=80)) + line + "".join(rng.choices("ijklmnop", k=80)) for i in range(60)}
    texts[60] = texts[3][20:200]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in repeats_report(docs).collect()}
    assert found == slow_report(texts)


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(11)
    draw = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage, start, end = draw(300), draw(PIECE - 150), draw(700)
    texts = {1: passage, 2: start + passage + end, 3: end[100:]}  # the border of two pieces cuts the passage
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats_report(docs).collect()}
    assert found == {1: (0, 0), 2: (300, 1), 3: (600, 1)}
