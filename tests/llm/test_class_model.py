"""Class-based scores: exact counts, a proper distribution, and gains on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from launchcast.llm.class_model import END, Clusters, Items, classify_words, exchange_clusters, score_documents, text_tokens

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LEFT, RIGHT = [f"na{i}" for i in range(40)], [f"ve{i}" for i in range(40)]


def corpus():
    """Texts that alternate between two sorts of words, and odd rows."""
    rng = random.Random(6)
    texts = [" ".join(f"{rng.choice(LEFT)} {rng.choice(RIGHT)}" for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", " \t", "unseen" + "x" * 9000, "NA1\x0bVe2", "é È " * 5000, texts[0]]
    return list(enumerate(texts))


def tokens(text):
    return [*WORD.findall((text or "").encode().lower()), None]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.mark.parametrize("head", [3, 10_000])
def test_counts_and_base_score(spark, head):
    rows = corpus()
    table = spark.createDataFrame([(i, t, 1.0) for i, t in [*rows, rows[5]]], "doc_id long, text string, score double")
    found = score_documents(table, classes=4, words=50, endings=20, head=head).collect()
    assert len(found) == len(rows) + 1
    train = Counter(t for i, text in [*rows, rows[5]] if not is_held_out(i) for t in tokens(text))
    total, types = sum(train.values()), len(train)
    gain = 0
    for r in found:
        own = tokens(rows[r.doc_id][1])
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (types + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (is_held_out(r.doc_id), len(own), sum(t in train for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        gain += (r.score - r.base_score) if r.held_out else 0
    assert gain > 0


def test_clusters_separate_words_by_context():
    rng = np.random.default_rng(0)
    text = np.stack([rng.integers(0, 20, 5000), rng.integers(20, 40, 5000)], axis=1).ravel()
    pairs = np.zeros((40, 40))
    np.add.at(pairs, (text[:-1], text[1:]), 1)
    of = exchange_clusters(pairs, 4)
    assert not set(of[:20]) & set(of[20:])


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rare_words_have_the_class_of_their_own_places(spark):
    """Made-up rare words of two sorts that all end alike, so that only their neighbours part them."""
    rng = random.Random(1)
    rare = [[f"{sort}{i}zz" for i in range(300)] for sort in "lr"]
    draw = lambda frequent, others: rng.choice(rng.choice([frequent, others]))
    texts = [" ".join(f"{draw(LEFT[:5], rare[0])} {draw(RIGHT[:5], rare[1])}" for _ in range(40)) for _ in range(300)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    items = Items([w.encode() for w in LEFT[:5] + RIGHT[:5]], [b"zz"])
    pairs = np.zeros((items.size, items.size))
    for text in texts:
        own = [items.of(END), *(items.of(word) for word in text_tokens(text))]
        np.add.at(pairs, (own[:-1], own[1:]), 1)
    words = classify_words(training, spark.sparkContext.broadcast(Clusters(items, pairs, 4))).collect()
    counts = Counter(t for text in texts for t in text_tokens(text))
    assert {bytes(r.word): r.n for r in words} == counts
    of = {bytes(r.word).decode(): r["class"] for r in words}
    left, right = (Counter(of[w] for w in sort if w in of) for sort in rare)
    assert sum((left & right).values()) < 0.1 * sum((left | right).values())
