"""Phrase search and contamination reports against a scan of every document."""

import hashlib
import random
import re

from launchcast.llm.decontamination import contamination_report, find_contamination
from launchcast.llm.postings import build_index, search, text_words

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def slow_words(text):
    return WORD.findall((text or "").encode().lower())


def slow_report(text, items, window=10):
    words, hit, found = slow_words(text), set(), set()
    for item_id, item in items:
        item = slow_words(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def corpus():
    rng = random.Random(9)
    draw = lambda n: " ".join(rng.choices("a b c d e".split(), k=n))
    items = [(i, draw(rng.choice([14, 30]))) for i in range(12)] + [(20, "Rare-Word"), (21, "..."), (22, None), (3, "b rare c"), (20, "Rare-Word")]
    texts = [draw(rng.choice([5, 200, 900])) for _ in range(40)]
    texts += [f"x {items[0][1].upper()}! y {items[1][1]}", items[0][1], None, "", "--", "é rare word, RARE WORD", "rare", items[2][1]]
    return items, texts


def test_report_equals_a_full_scan(spark):
    items, texts = corpus()
    rows = [(i, t, 1) for i, t in enumerate([*texts, texts[-1]])] + [(0, texts[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination_report(docs, benchmark).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:] == slow_report(rows[r.doc_id][1], items)
    in_blocks = find_contamination(docs, benchmark, block_words=20)
    assert sorted((r.doc_id, len({h.item_id for h in r.hits})) for r in in_blocks.collect()) == sorted((r.doc_id, r.n_items) for r in found)


def test_phrase_and_proximity_search(spark):
    _, texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index = build_index(docs, segment_words=700)
    phrase = [b"a", b"b", b"a", b"c"]
    exact = {(r.doc_id, r.position) for r in search(index, [(1, phrase)]).collect()}
    near = {(r.doc_id, r.position) for r in search(index, [(1, [b"rare", b"word"]), (2, [b"zz", b"a"])], within=3).collect()}
    words = [text_words(t) for t in texts]
    assert exact == {(d, i) for d, w in enumerate(words) for i in range(len(w)) if w[i:i + 4] == phrase}
    assert near == {(45, 1), (45, 2), (45, 3)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination_report(docs, items).collect()] == [False]
    assert contamination_report(docs.limit(0), items).count() == 0
