"""The conversation trie against a plain dictionary of all openings."""

import hashlib
import random
from collections import defaultdict

import pytest

from launchcast.llm.prefix_trie import BATCH, ROOT, ZFastTrie, trie_report, two_fattest


def slow_report(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda one: sum(len(other) == len(one) + 1 and other[:-1] == one for other in members)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children(node),
                  sum(children(other) == 0 for other in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations():
    """Invented turns from a few texts, so that many conversations begin alike."""
    rng = random.Random(9)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "")]
    found = {i: rng.choices(turns, weights=(9, 2, 2, 1, 1), k=rng.randrange(9)) for i in range(70)}
    return found | {200 + i: [turns[0]] * 20 for i in range(30)} | {300: [turns[0]] * 13 + [turns[1]], 2000: [], 1000: []}


@pytest.mark.parametrize("batch", [BATCH, 25])
def test_report_equals_a_dictionary_of_openings(spark, batch):
    found = made_up_conversations()
    rows = [(i, n or None, role or None, text or None, 5) for i, turns in found.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    report = [tuple(row) for row in trie_report(turns, spark.createDataFrame([(i,) for i in found], "conv_id long"), batch, 7).collect()]
    assert len(report) == len(set(report))
    assert set(report) == slow_report(found)


def test_exit_nodes_of_random_paths():
    rng = random.Random(4)
    for _ in range(150):
        trie, seen = ZFastTrie(), []
        for key in range(30):
            steps = "".join(rng.choices("aaaab", k=rng.randrange(40)))
            path = [ROOT, *(steps[:n].encode() for n in range(1, len(steps) + 1))]
            assert trie.exit_node(path)[1] == max((n for other in seen for n in range(len(steps) + 1) if other[:n] == steps[:n]), default=0)
            trie.insert(key, path, [0] * len(path))
            seen.append(steps)
        counts = {node: n for node, _, n, *_ in trie.openings()}
        assert counts == {node: sum(s.encode().startswith(node) for s in seen) if node != ROOT else 30 for node in counts}
        assert len(counts) == len({s[:n] for s in seen for n in range(len(s) + 1)})


def test_two_fattest():
    for high in range(1, 40):
        for low in range(high):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie_report(turns).collect() == []
