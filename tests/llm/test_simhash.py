"""Fingerprints and near-duplicate groups against a brute-force version."""

import numpy as np
import xxhash

from launchcast.llm.components import connected_components
from launchcast.llm.simhash import BKTrees, close_fingerprints, fingerprint, near_duplicates


def slow_fingerprint(text, length=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable over fingerprints within three bits."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 3 and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_documents_with_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 12
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c", "A\vb\fc", base, base.upper(), base + "end", "é È ß", "x " * 60_000]
    rows = [(i, t, "src", 0) for i, t in enumerate(texts)] + [(8, base, "src", 0)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string, component_id int")).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints)
    assert len(found) == len(rows)
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id]) for r in found)


def test_no_link_is_lost_between_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = {}
    for i in range(400):
        value = int(seeds[i % 12])
        for bit in rng.choice(64, rng.integers(0, 6), replace=False):
            value ^= 1 << int(bit)
        prints.setdefault(value, i)
    ids = {i: v for v, i in prints.items()}
    rows = [(int(np.uint64(v).view(np.int64)), i) for i, v in ids.items()]
    links = close_fingerprints(spark.createDataFrame(rows, "fp long, first_doc long"), 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in ids} == slow_groups(ids)


def test_trees_return_every_item_in_the_radius():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 2**12, 300, dtype=np.uint64))
    groups = np.sort(rng.integers(0, 4, len(values)))
    got = {(int(q), int(n)) for a, b in BKTrees(groups, values).near(np.arange(len(values)), 2) for q, n in zip(a, b)}
    want = {(i, j) for i in range(len(values)) for j in range(len(values))
            if i != j and groups[i] == groups[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    assert got == want


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert fingerprint("", 3) == 0
