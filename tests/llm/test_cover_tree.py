"""Links between embeddings against a full comparison of all pairs."""

import numpy as np

from launchcast.llm.cover_tree import RADII, similar_vectors, tree_paths


def points(rng, groups=12, each=15, alone=150, size=8):
    centres = rng.normal(size=(groups, size))
    tight = np.repeat(centres, each, axis=0) + rng.choice([0.0, 0.1, 0.3], (groups * each, 1)) * rng.normal(size=(groups * each, size))
    return np.r_[tight, rng.normal(size=(alone, size))].astype(np.float32)


def slow(vectors, threshold=0.9):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= threshold
    low = np.arange(len(vectors))
    while True:
        new = np.array([low[row].min() for row in linked])
        if np.array_equal(new, low):
            return linked.sum(axis=1) - 1, low
        low = new


def test_links_equal_a_full_comparison(spark):
    vectors = points(np.random.default_rng(4))
    counts, low = slow(vectors)
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] * 8, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    rows += [rows[0], (None, vectors[0].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard string")
    for shard_rows in (60, 10_000):
        found = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table, shard_rows=shard_rows).collect()}
        assert len(found) == len(vectors) + len(odd)
        for i in range(len(vectors)):
            assert found[i] == (counts[i], low[i], low[i] == i)
        assert all(found[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))


def test_levels_cover_their_points():
    vectors = points(np.random.default_rng(2)).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    paths = tree_paths(vectors)
    for level, radius in enumerate(RADII):
        assert (np.linalg.norm(vectors - vectors[paths[:, level]], axis=1) <= radius + 1e-7).all()
        assert (paths[paths[:, level], level] == paths[:, level]).all()


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
