"""The forest on more vectors than a query may compare."""

from __future__ import annotations

import numpy as np

from tidewater.llm.neighbours import Forest, first_met, nearest


def test_half_of_the_distances_find_nine_of_ten():
    vectors = np.random.default_rng(1).normal(size=(50_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    forest = Forest.fit(vectors, trees=12, leaf_rows=100)
    leaves, hits, compared = forest.leaves(vectors), [], []
    numbers = forest.numbers(leaves).T
    for query in range(0, 50_000, 1000):
        found = forest.search(vectors[query], visits=184)
        marks, times = forest.marks(found), np.zeros(len(vectors), int)
        for tree, leaf in found:
            held = np.flatnonzero(leaves[tree] == leaf)
            times[held[first_met(tree, numbers[held], marks)]] += 1
        assert times.max() == 1
        compared.append(times.mean())
        best = np.argsort(-vectors @ vectors[query])[1:11]
        hits.append(times[best].mean())
    assert np.mean(hits) >= 0.9
    assert np.mean(compared) < 0.6


def test_split_members_and_queries_lose_nothing(spark):
    """With a tiny sample, members fall into many blocks and queries into many shares."""
    points = np.random.default_rng(2).normal(size=(300, 4))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors, k=3, trees=3, visits=1000, leaf_rows=5, sample_rows=40).collect()
    distance = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(np.full(300, np.inf))
    want = {(i, rank + 1, int(j)) for i in range(300) for rank, j in enumerate(np.argsort(distance[i])[:3])}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == want and len(got) == 900
