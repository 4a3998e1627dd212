"""Clustering against plain whole-number k-means, on small vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from citeweave.llm import simplex_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain(rows, k=16, rounds=3, width=64):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        homes = [near(v)[1] for _, v in kept]
        for c in set(homes):
            own = [v for (_, v), h in zip(kept, homes) if h == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    return sorted((i, c, d, sum(e for _, o, e in found if o == c), total,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


def clustered(spark, rows, tmp_path):
    spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    return sorted(tuple(r) for r in simplex_clusters.vector_clusters(spark, str(tmp_path)).collect())


def test_clusters_equal_plain_k_means(spark, tmp_path):
    rng = random.Random(3)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in middles[i % 9]]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # copies
    rows += [(2000 + i, [0.0] * 63 + [i % 2 / 64]) for i in range(40)]  # ties
    rows += [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [None] + [1.0] * 63), (3004, [math.inf] * 64), (None, [1.0] * 64), (3005, [math.nan] * 64)]
    assert clustered(spark, rows, tmp_path) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(7, None)], [(i, [float(i)] * 64) for i in range(3)], [(i, [0.5] * 64) for i in range(40)]])
def test_few_or_equal_vectors(spark, tmp_path, rows):
    assert clustered(spark, rows, tmp_path) == plain(rows)


def test_bounds_hold_and_rule_out_centroids():
    rng = np.random.default_rng(5)
    middles = rng.integers(-100, 100, (16, 64))
    points = middles[rng.integers(0, 16, 500)] + rng.integers(-20, 20, (500, 64))
    simplex = simplex_clusters.Simplex(middles)
    possible = simplex_clusters.candidates(simplex.places(points), simplex.places(middles))
    true = ((points[:, None] - middles) ** 2).sum(axis=2)
    assert possible[np.arange(500), true.argmin(axis=1)].all()
    assert possible.mean() < 0.5


def test_huge_components_are_cut_off(spark, tmp_path):
    rows = [(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)]
    assert [r[0] for r in clustered(spark, rows, tmp_path)] == [1, 2, 3]
