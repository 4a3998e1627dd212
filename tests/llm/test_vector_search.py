"""Both vector searches against brute force, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from citeweave.llm import kmeans_tree, mtree

ODD = [(9001, None), (9002, [1.0, None, 2.0]), (9003, [float("nan")] * 3), (9004, [float("inf"), 0.0, 0.0]), (9005, [0.0] * 8), (9020, [0.0] * 8), (9006, [])]


def table(spark, folder, rows):
    spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, score string, query_id int").write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = np.float32(rng.normal(size=(900, 8)) * rng.choice([0.5, 1, 3], size=(900, 1)))
    made[300:500] = made[0]  # one very common vector
    return [(i, [float(x) for x in v]) for i, v in enumerate(made)] + ODD


def brute_force(rows, component, zero):
    kept = {i: [component(x) for x in v] + [0] * (8 - len(v)) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))}
    return {q: sorted((-sum(a * b for a, b in zip(kept[q], v, strict=True)), i) for i, v in kept.items() if i != q)[:20] for q in kept if q % 20 == 0}


def by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((-r.score, r.vec_id))
    return out


def test_exact_search_equals_brute_force(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(mtree, "BLOCK_ROWS", 300)
    monkeypatch.setattr(mtree, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(mtree.MTree.__init__, "__defaults__", (16,))
    assert by_query(mtree.integer_neighbours(spark, table(spark, tmp_path, rows))) == brute_force(rows, lambda x: math.floor(64 * x), True)


def test_tree_search_reaches_its_recall(spark, tmp_path, rows):
    got, wanted = by_query(kmeans_tree.approximate_neighbours(spark, table(spark, tmp_path, rows))), brute_force(rows, float, False)
    assert got.keys() == wanted.keys() and all(len(x) == 20 for x in got.values())
    found = [any(abs(s - t) < 1e-9 for t, _ in got[q]) for q, best in wanted.items() for s, _ in best]
    assert sum(found) >= 0.9 * len(found)
    assert all(x == sorted(x) for x in got.values())


def test_few_and_no_rows(spark, tmp_path):
    few = table(spark, tmp_path / "few", [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (20, [1.0, 2.0])])
    none = table(spark, tmp_path / "none", [])
    for search in (mtree.integer_neighbours, kmeans_tree.approximate_neighbours):
        assert {q: [i for _, i in x] for q, x in by_query(search(spark, few)).items()} == {0: [1, 20], 20: [0, 1]}
        assert search(spark, none).collect() == []


@pytest.mark.parametrize("rare", [range(990, 1000), [999], [999] * 30])
def test_rare_vectors_among_copies_get_whole_lists(spark, rare):
    rows = [(i, [1.0, 0.0]) for i in range(990)] + [(i, [0.0, 1.0]) for i in rare]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = by_query(kmeans_tree.search(vectors, vectors.filter("vec_id in (0, 999)")))
    near = [-1.0] * (len(set(rare)) - 1)
    assert [s for s, _ in got[999]] == near + [0.0] * (20 - len(near))
    assert [s for s, _ in got[0]] == [-1.0] * 20


def test_rows_that_share_an_id_keep_their_own_scores(spark):
    vectors = spark.createDataFrame([(1, [5.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (20, [9.0, 9.0])], "vec_id long, v array<double>")
    query = spark.createDataFrame([(20, [1.0, 0.0])], "vec_id long, v array<double>")
    got = mtree.search(vectors, query).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 5.0), (2, 3.0), (1, 2.0)]
