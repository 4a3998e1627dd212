"""Pairs of similar titles carry the years of both papers out of the join that finds them."""
from citeweave.plans.discovery import links_from_pairs


def world(spark):
    sets = {1: {0, 1, 2}, 2: {0, 1, 3}, 3: {0, 1, 2}, 4: {0, 1, 2}}
    vectors = spark.createDataFrame([(i, b) for i, s in sets.items() for b in s], "paper_id bigint, bucket int")
    papers = spark.createDataFrame([(1, 1990, 0), (2, 1995, 0), (3, 2005, 1)], "paper_id bigint, year int, era int")
    return vectors, papers


def test_links_need_no_shuffle_of_their_pairs(spark):
    pairs = spark.createDataFrame([(1, 2, 0.1, 1995, 1996), (3, 5, 0.2, 1996, 1996)],
                                  "id_a bigint, id_b bigint, distance double, year_a int, year_b int")
    links = links_from_pairs(pairs)
    assert sorted(tuple(r) for r in links.collect()) == [(2, 1, 0.1), (3, 5, 0.2), (5, 3, 0.2)]
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
