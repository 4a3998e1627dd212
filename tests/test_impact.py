"""Influence, related papers, authors and journals on small networks built by the test,
with long lists, hubs, cycles and papers without edges, checked against plain Python."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from citeweave.operators.cooccurrence import pairs_together
from citeweave.operators.influence import pagerank
from citeweave.plans import impact

EDGE = "citing_id bigint, cited_id bigint"


def solved(n, edges):
    links = np.zeros((n, n))
    for a, b in edges:
        links[b, a] = 1
    out = links.sum(axis=0)
    links = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * links, np.full(n, 0.15 / n))


GRAPHS = {
    "no edges": (5, []),
    "two that cite each other": (4, [(0, 1), (1, 0), (2, 0)]),
    "ring of three with a tail": (6, [(0, 1), (1, 2), (2, 0), (3, 0), (4, 3)]),
    "chain": (40, [(i, i - 1) for i in range(1, 40)]),
    "hub that cites back": (60, [(i, 0) for i in range(1, 60)] + [(i, i - 1) for i in range(5, 60)] + [(0, 7), (3, 9)]),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_solves_its_equation(spark, name):
    n, edges = GRAPHS[name]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "paper_id bigint")
    got = {r.paper_id: r.influence for r in pagerank(nodes, spark.createDataFrame(edges, EDGE)).collect()}
    assert [got[i] for i in range(n)] == pytest.approx(solved(n, edges), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_of_an_empty_graph(spark):
    assert pagerank(spark.createDataFrame([], "paper_id bigint"), spark.createDataFrame([], EDGE)).collect() == []


def test_influence_of_the_whole_network(spark, sf001):
    rows = impact.paper_influence(spark, sf001).collect()
    place = {r.paper_id: i for i, r in enumerate(rows)}
    edges = [(place[r.citing_id], place[r.cited_id]) for r in impact.clean_edges(impact.Inputs(spark, sf001)).collect()]
    assert np.array([r.influence for r in rows]) == pytest.approx(solved(len(rows), edges), rel=1e-3)


@pytest.mark.parametrize("block", [3, 1000])
def test_long_groups_keep_all_pairs(spark, block):
    groups = {1: range(50), 2: range(10, 14), 3: [7], 4: range(0, 50, 5)}
    rows = spark.createDataFrame([(g, i, i % 3) for g, items in groups.items() for i in items], "g int, i int, c int")
    got = {(r.item_a, r.item_b): (r.c_a, r.c_b, r.together) for r in pairs_together(rows, "g", "i", ("c",), block).collect()}
    counts = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    assert got == {(a, b): (a % 3, b % 3, n) for (a, b), n in counts.items()}


def test_h_index(spark):
    cited = {"a": [10, 10, 10], "b": [5, 4, 3, 3, 1], "c": [0, 0], "d": [100], "e": [1, 1, 1]}
    rows = [(f"{a}{i}", a, n) for a, ns in cited.items() for i, n in enumerate(ns)]
    table = spark.createDataFrame(rows, "paper_id string, author string, cited_by long")
    counts = table.select("paper_id", "cited_by").filter("cited_by > 0")
    got = {r.author: (r.papers, r.citations, r.h_index) for r in impact.citation_profile(table.select("paper_id", "author"), counts).collect()}
    assert got == {"a": (3, 30, 3), "b": (5, 16, 3), "c": (2, 0, 0), "d": (1, 100, 1), "e": (3, 3, 1)}


def test_impact_counts_two_years_and_years_without_papers(spark):
    papers = [(1, 2000, " J\t"), (2, 2000, "j"), (3, 2001, "K"), (4, 2002, None), (5, 2004, ""), (6, 2002, "J")]
    edges = [(3, 1), (4, 1), (4, 2), (4, 3), (5, 6), (5, 1), (6, 3)]
    got = {(r.journal, r.year): (r.papers, r.citations, r.impact) for r in impact.impact_factors(
        spark.createDataFrame(papers, "paper_id bigint, year int, journal string"), spark.createDataFrame(edges, EDGE)).collect()}
    assert got == {("j", 2001): (2, 1, 0.5), ("j", 2002): (2, 2, 1.0), ("k", 2002): (1, 2, 2.0), ("j", 2004): (1, 1, 1.0)}
