"""Worked cases of the operators on small tables built by the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from citeweave.functions.text import tokens
from citeweave.operators import graph, metrics, text, vectors
from citeweave.operators import pairs as P
from citeweave.plans.discovery import links_from_pairs, predicted_rows_both_orders
from citeweave.sources import cleaning


def test_tokens(spark):
    cases = {"": [""], " ": [], "A  b ": ["a", "", "b"], " a\tB\n": ["", "a", "b"], "x, Y.": ["x,", "y."],
             "\x0bA\x0c": ["", "a"]}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: list(r.tok) for r in df.select("t", tokens(F.col("t")).alias("tok")).collect()}
    assert got == {**cases, None: [""]}


AUTHORS = [("A,B", "B,A", 2, 2), ("A, B", "B, A", 0, 2), ("A,A", "A,A,A", 6, 1), ("A,", "B,", 0, 0),
           (None, None, 0, 0), (",A", ",B", 1, 0), ("", "", 0, 0), (" a , B ", "b,A", 0, 2)]


def test_shared_authors(spark):
    df = spark.createDataFrame([a[:2] for a in AUTHORS], "a1 string, a2 string")
    got = df.select(P.shared_authors(F.col("a1"), F.col("a2")).alias("raw"),
                    P.shared_authors(F.col("a1"), F.col("a2"), normalize=True).alias("norm")).collect()
    assert [(r.raw, r.norm) for r in got] == [(a[2], a[3]) for a in AUTHORS]


def test_same_journal_and_year_gap(spark):
    df = spark.createDataFrame([("J", "J", 1990, 1995), ("J", "j", None, 2000), (None, None, 2001, 1999),
                                ("", "", 1, 1), ("J ", "J", 2091, 1999)],
                               "j1 string, j2 string, y1 int, y2 int")
    got = df.select(P.same_journal(F.col("j1"), F.col("j2")).alias("s"),
                    P.year_gap(F.col("y1"), F.col("y2")).alias("g")).collect()
    assert [(r.s, r.g) for r in got] == [(1, 5), (0, None), (0, 2), (0, 0), (0, 92)]


@pytest.fixture
def small_graph(spark):
    ones = [(2, 1), (3, 1), (3, 2), (2, 3), (4, 2), (4, 3), (3, 4)]
    zeros = [(4, 1), (5, 1)]
    pairs = spark.createDataFrame([(a, b, 1) for a, b in ones] + [(a, b, 0) for a, b in zeros],
                                  "id1 bigint, id2 bigint, label int")
    nodes = spark.createDataFrame([(i, 2000) for i in range(1, 6)], "paper_id bigint, year int")
    return nodes, pairs


def test_neighbor_bags_and_in_degree(small_graph):
    nodes, pairs = small_graph
    bags = {r.paper_id: list(r.neighbors) for r in graph.neighbor_bags(nodes, pairs).collect()}
    assert bags == {1: [2, 3], 2: [1, 3, 3, 4], 3: [1, 2, 2, 4, 4], 4: [2, 3, 3], 5: []}
    deg = {r.paper_id: r.in_degree for r in graph.in_degree(nodes, pairs).collect()}
    assert deg == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}


def test_common_neighbors(spark, small_graph):
    nodes, pairs = small_graph
    nb = graph.neighbor_multiplicity(pairs)
    asked = spark.createDataFrame([(2, 1), (4, 2), (4, 1), (5, 1)], "id1 bigint, id2 bigint")
    bag = {(r.id1, r.id2): r.common_neighbors for r in graph.common_neighbors(asked, nb).collect()}
    sets = {(r.id1, r.id2): r.common_neighbors for r in graph.common_neighbors(asked, nb, distinct=True).collect()}
    assert bag == {(2, 1): 1, (4, 2): 2, (4, 1): 2, (5, 1): 0}
    assert sets == {(2, 1): 1, (4, 2): 1, (4, 1): 2, (5, 1): 0}


def test_vector_similarities(spark):
    vec = spark.createDataFrame([(1, "v", 0, 1.0), (1, "v", 1, 2.0), (2, "v", 0, 3.0), (2, "v", 1, 4.0),
                                 (3, "v", 5, 1.0)], "paper_id bigint, field string, bucket int, weight double")
    pairs = spark.createDataFrame([(1, 2), (1, 4), (4, 5)], "id1 bigint, id2 bigint")
    out = vectors.attach_squared_differences(vectors.attach_vector_stats(pairs, vec, ["v"]), vec, ["v"]).select(
        "id1", "id2", vectors.dot("v").alias("dot"), vectors.cosine_squared_norms("v").alias("c2"),
        vectors.cosine("v").alias("c"), vectors.euclidean("v").alias("e"), vectors.jaccard_distance("v").alias("j"))
    got = {(r.id1, r.id2): r for r in out.collect()}
    r = got[(1, 2)]
    assert (r.dot, round(r.c2, 6), round(r.c, 6), round(r.e, 6), r.j) == (11.0, 0.088, 0.98387, 2.828427, 0.0)
    r = got[(1, 4)]
    assert (r.dot, r.c2, r.c, round(r.e, 6), r.j) == (0.0, 0.0, 0.0, round(math.sqrt(5), 6), 1.0)
    r = got[(4, 5)]
    assert (r.dot, r.c2, r.e, r.j) == (0.0, 0.0, 0.0, 0.0)


def test_inverse_document_frequency(spark):
    docs = spark.createDataFrame([(1, "spin gauge"), (2, "spin"), (3, "spin")], "paper_id bigint, t string")
    tf = text.term_counts(docs, "t", 1000)
    idf = {r.bucket: r.idf for r in text.inverse_document_frequency(tf, text.document_count(docs)).collect()}
    assert idf == {409: 0.0, 571: pytest.approx(math.log(2))}
    assert {(r.paper_id, r.bucket) for r in text.tfidf(docs, "t", 1000).collect()} == {(1, 571)}


def _sets(spark, sets):
    rows = [(pid, b, 1.0) for pid, s in sets.items() for b in s]
    return spark.createDataFrame(rows, "paper_id bigint, bucket int, weight double")


def test_link_scores_both_modes(spark):
    pairs = spark.createDataFrame([(1, 2, 0.1, 1995, 1996), (3, 5, 0.1, 1996, 1996)],
                                  "id_a bigint, id_b bigint, distance double, year_a int, year_b int")
    truth = spark.createDataFrame([(2, 1), (3, 5), (4, 3), (4, 2)], "citing_id bigint, cited_id bigint")
    raw = metrics.link_scores(predicted_rows_both_orders(pairs), truth, dedupe=False).first()
    assert (raw.predicted, raw.hits, raw.precision, raw.recall, raw.f1) == (4, 3, 0.75, 0.75, 0.75)
    d = metrics.link_scores(links_from_pairs(pairs), truth, dedupe=True).first()
    assert (d.predicted, d.hits) == (3, 2)
    assert (d.precision, d.recall) == (pytest.approx(2 / 3), 0.5)
    assert d.f1 == pytest.approx(4 / 7)


def test_classification_scores(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 0)] * 4 + [(0, 1)] * 2
    df = spark.createDataFrame(rows, "label int, prediction int")
    s = metrics.classification_scores(df).first()
    assert (s.pairs, round(s.weighted_f1, 6), s.accuracy) == (10, 0.70303, 0.7)


def test_parse_edge_lines(spark):
    # Made-up snapshot lines covering the malformed forms.
    lines = [("#c", "# header"), ("ok", "12\t34"), ("cr", "12\t35\r"), ("pad", "  7\t8 \t"),
             ("space", "1 2"), ("one", "5"), ("blank", ""), ("three", "1\t2\t3"), ("alpha", "x1\t2"),
             ("huge", "99999999999999999999\t1"), ("nel", "1\t2\u0085"), ("indent", " #1\t2")]
    df = spark.createDataFrame([("f", i, l) for i, (_, l) in enumerate(lines)], "file_name string, line_no long, line string")
    split = cleaning.parse_edge_lines(df)
    assert sorted((r.line_no, r.src, r.dst) for r in split.clean.collect()) == [(1, 12, 34), (2, 12, 35), (3, 7, 8)]
    assert sorted(r.line_no for r in split.quarantine.collect()) == [4, 5, 6, 7, 8, 9, 10, 11]


def test_clean_pair_label_reasons(spark):
    papers = spark.createDataFrame([(1,), (2,), (3,)], "paper_id bigint")
    rows = [(1, 2, 1), (1, 2, 1), (2, 1, 0), (1, None, 1), (1, 3, 2), (3, 3, 1), (1, 9, 0), (2, 3, 1), (2, 3, 0),
            (3, 1, None)]
    split = cleaning.clean_pair_labels(spark.createDataFrame(rows, "id1 bigint, id2 bigint, label int"), papers)
    assert sorted(tuple(r) for r in split.clean.collect()) == [(1, 2, 1), (2, 1, 0)]
    reasons = sorted((r.id1, r.id2 or -1, r.reason) for r in split.quarantine.collect())
    assert reasons == [(1, -1, "null_field"), (1, 3, "bad_label"), (1, 9, "unknown_id"), (2, 3, "conflict"),
                       (2, 3, "conflict"), (3, 1, "null_field"), (3, 3, "self_pair")]


def test_current_papers_ignore_arrival_order(spark):
    t = [dt.datetime(2000, 1, d) for d in (1, 2, 3)]
    rows = [(1, 1999, "new", t[2]), (1, 1998, "old", t[0]), (1, 1999, "new", t[2]), (2, None, "x", t[1])]
    df = spark.createDataFrame([(a, b, c, None, None, None, d) for a, b, c, d in rows],
                               "paper_id bigint, year int, title string, authors string, journal string, "
                               "abstract string, revised_at timestamp")
    got = sorted((r.paper_id, r.title) for r in cleaning.current_papers(df).collect())
    assert got == [(1, "new"), (2, "x")]
