"""Classifiers against always answering "cites", and candidate links against plain loops."""

import pytest

from citeweave.functions.text import tokens
from citeweave.plans import classifiers, discovery


@pytest.mark.parametrize("job", [classifiers.tree_link_classifier, classifiers.content_link_classifier,
                                 classifiers.graph_link_holdout_classifier, classifiers.graph_link_classifier, classifiers.svm_link_classifier])
def test_predictions_beat_the_commoner_label(spark, sf001, job):
    rows = [(r.label, r.prediction) for r in job(spark, sf001).collect()]

    def weighted_f1(pairs):
        total = 0.0
        for c in (0, 1):
            hit, given, true = (sum(1 for p in pairs if f(p)) for f in (lambda p: p == (c, c), lambda p: p[1] == c, lambda p: p[0] == c))
            total += true * (2 * hit / (given + true) if given + true else 0)
        return total / len(pairs)

    assert len(rows) > 500
    assert weighted_f1(rows) > max(weighted_f1([(label, c) for label, _ in rows]) for c in (0, 1))


def test_candidates_follow_years_and_eras(spark, sf001):
    years = {r.paper_id: r.year for r in discovery.year_kmeans(spark, sf001).collect()}
    links = discovery.candidate_links(spark, sf001).collect()
    assert links
    for r in links:
        a, b = years[r.id_a], years[r.id_b]
        assert r.same_era == int((a >= 1998) == (b >= 1998)) and {r.src, r.dst} == {r.id_a, r.id_b}
        assert years[r.src] >= years[r.dst]
    near = {(r.id_a, r.id_b): r.linked for r in discovery.candidate_same_era_within_gap(spark, sf001).collect()}
    assert near == {(r.id_a, r.id_b): int(r.same_era and abs(years[r.id_a] - years[r.id_b]) < 4) for r in links}


def test_near_abstracts_are_near_copies(spark):
    """Abstracts made up for the test."""
    long = " ".join(f"word{i}" for i in range(80))
    rows = [(1, long), (2, long), (3, long + " "), (4, "quite another abstract about gluons"), (5, None), (6, ""), (7, "  "), (8, None)]
    papers = spark.createDataFrame(rows, "paper_id long, abstract string")
    assert {(r.id_a, r.id_b) for r in discovery.near_abstracts(papers).collect()} == {(1, 2), (1, 3), (2, 3)}


def test_lower_case_is_by_character(spark):
    df = spark.createDataFrame([("ΑΣ İX",)], "t string")
    assert df.select(tokens(df.t).alias("t")).first().t == ["ασ", "ix"]
