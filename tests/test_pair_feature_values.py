"""Pair features, their scaling and the jobs built on them, against plain Python values."""

from collections import Counter, defaultdict

import pytest

from citeweave.plans import classifiers, discovery, features, pairs
from citeweave.plans.cleaning import CLEAN_PAIR_LABELS_SQL
from tests import bruteforce as B
from tests.compare import duck

GRAPH = ["abstract_sim", "common_neighbors", "year_gap", "title_sim", "in_degree_gap"]
CONTENT = ["abstract_dot", "title_dot", "shared_authors", "same_journal", "year_gap"]


def known(x):
    return None if x is None or x != x else x


@pytest.fixture(scope="module")
def world(sf001):
    """Both feature sets of every clean pair."""
    cur = B.current_papers(sf001)
    papers = {r.paper_id: r for r in cur.itertuples()}
    titles, abstracts = ({i: getattr(r, c) for i, r in papers.items()} for c in ("title", "abstract"))
    title, short, long = B.tfidf(titles, 1000), B.tfidf(abstracts, 1000), B.tfidf(abstracts, 2000)
    clean = [tuple(map(int, r)) for r in duck(sf001, CLEAN_PAIR_LABELS_SQL)[["id1", "id2", "label"]].values]
    bags, cited = defaultdict(Counter), Counter()
    for a, b, label in clean:
        if label:
            bags[a][b] += 1
            bags[b][a] += 1
            cited[b] += 1
    names = lambda i: [x for x in (papers[i].authors or "").rstrip(",").split(",")] if (papers[i].authors or "").rstrip(",") else []
    sim = lambda v, a, b: B.dot(v[a], v[b]) / (B.sq(v[a]) * B.sq(v[b])) if B.sq(v[a]) * B.sq(v[b]) > 0 else 0.0
    content, graph = {}, {}
    for a, b, label in clean:
        x, y = papers[a], papers[b]
        gap = None if known(x.year) is None or known(y.year) is None else abs(int(x.year) - int(y.year))
        shared = sum(m == n for m in names(a) for n in names(b))
        content[a, b] = (B.dot(short[a], short[b]), B.dot(title[a], title[b]), shared, int(bool(x.journal) and x.journal == y.journal), gap)
        graph[a, b] = (sim(long, a, b), sum((bags[a] & bags[b]).values()), gap, sim(title, a, b), abs(cited[a] - cited[b]))
    return {"dir": sf001, "clean": clean, "papers": papers, "title": title, "content": content, "graph": graph}


def close(got, expected):
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert [x is None for x in got[key]] == [x is None for x in values]
        assert [x or 0 for x in got[key]] == pytest.approx([x or 0 for x in values], rel=1e-9, abs=1e-12), key


def by_pair(df, columns):
    return {(r.id1, r.id2): tuple(r[c] for c in columns) for r in df.collect()}


def dated(rows, gap):
    return {k: v for k, v in rows.items() if v[gap] is not None}


def test_content_features(spark, world):
    close(by_pair(features.content_pair_features(spark, world["dir"]), CONTENT), world["content"])


def test_graph_features(spark, world):
    close(by_pair(features.graph_pair_features(spark, world["dir"]), GRAPH), world["graph"])


def test_feature_vectors(spark, world):
    got = {(r.id1, r.id2): tuple(r.features) for r in features.pair_feature_vectors(spark, world["dir"]).collect()}
    close(got, dated(world["content"], 4))


def test_rows_scaled_to_unit_sum(spark, world):
    got = {(r.id1, r.id2): tuple(r.features) for r in features.pair_features_l1(spark, world["dir"]).collect()}
    rows = dated(world["graph"], 2)
    close(got, {k: tuple(x / (sum(map(abs, v)) or 1) for x in v) for k, v in rows.items()})


def test_columns_scaled_to_their_range(spark, world):
    rows = dated(world["graph"], 2)
    low, high = [min(c) for c in zip(*rows.values())], [max(c) for c in zip(*rows.values())]
    expected = {k: tuple(0.5 if h == lo else (x - lo) / (h - lo) for x, lo, h in zip(v, low, high)) for k, v in rows.items()}
    close(by_pair(features.pair_features_min_max(spark, world["dir"]), GRAPH), expected)


def test_random_split_keeps_every_pair_once(spark, world):
    rows = pairs.random_pair_split(spark, world["dir"]).collect()
    assert sorted((r.id1, r.id2, r.label) for r in rows) == sorted(world["clean"])
    assert 0.3 < sum(r.fold == "train" for r in rows) / len(rows) < 0.5


@pytest.fixture(scope="module")
def similar(world):
    return B.similar_pairs({i: set(v) for i, v in world["title"].items() if v})


def test_orientation_and_eras_of_similar_titles(spark, world, similar):
    year = {i: known(r.year) for i, r in world["papers"].items()}
    expected = {(a, b): (b, a) if year[b] > year[a] else (a, b) for a, b in similar if year[a] is not None and year[b] is not None}
    got = {(r.id_a, r.id_b): (r.src, r.dst) for r in discovery.candidate_orientation(spark, world["dir"]).collect()}
    assert got == expected
    era = {r.paper_id: r.era for r in discovery.year_kmeans(spark, world["dir"]).collect()}
    got = {(r.id_a, r.id_b): r.same_era for r in discovery.candidate_same_era(spark, world["dir"]).collect()}
    assert got == {(a, b): int(era[a] == era[b]) for a, b in similar if a in era and b in era}


def test_link_scores_follow_from_the_similar_pairs(spark, world, similar, sf001):
    era = {r.paper_id: (r.era, r.year) for r in discovery.year_kmeans(spark, sf001).collect()}
    found = [(a, b) for a, b in similar if a in era and b in era and era[a][0] == era[b][0]]
    edges = set(map(tuple, duck(sf001, "SELECT DISTINCT citing_id, cited_id FROM citations").values.tolist()))
    both = []
    for a, b in found:
        both += [(a, b), (b, a)] if era[a][1] == era[b][1] else [(b, a) if era[b][1] > era[a][1] else (a, b)] * 2
    for job, links in ((discovery.discovery_link_scores, both), (discovery.discovery_link_scores_deduped, set(both))):
        row = job(spark, sf001).first()
        assert 0.99 * len(links) <= row.predicted <= len(links) and row.true_edges == len(edges)
        assert row.precision == pytest.approx(sum(x in edges for x in links) / len(links), rel=0.02)
        assert row.recall == pytest.approx(row.hits / len(edges))


def test_silhouettes_of_every_number_of_eras(spark, sf001):
    rows = {r.k: r for r in discovery.silhouette_sweep(spark, sf001).collect()}
    assert sorted(rows) == list(range(2, 10))
    assert all(1 <= r.clusters <= k and -1 <= r.silhouette <= 1 for k, r in rows.items())


@pytest.mark.parametrize("job, classifier", [(classifiers.content_link_weighted_f1, classifiers.content_link_classifier), (classifiers.graph_link_weighted_f1, classifiers.graph_link_classifier)])
def test_scores_of_predictions(spark, sf001, job, classifier):
    rows, score = classifier(spark, sf001).collect(), job(spark, sf001).first()
    f1 = 0.0
    for c in (0, 1):
        hit = sum(r.label == r.prediction == c for r in rows)
        said, own = sum(r.prediction == c for r in rows), sum(r.label == c for r in rows)
        f1 += own / len(rows) * (2 * hit / (said + own) if said + own else 0.0)
    # the random fold and the forest are seeded, so both runs predict alike
    assert score.pairs == len(rows) and score.weighted_f1 == pytest.approx(f1, abs=0.02)
    assert score.accuracy == pytest.approx(sum(r.label == r.prediction for r in rows) / len(rows), abs=0.02)


def test_every_known_submitted_pair_is_scored(spark, world, sf001):
    year = {i: known(r.year) for i, r in world["papers"].items()}
    asked = set(map(tuple, duck(sf001, "SELECT DISTINCT id1, id2 FROM pair_queries").values.tolist()))
    rows = classifiers.score_query_pairs(spark, sf001).collect()
    assert sorted((r.id1, r.id2) for r in rows) == sorted((a, b) for a, b in asked if a != b and year.get(a) is not None and year.get(b) is not None)
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)
