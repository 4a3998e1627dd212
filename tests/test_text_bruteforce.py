"""Text, vector and similarity jobs checked against plain-Python versions."""

import math

import duckdb
import pytest
from citeweave.plans import discovery, features, text
from citeweave.plans.cleaning import CLEAN_PAIR_LABELS_SQL
from tests import bruteforce as B
from tests.compare import duck


@pytest.fixture(scope="module")
def world(sf001):
    cur = B.current_papers(sf001)
    pairs = duck(sf001, CLEAN_PAIR_LABELS_SQL)
    titles = dict(zip(cur.paper_id, cur.title))
    abstracts = dict(zip(cur.paper_id, cur.abstract))
    return {
        "dir": sf001,
        "cur": cur,
        "pairs": list(zip(pairs.id1, pairs.id2, pairs.label)),
        "titles": titles,
        "t1000": B.tfidf(titles, 1000),
        "a1000": B.tfidf(abstracts, 1000),
        "a2000": B.tfidf(abstracts, 2000),
    }


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_golden_buckets():
    golden = {"": 372, "a": 170, "the": 710, "spin": 409, "gauge": 571, "theory": 524}
    assert {t: B.bucket(t, 1000) for t in golden} == golden


def test_title_tokens(spark, world):
    got = {r.paper_id: list(r.tokens) for r in text.title_tokens(spark, world["dir"]).collect()}
    assert got == {pid: B.tokens(t) for pid, t in world["titles"].items()}


def test_title_term_counts(spark, world):
    got = {(r.paper_id, r.bucket): r.tf for r in text.title_term_counts(spark, world["dir"]).collect()}
    want = {}
    for pid, t in world["titles"].items():
        for tok in B.tokens(t):
            key = (pid, B.bucket(tok, 1000))
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_abstract_idf_and_tfidf(spark, world):
    n = len(world["cur"])
    idf = {r.bucket: (r.df, r.idf) for r in text.abstract_idf_weights(spark, world["dir"]).collect()}
    for b, (df, w) in idf.items():
        assert close(w, math.log((n + 1) / (df + 1)))
    got = {(r.paper_id, r.bucket): r.weight for r in text.abstract_tfidf_vectors(spark, world["dir"]).collect()}
    want = {(p, b): w for p, v in world["a1000"].items() for b, w in v.items()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_title_tfidf(spark, world):
    got = {(r.paper_id, r.bucket): r.weight for r in text.title_tfidf_vectors(spark, world["dir"]).collect()}
    want = {(p, b): w for p, v in world["t1000"].items() for b, w in v.items()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def _by_pair(df, col):
    return {(r.id1, r.id2): r[col] for r in df.collect()}


def test_pair_text_similarities(spark, world):
    d = world["dir"]
    t, a, a2 = world["t1000"], world["a1000"], world["a2000"]
    checks = {
        "abstract_dot": (features.pair_abstract_dot, lambda x, y: B.dot(a[x], a[y])),
        "title_dot": (features.pair_title_dot, lambda x, y: B.dot(t[x], t[y])),
        "abstract_sim": (features.pair_abstract_cosine_squared,
                         lambda x, y: B.dot(a2[x], a2[y]) / (B.sq(a2[x]) * B.sq(a2[y]))
                         if B.sq(a2[x]) * B.sq(a2[y]) > 0 else 0.0),
        "title_cosine": (features.pair_title_cosine,
                         lambda x, y: B.dot(t[x], t[y]) / math.sqrt(B.sq(t[x]) * B.sq(t[y]))
                         if B.sq(t[x]) * B.sq(t[y]) > 0 else 0.0),
        "abstract_distance": (features.pair_abstract_euclidean,
                              lambda x, y: math.sqrt(sum((a[x].get(k, 0.0) - a[y].get(k, 0.0)) ** 2
                                                         for k in set(a[x]) | set(a[y])))),
        "title_jaccard": (features.pair_title_jaccard, lambda x, y: B.jaccard_distance(set(t[x]), set(t[y]))),
    }
    for col, (job, rule) in checks.items():
        got = _by_pair(job(spark, d), col)
        assert len(got) == len(world["pairs"]), col
        for x, y, _ in world["pairs"]:
            assert math.isclose(got[(x, y)], rule(x, y), rel_tol=1e-7, abs_tol=1e-9), (col, x, y)


def test_exact_similarity_join(spark, world):
    sets = {p: set(v) for p, v in world["t1000"].items() if v}
    want = B.similar_pairs(sets)
    got = {(r.id_a, r.id_b): r.distance for r in discovery.title_similar_pairs_exact(spark, world["dir"]).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_minhash_join_is_a_subset_with_high_recall(spark, world):
    sets = {p: set(v) for p, v in world["t1000"].items() if v}
    want = B.similar_pairs(sets)
    got = {(r.id_a, r.id_b): r.distance for r in discovery.title_similar_pairs_minhash(spark, world["dir"]).collect()}
    assert set(got) <= set(want)
    assert all(close(got[k], want[k]) for k in got)
    assert len(got) >= 0.99 * len(want)


def _eras(cur):
    years = sorted(y for y in cur.year.dropna().astype(int) if 1900 <= y <= 2030)
    best = None
    for s in sorted(set(years))[:-1]:
        lo = [y for y in years if y <= s]
        hi = [y for y in years if y > s]
        ml, mh = sum(lo) / len(lo), sum(hi) / len(hi)
        sse = sum((y - ml) ** 2 for y in lo) + sum((y - mh) ** 2 for y in hi)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, s)
    return best[1]


def test_discovery_links_against_brute_force(spark, world):
    cur = world["cur"]
    split = _eras(cur)
    year = {p: int(y) for p, y in zip(cur.paper_id, cur.year) if y == y and 1900 <= y <= 2030}
    sets = {p: set(v) for p, v in world["t1000"].items() if v and p in year}
    qual = {k: d for k, d in B.similar_pairs(sets).items()
            if (year[k[0]] > split) == (year[k[1]] > split)}
    want = {}
    for (a, b), d in qual.items():
        if year[a] > year[b]:
            want[(a, b)] = d
        elif year[b] > year[a]:
            want[(b, a)] = d
        else:
            want[(a, b)] = d
            want[(b, a)] = d
    got = {(r.src, r.dst): r.distance for r in discovery.discovery_links(spark, world["dir"]).collect()}
    assert set(got) <= set(want)
    assert len(got) >= 0.99 * len(want)
    assert all(close(got[k], want[k]) for k in got)
