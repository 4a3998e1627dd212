"""Learned title vectors and their pair similarity, checked by the laws they
must satisfy on the sf0.01 tables."""

import itertools
import math
import random

import numpy as np
import pytest

from citeweave.functions.text import tokens
from citeweave.operators.text import word2vec_embed
from citeweave.plans import features, text
from citeweave.plans.inputs import Inputs
from citeweave.plans.text import WORD2VEC_ITERATIONS, WORD2VEC_SEED


@pytest.fixture(scope="module")
def title_vectors(spark, sf001):
    rows = text.title_word2vec_vectors(spark, sf001).collect()
    return {r.paper_id: list(r.vector) for r in rows}


@pytest.fixture(scope="module")
def title_tokens(spark, sf001):
    cur = Inputs(spark, sf001).current.filter("title IS NOT NULL")
    return {r.paper_id: tuple(r.t) for r in cur.select("paper_id", tokens(cur.title).alias("t")).collect()}


def test_vectors_are_finite_and_equal_for_equal_tokens(title_vectors, title_tokens):
    assert set(title_vectors) == set(title_tokens)
    by_tokens = {}
    for pid, vec in title_vectors.items():
        assert len(vec) == 20 and all(math.isfinite(x) for x in vec)
        by_tokens.setdefault(title_tokens[pid], []).append(vec)
    for vecs in by_tokens.values():
        for v in vecs[1:]:
            assert np.allclose(v, vecs[0], rtol=1e-9, atol=1e-12)


def test_words_sharing_titles_are_closer(spark, sf001, title_tokens):
    cur = Inputs(spark, sf001).current
    _, model = word2vec_embed(cur, "title", size=20, window=5, min_count=0, seed=WORD2VEC_SEED,
                              max_iter=WORD2VEC_ITERATIONS)
    words = {r.word: np.array(r.vector.toArray()) for r in model.getVectors().collect()}

    def cos(a, b):
        na, nb = np.linalg.norm(words[a]), np.linalg.norm(words[b])
        return float(words[a] @ words[b] / (na * nb)) if na and nb else 0.0

    shared = {tuple(sorted(p)) for toks in title_tokens.values()
              for p in itertools.combinations(set(toks) - {""}, 2)}
    vocab = sorted(w for w in words if w)
    rng = random.Random(7)
    randoms = [tuple(rng.sample(vocab, 2)) for _ in range(len(shared))]
    assert np.mean([cos(a, b) for a, b in shared]) > np.mean([cos(a, b) for a, b in randoms])


def test_pair_similarity_follows_from_vectors(spark, sf001, title_vectors):
    rows = features.pair_title_vector_similarity(spark, sf001).collect()
    assert rows
    for r in rows:
        a, b = np.array(title_vectors[r.id1]), np.array(title_vectors[r.id2])
        den = float(a @ a) * float(b @ b)
        want = float(a @ b) / den if den > 0 else 0.0
        assert math.isfinite(r.title_sim)
        assert math.isclose(r.title_sim, want, rel_tol=1e-6, abs_tol=1e-9)


def test_vectors_are_trained_once_for_the_same_titles(spark, sf001, title_vectors, monkeypatch):
    trained = []

    def training(docs, *args, **kwargs):
        trained.append(docs.count())
        return word2vec_embed(docs, *args, **kwargs)

    monkeypatch.setattr(text.text, "word2vec_embed", training)
    again = text.title_word2vec_vectors(spark, sf001).collect()
    assert {r.paper_id: list(r.vector) for r in again} == title_vectors and not trained
    other = Inputs(spark, sf001)
    other.current = other.current.filter("paper_id % 2 = 0")
    assert text.title_vectors_w2v(other).count() == other.current.filter("title is not null").count() and len(trained) == 1
