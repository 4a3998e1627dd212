"""Near-duplicate groups against all pairs, on texts made up for the tests."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from citeweave.llm import near_duplicates


def made(seed=8):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "a b c d e f g", "a b c d e f g h", "É b c d e f", "é b c d e f"]
    boilerplate = " ".join(rng.choices(words, k=12))
    for size in (7, 8, 9, 11, 14, 20, 40, 90, 300):
        base = rng.choices(words, k=size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + size // 25)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1, 1, 3])] = rng.choices(words, k=rng.choice([0, 1, 2]))
            texts.append(" ".join([boilerplate] * (rng.random() < 0.3) + copy))
    texts += [boilerplate + " " + " ".join(rng.choices(words, k=30)) for _ in range(60)] + texts[20:40]
    rng.shuffle(texts)
    return [(i * 7 - 30, t, "clash") for i, t in enumerate(texts)]


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made()
    sets, root = {i: shingle_set(t) for i, t, _ in rows}, {i: i for i, _, _ in rows}
    for a, b in combinations(sets, 2):
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_linked_sets_share_a_key_that_neither_ignores():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        common = int(rng.integers(3, 400))
        differ = common // 3
        left = int(rng.integers(0, differ + 1))
        every = rng.integers(0, 2**64, common + differ, dtype="u8")
        a, b = np.sort(every[: common + left]), np.sort(np.concatenate([every[:common], every[common + left :]]))
        meets = False
        for x in near_duplicates.keys_of(a):
            for y in near_duplicates.keys_of(b):
                shared = np.isin(x[0], y[0])
                meets |= bool(x[1][shared].sum() > x[2] and y[1][np.isin(y[0], x[0])].sum() > y[2])
        assert meets


def test_empty_table(spark):
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
