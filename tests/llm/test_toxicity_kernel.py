"""The string kernel against plain enumeration, on words made up for the tests."""

import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from citeweave.llm import toxicity


def listed(word):
    """Weight of every subsequence of a word, by trying all places."""
    found = Counter()
    for length in (toxicity.ORDER, toxicity.ORDER - 1):
        for places in combinations(range(len(word)), length):
            spread = places[-1] - places[0] + 1
            letters = "".join(word[i] for i in places)
            if spread <= toxicity.SPREAD and letters.isalpha():
                found[letters] += toxicity.DECAY ** (spread - length) * (1 if length == toxicity.ORDER else toxicity.SHORT)
    norm = sum(x * x for x in found.values()) ** 0.5
    return {s: x / norm for s, x in found.items()}


def alike(a, b):
    return sum(x * b.get(s, 0.0) for s, x in a.items())


WORDS = ["grobnik", "gr.obnik", "zug", "ab", "", "aaaaaaa", "karenlotusa", "mi-vor", "renka", "salomi", "grob"]


def test_subsequences_equal_plain_enumeration():
    word, key, weight = toxicity.subsequences(WORDS)
    for i, text in enumerate(WORDS):
        got = {"".join(chr(96 + k // toxicity.PLACES**p % toxicity.PLACES) for p in range(3, -1, -1)).replace("`", ""): w
               for k, w in zip(key[word == i].tolist(), weight[word == i])}
        assert got == pytest.approx(listed(text)), text


def test_scores_equal_the_machine_on_the_whole_kernel():
    """The same support vector machine, with a kernel value for every word and landmark."""
    rng = random.Random(6)
    clean = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu"]) for _ in range(3)) for _ in range(60)]
    bad = ["grobnik", "gro.bnik", "zwapfel", "zwapffel", "g-robnik"]
    words, insult = bad + clean, np.arange(65) < 5
    landmarks = ["grobnik", "zwapfel", *clean[:10]]
    machine = toxicity.StringKernelMachine()
    machine.fit(words, insult, landmarks)

    marks = [listed(w) for w in landmarks]
    kernel = lambda of: np.array([[alike(listed(w), m) for m in marks] for w in of])
    values, vectors = np.linalg.eigh(kernel(landmarks))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    x, y = np.column_stack([kernel(words) @ whiten, np.ones(65)]), np.where(insult, 1.0, -1.0)
    share, w = np.where(insult, 0.1, 0.5 / 60), np.zeros(13)
    for _ in range(25):
        a = x[y * (x @ w) < 1]
        s, t = share[y * (x @ w) < 1], y[y * (x @ w) < 1]
        w = np.linalg.solve((a.T * s) @ a + 1e-4 * np.eye(13), a.T @ (s * t))
    asked = ["grobnikk", "zwap.fel", "karen", *clean[20:25]]
    assert machine.score(asked) == pytest.approx(kernel(asked) @ whiten @ w[:-1] + w[-1], abs=1e-2)


def test_memory_of_scoring_long_words():
    """20,000 words of 40 letters take under 300 MB more than the module itself."""
    code = """if True:
        import random, resource
        from citeweave.llm import toxicity
        machine, rng = toxicity.StringKernelMachine(), random.Random(1)
        words = ["".join(rng.choices("abcdefghij", k=40)) for _ in range(20_000)]
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        assert len(machine.score(words)) == 20_000
        print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)"""
    more = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=toxicity.__file__.rsplit("/citeweave/", 1)[0])
    assert int(more.stdout) < 300_000
