"""Toxicity of documents by a string-kernel support vector machine.

Two words are alike as far as they share subsequences of ``ORDER`` characters, or one
less, which count less; a subsequence also counts less the wider it is spread, so an insult
still matches when characters are inserted into it or left out.  The kernel is approximated by Nystroem
features: the likeness to a bounded set of landmark words, whitened by the landmarks'
own kernel.  A linear support vector machine on these features is trained on labelled
sentences, each of which stands for its most telling word.

A linear machine on a kernel is itself a weighted sum over subsequences.  So the trained
weights fold into one table with a number for each subsequence, and a word's score needs
a few look-ups instead of a kernel against every landmark.  A document is scored by its
worst words.  Scoring is a single pass without a shuffle.

Letters spaced out (``s p a c e d``) are read as one word.  Null and empty texts score
like clean ones.  Without labels of both kinds every document scores the share of toxic
labels.  Repeated rows are scored row by row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from heapq import nlargest
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import read
from citeweave.llm.labels import fit_logistic, held_out, labelled_sample, logistic

THRESHOLD = 0.3
#: Subsequence length, widest spread, and what each further character costs.
ORDER, SPREAD, DECAY = 4, 7, 0.6
#: What a subsequence of one character less counts; words with only three letters have no others.
SHORT = 0.3
LANDMARKS, ROUNDS = 300, 2
#: Letters a to z, then five places for all other letters; 0 is any other character, which only spreads a subsequence.
PLACES = 32
#: Longer words are read in overlapping pieces.
PIECE, OVERLAP = 40, 10
#: Letters whose subsequences are listed at a time, and words that a task remembers before it starts afresh.
LETTERS, REMEMBERED = 50_000, 300_000
SPACED = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")
SENTENCE = re.compile(r"[.!?]\s|\n")


def split_words(text: str) -> list[str]:
    text = SPACED.sub(lambda m: "".join(m[0].split()), text.lower())
    return text.split()


def pieces(word: str) -> list[str]:
    return [word] if len(word) <= PIECE else [word[i : i + PIECE] for i in range(0, len(word) - OVERLAP, PIECE - OVERLAP)]


def batches(words: list[str]) -> Iterator[list[str]]:
    """The words in their order, cut where the next would take the letters over LETTERS."""
    start = letters = 0
    for i, word in enumerate(words):
        if i > start and letters + len(word) > LETTERS:
            yield words[start:i]
            start, letters = i, 0
        letters += len(word)
    if words:
        yield words[start:]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, subsequence and weight of everything that the words hold; each word's weights have unit length."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "u4")
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    latin = (letters >= 97) & (letters <= 122)
    codes = np.where(latin, letters.astype("i8") - 96, np.where(letters > 191, 27 + letters % 5, 0))
    keys, weights = [], []
    for rest in chain(combinations(range(1, SPREAD), ORDER - 1), combinations(range(1, SPREAD), ORDER - 2)):
        n = len(codes) - rest[-1]
        if n <= 0:
            continue
        key, whole = codes[:n], (codes[:n] > 0) & (word[:n] == word[rest[-1] :])
        for i in rest:
            key, whole = key * PLACES + codes[i : n + i], whole & (codes[i : n + i] > 0)
        keys.append((word[:n] * PLACES**ORDER + key)[whole])  # shorter ones have smaller keys, as no letter is 0
        length = len(rest) + 1
        weights.append(np.full(len(keys[-1]), DECAY ** (rest[-1] + 1 - length) * (1 if length == ORDER else SHORT)))
    if not keys:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    weight = np.bincount(place, np.concatenate(weights), len(key))
    word, key = np.divmod(key, PLACES**ORDER)
    return word, key, weight / np.sqrt(np.bincount(word, weight**2, len(words)))[word]


class StringKernelMachine:
    """A score for each word: over 0 for insults."""

    def __init__(self) -> None:
        self.table, self.shift = np.zeros(PLACES**ORDER, "f4"), -1.0

    def score(self, words: list[str]) -> np.ndarray:
        cut = [pieces(w) for w in words]
        every = [p for c in cut for p in c]
        scores = []
        for part in batches(every):
            word, key, weight = subsequences(part)
            scores.append(np.bincount(word, weight * self.table[key], len(part)))
        if not every:
            return np.zeros(0)
        return np.maximum.reduceat(np.concatenate(scores), np.cumsum([0, *map(len, cut[:-1])])) + self.shift

    def fit(self, words: list[str], insult: np.ndarray, landmarks: list[str]) -> None:
        """Squared-hinge support vector machine on Nystroem features."""
        def features(of: list[str]) -> np.ndarray:
            """Likeness to each landmark."""
            word, key, weight = subsequences(of)
            place = np.minimum(np.searchsorted(known, key), len(known) - 1)
            shared = known[place] == key
            word, place, weight = word[shared], place[shared], weight[shared]
            return np.column_stack([np.bincount(word, weight * row[place], len(of)).astype("f4") for row in rows])

        word, key, weight = subsequences(landmarks)
        known, place = np.unique(key, return_inverse=True)
        rows = np.zeros((len(landmarks), len(known)))
        rows[word, place] = weight
        values, vectors = np.linalg.eigh(features(landmarks).astype("f8"))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        x = np.ones((len(words), len(landmarks) + 1), "f4")
        done = 0
        for part in batches(words):
            x[done : done + len(part), :-1] = features(part) @ whiten
            done += len(part)
        y = np.where(insult, 1.0, -1.0)
        share = np.where(insult, 0.5 / max(1, insult.sum()), 0.5 / max(1, (~insult).sum()))
        w = np.zeros(x.shape[1])
        for _ in range(25):  # Newton steps on the examples within the margin
            inside = np.flatnonzero(y * (x @ w) < 1)
            square, side = 1e-4 * np.eye(len(w)), np.zeros(len(w))
            for part in np.array_split(inside, len(inside) // 2_000 + 1):
                own = x[part].astype("f8")
                square += own.T @ (own * share[part, None])
                side += own.T @ (share[part] * y[part])
            w = np.linalg.solve(square, side)
        self.table[:] = 0
        self.table[known], self.shift = (whiten @ w[:-1]) @ rows, float(w[-1])


def telling(sentences: list[list[str]], worth: dict[str, float]) -> list[str]:
    return [max(s, key=worth.__getitem__) for s in sentences if s]


def train(sample: list[str], toxic: np.ndarray) -> StringKernelMachine:
    """Learn from sentences, each standing for its most telling word, or piece of a long word.

    At first a word tells as much as its best run of characters, by how much more often
    toxic documents hold it than others; then the machine itself chooses."""
    machine = StringKernelMachine()
    once: dict[str, str] = {}  # each word is held once, however often it occurs
    documents = [[[once.setdefault(p, p) for w in split_words(s) if len(w) >= ORDER - 1 for p in pieces(w)] for s in SENTENCE.split(text)] for text in sample]
    grams = lambda w: {w[i : i + ORDER] for i in range(max(1, len(w) - ORDER + 1))}  # a short word is its own run
    held: tuple[Counter, Counter] = Counter(), Counter()
    for document, mark in zip(documents, toxic, strict=True):
        held[mark].update({g for s in document for w in s for g in grams(w)})
    total = np.bincount(toxic, minlength=2) + 1
    odds = {g: n / total[1] * np.log((n + 0.5) / total[1] / ((held[0][g] + 0.5) / total[0])) for g, n in held[1].items()}
    vocabulary = sorted(once)
    worth = {w: max(odds.get(g, 0.0) for g in grams(w)) for w in vocabulary}
    for _ in range(ROUNDS):
        # a toxic document is sure to hold an insult only in its worst sentence
        worst = [max(telling(d, worth), key=worth.__getitem__, default=None) for d, mark in zip(documents, toxic, strict=True) if mark]
        insults = Counter(w for w in worst if w)
        clean = Counter(w for d, mark in zip(documents, toxic, strict=True) if not mark for w in telling(d, worth))
        for w in insults.keys() & clean.keys():
            del insults[w]
        if not insults or not clean:
            return machine
        words = [*insults, *clean]
        landmarks = [w for c in (insults, clean) for w, _ in c.most_common(LANDMARKS // 2)]
        machine.fit(words, np.arange(len(words)) < len(insults), landmarks)
        worth = dict(zip(vocabulary, machine.score(vocabulary).tolist(), strict=True))
    return machine


def worst_words(sample: list[str], machine: StringKernelMachine, scores: dict[str, float]) -> np.ndarray:
    """The two worst scores of each document; words that are new to this process are scored together."""
    split = [set(split_words(t)) for t in sample]
    new = list(set().union(*split).difference(scores))
    scores.update(zip(new, machine.score(new).tolist(), strict=True))
    least = [machine.shift] * 2
    return np.array([[*nlargest(2, map(scores.__getitem__, words)), *least][:2] for words in split]).reshape(-1, 2)


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from labelled documents; gives a function from a text column to how likely each text is toxic."""
    sample, toxic, weight = labelled_sample(docs, labels, "toxic")
    machine = train(sample, toxic)
    scale = fit_logistic(worst_words(sample, machine, {}), toxic, weight) if len(sample) else np.array([0.0, 0.0, -40.0])
    shared = docs.sparkSession.sparkContext.broadcast((machine, scale))  # one number for each subsequence of letters

    def run(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, scale = shared.value
        known: dict[str, float] = {}  # ends with the task
        for text in column:
            scores = [np.zeros(0)]
            for start in range(0, len(text), 500):
                scores.append(logistic(worst_words(text[start : start + 500], machine, known) @ scale[:-1] + scale[-1]))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pd.Series(np.concatenate(scores))

    likely = F.pandas_udf(run, "double")
    return lambda text: likely(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below THRESHOLD, with all their columns."""
    return docs.filter(scorer(docs, labels)(F.col("text")) < THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    scored = docs.select("doc_id", scorer(docs, read(spark, tables_dir, "labels"))(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
