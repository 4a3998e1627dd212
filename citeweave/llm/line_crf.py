"""Quality of documents from a conditional random field over their lines.

Every line is good or bad.  A line's evidence is its own shape (length, symbols,
capitals, repeated words and so on) and that of the lines before and after it, and a
linear chain links each line's label to the next one's.  Forward-backward gives each
line its marginal probability of being good; the mean over lines, weighted by length,
is the document's quality, put on the scale of the labels by a logistic curve.

The field is fitted by gradient ascent on a bounded sample of labelled documents, whose
lines all carry their document's label.  Scoring is one pass without a shuffle.

A null or empty text is one empty line.  Without labels of both kinds every document
scores near the commoner one.  Repeated rows are scored row by row.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import read
from citeweave.llm.labels import fit_logistic, held_out, labelled_sample, logistic

THRESHOLD = 0.7
SHAPES = 9
#: Lines of one chain during training; longer documents are several chains.
CHAIN = 32
STEPS, RATE = 250, 0.05
CAPITALS, SMALL, DIGITS = (re.compile(p) for p in ("[^A-ZÀ-ÖØ-Þ]+", "[^a-zß-öø-ÿ]+", "[^0-9]+"))


def shape(line: str) -> tuple[float, ...]:
    """What a line looks like, as numbers of about the same size."""
    n = len(line)
    if not n:
        return (0.0,) * (SHAPES - 1) + (1.0,)
    words = line.split()
    capitals, small, digits = (len(p.sub("", line)) for p in (CAPITALS, SMALL, DIGITS))
    rest = n - capitals - small - digits - line.count(" ")
    count = len(words) or 1
    return (
        math.log1p(n) / 5, capitals / n, digits / n, 4 * rest / n, line.count("|") / count, line.count("!") / count,
        len(set(words)) / count, n / count / 10, 0.0,
    )


def evidence(sample: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, each text's number of lines, and the lines' lengths."""
    split = [t.split("\n") for t in sample]
    sizes = np.array([len(x) for x in split], "i8")
    own = np.array([shape(line) for x in split for line in x]).reshape(-1, SHAPES)
    lengths = np.array([len(line) for x in split for line in x], "f8")
    ends = np.cumsum(sizes)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[ends - sizes], after[ends - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(len(own))]), sizes, lengths


def marginals(scores: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of equal length: each line's probability of being good, and that of each pair of neighbours' labels.

    ``scores`` (chains, lines) favour good over bad, ``links`` is the 2 x 2 table of transition scores."""
    chains, n = scores.shape
    local = np.stack([np.zeros_like(scores), scores], axis=2)
    local = np.exp(local - local.max(axis=2, keepdims=True))
    step = np.exp(links)
    ahead, back = np.empty((chains, n, 2)), np.ones((chains, n, 2))
    ahead[:, 0] = local[:, 0]
    for i in range(1, n):
        ahead[:, i] = (ahead[:, i - 1] @ step) * local[:, i]
        ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
    for i in range(n - 2, -1, -1):
        back[:, i] = (back[:, i + 1] * local[:, i + 1]) @ step.T
        back[:, i] /= back[:, i].sum(axis=1, keepdims=True)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * step * (local[:, 1:] * back[:, 1:])[:, :, None, :]
    return both[..., 1] / both.sum(axis=2), pairs / pairs.sum(axis=(2, 3), keepdims=True)


class LineField:
    """Weights of the lines' evidence and of neighbouring labels."""

    def __init__(self) -> None:
        self.weights, self.links = np.zeros(3 * SHAPES + 1), np.zeros((2, 2))

    def fit(self, sample: list[str], good: np.ndarray, weight: np.ndarray) -> None:
        x, sizes, _ = evidence(sample)
        by_length: dict[int, list[tuple[int, int]]] = {}
        for doc, (end, size) in enumerate(zip(np.cumsum(sizes).tolist(), sizes.tolist(), strict=True)):
            for first in range(end - size, end, CHAIN):
                by_length.setdefault(min(CHAIN, end - first), []).append((first, doc))
        groups = [(np.array([f for f, _ in c])[:, None] + np.arange(n), np.array([d for _, d in c])) for n, c in by_length.items()]
        share = weight / sizes  # each document counts by its weight, however many lines it has
        slope_of = [np.zeros_like(self.weights), np.zeros_like(self.links)]
        mean, square = ([np.zeros_like(s) for s in slope_of] for _ in range(2))
        for t in range(1, STEPS + 1):
            slopes = [-1e-4 * self.weights, -1e-4 * self.links]
            scores = x @ self.weights
            for lines, docs in groups:
                single, pairs = marginals(scores[lines], self.links)
                label, part = good[docs], share[docs]
                slopes[0] += ((label[:, None] - single) * part[:, None]).ravel() @ x[lines.ravel()]
                true = np.zeros((len(docs), 2, 2))
                true[np.arange(len(docs)), label, label] = lines.shape[1] - 1
                slopes[1] += ((true - pairs.sum(axis=1)) * part[:, None, None]).sum(axis=0)
            for i, values in enumerate((self.weights, self.links)):  # Adam
                mean[i] = 0.9 * mean[i] + 0.1 * slopes[i]
                square[i] = 0.99 * square[i] + 0.01 * slopes[i] ** 2
                values += RATE * (mean[i] / (1 - 0.9**t)) / (np.sqrt(square[i] / (1 - 0.99**t)) + 1e-8)

    def quality(self, sample: Iterable[str]) -> np.ndarray:
        """The length-weighted mean of the lines' log-odds and of their probabilities of being good."""
        x, sizes, lengths = evidence(sample)
        scores, firsts = x @ self.weights, np.cumsum(sizes) - sizes
        good = np.empty(len(scores))
        for n in np.unique(sizes).tolist():
            lines = firsts[sizes == n][:, None] + np.arange(n)
            good[lines] = marginals(scores[lines], self.links)[0]
        good = np.clip(good, 1e-6, 1 - 1e-6)
        weight = lengths + 1
        total = np.add.reduceat(weight, firsts)
        return np.column_stack([np.add.reduceat(weight * v, firsts) / total for v in (good, np.log(good / (1 - good)) / 5)])


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn from labelled documents; gives a function from a text column to how likely each text is good."""
    sample, good, weight = labelled_sample(docs, labels, "quality")
    field, scale = LineField(), np.zeros(3)
    if len(sample):
        field.fit(sample, good, weight)
        scale = fit_logistic(field.quality(sample), good, weight)

    def run(text: pd.Series) -> pd.Series:
        parts = [field.quality(text[i : i + 500]) for i in range(0, len(text), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *(logistic(x @ scale[:-1] + scale[-1]) for x in parts)]))

    likely = F.pandas_udf(run, "double")
    return lambda text: likely(F.coalesce(text, F.lit("")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs = read(spark, tables_dir, "documents")
    scored = docs.select("doc_id", scorer(docs, read(spark, tables_dir, "labels"))(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
