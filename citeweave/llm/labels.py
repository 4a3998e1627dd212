"""Labelled documents to learn from, and the fold that is held out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.common import texts

#: Labelled documents of each kind that a model is fitted on.
EACH = 1_500


def held_out(doc_id: Column | str) -> Column:
    """A quarter of all documents, by a checksum of their ids, is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int = EACH) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels and weights of at most ``each`` documents of each label.

    The weights restore the labels' shares among all labelled documents."""
    marks = labels.select("doc_id", F.col(label).cast("int").alias("mark")).filter(F.col("mark").isin(0, 1) & ~held_out("doc_id"))
    marks = marks.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r.mark: r["count"] for r in marks.groupBy("mark").count().collect()}
    first = [marks.filter(F.col("mark") == m).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for m in (0, 1)]
    sample: pa.Table = texts(docs).join(F.broadcast(first[0].unionByName(first[1])), "doc_id").orderBy("doc_id").toArrow()
    mark = sample["mark"].to_numpy()
    got = np.bincount(mark, minlength=2)
    weight = np.array([counts.get(m, 0) / max(1, got[m]) for m in (0, 1)])[mark]
    return sample["text"].to_pylist(), mark, weight / max(1.0, weight.sum())


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = logistic(x @ w)
        slope = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x.T * (weight * np.maximum(p * (1 - p), 1e-4))) @ x + ridge * np.eye(len(w)), slope)
    return w


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
