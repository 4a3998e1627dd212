"""Mixing sources to target weights by cube-method balanced sampling.

Every source gets a target of words.  A document's expected number of copies is its
source's target over the source's words; the whole copies are certain, and the
fraction that is left is an inclusion probability.  The cube method settles these
fractions: it moves the probabilities of three documents at a time along the
direction that changes neither their expected words nor their expected number, until
one of them is taken or left out.  So each source's words stay at its target.

The fractions of a source are settled in blocks of bounded size, each of which leaves
at most two documents open; these go through the next round, until one block a source
is left.  Only its last two documents are drawn at random.  All draws come from hashes
of document ids, so reruns agree.

A null text has no words and a null source is a source of its own.  Documents without
words add none, so only their number is drawn.  If no text has words, all targets are
zero and nothing is taken.  Rows of one source that share an id, or that have no id and
the same text, are one document: they are taken equally often.  An empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.common import cut, own_key, read

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Open documents that one task settles.
BLOCK = 2_000


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``: shares of all words by weight, none above ``most`` times its source.

    With sources in order of cap over weight, those up to some place are at their caps and
    the rest share what is left by weight; the right place is the one with the highest
    level of words for each unit of weight.  Works on one row for each source."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
    cap = F.col("source_size") * most
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(everything))
    return level.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def settle(chance: np.ndarray, size: np.ndarray, draws: np.ndarray, land: bool) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping the sums of chance and of chance times size.

    At most two stay open; ``land`` draws these too."""
    chance = chance.copy()
    p, s, u = chance.tolist(), size.tolist(), draws.tolist()
    open_: list[int] = []
    for i in range(len(p)):
        if not 1e-9 < p[i] < 1 - 1e-9:
            p[i] = float(round(p[i]))
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min(((1 - p[j]) / m if m > 0 else p[j] / -m) for j, m in zip(open_, move, strict=True) if m)
        down = min((p[j] / m if m > 0 else (1 - p[j]) / -m) for j, m in zip(open_, move, strict=True) if m)
        step = up if u[i] * (up + down) < down else -down
        for j, m in zip(open_, move, strict=True):
            p[j] += step * m
            if not 1e-9 < p[j] < 1 - 1e-9:
                p[j] = float(round(p[j]))
        open_ = [j for j in open_ if 0 < p[j] < 1]
    if land:
        for j in open_:
            p[j] = float(u[j] < p[j])
    return np.array(p)


def _settler(land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "key"], ignore_index=True)
        rows["chance"] = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), rows["draw"].to_numpy(), land)
        return rows[["key", "source", "size", "chance"]]

    return run


def draw(open_: DataFrame, seed: int) -> DataFrame:
    """``key, source, size, chance``, with every chance moved to 0 or 1."""
    settled = None
    while True:
        counts = open_.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0] or 1
        blocked = open_.join(counts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")))

        number = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.lit(1 << 40)) / float(1 << 40)
        done = blocked.select("key", "source", "size", "chance", "block", number.alias("draw")).groupBy("source", "block").applyInPandas(_settler(most == 1), "key bigint, source string, size bigint, chance double")
        if most == 1:
            return done if settled is None else settled.unionByName(done)
        done = cut(done)
        closed = F.col("chance").isin(0.0, 1.0)
        settled = done.filter(closed) if settled is None else settled.unionByName(done.filter(closed))
        open_, seed = done.filter(~closed), seed + 2


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, key, source, size`` of every row."""
    source = F.col("source").cast("string").alias("source")
    return cut(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), own_key().alias("key"), source, words(F.col("text")).alias("size")))


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """``key, source, source_size, target, copies``: how many times the mix takes each document."""
    aims = targets(sized, weights).withColumnRenamed("source", "s")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    documents = sized.groupBy("key", "source").agg(F.sum("size").alias("size"))
    planned = documents.join(F.broadcast(aims), F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies)
    drawn = draw(planned.select("key", "source", "size", (F.col("copies") - F.floor("copies")).alias("chance")), seed)
    whole = F.floor("copies") + F.col("chance")
    return drawn.join(F.broadcast(aims), F.col("source").eqNullSafe(F.col("s"))).withColumn("copies", copies).select(
        "key", "source", "source_size", "target", whole.cast("int").alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` for every row."""
    sized = sizes(docs)
    planned = plan(sized, weights, seed).withColumnsRenamed({"key": "k", "source": "s"})
    return sized.join(planned, (F.col("key") == F.col("k")) & F.col("source").eqNullSafe(F.col("s"))).select("doc_id", "size", "source_size", "target", "copies")


def take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """The mix itself: every row as many times as it is taken, with all its columns."""
    taken = plan(sizes(docs), weights, seed).filter("copies > 0").select(F.col("key").alias("k"), F.col("source").alias("s"), F.sequence(F.lit(1), "copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), own_key().alias("key"), F.col("source").cast("string").alias("source"))
    copied = rows.join(taken, (F.col("key") == F.col("k")) & F.col("source").eqNullSafe(F.col("s"))).select("row", F.explode("copies"))
    return copied.select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix, and its source's target."""
    mixed = mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
