"""Influence of the nodes of a directed graph, by PageRank.

With damping d, every node of N has influence (1 - d)/N + d * (S + D/N): S is what its
citing nodes pass on, each sharing its influence among all nodes it cites, and D is the
influence of nodes that cite nothing.  The same amount reaches every node from the first
and last term, so influence is in proportion to the solution of y = 1 + d * S(y), which
needs no pass over dangling nodes; scaling it to sum 1 gives the influence.

Starting from 1, what a round passes on is added to y and passed on in the next round.
These additions shrink by a rate that the rounds themselves show: if every node gained
between ``low`` and ``high`` times as much as in the rounds before, then all that is still
to come lies between gain * low / (1 - low) and gain * high / (1 - high).  The middle is
added, and the rounds end when half the width is within the allowed error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.stats import with_stats
from citeweave.session import cut_lineage

DAMPING = 0.85
#: Allowed relative error of each influence.
ERROR = 5e-4
#: Rounds between two looks at the gains; the lineage is cut as often.
ROUNDS = 6


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """(paper_id, influence) for every row of ``nodes`` (paper_id), over distinct ``edges``
    (citing_id, cited_id) between nodes.  An empty graph gives no rows.

    Only cited nodes are carried from round to round.  Their edges stay where they are,
    dealt out by citing node as each round's sums are, so a round shuffles only what is
    passed on; for a node that much of the graph cites, that is summed up map-side first."""
    shares = edges.groupBy("citing_id").agg((damping / F.count(F.lit(1))).alias("share"))
    weighted = cut_lineage(edges.join(shares, "citing_id"))
    state = weighted.groupBy(F.col("cited_id").alias("paper_id")).agg(F.sum("share").alias("delta")).select(
        "paper_id", (1 + F.col("delta")).alias("score"), F.lit(0.0).alias("before"), F.col("delta").alias("gain"), "delta")
    state = cut_lineage(state)
    inner = weighted.join(state.select(F.col("paper_id").alias("citing_id")), "citing_id", "left_semi")
    itself = state.select(F.col("paper_id").alias("citing_id"), F.col("paper_id").alias("cited_id"), F.lit(None).cast("double").alias("share"))
    inner = inner.select("citing_id", "cited_id", "share").unionByName(itself).repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "citing_id").persist()
    while True:
        state = state.select("paper_id", "score", F.col("gain").alias("before"), F.lit(0.0).alias("gain"), "delta")
        for _ in range(ROUNDS):
            state = _pass_on(state, inner)
        state = cut_lineage(state)
        rate = F.when(F.col("before") > 0, F.col("gain") / F.col("before")).when(F.col("gain") > 0, float("inf"))
        seen = state.agg(F.min(rate).alias("low"), F.max(rate).alias("high"), F.max(F.col("gain") / F.col("score")).alias("largest"),
                         F.sum("delta").alias("moving")).first()
        low, high = seen.low or 0.0, seen.high or 0.0
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (seen.largest or 0.0) * (most - least) / 2 <= error:
                to_come = (least + most) / 2
                break
        if seen.moving * damping / (1 - damping) <= error:  # all that is still to come, for all nodes together
            to_come = 0.0
            break
    inner.unpersist()
    solved = state.select("paper_id", (F.col("score") + F.col("gain") * to_come).alias("score"))
    scored = nodes.select("paper_id").join(solved, "paper_id", "left").select("paper_id", F.coalesce("score", F.lit(1.0)).alias("score"))
    return with_stats(scored, scored.agg(F.sum("score").alias("_all"))).select("paper_id", (F.col("score") / F.col("_all")).alias("influence"))


def _pass_on(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: every node passes its last addition on along its edges.

    ``edges`` has one from each node to itself, without a share, which carries along what
    the node holds.  So a round reads the last one's result once."""
    itself = F.col("share").isNull()
    moved = edges.join(state.withColumnRenamed("paper_id", "citing_id"), "citing_id").select(
        F.col("cited_id").alias("paper_id"), *[F.when(itself, F.col(c)).otherwise(0.0).alias(c) for c in ("score", "before", "gain")],
        F.when(itself, 0.0).otherwise(F.col("delta") * F.col("share")).alias("delta"))
    summed = moved.groupBy("paper_id").agg(*[F.sum(c).alias(c) for c in ("score", "before", "gain", "delta")])
    return summed.select("paper_id", (F.col("score") + F.col("delta")).alias("score"), "before", (F.col("gain") + F.col("delta")).alias("gain"), "delta")
