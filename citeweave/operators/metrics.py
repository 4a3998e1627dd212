"""Scores of predictions and predicted links, each as a one-row table.

Every metric is one aggregate over the rows being scored (or over two key
aggregates joined on the link), so it is computed on the executors and only
the final row exists on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.stats import with_stats


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_scores(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: pairs, weighted_f1 and accuracy of binary predictions.

    F1 is computed per class c in {0, 1} (precision over predictions of c,
    recall over rows labelled c) and averaged with weights equal to each
    class's share of the labels; it is not the F1 of class 1 alone."""
    y = F.col(label)
    p = F.col(prediction)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("l1"), F.count_if(y == 0).alias("l0"),
        F.count_if(p == 1).alias("p1"), F.count_if(p == 0).alias("p0"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    n = F.col("n")
    f1_1 = _f1(_ratio(F.col("tp"), F.col("p1")), _ratio(F.col("tp"), F.col("l1")))
    f1_0 = _f1(_ratio(F.col("tn"), F.col("p0")), _ratio(F.col("tn"), F.col("l0")))
    weighted = _ratio(f1_1 * F.col("l1") + f1_0 * F.col("l0"), n)
    return counts.select(
        n.alias("pairs"),
        weighted.alias("weighted_f1"),
        _ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
    )


def link_scores(predicted: DataFrame, truth: DataFrame, pred_keys=("src", "dst"),
                true_keys=("citing_id", "cited_id"), dedupe: bool = True) -> DataFrame:
    """One row: predicted, hits, true_edges, precision, recall, f1 of predicted links
    against true edges, direction-sensitive.

    ``truth`` is reduced to distinct edges.  With ``dedupe`` the predictions are
    distinct links; without it every predicted row counts, so a link predicted
    twice that is an edge is two hits."""
    p = predicted.select(F.col(pred_keys[0]).alias("_s"), F.col(pred_keys[1]).alias("_d"))
    p = p.distinct() if dedupe else p.groupBy("_s", "_d").agg(F.count(F.lit(1)).alias("_k"))
    if dedupe:
        p = p.withColumn("_k", F.lit(1).cast("long"))
    g = truth.select(F.col(true_keys[0]).alias("_s"), F.col(true_keys[1]).alias("_d")).distinct()
    matched = p.join(g.withColumn("_hit", F.lit(1)), ["_s", "_d"], "left")
    pc = matched.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("predicted"),
        F.coalesce(F.sum(F.when(F.col("_hit") == 1, F.col("_k"))), F.lit(0)).cast("long").alias("hits"),
    )
    tc = g.agg(F.count(F.lit(1)).alias("true_edges"))
    out = with_stats(pc, tc)
    prec = _ratio(F.col("hits"), F.col("predicted"))
    rec = _ratio(F.col("hits"), F.col("true_edges"))
    return out.select("predicted", "hits", "true_edges", prec.alias("precision"), rec.alias("recall"),
                      _f1(prec, rec).alias("f1"))


def match_ground_truth(links: DataFrame, edges: DataFrame, link_keys=("id1", "id2"),
                       edge_keys=("citing_id", "cited_id")) -> DataFrame:
    """Direction-sensitive inner join of links to edges, keeping repeats on both sides."""
    e = edges.withColumnRenamed(edge_keys[0], link_keys[0]).withColumnRenamed(edge_keys[1], link_keys[1])
    return links.join(e, list(link_keys))


def link_hit_counts(links: DataFrame, edges: DataFrame, link_keys=("id1", "id2"),
                    edge_keys=("citing_id", "cited_id")) -> DataFrame:
    """One row: predicted (link rows), true_edges (edge rows) and hits, the number of
    (link row, edge row) matches.  Both sides are counted per key before the join,
    so repeated keys multiply as counts instead of as rows."""
    lk = links.groupBy(F.col(link_keys[0]).alias("_s"), F.col(link_keys[1]).alias("_d")).agg(
        F.count(F.lit(1)).alias("_k"))
    ek = edges.groupBy(F.col(edge_keys[0]).alias("_s"), F.col(edge_keys[1]).alias("_d")).agg(
        F.count(F.lit(1)).alias("_m"))
    hits = lk.join(ek, ["_s", "_d"]).agg(F.coalesce(F.sum(F.col("_k") * F.col("_m")), F.lit(0)).cast("long")
                                         .alias("hits"))
    pc = links.agg(F.count(F.lit(1)).alias("predicted"))
    tc = edges.agg(F.count(F.lit(1)).alias("true_edges"))
    return with_stats(with_stats(pc, tc), hits).select("predicted", "true_edges", "hits")
