"""One-hop graph structure of labelled pairs: edges, neighbour bags, in-degrees,
common neighbours and pair triplets.

Neighbours are kept in long form ``(paper_id, neighbor, mult)``; a bag array is
only built where a caller asks for it.  Common neighbours expand the endpoint
with the smaller degree and look the other endpoint up by (paper, neighbour), so
a heavily cited paper is never expanded once per incident pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_edges(pair_labels: DataFrame, nodes: DataFrame, key: str = "paper_id") -> DataFrame:
    """The directed multigraph of labelled rows between known papers.

    Rows with a label other than 0 or 1, a null id or an unknown paper are
    dropped; parallel edges and self-loops stay."""
    ids = nodes.select(key).distinct()
    edges = pair_labels.filter(F.col("label").isin(0, 1)).select("id1", "id2", "label")
    edges = edges.join(ids.select(F.col(key).alias("id1")), "id1", "left_semi")
    return edges.join(ids.select(F.col(key).alias("id2")), "id2", "left_semi").select("id1", "id2", "label")


def neighbor_multiplicity(pairs: DataFrame) -> DataFrame:
    """(paper_id, neighbor, mult) over label-1 pairs, in both directions: a pair
    (a, b) adds b to a's bag and a to b's bag, and repeats add up."""
    pos = pairs.filter(F.col("label") == 1).select("id1", "id2")
    out = pos.select(F.col("id1").alias("paper_id"), F.col("id2").alias("neighbor"))
    back = pos.select(F.col("id2").alias("paper_id"), F.col("id1").alias("neighbor"))
    return out.unionByName(back).groupBy("paper_id", "neighbor").agg(F.count(F.lit(1)).alias("mult"))


def neighbor_bags(nodes: DataFrame, pairs: DataFrame, key: str = "paper_id") -> DataFrame:
    """(paper_id, neighbors): each node's bag of label-1 neighbours, ascending with
    repeats; [] for a node without one.  Repeats are counted before collecting."""
    nb = neighbor_multiplicity(pairs)
    bags = nb.groupBy("paper_id").agg(F.sort_array(F.collect_list(F.struct("neighbor", "mult"))).alias("_nm"))
    bags = bags.select(
        "paper_id",
        F.flatten(F.transform("_nm", lambda x: F.array_repeat(x["neighbor"], x["mult"].cast("int")))).alias(
            "neighbors"),
    )
    empty = F.array().cast("array<bigint>")
    return (
        nodes.select(F.col(key).alias("paper_id"))
        .join(bags, "paper_id", "left")
        .select("paper_id", F.coalesce(F.col("neighbors"), empty).alias("neighbors"))
    )


def in_degree(nodes: DataFrame, pairs: DataFrame, key: str = "paper_id") -> DataFrame:
    """(paper_id, in_degree): label-1 pairs pointing at each node; 0 when none."""
    deg = pairs.filter(F.col("label") == 1).groupBy(F.col("id2").alias("paper_id")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    return (
        nodes.select(F.col(key).alias("paper_id"))
        .join(deg, "paper_id", "left")
        .select("paper_id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("int").alias("in_degree"))
    )


def common_neighbors(pairs: DataFrame, nb: DataFrame, distinct: bool = False,
                     out: str = "common_neighbors") -> DataFrame:
    """``pairs`` with the size of the multiset intersection of both bags, or the
    number of distinct shared neighbours with ``distinct``; 0 when none.

    ``nb`` is :func:`neighbor_multiplicity`.  The endpoint with the smaller
    degree is expanded, and each of its neighbours is looked up under the other
    endpoint, so the work per pair is the smaller degree."""
    keys = pairs.select("id1", "id2")
    deg = nb.groupBy("paper_id").agg(F.sum("mult").alias("deg"))
    k = keys.join(deg.select(F.col("paper_id").alias("id1"), F.col("deg").alias("d1")), "id1", "left")
    k = k.join(deg.select(F.col("paper_id").alias("id2"), F.col("deg").alias("d2")), "id2", "left")
    k = k.filter(F.col("d1").isNotNull() & F.col("d2").isNotNull())
    first_smaller = F.col("d1") <= F.col("d2")
    k = k.select(
        "id1", "id2",
        F.when(first_smaller, F.col("id1")).otherwise(F.col("id2")).alias("probe"),
        F.when(first_smaller, F.col("id2")).otherwise(F.col("id1")).alias("other"),
    )
    probe = nb.select(F.col("paper_id").alias("probe"), "neighbor", F.col("mult").alias("m_probe"))
    other = nb.select(F.col("paper_id").alias("other"), "neighbor", F.col("mult").alias("m_other"))
    hits = k.join(probe, "probe").join(other, ["other", "neighbor"])
    value = F.count(F.lit(1)) if distinct else F.sum(F.least("m_probe", "m_other"))
    counts = hits.groupBy("id1", "id2").agg(value.alias(out))
    return pairs.join(counts, ["id1", "id2"], "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(0)).cast("int")
    )


def graph_triplets(pairs: DataFrame, nodes: DataFrame, graph_pairs: DataFrame, key: str = "paper_id") -> DataFrame:
    """One row per pair with both endpoints' years, neighbour bags and in-degrees,
    the graph built from the label-1 rows of ``graph_pairs``."""
    bags = neighbor_bags(nodes, graph_pairs, key)
    deg = in_degree(nodes, graph_pairs, key)
    attrs = (
        nodes.select(F.col(key).alias("paper_id"), "year")
        .join(bags, "paper_id")
        .join(deg, "paper_id")
    )
    a1 = attrs.select(F.col("paper_id").alias("id1"), F.col("year").alias("year1"),
                      F.col("neighbors").alias("neighbors1"), F.col("in_degree").alias("in_degree1"))
    a2 = attrs.select(F.col("paper_id").alias("id2"), F.col("year").alias("year2"),
                      F.col("neighbors").alias("neighbors2"), F.col("in_degree").alias("in_degree2"))
    return pairs.join(a1, "id1").join(a2, "id2").select(
        "id1", "id2", "label", "year1", "year2", "neighbors1", "neighbors2", "in_degree1", "in_degree2"
    )
