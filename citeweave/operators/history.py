"""The citation network as it was known at given moments.

Edges are ``(citing_id, cited_id, since)``, one row each, and are known from ``since`` on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_listings(citations: DataFrame) -> DataFrame:
    """Distinct edges between two different ids, each with its first listing."""
    edges = citations.filter("citing_id != cited_id")
    return edges.groupBy("citing_id", "cited_id").agg(F.min("listed_at").alias("since"))


def utc_year(at: Column) -> Column:
    """The UTC calendar year of a timestamp, whatever the session's time zone."""
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(at) / 86400).cast("int")))


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / 3600).alias("hour")


def year_as_of(asked: DataFrame, papers: DataFrame) -> DataFrame:
    """``paper_id, at, year`` for the rows ``paper_id, at`` of ``asked`` whose paper had a record by then."""
    versions = papers.select("paper_id", "year", "revised_at")
    known = asked.join(versions, "paper_id").filter("revised_at <= at")
    return known.groupBy("paper_id", "at").agg(F.max_by("year", "revised_at").alias("year"))


def in_degree_as_of(asked: DataFrame, edges: DataFrame) -> DataFrame:
    """``paper_id, at, in_degree`` for distinct rows ``paper_id, at``: the edges to the paper known by then.

    Edges are counted by hour before they are added up, so the running total of a heavily
    cited paper takes a row for each hour and not for each edge.  Only edges of the very
    hour asked about are compared one by one."""
    cited = edges.select(F.col("cited_id").alias("paper_id"), _hour(F.col("since")), "since")
    asked = asked.select("paper_id", "at", _hour(F.col("at")))
    hours = cited.select("paper_id", "hour", F.lit(1).alias("n")).unionByName(
        asked.select("paper_id", "hour", F.lit(0).alias("n"))).groupBy("paper_id", "hour").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("paper_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = hours.select("paper_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = asked.join(cited, ["paper_id", "hour"]).filter("since <= at").groupBy("paper_id", "at").agg(
        F.count(F.lit(1)).alias("within"))
    return asked.join(totals, ["paper_id", "hour"]).join(within, ["paper_id", "at"], "left").select(
        "paper_id", "at", (F.col("before") + F.coalesce("within", F.lit(0))).alias("in_degree"))


def common_neighbors_as_of(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``id1, id2, at, common_neighbors`` for distinct rows ``id1, id2, at`` that share a neighbour.

    A neighbour counts as often as the less connected of both papers is joined to it, in
    either direction.  The paper with fewer neighbours is expanded and the other looked up
    by paper and neighbour, so a heavily cited paper is never expanded for each of its pairs."""
    never = F.lit(None).cast("timestamp")
    joined = edges.select(F.col("citing_id").alias("paper_id"), F.col("cited_id").alias("neighbor"),
                          F.col("since").alias("cites"), never.alias("cited"))
    joined = joined.unionByName(edges.select(F.col("cited_id").alias("paper_id"), F.col("citing_id").alias("neighbor"),
                                             never.alias("cites"), F.col("since").alias("cited")))
    joined = joined.groupBy("paper_id", "neighbor").agg(F.min("cites").alias("cites"), F.min("cited").alias("cited"))
    size = joined.groupBy("paper_id").agg(F.count(F.lit(1)).alias("size"))
    sized = pairs.join(size.toDF("id1", "size1"), "id1").join(size.toDF("id2", "size2"), "id2")
    first = F.col("size1") <= F.col("size2")
    sized = sized.select("id1", "id2", "at", F.when(first, F.col("id1")).otherwise(F.col("id2")).alias("few"),
                         F.when(first, F.col("id2")).otherwise(F.col("id1")).alias("many"))

    def known(side: str) -> Column:
        return sum((F.coalesce((F.col(f"{way}_{side}") <= F.col("at")).cast("int"), F.lit(0)) for way in ("cites", "cited")), F.lit(0))

    shared = sized.join(joined.toDF("few", "neighbor", "cites_few", "cited_few"), "few").filter(known("few") > 0)
    shared = shared.join(joined.toDF("many", "neighbor", "cites_many", "cited_many"), ["many", "neighbor"])
    return shared.groupBy("id1", "id2", "at").agg(F.sum(F.least(known("few"), known("many"))).alias("common_neighbors"))
