"""Jobs that respect time: what was known about a pair when it was asked about, and how
many citations papers will draw in the year to come."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.history import (common_neighbors_as_of, first_listings, in_degree_as_of, utc_year,
                                         year_as_of)
from citeweave.plans.inputs import Inputs
from citeweave.sources import cleaning
from citeweave.sources.sinks import write_table

FORECAST_YEAR = 2003
#: Years before the forecast year that the model learns from.
TRAINING_YEARS = 3
HISTORY_FEATURES = ["last", "second_last", "third_last", "before", "age"]


def features_as_asked(queries: DataFrame, papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Year gap, in-degree gap and common neighbours of each distinct question, from the
    paper records and citation listings up to the moment it was asked.

    The citation that the question is about is left out of the network.  Papers without a
    record by then have no year, and those without citations an in-degree of 0."""
    pairs = queries.select("id1", "id2", F.col("asked_at").alias("at")).distinct()
    edges = first_listings(citations)
    ends = pairs.select("at", F.explode(F.array("id1", "id2")).alias("paper_id")).distinct()
    ends = in_degree_as_of(ends, edges).join(year_as_of(ends, papers), ["paper_id", "at"], "left")
    itself = edges.select(F.col("citing_id").alias("id1"), F.col("cited_id").alias("id2"), "since")
    found = pairs.join(itself, ["id1", "id2"], "left")
    for i in "12":
        found = found.join(ends.select(F.col("paper_id").alias(f"id{i}"), "at", F.col("in_degree").alias(f"degree{i}"),
                                       F.col("year").alias(f"year{i}")), [f"id{i}", "at"])
    found = found.join(common_neighbors_as_of(pairs, edges), ["id1", "id2", "at"], "left")
    others = F.col("degree2") - F.coalesce((F.col("since") <= F.col("at")).cast("int"), F.lit(0))
    return found.select("id1", "id2", F.col("at").alias("asked_at"), F.abs(F.col("year1") - F.col("year2")).alias("year_gap"),
                        F.abs(F.col("degree1") - others).alias("in_degree_gap"),
                        F.coalesce("common_neighbors", F.lit(0)).cast("long").alias("common_neighbors"))


def query_features_as_asked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph features of every submitted pair as they stood when it was asked about."""
    inp = Inputs(spark, tables_dir)
    return features_as_asked(inp.pair_queries, inp.papers, inp.citations)


def citation_histories(papers: DataFrame, edges: DataFrame, years: list[int]) -> DataFrame:
    """For each of ``years`` and each paper that appeared before it: the citations drawn in
    the three years before and in all years before, the paper's age, and ``actual``, those
    drawn in the year itself.  Citations count when they are first listed."""
    drawn = edges.groupBy(F.col("cited_id").alias("paper_id"), utc_year(F.col("first_listed_at")).alias("drawn_in")).agg(
        F.count(F.lit(1)).alias("n"))
    born = papers.groupBy("paper_id").agg(utc_year(F.min("revised_at")).alias("born"))
    rows = born.join(drawn, "paper_id", "left").withColumn("year", F.explode(F.array(*map(F.lit, years)))).filter("born < year")
    lag = F.col("year") - F.col("drawn_in")
    count = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias(name)
    return rows.groupBy("paper_id", "year").agg(
        count(lag == 1, "last"), count(lag == 2, "second_last"), count(lag == 3, "third_last"), count(lag > 0, "before"),
        F.first(F.col("year") - F.col("born")).alias("age"), count(lag == 0, "actual"))


def forecast(histories: DataFrame, year: int) -> DataFrame:
    """The histories of ``year`` with ``predicted``, from a random forest learned from the years before.

    It predicts ln(1 + citations), so that the few heavily cited papers don't outweigh all others."""
    logs = [F.log1p(F.col(c).cast("double")).alias(f"_{c}") for c in HISTORY_FEATURES]
    rows = histories.select("*", *logs, F.log1p(F.col("actual").cast("double")).alias("_label"))
    rows = VectorAssembler(inputCols=[f"_{c}" for c in HISTORY_FEATURES], outputCol="_features").transform(rows)
    forest = RandomForestRegressor(numTrees=30, maxDepth=6, minInstancesPerNode=10, seed=18, featuresCol="_features",
                                   labelCol="_label", predictionCol="_prediction")
    model = forest.fit(rows.filter(F.col("year") < year))
    return model.transform(rows.filter(F.col("year") == year)).select(
        *histories.columns, F.greatest(F.expm1("_prediction"), F.lit(0.0)).alias("predicted"))


def citation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The citations that each paper was forecast to draw in the last full year, and those it drew.

    Writes the histories that the model learns from, and the forecasts."""
    inp = Inputs(spark, tables_dir)
    edges = cleaning.clean_citations(inp.citations, inp.papers).clean
    years = list(range(FORECAST_YEAR - TRAINING_YEARS, FORECAST_YEAR + 1))
    histories = write_table(citation_histories(inp.papers, edges, years), inp.out("citation_histories"))
    return write_table(forecast(histories, FORECAST_YEAR).select(
        "paper_id", F.col("before").alias("citations_before"), "predicted", "actual"), inp.out("citation_forecasts"))


# Reference SQL (DuckDB): each question's features, counted edge by edge.
FEATURES_WHEN_ASKED_SQL = """WITH q AS (SELECT DISTINCT id1, id2, asked_at FROM pair_queries),
e AS (SELECT citing_id, cited_id, min(listed_at) AS since FROM citations WHERE citing_id <> cited_id GROUP BY ALL),
k AS (SELECT q.*, e.citing_id, e.cited_id FROM q JOIN e ON e.since <= q.asked_at
  AND (e.citing_id IN (q.id1, q.id2) OR e.cited_id IN (q.id1, q.id2)) AND NOT (e.citing_id = q.id1 AND e.cited_id = q.id2)),
d AS (SELECT id1, id2, asked_at, count(*) FILTER (cited_id = id1) AS d1, count(*) FILTER (cited_id = id2) AS d2 FROM k GROUP BY ALL),
m AS (SELECT id1, id2, asked_at, v, count(*) FILTER (p = id1) AS a, count(*) FILTER (p = id2) AS b FROM (
    SELECT id1, id2, asked_at, citing_id AS p, cited_id AS v FROM k
    UNION ALL SELECT id1, id2, asked_at, cited_id, citing_id FROM k) GROUP BY ALL),
c AS (SELECT id1, id2, asked_at, sum(least(a, b)) AS n FROM m GROUP BY ALL),
r AS (SELECT paper_id, year, revised_at, lead(revised_at) OVER (PARTITION BY paper_id ORDER BY revised_at) AS until
  FROM (SELECT DISTINCT paper_id, year, revised_at FROM papers))
SELECT q.id1, q.id2, q.asked_at, CAST(abs(r1.year - r2.year) AS INTEGER) AS year_gap,
  CAST(coalesce(abs(d1 - d2), 0) AS BIGINT) AS in_degree_gap, CAST(coalesce(c.n, 0) AS BIGINT) AS common_neighbors
FROM q LEFT JOIN d USING (id1, id2, asked_at) LEFT JOIN c USING (id1, id2, asked_at)
LEFT JOIN r r1 ON r1.paper_id = q.id1 AND r1.revised_at <= q.asked_at AND (r1.until IS NULL OR r1.until > q.asked_at)
LEFT JOIN r r2 ON r2.paper_id = q.id2 AND r2.revised_at <= q.asked_at AND (r2.until IS NULL OR r2.until > q.asked_at)"""
