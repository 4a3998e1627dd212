"""Streaming jobs over the raw tables read as file streams.

Each ``run_*`` function takes a streaming DataFrame (so callers choose the
source), writes each batch through ``foreachBatch``, and returns the table after the
available input is processed.  Edges, current papers, monthly counts and the outcomes of
questions are merged by key into a :class:`KeyedTable`, where late rows correct earlier
ones; the other jobs append to :class:`BatchFolders`.  Restarting with the same checkpoint
resumes where the last committed batch ended.  The ``stream_*`` functions run them over a
data folder and take all files that have arrived as one batch: a merge rewrites stored
buckets, so a batch for each file would write a long backlog's table once for every file.
"""

from __future__ import annotations

import posixpath

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave import schemas
from citeweave.sources import cleaning
from citeweave.sources.sinks import committed_folders, write_table
from citeweave.sources.tables import read_stream_table, read_table
from citeweave.streaming.batches import BatchFolders
from citeweave.streaming.keyed import BUCKETS, KeyedTable
from citeweave.streaming.runner import run_available, stream_paths

EDGE_KEYS = ["citing_id", "cited_id"]

EDGE_TABLE = T.StructType([
    T.StructField("citing_id", T.LongType()), T.StructField("cited_id", T.LongType()),
    T.StructField("first_listed_at", T.TimestampType()), T.StructField("listings", T.LongType()),
])
IN_DEGREE_TABLE = T.StructType([T.StructField("cited_id", T.LongType()),
                                T.StructField("citing_papers", T.LongType())])
FIRST_LISTING = T.StructType([T.StructField("citing_id", T.LongType()), T.StructField("cited_id", T.LongType()),
                              T.StructField("first_listed_at", T.TimestampType())])
MONTH_COUNTS = T.StructType([T.StructField("month", T.TimestampType()), T.StructField("listings", T.LongType()),
                             T.StructField("new_edges", T.LongType())])
OUTCOMES = T.StructType([T.StructField("id1", T.LongType()), T.StructField("id2", T.LongType()),
                         T.StructField("first_asked_at", T.TimestampType()),
                         T.StructField("first_listed_at", T.TimestampType())])
PARSED_EDGES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
SCORES = T.StructType([T.StructField("id1", T.LongType()), T.StructField("id2", T.LongType()),
                       T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def utc_month(ts: Column, session_tz: str) -> Column:
    """The first instant of the UTC calendar month of ``ts``, whatever the session time zone."""
    utc_wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    month_wall = F.date_trunc("MONTH", utc_wall).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(session_tz), month_wall).cast("timestamp")


# ---------------------------------------------------------------- citation edges

def run_citation_edges(citations: DataFrame, papers: DataFrame, out_root: str, checkpoint: str,
                       buckets: int = BUCKETS) -> DataFrame:
    """The clean edge table: the least first listing of every edge and how often it is listed.
    Self-citations and unknown ids go to the quarantine folder of their batch."""
    spark = citations.sparkSession
    table = KeyedTable(spark, posixpath.join(out_root, "edges"), EDGE_KEYS, EDGE_TABLE, lambda rows: rows.groupBy(*EDGE_KEYS).agg(
        F.min("first_listed_at").alias("first_listed_at"), F.sum("listings").alias("listings")), buckets)
    quarantine = BatchFolders(spark, posixpath.join(out_root, "quarantine"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        split = cleaning.clean_citations(batch, papers)
        quarantine.write(batch_id, split.quarantine)
        table.merge(batch_id, split.clean)
        batch.unpersist()

    run_available(citations, merge, checkpoint, "citation_edges")
    return table.read()


def stream_citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citation listings streamed into the clean edge table."""
    ckpt, out = stream_paths(spark, tables_dir, "citation_edges")
    stream = read_stream_table(spark, tables_dir, "citations")
    return run_citation_edges(stream, read_table(spark, tables_dir, "papers"), out, ckpt)


# ---------------------------------------------------------------- paper upserts

def run_paper_upserts(papers: DataFrame, out_root: str, checkpoint: str, buckets: int = BUCKETS) -> DataFrame:
    """Upsert each batch of paper versions by paper_id, the greatest revised_at winning."""
    table = KeyedTable(papers.sparkSession, posixpath.join(out_root, "papers"), ["paper_id"], schemas.PAPERS,
                       cleaning.current_papers, buckets)
    run_available(papers, lambda batch, batch_id: table.merge(batch_id, batch), checkpoint, "paper_upserts")
    return table.read()


def stream_paper_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper record versions streamed as upserts into the current paper table."""
    ckpt, out = stream_paths(spark, tables_dir, "paper_upserts")
    return run_paper_upserts(read_stream_table(spark, tables_dir, "papers"), out, ckpt)


# ---------------------------------------------------------------- in-degree

def run_in_degree(citations: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Distinct citing papers per cited paper.  Spark's streaming deduplication keeps
    the distinct (citing, cited) edges in its state store, so each batch only
    carries first-seen edges, and their counts add up."""
    spark = citations.sparkSession
    table = BatchFolders(spark, posixpath.join(out_root, "in_degree"))
    fresh = citations.filter(F.col("citing_id") != F.col("cited_id")).select(*EDGE_KEYS).dropDuplicates(EDGE_KEYS)

    def count(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch.groupBy("cited_id").agg(F.count(F.lit(1)).alias("citing_papers")))

    run_available(fresh, count, checkpoint, "in_degree")
    return table.read(_empty(spark, IN_DEGREE_TABLE)).groupBy("cited_id").agg(F.sum("citing_papers").alias("citing_papers"))


def stream_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citing papers per cited paper, maintained from the citation stream."""
    ckpt, out = stream_paths(spark, tables_dir, "in_degree")
    return run_in_degree(read_stream_table(spark, tables_dir, "citations"), out, ckpt)


# ---------------------------------------------------------------- monthly counts

def run_monthly_citations(citations: DataFrame, out_root: str, checkpoint: str, buckets: int = BUCKETS) -> DataFrame:
    """Per UTC month: listings, and edges whose first listing falls in the month.

    First listings are kept by edge.  An edge that a batch brings, or lists earlier than
    known so far, counts in its new month and no longer in its old one."""
    spark = citations.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone")
    first = KeyedTable(spark, posixpath.join(out_root, "first_listing"), EDGE_KEYS, FIRST_LISTING,
                       lambda rows: rows.groupBy(*EDGE_KEYS).agg(F.min("first_listed_at").alias("first_listed_at")), buckets)
    months = KeyedTable(spark, posixpath.join(out_root, "months"), ["month"], MONTH_COUNTS, lambda rows: rows.groupBy(
        "month").agg(F.sum("listings").alias("listings"), F.sum("new_edges").alias("new_edges")), buckets=1)

    def counted(rows: DataFrame, at: str, listings: int, new_edges: int) -> DataFrame:
        return rows.groupBy(utc_month(F.col(at), tz).alias("month")).agg(
            F.sum(F.lit(listings)).alias("listings"), F.sum(F.lit(new_edges)).alias("new_edges"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        brought = batch.groupBy(*EDGE_KEYS).agg(F.min("listed_at").alias("first_listed_at")).persist()
        never = F.lit(None).cast("timestamp")
        known = first.stored(brought, batch_id).withColumnRenamed("first_listed_at", "old").withColumn("new", never)
        both = known.unionByName(brought.withColumnRenamed("first_listed_at", "new").withColumn("old", never))
        moved = both.groupBy(*EDGE_KEYS).agg(F.min("old").alias("old"), F.min("new").alias("new")).filter(
            "new is not null and (old is null or new < old)")
        months.merge(batch_id, counted(batch, "listed_at", 1, 0).unionByName(counted(moved, "new", 0, 1)).unionByName(
            counted(moved.filter("old is not null"), "old", 0, -1)))
        first.merge(batch_id, brought)
        brought.unpersist()
        batch.unpersist()

    run_available(citations, add, checkpoint, "monthly_citations")
    return months.read()


def stream_monthly_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly listings and newly seen edges from the citation stream."""
    ckpt, out = stream_paths(spark, tables_dir, "monthly_citations")
    return run_monthly_citations(read_stream_table(spark, tables_dir, "citations"), out, ckpt)


# ---------------------------------------------------------------- snapshot lines

def run_edge_file_lines(lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Parse each batch of snapshot lines; parsed edges and malformed lines are
    appended to their tables, one folder per batch."""
    spark = lines.sparkSession
    edges = BatchFolders(spark, posixpath.join(out_root, "edges"))
    quarantine = BatchFolders(spark, posixpath.join(out_root, "quarantine"))

    def parse(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        split = cleaning.parse_edge_lines(batch)
        edges.write(batch_id, split.clean)
        quarantine.write(batch_id, split.quarantine)
        batch.unpersist()

    run_available(lines, parse, checkpoint, "edge_file_lines")
    return edges.read(_empty(spark, PARSED_EDGES))


def stream_edge_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot file lines parsed into typed edges as they arrive."""
    ckpt, out = stream_paths(spark, tables_dir, "edge_file_lines")
    return run_edge_file_lines(read_stream_table(spark, tables_dir, "edge_file_lines"), out, ckpt)


# ---------------------------------------------------------------- outcomes of questions

def run_query_outcomes(pair_queries: DataFrame, citations: DataFrame, out_root: str, checkpoint: str,
                       buckets: int = BUCKETS) -> DataFrame:
    """When each submitted pair was first asked about and first listed as a citation, if ever.

    Either may come first, by any length of time, so listings that nobody has asked about
    yet are remembered too, on disk; the table ``outcomes`` leaves them out."""
    never = F.lit(None).cast("timestamp")
    asked = pair_queries.select("id1", "id2", F.col("asked_at").alias("first_asked_at"), never.alias("first_listed_at"))
    listed = citations.select(F.col("citing_id").alias("id1"), F.col("cited_id").alias("id2"),
                              never.alias("first_asked_at"), F.col("listed_at").alias("first_listed_at"))

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id1", "id2").agg(*[F.min(t).alias(t) for t in ("first_asked_at", "first_listed_at")])

    seen = KeyedTable(citations.sparkSession, posixpath.join(out_root, "seen"), ["id1", "id2"], OUTCOMES, earliest, buckets)
    run_available(asked.unionByName(listed), lambda batch, batch_id: seen.merge(batch_id, earliest(batch)), checkpoint,
                  "query_outcomes")
    return write_table(seen.read().filter("first_asked_at is not null"), posixpath.join(out_root, "outcomes"))


def stream_query_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted pairs matched with citation listings while both arrive."""
    ckpt, out = stream_paths(spark, tables_dir, "query_outcomes")
    queries, citations = (read_stream_table(spark, tables_dir, t) for t in ("pair_queries", "citations"))
    return run_query_outcomes(queries, citations, out, ckpt)


# ---------------------------------------------------------------- query scoring

def run_query_scoring(queries: DataFrame, model, tables: dict[str, DataFrame], out_root: str,
                      checkpoint: str) -> DataFrame:
    """Score each distinct submitted pair once with a fixed model.  Streaming
    deduplication remembers scored pairs across batches and restarts."""
    from citeweave.plans.classifiers import score_pairs

    spark = queries.sparkSession
    scores = BatchFolders(spark, posixpath.join(out_root, "scores"))
    fresh = queries.select("id1", "id2").dropDuplicates(["id1", "id2"])

    def score(batch: DataFrame, batch_id: int) -> None:
        scores.write(batch_id, score_pairs(model, tables, batch))

    run_available(fresh, score, checkpoint, "query_scoring")
    return scores.read(_empty(spark, SCORES))


def fixed_scoring_model(spark: SparkSession, tables_dir: str, saved: str):
    """The model and feature tables saved below ``saved``; trained and saved at the first start."""
    from citeweave.plans.classifiers import scoring_model
    from citeweave.plans.inputs import Inputs

    forest, features = posixpath.join(saved, "forest"), posixpath.join(saved, "features")
    if "metadata" not in committed_folders(spark, forest):
        model, tables = scoring_model(Inputs(spark, tables_dir), "stream_score_model")
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(posixpath.join(features, name))
        model.write().overwrite().save(forest)
    tables = {name: spark.read.parquet(posixpath.join(features, name)) for name in committed_folders(spark, features)}
    return RandomForestClassificationModel.load(forest), tables


def stream_query_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted pairs scored as they arrive with the graph model fixed beforehand."""
    ckpt, out = stream_paths(spark, tables_dir, "query_scoring")
    model, tables = fixed_scoring_model(spark, tables_dir, posixpath.join(out, "model"))
    stream = read_stream_table(spark, tables_dir, "pair_queries")
    return run_query_scoring(stream, model, tables, out, ckpt)
