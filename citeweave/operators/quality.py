"""Data-quality checks over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import is_blank
from citeweave.operators.stats import with_stats
from citeweave.sources.cleaning import PAPER_COLUMNS, valid_year


def paper_quality_report(papers: DataFrame) -> DataFrame:
    """One row of counts over raw paper records: rows, distinct papers, repeated
    rows, papers with several distinct versions, null and bad years, and rows
    with a blank title, authors, journal or abstract.  Row counts include repeats."""
    year = F.col("year")
    rows = papers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(year.isNull()).alias("null_year"),
        F.count_if(year.isNotNull() & ~valid_year(year)).alias("bad_year"),
        *[F.count_if(is_blank(F.col(c))).alias(f"blank_{c}") for c in ("title", "authors", "journal", "abstract")],
    )
    versions = papers.select(*PAPER_COLUMNS).distinct().groupBy("paper_id").agg(F.count(F.lit(1)).alias("v"))
    per_paper = versions.agg(
        F.count(F.lit(1)).alias("distinct_papers"),
        F.sum("v").alias("distinct_rows"),
        F.count_if(F.col("v") >= 2).alias("revised_papers"),
    )
    out = with_stats(rows, per_paper)
    return out.select(
        F.col("rows").cast("long"),
        F.col("distinct_papers").cast("long"),
        (F.col("rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
        F.col("revised_papers").cast("long"),
        F.col("null_year").cast("long"),
        F.col("bad_year").cast("long"),
        *[F.col(f"blank_{c}").cast("long") for c in ("title", "authors", "journal", "abstract")],
    )


def label_citation_agreement(clean_pairs: DataFrame, citations: DataFrame) -> DataFrame:
    """Clean pairs counted by (label, cited, reverse_cited): whether (id1, id2), and
    whether (id2, id1), is a listed citation."""
    g = citations.select("citing_id", "cited_id").distinct()
    fwd = g.select(F.col("citing_id").alias("id1"), F.col("cited_id").alias("id2"), F.lit(1).alias("cited"))
    rev = g.select(F.col("cited_id").alias("id1"), F.col("citing_id").alias("id2"),
                   F.lit(1).alias("reverse_cited"))
    flagged = clean_pairs.join(fwd, ["id1", "id2"], "left").join(rev, ["id1", "id2"], "left")
    return flagged.groupBy(
        F.col("label").cast("int").alias("label"),
        F.coalesce(F.col("cited"), F.lit(0)).cast("int").alias("cited"),
        F.coalesce(F.col("reverse_cited"), F.lit(0)).cast("int").alias("reverse_cited"),
    ).agg(F.count(F.lit(1)).alias("pairs"))
