"""Lazy access to the raw tables of a folder and the clean tables derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources import cleaning
from citeweave.sources.sinks import output_path
from citeweave.sources.tables import read_table


class Inputs:
    """The raw tables of ``tables_dir`` and their clean forms, built on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def out(self, name: str) -> str:
        return output_path(self.spark, self.tables_dir, name)

    @cached_property
    def papers(self) -> DataFrame:
        return self.raw("papers")

    @cached_property
    def citations(self) -> DataFrame:
        return self.raw("citations")

    @cached_property
    def pair_labels(self) -> DataFrame:
        return self.raw("pair_labels")

    @cached_property
    def pair_queries(self) -> DataFrame:
        return self.raw("pair_queries")

    @cached_property
    def edge_file_lines(self) -> DataFrame:
        return self.raw("edge_file_lines")

    @cached_property
    def current(self) -> DataFrame:
        """Current papers: the latest version of every paper record."""
        return cleaning.current_papers(self.papers)

    @cached_property
    def clean_pairs(self) -> DataFrame:
        """Clean labelled pairs (id1, id2, label)."""
        return cleaning.clean_pair_labels(self.pair_labels, self.papers).clean

    @cached_property
    def dated(self) -> DataFrame:
        """Current papers with a non-null year."""
        return self.current.filter(F.col("year").isNotNull())

    @cached_property
    def points(self) -> DataFrame:
        """Current papers with a valid year, the points of year clustering."""
        return self.current.filter(cleaning.valid_year(F.col("year")))


# Reference SQL (DuckDB) for the shared clean inputs, used by the SQL of the jobs.
CURRENT_PAPERS_CTE = """current_papers AS (
  SELECT paper_id, year, title, authors, journal, abstract, revised_at FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY revised_at DESC) AS rn FROM papers
    WHERE paper_id IS NOT NULL)
  WHERE rn = 1)"""

CLEAN_PAIRS_CTE = """usable_pairs AS (
  SELECT id1, id2, label FROM pair_labels
  WHERE id1 IS NOT NULL AND id2 IS NOT NULL AND label IN (0, 1) AND id1 <> id2
    AND id1 IN (SELECT paper_id FROM papers) AND id2 IN (SELECT paper_id FROM papers)),
clean_pairs AS (
  SELECT id1, id2, min(label) AS label FROM usable_pairs GROUP BY id1, id2 HAVING min(label) = max(label))"""
