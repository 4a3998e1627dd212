"""Ingest and data-quality jobs over the raw tables.

Ingest jobs read raw tables with their declared schema, write the clean table
and a quarantine table with a reason per rejected row, and return the clean
table as written.  A rerun replaces both outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import quality
from citeweave.plans.inputs import CLEAN_PAIRS_CTE, CURRENT_PAPERS_CTE, Inputs
from citeweave.session import cut_lineage
from citeweave.sources import cleaning
from citeweave.sources.sinks import write_table


def _write_split(inp: Inputs, name: str, split: cleaning.Split) -> DataFrame:
    write_table(split.quarantine, inp.out(f"{name}_quarantine"))
    return write_table(split.clean, inp.out(name))


def ingest_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid paper record versions (usable year), distinct rows, as a clean table."""
    inp = Inputs(spark, tables_dir)
    return _write_split(inp, "papers_clean", cleaning.split_papers(inp.papers, cut_lineage))


def current_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per paper: the latest version, whatever the arrival order."""
    inp = Inputs(spark, tables_dir)
    return write_table(inp.current, inp.out("papers_current"))


def ingest_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed citation edges between known papers, without self-citations."""
    inp = Inputs(spark, tables_dir)
    return _write_split(inp, "citation_edges", cleaning.clean_citations(inp.citations, inp.papers, cut_lineage))


def parse_edge_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges parsed from raw snapshot lines; malformed lines quarantined."""
    inp = Inputs(spark, tables_dir)
    return _write_split(inp, "edge_file_edges", cleaning.parse_edge_lines(inp.edge_file_lines, cut_lineage))


def ingest_pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean distinct labelled pairs; unusable and contradictory rows quarantined."""
    inp = Inputs(spark, tables_dir)
    return _write_split(inp, "pair_labels_clean", cleaning.clean_pair_labels(inp.pair_labels, inp.papers, cut_lineage))


def ingest_pair_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct submitted pairs with first ask time, ask count and whether both are known."""
    inp = Inputs(spark, tables_dir)
    return write_table(cleaning.distinct_pair_queries(inp.pair_queries, inp.papers), inp.out("pair_queries_clean"))


def paper_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the raw paper records."""
    return quality.paper_quality_report(Inputs(spark, tables_dir).papers)


def dangling_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct citation edges with an end that has no paper record."""
    inp = Inputs(spark, tables_dir)
    return cleaning.dangling_citations(inp.citations, inp.papers)


def conflicting_pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairs given both labels, with the count of each."""
    return cleaning.conflicting_labels(Inputs(spark, tables_dir).pair_labels)


def label_citation_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled pairs cross-tabulated against the citation list."""
    inp = Inputs(spark, tables_dir)
    return quality.label_citation_agreement(inp.clean_pairs, inp.citations)


def citation_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges that only the citation listings or only the snapshot files hold."""
    inp = Inputs(spark, tables_dir)
    return cleaning.edges_of_one_source(inp.citations, cleaning.parse_edge_lines(inp.edge_file_lines).clean)


# Reference SQL (DuckDB) stating what each job returns, over the raw tables as views.
VALID_PAPER_VERSIONS_SQL = """
SELECT DISTINCT * FROM papers WHERE year IS NOT NULL AND year BETWEEN 1900 AND 2030"""

LATEST_PAPER_VERSIONS_SQL = "WITH " + CURRENT_PAPERS_CTE + " SELECT * FROM current_papers"

CLEAN_CITATION_EDGES_SQL = """
SELECT citing_id, cited_id, min(listed_at) AS first_listed_at, count(*) AS listings FROM citations
WHERE citing_id <> cited_id AND citing_id IN (SELECT paper_id FROM papers)
  AND cited_id IN (SELECT paper_id FROM papers)
GROUP BY citing_id, cited_id"""

PARSED_EDGE_LINES_SQL = """
WITH body AS (
  SELECT file_name, line_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS t
  FROM edge_file_lines WHERE NOT starts_with(line, '#'))
SELECT file_name, line_no, CAST(split_part(t, chr(9), 1) AS BIGINT) AS src,
       CAST(split_part(t, chr(9), 2) AS BIGINT) AS dst
FROM body
WHERE regexp_full_match(t, '[0-9]+\t[0-9]+')
  AND TRY_CAST(split_part(t, chr(9), 1) AS BIGINT) IS NOT NULL
  AND TRY_CAST(split_part(t, chr(9), 2) AS BIGINT) IS NOT NULL"""

CLEAN_PAIR_LABELS_SQL = "WITH " + CLEAN_PAIRS_CTE + " SELECT * FROM clean_pairs"

DISTINCT_PAIR_QUERIES_SQL = """
SELECT id1, id2, min(asked_at) AS first_asked_at, count(*) AS times_asked,
       (id1 IN (SELECT paper_id FROM papers) AND id2 IN (SELECT paper_id FROM papers)) AS known
FROM pair_queries GROUP BY id1, id2"""

PAPER_QUALITY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM papers),
v AS (SELECT paper_id, count(*) AS c FROM d GROUP BY paper_id)
SELECT (SELECT count(*) FROM papers) AS rows,
  (SELECT count(*) FROM v) AS distinct_papers,
  (SELECT count(*) FROM papers) - (SELECT count(*) FROM d) AS repeated_rows,
  (SELECT count(*) FROM v WHERE c >= 2) AS revised_papers,
  (SELECT count(*) FROM papers WHERE year IS NULL) AS null_year,
  (SELECT count(*) FROM papers WHERE year IS NOT NULL AND (year < 1900 OR year > 2030)) AS bad_year,
  (SELECT count(*) FROM papers WHERE regexp_full_match(coalesce(title, ''), '[ \t\r\n]*')) AS blank_title,
  (SELECT count(*) FROM papers WHERE regexp_full_match(coalesce(authors, ''), '[ \t\r\n]*')) AS blank_authors,
  (SELECT count(*) FROM papers WHERE regexp_full_match(coalesce(journal, ''), '[ \t\r\n]*')) AS blank_journal,
  (SELECT count(*) FROM papers WHERE regexp_full_match(coalesce(abstract, ''), '[ \t\r\n]*')) AS blank_abstract"""

DANGLING_CITATION_EDGES_SQL = """
WITH e AS (SELECT citing_id, cited_id, count(*) AS listings FROM citations GROUP BY citing_id, cited_id),
f AS (SELECT *, citing_id IN (SELECT paper_id FROM papers) AS ck, cited_id IN (SELECT paper_id FROM papers) AS dk
      FROM e)
SELECT citing_id, cited_id,
  CASE WHEN NOT ck AND NOT dk THEN 'both' WHEN NOT ck THEN 'citing' ELSE 'cited' END AS missing, listings
FROM f WHERE NOT ck OR NOT dk"""

CONFLICTING_LABEL_COUNTS_SQL = """
SELECT id1, id2, count(*) FILTER (WHERE label = 1) AS ones, count(*) FILTER (WHERE label = 0) AS zeros
FROM pair_labels WHERE id1 IS NOT NULL AND id2 IS NOT NULL AND label IN (0, 1)
GROUP BY id1, id2 HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0"""

LABEL_CITATION_CROSSTAB_SQL = "WITH " + CLEAN_PAIRS_CTE + """,
g AS (SELECT DISTINCT citing_id, cited_id FROM citations)
SELECT label,
  CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.citing_id = p.id1 AND g.cited_id = p.id2) THEN 1 ELSE 0 END AS cited,
  CASE WHEN EXISTS (SELECT 1 FROM g WHERE g.citing_id = p.id2 AND g.cited_id = p.id1) THEN 1 ELSE 0 END
    AS reverse_cited,
  count(*) AS pairs
FROM clean_pairs p GROUP BY ALL"""

EDGES_OF_ONE_SOURCE_SQL = """
WITH snapshot AS (SELECT DISTINCT src AS citing_id, dst AS cited_id FROM (""" + PARSED_EDGE_LINES_SQL + """)),
listed AS (SELECT DISTINCT citing_id, cited_id FROM citations)
SELECT *, 'citations' AS found_in FROM (FROM listed EXCEPT FROM snapshot)
UNION ALL SELECT *, 'snapshot' FROM (FROM snapshot EXCEPT FROM listed)"""
