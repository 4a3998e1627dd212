"""Jobs over pair tables: keys, filters, folds, stacking and joins with citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import graph, metrics
from citeweave.operators import pairs as P
from citeweave.plans.inputs import CLEAN_PAIRS_CTE, CURRENT_PAPERS_CTE, Inputs
from citeweave.sources.tables import fill_missing_text


def pair_text_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row with its order-sensitive key 'id1 id2'."""
    return P.pair_key(Inputs(spark, tables_dir).pair_labels.select("id1", "id2", "label"))


def non_self_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose two ids differ."""
    return P.drop_self_pairs(Inputs(spark, tables_dir).pair_labels.select("id1", "id2", "label"))


def positive_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs with a label-1 row."""
    return P.positive_pairs(Inputs(spark, tables_dir).pair_labels)


def keyed_pair_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs with a reproducible 40/60 fold from a hash of seed and ids."""
    return P.keyed_split(Inputs(spark, tables_dir).clean_pairs, seed=18)


def random_pair_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs with a seeded random 40/60 fold."""
    return P.random_split(Inputs(spark, tables_dir).clean_pairs, 0.4, seed=18)


def first_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 clean pairs in id order, for trial runs."""
    return P.limit_pairs(Inputs(spark, tables_dir).clean_pairs, 1000)


def train_and_query_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labelled pairs (role 'train') stacked on distinct query pairs (role 'query')."""
    inp = Inputs(spark, tables_dir)
    queries = inp.pair_queries.select("id1", "id2").distinct()
    return P.union_train_and_query(inp.clean_pairs, queries)


def pairs_with_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs with both papers' current attributes."""
    inp = Inputs(spark, tables_dir)
    return P.attach_endpoints(inp.clean_pairs, inp.current).select(
        "id1", "id2", "label",
        *[f"{c}1" for c in P.ENDPOINT_COLUMNS], *[f"{c}2" for c in P.ENDPOINT_COLUMNS],
    )


def papers_text_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current papers with null title and abstract replaced by ''."""
    return fill_missing_text(Inputs(spark, tables_dir).current, ["title", "abstract"])


def labelled_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed multigraph of labelled rows between known papers."""
    inp = Inputs(spark, tables_dir)
    return graph.labelled_edges(inp.pair_labels, inp.current)


def predictions_with_true_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted pairs joined to their stored labels by (id1, id2)."""
    inp = Inputs(spark, tables_dir)
    labels = inp.pair_labels.filter(F.col("id2").isNotNull()).select("id1", "id2", "label")
    return inp.pair_queries.join(labels, ["id1", "id2"]).select("id1", "id2", "asked_at", "label")


def links_matching_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted pairs, read as links id1 -> id2, matched to citation rows."""
    inp = Inputs(spark, tables_dir)
    return metrics.match_ground_truth(inp.pair_queries, inp.citations).select("id1", "id2", "asked_at", "listed_at")


def link_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of submitted pairs, rows of citations and row matches between them."""
    inp = Inputs(spark, tables_dir)
    return metrics.link_hit_counts(inp.pair_queries, inp.citations)


def link_precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of distinct submitted pairs against distinct citations."""
    inp = Inputs(spark, tables_dir)
    s = metrics.link_scores(inp.pair_queries, inp.citations, pred_keys=("id1", "id2"), dedupe=True)
    return s.select("predicted", "true_edges", "hits", "precision", "recall", "f1")


# Reference SQL (DuckDB) stating what each job returns, over the raw tables as views.
PAIR_TEXT_KEYS_SQL = """
SELECT id1, id2, label, concat_ws(' ', CAST(id1 AS VARCHAR), CAST(id2 AS VARCHAR)) AS pair_key FROM pair_labels"""

NON_SELF_PAIRS_SQL = "SELECT id1, id2, label FROM pair_labels WHERE id1 <> id2"

POSITIVE_PAIRS_SQL = "SELECT DISTINCT id1, id2 FROM pair_labels WHERE label = 1 AND id2 IS NOT NULL"

KEYED_FOLDS_SQL = "WITH " + CLEAN_PAIRS_CTE + """
SELECT id1, id2, label,
  CASE WHEN CAST('0x' || substr(md5('18 ' || CAST(id1 AS VARCHAR) || ' ' || CAST(id2 AS VARCHAR)), 1, 8) AS BIGINT)
            % 10 < 4 THEN 'train' ELSE 'test' END AS fold
FROM clean_pairs"""

FIRST_PAIRS_SQL = "WITH " + CLEAN_PAIRS_CTE + " SELECT * FROM clean_pairs ORDER BY id1, id2 LIMIT 1000"

TRAIN_AND_QUERY_PAIRS_SQL = "WITH " + CLEAN_PAIRS_CTE + """
SELECT id1, id2, label, 'train' AS role FROM clean_pairs
UNION ALL
SELECT DISTINCT id1, id2, CAST(NULL AS INTEGER) AS label, 'query' AS role FROM pair_queries"""

PAIRS_WITH_ENDPOINTS_SQL = "WITH " + CURRENT_PAPERS_CTE + ", " + CLEAN_PAIRS_CTE + """
SELECT p.id1, p.id2, p.label, a.year AS year1, a.title AS title1, a.authors AS authors1, a.journal AS journal1,
  a.abstract AS abstract1, b.year AS year2, b.title AS title2, b.authors AS authors2, b.journal AS journal2,
  b.abstract AS abstract2
FROM clean_pairs p JOIN current_papers a ON a.paper_id = p.id1 JOIN current_papers b ON b.paper_id = p.id2"""

PAPERS_TEXT_FILLED_SQL = "WITH " + CURRENT_PAPERS_CTE + """
SELECT paper_id, year, coalesce(title, '') AS title, authors, journal, coalesce(abstract, '') AS abstract, revised_at
FROM current_papers"""

LABELLED_GRAPH_EDGES_SQL = """
SELECT id1, id2, label FROM pair_labels
WHERE label IN (0, 1) AND id1 IN (SELECT paper_id FROM papers) AND id2 IN (SELECT paper_id FROM papers)"""

QUERIES_WITH_LABELS_SQL = """
SELECT q.id1, q.id2, q.asked_at, l.label FROM pair_queries q
JOIN pair_labels l ON l.id1 = q.id1 AND l.id2 = q.id2"""

QUERIES_MATCHING_CITATIONS_SQL = """
SELECT q.id1, q.id2, q.asked_at, c.listed_at FROM pair_queries q
JOIN citations c ON c.citing_id = q.id1 AND c.cited_id = q.id2"""

QUERY_CITATION_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM pair_queries) AS predicted, (SELECT count(*) FROM citations) AS true_edges,
  (SELECT count(*) FROM pair_queries q JOIN citations c ON c.citing_id = q.id1 AND c.cited_id = q.id2) AS hits"""

QUERY_LINK_SCORES_SQL = """
WITH p AS (SELECT DISTINCT id1, id2 FROM pair_queries),
g AS (SELECT DISTINCT citing_id, cited_id FROM citations),
c AS (SELECT (SELECT count(*) FROM p) AS predicted, (SELECT count(*) FROM g) AS true_edges,
  (SELECT count(*) FROM p JOIN g ON g.citing_id = p.id1 AND g.cited_id = p.id2) AS hits),
r AS (SELECT *, CASE WHEN predicted > 0 THEN hits / predicted ELSE 0.0 END AS precision,
  CASE WHEN true_edges > 0 THEN hits / true_edges ELSE 0.0 END AS recall FROM c)
SELECT predicted, true_edges, hits, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM r"""
