"""Who and what shapes the citation network: influence of papers, related papers,
co-authors, citation profiles of authors and impact factors of journals.

All of them rest on current papers and the clean edges between them.  A few papers
draw a large share of all citations, so edges are counted before anything is looked up
for the cited paper, and lists of references or authors are paired in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.authors import normalized_names
from citeweave.functions.text import WHITESPACE, lower_each
from citeweave.operators.cooccurrence import pairs_together
from citeweave.operators.influence import pagerank
from citeweave.plans.citations import cited_per_citing_year, listed_edges
from citeweave.plans.inputs import CURRENT_PAPERS_CTE, Inputs
from citeweave.sources.sinks import write_table

RELATED = 10


def clean_edges(inp: Inputs) -> DataFrame:
    """(citing_id, cited_id): distinct edges between two different known papers."""
    return listed_edges(inp).join(inp.current.select(F.col("paper_id").alias("cited_id")), "cited_id", "left_semi")


def paper_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every current paper over the clean edges, written as a table."""
    inp = Inputs(spark, tables_dir)
    return write_table(pagerank(inp.current, clean_edges(inp)), inp.out("paper_influence"))


def most_related(edges: DataFrame, top: int = RELATED) -> DataFrame:
    """(paper_id, related_id, rank, together, strength): for every paper the ``top`` papers
    that are most strongly cited together with it.

    ``together`` counts the papers that cite both and ``strength`` divides it by those that
    cite either.  Ties go to the greater ``together``, then to the smaller id.  Each task
    keeps its own best rows of a paper before they are shuffled, so a paper that is cited
    with nearly all others brings few rows to the final ranking."""
    cited_by = edges.groupBy("cited_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs_together(edges.join(cited_by, "cited_id"), "citing_id", "cited_id", carry=("n",))
    pairs = pairs.withColumn("strength", F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("item_a").alias("paper_id"), F.col("item_b").alias("related_id")),
        F.struct(F.col("item_b").alias("paper_id"), F.col("item_a").alias("related_id")))).alias("p"), "together", "strength")
    order = Window.partitionBy("paper_id").orderBy(F.col("strength").desc(), F.col("together").desc(), "related_id")
    ranked = both.select("p.*", "together", "strength").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("paper_id", "related_id", "rank", "together", "strength")


def related_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cited paper the ten papers most strongly cited together with it."""
    return most_related(clean_edges(Inputs(spark, tables_dir)))


def paper_authors(papers: DataFrame) -> DataFrame:
    """(paper_id, author): the distinct normalised names of each paper's author list."""
    return papers.select("paper_id", F.explode(normalized_names(F.col("authors"))).alias("author"))


def author_collaboration_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of authors who share a current paper, with the number of papers they share."""
    pairs = pairs_together(paper_authors(Inputs(spark, tables_dir).current), "paper_id", "author")
    return pairs.select(F.col("item_a").alias("author_a"), F.col("item_b").alias("author_b"), F.col("together").alias("papers"))


def citation_profile(authored: DataFrame, cited_by: DataFrame) -> DataFrame:
    """(author, papers, citations, h_index) from (paper_id, author) and (paper_id, cited_by).

    Papers are first counted by author and number of citations.  With them sorted by
    citations, the h-index is the greatest value of min(citations, papers cited at least as
    often), so the ranking holds a row for each number that occurs and not for each paper."""
    counted = authored.join(cited_by, "paper_id", "left").withColumn("cited_by", F.coalesce("cited_by", F.lit(0)))
    steps = counted.groupBy("author", "cited_by").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy("author").orderBy(F.col("cited_by").desc()).rowsBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("h", F.least("cited_by", at_least)).groupBy("author").agg(
        F.sum("n").alias("papers"), F.sum(F.col("n") * F.col("cited_by")).alias("citations"), F.max("h").cast("int").alias("h_index"))


def author_citation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers, citations and h-index of every author."""
    inp = Inputs(spark, tables_dir)
    cited_by = listed_edges(inp).groupBy(F.col("cited_id").alias("paper_id")).agg(F.count(F.lit(1)).alias("cited_by"))
    return citation_profile(paper_authors(inp.current), cited_by)


def impact_factors(papers: DataFrame, edges: DataFrame) -> DataFrame:
    """(journal, year, papers, citations, impact) for each journal and each year in which
    any paper appeared, if the journal published in one of the two years before.

    ``papers`` has (paper_id, year, journal) with valid years.  Each year's papers and each
    paper's citations of one year count in the two following years, so two aggregates
    replace a range join."""
    trimmed = F.regexp_replace("journal", "^" + WHITESPACE + "+|" + WHITESPACE + r"+\z", "")
    placed = papers.select("paper_id", F.col("year").alias("published"), lower_each(trimmed).alias("journal"))
    placed = placed.filter(F.col("journal") != "")
    sizes = placed.groupBy("journal", "published").agg(F.count(F.lit(1)).alias("n"))
    counted = sizes.select("journal", F.explode(F.array(F.col("published") + 1, F.col("published") + 2)).alias("year"), "n")
    counted = counted.groupBy("journal", "year").agg(F.sum("n").alias("papers"))
    counted = counted.join(papers.select("year").distinct(), "year", "left_semi")
    drawn = cited_per_citing_year(edges, papers).join(placed.withColumnRenamed("paper_id", "cited_id"), "cited_id")
    drawn = drawn.filter((F.col("citing_year") - F.col("published")).isin(1, 2)).groupBy("journal", F.col("citing_year").alias("year")).agg(
        F.sum("_n").alias("citations"))
    return counted.join(drawn, ["journal", "year"], "left").withColumn("citations", F.coalesce("citations", F.lit(0))).select(
        "journal", "year", "papers", "citations", (F.col("citations") / F.col("papers")).alias("impact"))


def journal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-year impact factor of every journal, year by year."""
    inp = Inputs(spark, tables_dir)
    return impact_factors(inp.points.select("paper_id", "year", "journal"), listed_edges(inp))


# Reference SQL (DuckDB) stating what each report returns, over the raw tables as views.
_EDGES = "WITH " + CURRENT_PAPERS_CTE + """,
edges AS (SELECT DISTINCT citing_id, cited_id FROM citations
  WHERE citing_id <> cited_id AND citing_id IN (SELECT paper_id FROM papers)
    AND cited_id IN (SELECT paper_id FROM papers)),
authored AS (SELECT DISTINCT paper_id, author FROM (
    SELECT paper_id, lower(trim(unnest(string_split(authors, ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
      AS author FROM current_papers) WHERE author <> '')"""

RELATED_PAPERS_SQL = _EDGES + """,
n AS (SELECT cited_id, count(*) AS n FROM edges GROUP BY cited_id),
pairs AS (SELECT a.cited_id AS paper_id, b.cited_id AS related_id, count(*) AS together
  FROM edges a JOIN edges b ON a.citing_id = b.citing_id AND a.cited_id <> b.cited_id GROUP BY ALL),
scored AS (SELECT p.*, together / (x.n + y.n - together) AS strength
  FROM pairs p JOIN n x ON x.cited_id = p.paper_id JOIN n y ON y.cited_id = p.related_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY strength DESC, together DESC, related_id) AS INTEGER)
  AS rank FROM scored)
SELECT paper_id, related_id, rank, together, strength FROM ranked WHERE rank <= """ + str(RELATED)

AUTHOR_COLLABORATION_SQL = _EDGES + """
SELECT a.author AS author_a, b.author AS author_b, count(*) AS papers
FROM authored a JOIN authored b ON a.paper_id = b.paper_id AND a.author < b.author GROUP BY ALL"""

AUTHOR_PROFILE_SQL = _EDGES + """,
cited AS (SELECT a.author, a.paper_id, count(e.citing_id) AS n FROM authored a LEFT JOIN edges e ON e.cited_id = a.paper_id
  GROUP BY a.author, a.paper_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY n DESC) AS place FROM cited)
SELECT author, count(*) AS papers, CAST(sum(n) AS BIGINT) AS citations, CAST(count(*) FILTER (WHERE n >= place) AS INTEGER) AS h_index
FROM ranked GROUP BY author"""

JOURNAL_IMPACT_SQL = _EDGES + """,
pts AS (SELECT paper_id, year,
    lower(trim(journal, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS journal
  FROM current_papers WHERE year BETWEEN 1900 AND 2030),
grid AS (SELECT p.journal, y.year, count(*) AS papers FROM (SELECT DISTINCT year FROM pts) y
  JOIN pts p ON p.year BETWEEN y.year - 2 AND y.year - 1 WHERE p.journal <> '' GROUP BY ALL),
drawn AS (SELECT b.journal, a.year, count(*) AS citations FROM edges e JOIN pts a ON a.paper_id = e.citing_id
  JOIN pts b ON b.paper_id = e.cited_id AND b.year BETWEEN a.year - 2 AND a.year - 1 GROUP BY ALL)
SELECT g.journal, g.year, g.papers, coalesce(d.citations, 0) AS citations, coalesce(d.citations, 0) / g.papers AS impact
FROM grid g LEFT JOIN drawn d ON d.journal = g.journal AND d.year = g.year"""
