"""Discovery jobs: similar-title pairs, year eras and proposed citation links
without labels, and their scores against the citation list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import is_blank
from citeweave.operators import clustering, metrics, similarity, text
from citeweave.operators import pairs as P
from citeweave.plans.inputs import CURRENT_PAPERS_CTE, Inputs
from citeweave.session import cut_lineage
from citeweave.sources.cleaning import valid_year
from citeweave.sources.sinks import write_run_record, write_table

THRESHOLD = 0.7
MINHASH_TABLES = 15


def title_vectors(inp: Inputs) -> DataFrame:
    return text.tfidf(inp.current, "title", 1000)


def _with_eras(pairs: DataFrame, eras: DataFrame) -> DataFrame:
    ea = eras.select(F.col("year").alias("year_a"), F.col("era").alias("era_a"))
    eb = eras.select(F.col("year").alias("year_b"), F.col("era").alias("era_b"))
    return pairs.join(F.broadcast(ea), "year_a").join(F.broadcast(eb), "year_b")


def title_similar_pairs_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paper pairs whose title bucket sets are within Jaccard distance 0.7."""
    return similarity.exact_jaccard_join(title_vectors(Inputs(spark, tables_dir)), THRESHOLD)


def title_similar_pairs_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-hash similarity self-join of title bucket sets (15 tables, distance < 0.7)."""
    return similarity.minhash_join(title_vectors(Inputs(spark, tables_dir)), THRESHOLD, MINHASH_TABLES)


def abstract_near_pairs_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy abstracts: random-projection self-join of the abstract TF-IDF
    vectors (width 1000), Euclidean distance < 0.7.  Papers without an abstract
    count for the document frequencies but are paired with none.

    Width-10 vectors have norms below 1, so at that width nearly every pair lies
    within 0.7; the content job's width-1000 vectors make the join find papers
    whose abstracts are near copies."""
    return near_abstracts(Inputs(spark, tables_dir).current)


def near_abstracts(papers: DataFrame) -> DataFrame:
    written = papers.filter(~is_blank(F.col("abstract"))).select("paper_id")
    vec = text.tfidf(papers, "abstract", 1000).join(written, "paper_id", "left_semi")
    return similarity.euclidean_projection_join(vec, 1000, THRESHOLD, bucket_length=0.15, num_tables=8, band_size=8)


def _exact_with_years(inp: Inputs, papers: DataFrame) -> DataFrame:
    return similarity.exact_jaccard_join(title_vectors(inp), THRESHOLD, papers=papers.select("paper_id", "year"))


def candidate_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-title pairs directed from the newer paper to the older one."""
    inp = Inputs(spark, tables_dir)
    return P.orient_by_year(_exact_with_years(inp, inp.dated)).select("id_a", "id_b", "src", "dst")


def candidate_same_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-title pairs marked 1 when both papers share a two-means year era."""
    inp = Inputs(spark, tables_dir)
    eras = clustering.two_era_years(clustering.year_histogram(inp.points))
    pairs = _with_eras(_exact_with_years(inp, inp.points), eras)
    return pairs.select("id_a", "id_b", "distance", P.same_era(F.col("era_a"), F.col("era_b")).alias("same_era"))


def candidate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-title pairs with a rule era (1998 on) match and newer-to-older direction."""
    inp = Inputs(spark, tables_dir)
    eras = clustering.rule_era_years(clustering.year_histogram(inp.points))
    pairs = P.orient_by_year(_with_eras(_exact_with_years(inp, inp.points), eras))
    return pairs.select("id_a", "id_b", "distance", P.same_era(F.col("era_a"), F.col("era_b")).alias("same_era"),
                        "src", "dst")


def candidate_same_era_within_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-title pairs marked 1 when they share a rule era and differ by under four years."""
    inp = Inputs(spark, tables_dir)
    eras = clustering.rule_era_years(clustering.year_histogram(inp.points))
    pairs = _with_eras(_exact_with_years(inp, inp.points), eras)
    linked = P.same_era(F.col("era_a"), F.col("era_b"), F.col("year_a"), F.col("year_b"), max_year_gap=4)
    return pairs.select("id_a", "id_b", "distance", linked.alias("linked"))


def year_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper with a valid year assigned to one of two year eras."""
    inp = Inputs(spark, tables_dir)
    eras = clustering.two_era_years(clustering.year_histogram(inp.points))
    return inp.points.join(F.broadcast(eras), "year").select("paper_id", "year", "era")


def era_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the rule eras (1998 on versus earlier), squared distance."""
    hist = clustering.year_histogram(Inputs(spark, tables_dir).points)
    s = clustering.silhouette(hist, clustering.rule_era_years(hist), "era")
    return s.select("points", "silhouette")


def discovery_year_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the two-means year eras, with the split year."""
    hist = clustering.year_histogram(Inputs(spark, tables_dir).points)
    split = clustering.two_means_split(hist).select("split_year")
    s = clustering.silhouette(hist, clustering.two_era_years(hist), "era")
    return s.join(split, how="left").select(F.lit(2).alias("k"), "points", "split_year", "silhouette")


def silhouette_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means of paper years for k = 2..9 with the silhouette of each clustering."""
    hist = cut_lineage(clustering.year_histogram(Inputs(spark, tables_dir).points))
    rows = None
    for k in range(2, 10):
        s = clustering.silhouette(hist, clustering.kmeans_years(hist, k, seed=1)).select(
            F.lit(k).alias("k"), "clusters", "silhouette")
        rows = s if rows is None else rows.unionByName(s)
    return rows


def qualifying_pairs(inp: Inputs, among: DataFrame | None = None) -> DataFrame:
    """Pairs of papers with valid years, similar titles (min-hash join, distance
    < 0.7) and the same two-means era, with both years.  ``among`` restricts the
    papers that are paired, not those that titles and eras are measured on."""
    vec = title_vectors(inp).join((inp.points if among is None else among).select("paper_id"), "paper_id", "left_semi")
    eras = clustering.two_era_years(clustering.year_histogram(inp.points))
    dated = inp.points.join(F.broadcast(eras), "year").select("paper_id", "year", "era")
    return similarity.minhash_join(vec, THRESHOLD, MINHASH_TABLES, papers=dated, group="era").select(
        "id_a", "id_b", "distance", "year_a", "year_b")


def links_from_pairs(pairs: DataFrame) -> DataFrame:
    """Directed links newer -> older; equal years give both directions.  ``pairs`` must hold
    each pair once, so the links are distinct."""
    link, back = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    links = F.when(F.col("year_a") == F.col("year_b"), F.array(link, back)).otherwise(F.array(link))
    return P.orient_by_year(pairs).select(F.explode(links).alias("link"), "distance").select("link.*", "distance")


def predicted_rows_both_orders(pairs: DataFrame) -> DataFrame:
    """Two predicted rows per similar pair, as the classic job counted them: the
    newer-to-older link twice when years differ, each direction once when equal."""
    link, back = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    second = F.when(F.col("year_a") == F.col("year_b"), back).otherwise(link)
    return P.orient_by_year(pairs).select(F.explode(F.array(link, second)).alias("link")).select("link.*")


def _scores(inp: Inputs, pairs: DataFrame, dedupe: bool) -> DataFrame:
    if dedupe:
        return metrics.link_scores(links_from_pairs(pairs), inp.citations, dedupe=True)
    return metrics.link_scores(predicted_rows_both_orders(pairs), inp.citations, dedupe=False)


def discovery_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discovery job: similar-title papers of one era linked newer -> older.

    Writes the links and a run record with the era silhouette and both link
    scores, and returns the links as written."""
    inp = Inputs(spark, tables_dir)
    pairs = write_table(qualifying_pairs(inp), inp.out("discovery_pairs"))
    links = write_table(links_from_pairs(pairs), inp.out("discovery_links"))
    sil = discovery_year_silhouette(spark, tables_dir).first()
    raw = _scores(inp, pairs, dedupe=False).first()
    dedup = _scores(inp, pairs, dedupe=True).first()
    write_run_record(spark, inp.out("discovery_links_run"), {
        "split_year": sil["split_year"], "silhouette": sil["silhouette"], "points": sil["points"],
        "scores_both_orders": raw.asDict(), "scores_distinct": dedup.asDict(),
    })
    return links


def discovery_link_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery links scored the classic way, each similar pair counted in both orders."""
    inp = Inputs(spark, tables_dir)
    return _scores(inp, qualifying_pairs(inp), dedupe=False)


def discovery_link_scores_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct discovery links scored against distinct citations."""
    inp = Inputs(spark, tables_dir)
    return _scores(inp, qualifying_pairs(inp), dedupe=True)


# Reference SQL (DuckDB) for the year-era jobs, over the raw tables as views.
_POINTS = "WITH " + CURRENT_PAPERS_CTE + """,
pts AS (SELECT paper_id, year FROM current_papers WHERE year IS NOT NULL AND year BETWEEN 1900 AND 2030),
h AS (SELECT year, count(*) AS n FROM pts GROUP BY year),
stats AS (SELECT s.year AS split_year,
    (SELECT sum(n * year) / sum(n) FROM h WHERE h.year <= s.year) AS ml,
    (SELECT sum(n * year) / sum(n) FROM h WHERE h.year > s.year) AS mr
  FROM h s WHERE s.year < (SELECT max(year) FROM h)),
sse AS (SELECT split_year,
    (SELECT sum(n * (year - ml) * (year - ml)) FROM h WHERE year <= split_year)
    + (SELECT sum(n * (year - mr) * (year - mr)) FROM h WHERE year > split_year) AS sse FROM stats),
best AS (SELECT split_year FROM sse ORDER BY sse, split_year LIMIT 1)"""

TWO_MEANS_YEAR_ERAS_SQL = _POINTS + """
SELECT paper_id, year, CASE WHEN year > (SELECT split_year FROM best) THEN 1 ELSE 0 END AS era FROM pts"""

_SILHOUETTE = """,
hc AS (SELECT year, {era} AS c, count(*) AS n FROM pts GROUP BY ALL),
cn AS (SELECT c, sum(n) AS cn FROM hc GROUP BY c),
d AS (SELECT h1.year, h1.c, h1.n, h2.c AS c2, sum(h2.n * (h1.year - h2.year) * (h1.year - h2.year)) AS ds
      FROM hc h1, hc h2 GROUP BY h1.year, h1.c, h1.n, h2.c),
s AS (SELECT d.year, d.c, d.n, max(own.cn) AS ncl,
        max(CASE WHEN d.c2 = d.c AND own.cn > 1 THEN d.ds / (own.cn - 1) END) AS a,
        min(CASE WHEN d.c2 <> d.c THEN d.ds / o.cn END) AS b
      FROM d JOIN cn own ON own.c = d.c JOIN cn o ON o.c = d.c2 GROUP BY d.year, d.c, d.n),
sc AS (SELECT n, CASE WHEN ncl <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                      ELSE (b - a) / greatest(a, b) END AS score FROM s),
sil AS (SELECT sum(n) AS points,
  CASE WHEN (SELECT count(*) FROM cn) >= 2 THEN sum(n * score) / sum(n) END AS silhouette FROM sc)"""

RULE_ERA_SILHOUETTE_SQL = "WITH " + CURRENT_PAPERS_CTE + """,
pts AS (SELECT paper_id, year FROM current_papers WHERE year IS NOT NULL AND year BETWEEN 1900 AND 2030)""" + \
    _SILHOUETTE.format(era="CASE WHEN year >= 1998 THEN 1 ELSE 0 END") + " SELECT points, silhouette FROM sil"

TWO_MEANS_SILHOUETTE_SQL = _POINTS + \
    _SILHOUETTE.format(era="CASE WHEN year > (SELECT split_year FROM best) THEN 1 ELSE 0 END") + """
SELECT 2 AS k, points, (SELECT split_year FROM best) AS split_year, silhouette FROM sil"""
