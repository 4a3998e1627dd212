"""Pair-feature jobs: text similarities, metadata matches and graph features of
clean labelled pairs, alone or as the content and graph feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators import graph, models, text, vectors
from citeweave.operators import pairs as P
from citeweave.plans.inputs import CLEAN_PAIRS_CTE, CURRENT_PAPERS_CTE, Inputs
from citeweave.plans.text import title_vectors_w2v

CONTENT_FEATURES = ["abstract_dot", "title_dot", "shared_authors", "same_journal", "year_gap"]
GRAPH_FEATURES = ["abstract_sim", "common_neighbors", "year_gap", "title_sim", "in_degree_gap"]
CLASSIFIER_GRAPH_FEATURES = ["abstract_sim", "title_sim", "common_neighbors", "year_gap", "in_degree_gap"]


def text_vectors(current: DataFrame, spec: dict[str, tuple[str, int]]) -> DataFrame:
    """TF-IDF vectors of several text columns, one row per paper with f_buckets and f_weights of each
    field f: ``spec`` maps field -> (text column, width).  IDF is fitted on all of ``current``."""
    out = None
    for field, (col, width) in spec.items():
        part = text.tfidf_arrays(current, col, width).withColumnsRenamed({c: f"{field}_{c}" for c in ("buckets", "weights")})
        out = part if out is None else out.join(part, "paper_id")
    return out


def with_vector_stats(pairs: DataFrame, current: DataFrame, spec: dict[str, tuple[str, int]]) -> DataFrame:
    return vectors.attach_array_stats(pairs, text_vectors(current, spec), list(spec))


def with_years(pairs: DataFrame, current: DataFrame) -> DataFrame:
    return P.attach_endpoints(pairs, current, ["year"])


def _one(spark: SparkSession, tables_dir: str, spec: dict, expr, name: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return with_vector_stats(inp.clean_pairs, inp.current, spec).select(
        "id1", "id2", "label", expr.alias(name)
    )


def pair_abstract_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of abstract TF-IDF vectors (width 1000) per clean pair."""
    return _one(spark, tables_dir, {"abstract": ("abstract", 1000)}, vectors.dot("abstract"), "abstract_dot")


def pair_title_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot product of title TF-IDF vectors (width 1000) per clean pair."""
    return _one(spark, tables_dir, {"title": ("title", 1000)}, vectors.dot("title"), "title_dot")


def pair_abstract_cosine_squared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a.b / (|a|^2 |b|^2) of abstract TF-IDF vectors (width 2000) per clean pair."""
    return _one(spark, tables_dir, {"abstract": ("abstract", 2000)},
                vectors.cosine_squared_norms("abstract"), "abstract_sim")


def pair_title_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True cosine of title TF-IDF vectors (width 1000) per clean pair."""
    return _one(spark, tables_dir, {"title": ("title", 1000)}, vectors.cosine("title"), "title_cosine")


def pair_abstract_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean distance of abstract TF-IDF vectors (width 1000) per clean pair."""
    inp = Inputs(spark, tables_dir)
    vecs = text_vectors(inp.current, {"abstract": ("abstract", 1000)})
    return vectors.attach_array_differences(inp.clean_pairs, vecs, ["abstract"]).select(
        "id1", "id2", "label", vectors.euclidean("abstract").alias("abstract_distance"))


def pair_title_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard distance of title bucket sets per clean pair."""
    return _one(spark, tables_dir, {"title": ("title", 1000)}, vectors.jaccard_distance("title"), "title_jaccard")


def _endpoint_feature(spark: SparkSession, tables_dir: str, cols: list[str], expr, name: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return P.attach_endpoints(inp.clean_pairs, inp.current, cols).select("id1", "id2", "label", expr.alias(name))


def pair_shared_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal name pairs across the two raw author lists per clean pair."""
    return _endpoint_feature(spark, tables_dir, ["authors"],
                             P.shared_authors(F.col("authors1"), F.col("authors2")), "shared_authors")


def pair_shared_authors_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct shared authors after trimming and case folding per clean pair."""
    return _endpoint_feature(spark, tables_dir, ["authors"],
                             P.shared_authors(F.col("authors1"), F.col("authors2"), normalize=True),
                             "shared_authors")


def pair_same_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when both papers name exactly the same journal, per clean pair."""
    return _endpoint_feature(spark, tables_dir, ["journal"],
                             P.same_journal(F.col("journal1"), F.col("journal2")), "same_journal")


def pair_year_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute publication-year difference per clean pair."""
    return _endpoint_feature(spark, tables_dir, ["year"], P.year_gap(F.col("year1"), F.col("year2")), "year_gap")


def _common(spark: SparkSession, tables_dir: str, distinct: bool) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    nb = graph.neighbor_multiplicity(inp.clean_pairs)
    return graph.common_neighbors(inp.clean_pairs, nb, distinct=distinct).select(
        "id1", "id2", "label", "common_neighbors")


def pair_common_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiset intersection size of the two neighbour bags per clean pair."""
    return _common(spark, tables_dir, distinct=False)


def pair_common_neighbors_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct shared neighbours per clean pair."""
    return _common(spark, tables_dir, distinct=True)


def with_in_degree_gap(pairs: DataFrame, deg: DataFrame) -> DataFrame:
    """``pairs`` with |in_degree1 - in_degree2| from the (paper_id, in_degree) table."""
    d1 = deg.select(F.col("paper_id").alias("id1"), F.col("in_degree").alias("_d1"))
    d2 = deg.select(F.col("paper_id").alias("id2"), F.col("in_degree").alias("_d2"))
    return pairs.join(d1, "id1").join(d2, "id2").withColumn(
        "in_degree_gap", F.abs(F.col("_d1") - F.col("_d2")).cast("int")).drop("_d1", "_d2")


def pair_in_degree_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute difference of label-1 in-degrees per clean pair."""
    inp = Inputs(spark, tables_dir)
    return with_in_degree_gap(inp.clean_pairs, graph.in_degree(inp.current, inp.clean_pairs)).select(
        "id1", "id2", "label", "in_degree_gap")


def pair_title_vector_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-norm cosine of learned title vectors per clean pair with two vectors."""
    inp = Inputs(spark, tables_dir)
    return vectors.dense_pair_similarity(inp.clean_pairs, title_vectors_w2v(inp), "title_sim").select(
        "id1", "id2", "label", "title_sim")


def neighbor_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current paper's bag of label-1 neighbours, repeats kept."""
    inp = Inputs(spark, tables_dir)
    return graph.neighbor_bags(inp.current, inp.clean_pairs)


def paper_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-1 in-degree of every current paper."""
    inp = Inputs(spark, tables_dir)
    return graph.in_degree(inp.current, inp.clean_pairs)


def graph_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pairs with both endpoints' years, neighbour bags and in-degrees."""
    inp = Inputs(spark, tables_dir)
    return graph.graph_triplets(inp.clean_pairs, inp.current, inp.clean_pairs)


def content_features(pairs: DataFrame, current: DataFrame) -> DataFrame:
    """The five content features of each pair: abstract and title TF-IDF dot
    products (width 1000), raw shared authors, same journal and year gap."""
    spec = {"abstract": ("abstract", 1000), "title": ("title", 1000)}
    stats = with_vector_stats(pairs, current, spec)
    ends = P.attach_endpoints(stats, current, ["year", "authors", "journal"])
    return ends.select(
        "id1", "id2", "label",
        vectors.dot("abstract").alias("abstract_dot"),
        vectors.dot("title").alias("title_dot"),
        P.shared_authors(F.col("authors1"), F.col("authors2")).alias("shared_authors"),
        P.same_journal(F.col("journal1"), F.col("journal2")).alias("same_journal"),
        P.year_gap(F.col("year1"), F.col("year2")).alias("year_gap"),
    )


def graph_feature_tables(current: DataFrame, graph_pairs: DataFrame,
                         title_vectors: DataFrame | None = None) -> dict[str, DataFrame]:
    """The per-paper inputs of the graph features: TF-IDF vectors (abstract width
    2000, and title width 1000 unless dense ``title_vectors`` are given), the
    neighbour multiplicities and in-degrees of the label-1 rows of
    ``graph_pairs``, and the years of ``current``."""
    spec = {"abstract": ("abstract", 2000)}
    if title_vectors is None:
        spec["title"] = ("title", 1000)
    tables = {
        "vectors": text_vectors(current, spec),
        "nb": graph.neighbor_multiplicity(graph_pairs),
        "deg": graph.in_degree(current, graph_pairs),
        "years": current.select("paper_id", "year"),
    }
    if title_vectors is not None:
        tables["title_vectors"] = title_vectors
    return tables


def graph_features_with(pairs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The five graph features of each pair from :func:`graph_feature_tables`:
    abstract_sim (squared-norm cosine), common_neighbors (bags), year_gap,
    title_sim and in_degree_gap.  A missing vector counts as zero."""
    dense_titles = "title_vectors" in tables
    fields = ["abstract"] if dense_titles else ["abstract", "title"]
    # short rows first: common neighbours read their pairs twice, and vectors make them long
    feats = graph.common_neighbors(pairs, tables["nb"])
    feats = with_in_degree_gap(feats, tables["deg"])
    feats = P.attach_endpoints(feats, tables["years"], ["year"])
    feats = feats.withColumn("year_gap", P.year_gap(F.col("year1"), F.col("year2")))
    if dense_titles:
        sims = vectors.dense_pair_similarity(pairs.select("id1", "id2"), tables["title_vectors"], "title_sim")
        feats = feats.join(sims, ["id1", "id2"], "left").fillna(0.0, subset=["title_sim"])
    feats = vectors.attach_array_stats(feats, tables["vectors"], fields)
    feats = feats.withColumn("abstract_sim", vectors.cosine_squared_norms("abstract"))
    if not dense_titles:
        feats = feats.withColumn("title_sim", vectors.cosine_squared_norms("title"))
    return feats.select("id1", "id2", "label", *GRAPH_FEATURES)


def graph_features(pairs: DataFrame, current: DataFrame, graph_pairs: DataFrame,
                   title_vectors: DataFrame | None = None) -> DataFrame:
    """The five graph features of each pair, the graph built from the label-1 rows
    of ``graph_pairs``; title_sim uses dense ``title_vectors`` when given, else
    title TF-IDF (width 1000)."""
    return graph_features_with(pairs, graph_feature_tables(current, graph_pairs, title_vectors))


def content_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content job's five features of every clean pair."""
    inp = Inputs(spark, tables_dir)
    return content_features(inp.clean_pairs, inp.current).select("id1", "id2", "label", *CONTENT_FEATURES)


def graph_pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph job's five features of every clean pair, title TF-IDF for titles."""
    inp = Inputs(spark, tables_dir)
    return graph_features(inp.clean_pairs, inp.current, inp.clean_pairs)


def pair_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content features of pairs with a year gap, as one ordered array."""
    inp = Inputs(spark, tables_dir)
    feats = content_features(inp.clean_pairs, inp.current).filter(F.col("year_gap").isNotNull())
    return models.assemble_features(feats, CONTENT_FEATURES).select("id1", "id2", "label", "features")


def pair_features_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph feature rows with a year gap, each scaled to unit L1 norm."""
    inp = Inputs(spark, tables_dir)
    feats = graph_features(inp.clean_pairs, inp.current, inp.clean_pairs).filter(F.col("year_gap").isNotNull())
    return models.normalize_rows(models.assemble_features(feats, GRAPH_FEATURES)).select(
        "id1", "id2", "label", "features")


def pair_features_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph feature columns rescaled to [0, 1] over all pairs with a year gap."""
    inp = Inputs(spark, tables_dir)
    feats = graph_features(inp.clean_pairs, inp.current, inp.clean_pairs).filter(F.col("year_gap").isNotNull())
    return models.min_max_scale(feats, GRAPH_FEATURES).select("id1", "id2", "label", *GRAPH_FEATURES)


# Reference SQL (DuckDB) stating what each job returns, over the raw tables as views.
_ENDS = "WITH " + CURRENT_PAPERS_CTE + ", " + CLEAN_PAIRS_CTE + """,
ends AS (SELECT p.id1, p.id2, p.label, a.year AS year1, b.year AS year2, a.authors AS authors1,
  b.authors AS authors2, a.journal AS journal1, b.journal AS journal2
  FROM clean_pairs p JOIN current_papers a ON a.paper_id = p.id1 JOIN current_papers b ON b.paper_id = p.id2)"""

PAIR_SAME_JOURNAL_SQL = _ENDS + """
SELECT id1, id2, label,
  CASE WHEN journal1 IS NOT NULL AND journal1 <> '' AND journal1 = journal2 THEN 1 ELSE 0 END AS same_journal
FROM ends"""

PAIR_YEAR_GAP_SQL = _ENDS + " SELECT id1, id2, label, CAST(abs(year1 - year2) AS INTEGER) AS year_gap FROM ends"

_RAW_NAMES = """CASE WHEN {c} IS NULL OR regexp_replace({c}, ',+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace({c}, ',+$', ''), ',') END"""

PAIR_EQUAL_AUTHOR_NAMES_SQL = _ENDS + """,
names AS (SELECT id1, id2, label, """ + _RAW_NAMES.format(c="authors1") + " AS n1, " + \
    _RAW_NAMES.format(c="authors2") + """ AS n2 FROM ends)
SELECT id1, id2, label,
  CAST(coalesce(list_sum(list_transform(n1, lambda x: len(list_filter(n2, lambda y: y = x)))), 0) AS INTEGER)
    AS shared_authors
FROM names"""

_NORM_NAMES = """list_distinct(list_filter(list_transform(string_split(coalesce({c}, ''), ','),
  lambda x: lower(trim(x))), lambda x: x <> ''))"""

PAIR_SHARED_AUTHOR_SET_SQL = _ENDS + """
SELECT id1, id2, label, CAST(len(list_intersect(""" + _NORM_NAMES.format(c="authors1") + ", " + \
    _NORM_NAMES.format(c="authors2") + """)) AS INTEGER) AS shared_authors
FROM ends"""

_GRAPH = "WITH " + CURRENT_PAPERS_CTE + ", " + CLEAN_PAIRS_CTE + """,
pos AS (SELECT id1 AS p, id2 AS nb FROM clean_pairs WHERE label = 1
        UNION ALL SELECT id2 AS p, id1 AS nb FROM clean_pairs WHERE label = 1),
nbm AS (SELECT p, nb, count(*) AS m FROM pos GROUP BY p, nb),
deg AS (SELECT c.paper_id, CAST(count(p.id2) AS INTEGER) AS in_degree FROM current_papers c
        LEFT JOIN clean_pairs p ON p.id2 = c.paper_id AND p.label = 1 GROUP BY c.paper_id)"""

NEIGHBOR_BAGS_SQL = _GRAPH + """
SELECT c.paper_id, coalesce(list_sort(list(pos.nb) FILTER (WHERE pos.nb IS NOT NULL)), []::BIGINT[]) AS neighbors
FROM current_papers c LEFT JOIN pos ON pos.p = c.paper_id GROUP BY c.paper_id"""

PAPER_IN_DEGREE_SQL = _GRAPH + " SELECT paper_id, in_degree FROM deg"

PAIR_IN_DEGREE_GAP_SQL = _GRAPH + """
SELECT p.id1, p.id2, p.label, CAST(abs(a.in_degree - b.in_degree) AS INTEGER) AS in_degree_gap
FROM clean_pairs p JOIN deg a ON a.paper_id = p.id1 JOIN deg b ON b.paper_id = p.id2"""

_COMMON = _GRAPH + """,
shared AS (SELECT p.id1, p.id2, sum(least(a.m, b.m)) AS bag, count(*) AS distinct_ids
  FROM clean_pairs p JOIN nbm a ON a.p = p.id1 JOIN nbm b ON b.p = p.id2 AND b.nb = a.nb GROUP BY p.id1, p.id2)"""

PAIR_COMMON_NEIGHBOR_BAG_SQL = _COMMON + """
SELECT p.id1, p.id2, p.label, CAST(coalesce(s.bag, 0) AS INTEGER) AS common_neighbors
FROM clean_pairs p LEFT JOIN shared s ON s.id1 = p.id1 AND s.id2 = p.id2"""

PAIR_COMMON_NEIGHBOR_SET_SQL = _COMMON + """
SELECT p.id1, p.id2, p.label, CAST(coalesce(s.distinct_ids, 0) AS INTEGER) AS common_neighbors
FROM clean_pairs p LEFT JOIN shared s ON s.id1 = p.id1 AND s.id2 = p.id2"""

GRAPH_TRIPLETS_SQL = _GRAPH + """,
bags AS (SELECT c.paper_id, c.year,
  coalesce(list_sort(list(pos.nb) FILTER (WHERE pos.nb IS NOT NULL)), []::BIGINT[]) AS neighbors
  FROM current_papers c LEFT JOIN pos ON pos.p = c.paper_id GROUP BY c.paper_id, c.year)
SELECT p.id1, p.id2, p.label, a.year AS year1, b.year AS year2, a.neighbors AS neighbors1, b.neighbors AS neighbors2,
  da.in_degree AS in_degree1, db.in_degree AS in_degree2
FROM clean_pairs p JOIN bags a ON a.paper_id = p.id1 JOIN bags b ON b.paper_id = p.id2
JOIN deg da ON da.paper_id = p.id1 JOIN deg db ON db.paper_id = p.id2"""
