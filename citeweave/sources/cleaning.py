"""Cleaning rules for the raw tables.

Each rule returns the clean table and, where rows are rejected, a quarantine
table with a ``reason`` column.  The rules only aggregate and join on keys, so
they run as a few shuffles whatever the size of the input; membership of ids
in the paper table is a left join on the distinct ids, never a collected set.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import trim_line

YEAR_MIN = 1900
YEAR_MAX = 2030
PAPER_COLUMNS = ["paper_id", "year", "title", "authors", "journal", "abstract", "revised_at"]


class Split(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def as_it_is(rows: DataFrame) -> DataFrame:
    """What a rule does by default with the checked rows that both tables are taken from.

    Jobs that write both pass a function that writes the checked rows first, so that they
    are worked out once."""
    return rows


def valid_year(year: Column) -> Column:
    """A usable publication year: not null and within 1900..2030."""
    return year.isNotNull() & year.between(YEAR_MIN, YEAR_MAX)


def split_papers(papers: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is) -> Split:
    """Distinct valid paper record versions, and distinct invalid ones with a reason
    ('missing_year' or 'bad_year').  Text passes through as stored."""
    rows = keep(papers.select(*PAPER_COLUMNS).distinct())
    ok = valid_year(F.col("year"))
    clean = rows.filter(ok)
    quarantine = rows.filter(~ok).withColumn(
        "reason", F.when(F.col("year").isNull(), "missing_year").otherwise("bad_year")
    )
    return Split(clean, quarantine)


def current_papers(papers: DataFrame) -> DataFrame:
    """One row per paper_id: the version with the greatest revised_at.

    Two different versions never share paper_id and revised_at, so each column
    is taken by its own ``max_by``: a job that needs only some columns has the
    others pruned from the scan and the shuffle (a struct of all columns would
    carry every abstract through every branch).  ``max_by`` is a partial
    aggregate, so versions are reduced map-side and arrival order has no effect.
    A row without a paper_id names no paper and is left out; stating that filter
    here keeps every branch of a job that reads current papers identical, so
    Spark computes the shared shuffles once."""
    order = F.col("revised_at")
    latest = [F.max_by(c, order).alias(c) for c in PAPER_COLUMNS if c not in ("paper_id", "revised_at")]
    return papers.filter(F.col("paper_id").isNotNull()).groupBy("paper_id").agg(
        *latest, F.max(order).alias("revised_at")).select(*PAPER_COLUMNS)


def paper_ids(papers: DataFrame) -> DataFrame:
    """K: the distinct paper ids of any version."""
    return papers.select("paper_id").distinct()


def flag_known(df: DataFrame, papers: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether ``id_col`` names a paper of ``papers``."""
    known = paper_ids(papers).select(F.col("paper_id").alias(id_col), F.lit(True).alias(flag))
    return df.join(known, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def citation_edges_flagged(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct directed edges with first listing, listing count and whether each end
    is a known paper.  Listings are aggregated before the membership joins."""
    edges = citations.groupBy("citing_id", "cited_id").agg(
        F.min("listed_at").alias("first_listed_at"), F.count(F.lit(1)).alias("listings")
    )
    edges = flag_known(edges, papers, "citing_id", "citing_known")
    return flag_known(edges, papers, "cited_id", "cited_known")


def clean_citations(citations: DataFrame, papers: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is) -> Split:
    """Clean edges (no self-citation, both ends known) and the rest with a reason."""
    flagged = citation_edges_flagged(citations, papers)
    reason = (
        F.when(F.col("citing_id") == F.col("cited_id"), "self")
        .when(~(F.col("citing_known") & F.col("cited_known")), "unknown_id")
    )
    flagged = keep(flagged.withColumn("reason", reason))
    cols = ["citing_id", "cited_id", "first_listed_at", "listings"]
    clean = flagged.filter(F.col("reason").isNull()).select(*cols)
    quarantine = flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return Split(clean, quarantine)


def dangling_citations(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct edges with an end that has no paper record, naming the missing end."""
    flagged = citation_edges_flagged(citations, papers)
    missing = (
        F.when(~F.col("citing_known") & ~F.col("cited_known"), "both")
        .when(~F.col("citing_known"), "citing")
        .when(~F.col("cited_known"), "cited")
    )
    return flagged.withColumn("missing", missing).filter(F.col("missing").isNotNull()).select(
        "citing_id", "cited_id", "missing", "listings"
    )


DATA_LINE = r"^[0-9]+\t[0-9]+\z"


def parse_edge_lines(lines: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is) -> Split:
    """Typed edges from raw 'src<TAB>dst' lines.

    Lines starting with '#' are comments and skipped.  Other lines are trimmed
    of spaces, tabs, CR and LF; a data line is two runs of digits separated by
    one tab, each fitting in bigint.  Everything else is quarantined with its
    file name, line number and raw text."""
    body = lines.filter(~F.col("line").startswith("#")).withColumn("_t", trim_line(F.col("line")))
    parts = F.split(F.col("_t"), "\t", -1)
    body = body.withColumn("src", F.get(parts, 0).try_cast("bigint")).withColumn(
        "dst", F.get(parts, 1).try_cast("bigint")
    )
    good = F.col("_t").rlike(DATA_LINE) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    body = keep(body.withColumn("_ok", F.coalesce(good, F.lit(False))))
    clean = body.filter("_ok").select("file_name", "line_no", "src", "dst")
    quarantine = body.filter(~F.col("_ok")).select("file_name", "line_no", "line")
    return Split(clean, quarantine)


def edges_of_one_source(citations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(citing_id, cited_id, found_in): directed edges found only among ``citations`` or only
    among the ``snapshot`` edges (src, dst), with found_in 'citations' or 'snapshot'.

    Both lists go through one aggregate that notes where an edge was seen, so repeats
    shrink before the shuffle and neither list is joined with the other."""
    listed = citations.select("citing_id", "cited_id", F.lit("citations").alias("found_in"))
    filed = snapshot.select(F.col("src").alias("citing_id"), F.col("dst").alias("cited_id"), F.lit("snapshot").alias("found_in"))
    seen = listed.unionByName(filed).groupBy("citing_id", "cited_id").agg(
        F.min("found_in").alias("found_in"), F.max("found_in").alias("_last"))
    return seen.filter(F.col("found_in") == F.col("_last")).drop("_last")


def clean_pair_labels(pair_labels: DataFrame, papers: DataFrame, keep: Callable[[DataFrame], DataFrame] = as_it_is) -> Split:
    """Clean distinct labelled pairs, and dropped rows with one reason each:
    'null_field', 'bad_label', 'self_pair', 'unknown_id' or 'conflict', in that order.
    A usable ordered pair that carries both labels is a conflict and all its rows go."""
    rows = flag_known(pair_labels.select("id1", "id2", "label"), papers, "id1", "k1")
    rows = flag_known(rows, papers, "id2", "k2")
    reason = (
        F.when(F.col("id1").isNull() | F.col("id2").isNull() | F.col("label").isNull(), "null_field")
        .when(~F.col("label").isin(0, 1), "bad_label")
        .when(F.col("id1") == F.col("id2"), "self_pair")
        .when(~(F.col("k1") & F.col("k2")), "unknown_id")
    )
    rows = keep(rows.withColumn("reason", reason))
    usable = rows.filter(F.col("reason").isNull())
    groups = usable.groupBy("id1", "id2").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    clean = groups.filter(F.col("lo") == F.col("hi")).select("id1", "id2", F.col("lo").alias("label"))
    conflicts = groups.filter(F.col("lo") != F.col("hi")).select("id1", "id2")
    conflict_rows = usable.join(conflicts, ["id1", "id2"], "left_semi").select(
        "id1", "id2", "label", F.lit("conflict").alias("reason")
    )
    rejected = rows.filter(F.col("reason").isNotNull()).select("id1", "id2", "label", "reason")
    return Split(clean, rejected.unionByName(conflict_rows))


def conflicting_labels(pair_labels: DataFrame) -> DataFrame:
    """Ordered pairs given both labels, with how many rows carry each."""
    rows = pair_labels.filter(
        F.col("id1").isNotNull() & F.col("id2").isNotNull() & F.col("label").isin(0, 1)
    )
    counts = rows.groupBy("id1", "id2").agg(
        F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")
    )
    return counts.filter((F.col("ones") > 0) & (F.col("zeros") > 0))


def distinct_pair_queries(pair_queries: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct ordered query pairs with first ask time, ask count and whether both
    papers are known.  Self-pairs are kept."""
    q = pair_queries.groupBy("id1", "id2").agg(
        F.min("asked_at").alias("first_asked_at"), F.count(F.lit(1)).alias("times_asked")
    )
    q = flag_known(q, papers, "id1", "k1")
    q = flag_known(q, papers, "id2", "k2")
    return q.select("id1", "id2", "first_asked_at", "times_asked", (F.col("k1") & F.col("k2")).alias("known"))
