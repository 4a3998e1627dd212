"""Operators on tables of paper pairs (id1, id2, ...).

Pair features are plain column expressions over a pair table that carries both
endpoints' attributes (see :func:`attach_endpoints`), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import authors as A
from citeweave.functions.text import md5_uint32

ENDPOINT_COLUMNS = ["year", "title", "authors", "journal", "abstract"]


def attach_endpoints(pairs: DataFrame, nodes: DataFrame, cols: list[str] | None = None,
                     key: str = "paper_id") -> DataFrame:
    """Bring both papers' attributes onto each pair, suffixed 1 and 2.

    Two inner equi-joins on the node key; pairs naming an unknown paper drop
    out.  ``nodes`` must hold one row per key, so no pair is multiplied."""
    cols = ENDPOINT_COLUMNS if cols is None else cols
    n1 = nodes.select(F.col(key).alias("id1"), *[F.col(c).alias(f"{c}1") for c in cols])
    n2 = nodes.select(F.col(key).alias("id2"), *[F.col(c).alias(f"{c}2") for c in cols])
    return pairs.join(n1, "id1").join(n2, "id2")


def pair_key(pairs: DataFrame, sep: str = " ", out: str = "pair_key") -> DataFrame:
    """Order-sensitive text key 'id1<sep>id2'; a null id is skipped."""
    return pairs.withColumn(out, F.concat_ws(sep, F.col("id1").cast("string"), F.col("id2").cast("string")))


def drop_self_pairs(pairs: DataFrame, a: str = "id1", b: str = "id2") -> DataFrame:
    """Rows whose two ids differ; a null id drops the row."""
    return pairs.filter(F.col(a) != F.col(b))


def positive_pairs(pair_labels: DataFrame) -> DataFrame:
    """Distinct ordered pairs with some label-1 row and a non-null id2."""
    return (
        pair_labels.filter((F.col("label") == 1) & F.col("id2").isNotNull())
        .select("id1", "id2")
        .distinct()
    )


def keyed_fold(seed: int = 18, train_share: int = 4, a: str = "id1", b: str = "id2") -> Column:
    """'train' when h('<seed> <id1> <id2>') mod 10 < train_share, else 'test'.

    The fold depends only on the pair, never on partitioning or order."""
    text = F.concat_ws(" ", F.lit(str(seed)), F.col(a).cast("string"), F.col(b).cast("string"))
    return F.when(F.pmod(md5_uint32(text), F.lit(10)) < train_share, "train").otherwise("test")


def keyed_split(pairs: DataFrame, seed: int = 18, train_share: int = 4) -> DataFrame:
    """Add a reproducible ``fold`` column from a hash of seed and ids."""
    return pairs.withColumn("fold", keyed_fold(seed, train_share))


def random_split(pairs: DataFrame, train_weight: float = 0.4, seed: int = 18) -> DataFrame:
    """Add a ``fold`` column drawn with a seed: 'train' with probability ``train_weight``.

    The draw is a hash of seed and ids, so it repeats whatever the order of the rows."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "id1", "id2"), F.lit(1 << 40)) / float(1 << 40)
    return pairs.withColumn("fold", F.when(draw < train_weight, "train").otherwise("test"))


def limit_pairs(pairs: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` pairs in (id1, id2) order: a distributed top-n."""
    return pairs.orderBy("id1", "id2").limit(n)


def union_train_and_query(train: DataFrame, query: DataFrame) -> DataFrame:
    """Labelled pairs with role 'train' stacked on query pairs with role 'query' and
    a null label."""
    t = train.select("id1", "id2", F.col("label").cast("int"), F.lit("train").alias("role"))
    q = query.select("id1", "id2", F.lit(None).cast("int").alias("label"), F.lit("query").alias("role"))
    return t.unionByName(q)


def same_journal(j1: Column, j2: Column) -> Column:
    """1 when both journals are non-null, non-empty and equal as strings, else 0."""
    return F.when(j1.isNotNull() & (j1 != "") & (j1 == j2), 1).otherwise(0).cast("int")


def year_gap(y1: Column, y2: Column) -> Column:
    """Absolute year difference; null when either year is null."""
    return F.abs(y1 - y2).cast("int")


def shared_authors(a1: Column, a2: Column, normalize: bool = False) -> Column:
    """Shared-author count.  Default: equal name pairs across the raw lists, repeats
    multiplying.  ``normalize``: distinct names after trimming and lower-casing."""
    if normalize:
        return A.shared_name_count(A.normalized_names(a1), A.normalized_names(a2))
    return A.equal_name_pairs(A.raw_names(a1), A.raw_names(a2))


def orient_by_year(pairs: DataFrame, a: str = "id_a", b: str = "id_b",
                   year_a: str = "year_a", year_b: str = "year_b") -> DataFrame:
    """Direct a pair from the newer paper (src) to the older (dst); on equal years
    src is the first id."""
    newer_b = F.col(year_b) > F.col(year_a)
    return pairs.withColumn("src", F.when(newer_b, F.col(b)).otherwise(F.col(a))).withColumn(
        "dst", F.when(newer_b, F.col(a)).otherwise(F.col(b))
    )


def same_era(era_a: Column, era_b: Column, year_a: Column | None = None, year_b: Column | None = None,
             max_year_gap: int | None = None) -> Column:
    """1 when both eras are equal (and, with ``max_year_gap``, |year gap| is below it)."""
    cond = era_a == era_b
    if max_year_gap is not None:
        cond = cond & (F.abs(year_a - year_b) < max_year_gap)
    return F.when(cond, 1).otherwise(0).cast("int")
