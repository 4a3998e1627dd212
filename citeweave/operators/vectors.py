"""Similarities of the two papers of each pair over their vectors.

Sparse vectors are long-form ``(paper_id, field, bucket, weight)`` tables, or have one row per
paper with arrays of buckets and weights.  Pairs bring both papers' arrays together in a row
and compare them there, so no table has a row for each bucket of each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_NAMES = ["dot", "sq1", "sq2", "shared", "n1", "n2"]


def with_field(vectors: DataFrame, field: str, id_col: str = "paper_id") -> DataFrame:
    """Tag a long-form vector table with a field name."""
    return vectors.select(F.col(id_col).alias("paper_id"), F.lit(field).alias("field"), "bucket", "weight")


def vector_arrays(vectors: DataFrame, fields: list[str]) -> DataFrame:
    """One row per paper of a long-form table: f_buckets and f_weights of each field f, in the order of the buckets."""
    entries = [F.sort_array(F.collect_list(F.when(F.col("field") == f, F.struct("bucket", "weight")))).alias(f) for f in fields]
    return vectors.groupBy("paper_id").agg(*entries).select("paper_id", *[
        F.col(f"{f}.{part}").alias(f"{f}_{part}s") for f in fields for part in ("bucket", "weight")])


def _squares(weights: Column) -> Column:
    return F.aggregate(weights, F.lit(0.0), lambda total, w: total + w * w)


def _with_shared_weights(pairs: DataFrame, arrays: DataFrame, fields: list[str]) -> DataFrame:
    """``pairs`` with _f_sq1, _f_sq2 (squared norms), _f_n1, _f_n2 (bucket counts) and _f_met of each field f: the
    weights w1 and w2 of every bucket that both papers hold.  All are null where a paper has no vector.

    Second papers are looked up first, while pairs are still short rows, as few papers are named second by very many."""
    cols = pairs.columns
    for end in (2, 1):
        pairs = pairs.join(arrays.select(F.col("paper_id").alias(f"id{end}"), *[c for f in fields for c in (
            F.col(f"{f}_buckets").alias(f"_{f}_b{end}"), F.col(f"{f}_weights").alias(f"_{f}_w{end}"),
            _squares(F.col(f"{f}_weights")).alias(f"_{f}_sq{end}"), F.array_size(f"{f}_buckets").alias(f"_{f}_n{end}"))]),
            f"id{end}", "left")

    def met(f):
        def weight(end, bucket):
            return F.get(f"_{f}_w{end}", (F.array_position(f"_{f}_b{end}", bucket) - 1).cast("int")).alias(f"w{end}")
        return F.transform(F.array_intersect(f"_{f}_b1", f"_{f}_b2"), lambda b: F.struct(weight(1, b), weight(2, b))).alias(f"_{f}_met")

    return pairs.select(*cols, *[f"_{f}_{s}" for f in fields for s in ("sq1", "sq2", "n1", "n2")], *map(met, fields))


def _total(f: str, term) -> Column:
    """The sum of ``term(w1, w2)`` over the buckets that both papers hold."""
    return F.aggregate(f"_{f}_met", F.lit(0.0), lambda total, m: total + term(m["w1"], m["w2"]))


def attach_array_stats(pairs: DataFrame, arrays: DataFrame, fields: list[str]) -> DataFrame:
    """``pairs`` with f_dot, f_sq1, f_sq2, f_shared, f_n1 and f_n2 of each field f, zeros where absent.

    ``arrays`` has one row per paper, as :func:`vector_arrays` gives."""
    stats, names = [], [f"{f}_{s}" for f in fields for s in STAT_NAMES]
    for f in fields:
        own = {"dot": _total(f, lambda x, y: x * y), "shared": F.array_size(f"_{f}_met")}
        stats += [own.get(s, F.col(f"_{f}_{s}")).alias(f"{f}_{s}") for s in STAT_NAMES]
    return _with_shared_weights(pairs, arrays, fields).select(*pairs.columns, *stats).fillna(0, subset=names)


def attach_vector_stats(pairs: DataFrame, vectors: DataFrame, fields: list[str]) -> DataFrame:
    """:func:`attach_array_stats` for long-form vectors."""
    return attach_array_stats(pairs, vector_arrays(vectors, fields), fields)


def attach_array_differences(pairs: DataFrame, arrays: DataFrame, fields: list[str]) -> DataFrame:
    """``pairs`` with f_sqdiff of each field f: the sum of squared differences over the union
    of both papers' buckets.

    Shared buckets give their squared differences, which keeps small distances precise.  Of
    each paper's squared norm, what its shared buckets don't cover is added, and nothing if
    they cover all of them.  ``arrays`` has one row per paper, as :func:`vector_arrays` gives."""
    gaps = []
    for f in fields:
        inside = (_total(f, lambda x, y: x * x), _total(f, lambda x, y: y * y))
        shared = F.coalesce(F.array_size(f"_{f}_met"), F.lit(0))
        alone = [F.when(F.col(f"_{f}_n{end}") > shared, F.greatest(
            F.col(f"_{f}_sq{end}") - F.coalesce(inside[end - 1], F.lit(0.0)), F.lit(0.0))).otherwise(0.0) for end in (1, 2)]
        gap = F.coalesce(_total(f, lambda x, y: (x - y) * (x - y)), F.lit(0.0))
        gaps.append((gap + alone[0] + alone[1]).alias(f"{f}_sqdiff"))
    return _with_shared_weights(pairs, arrays, fields).select(*pairs.columns, *gaps)


def attach_squared_differences(pairs: DataFrame, vectors: DataFrame, fields: list[str]) -> DataFrame:
    """:func:`attach_array_differences` for long-form vectors."""
    return attach_array_differences(pairs, vector_arrays(vectors, fields), fields)


def dot(f: str) -> Column:
    return F.col(f"{f}_dot").cast("double")


def cosine_squared_norms(f: str) -> Column:
    """a.b / (|a|^2 |b|^2), no square root; 0.0 when either vector is zero."""
    den = F.col(f"{f}_sq1") * F.col(f"{f}_sq2")
    return F.when(den > 0, F.col(f"{f}_dot") / den).otherwise(F.lit(0.0))


def cosine(f: str) -> Column:
    """True cosine a.b / (|a| |b|); 0.0 when either vector is zero."""
    den = F.sqrt(F.col(f"{f}_sq1")) * F.sqrt(F.col(f"{f}_sq2"))
    return F.when(den > 0, F.col(f"{f}_dot") / den).otherwise(F.lit(0.0))


def euclidean(f: str) -> Column:
    """Euclidean distance over the union of buckets, a missing weight counting as 0."""
    return F.sqrt(F.col(f"{f}_sqdiff").cast("double"))


def jaccard_distance(f: str) -> Column:
    """1 - |A and B| / |A or B| of the bucket sets; two empty sets give 0.0."""
    union = F.col(f"{f}_n1") + F.col(f"{f}_n2") - F.col(f"{f}_shared")
    return F.when(union > 0, 1.0 - F.col(f"{f}_shared") / union).otherwise(F.lit(0.0))


def dense_dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def dense_pair_similarity(pairs: DataFrame, vectors: DataFrame, out: str = "similarity",
                          squared_norms: bool = True, id_col: str = "paper_id") -> DataFrame:
    """Similarity of dense vectors (id, vector array<double>) for each pair whose
    papers both have one: a.b / (|a|^2 |b|^2) by default, true cosine with
    ``squared_norms=False``; 0.0 when either vector is zero."""
    v1 = vectors.select(F.col(id_col).alias("id1"), F.col("vector").alias("_v1"))
    v2 = vectors.select(F.col(id_col).alias("id2"), F.col("vector").alias("_v2"))
    joined = pairs.join(v1, "id1").join(v2, "id2")
    d = dense_dot(F.col("_v1"), F.col("_v2"))
    s1 = dense_dot(F.col("_v1"), F.col("_v1"))
    s2 = dense_dot(F.col("_v2"), F.col("_v2"))
    den = s1 * s2 if squared_norms else F.sqrt(s1) * F.sqrt(s2)
    return joined.withColumn(out, F.when(den > 0, d / den).otherwise(F.lit(0.0))).drop("_v1", "_v2")
