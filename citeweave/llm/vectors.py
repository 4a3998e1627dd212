"""Vector columns as matrices, and the merge of the nearest rows that blocks have found."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "query_id bigint, found array<struct<cost: double, vec_id: bigint>>"


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors that have an id and no null or non-finite components, as doubles."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.alias("v")).filter(F.col("vec_id").isNotNull() & v.isNotNull() & ~bad)


def one_of_each(queries: DataFrame) -> DataFrame:
    """Queries with each id once; of several vectors with one id the smallest is asked for."""
    return queries.groupBy("vec_id").agg(F.min("v").alias("v"))


def matrix(column: pa.ChunkedArray | pa.ListArray, width: int) -> np.ndarray:
    """Rows of doubles, shorter vectors filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best(ids: np.ndarray, costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k smallest costs, ties to smaller ids."""
    if len(ids) > k:
        keep = np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
        ids, costs = ids[keep], costs[keep]
    order = np.lexsort((ids, costs))[:k]
    return ids[order], costs[order]


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Summed row by row in one order, so that equal vectors get equal scores."""
    return (rows * query).sum(axis=1)


def found_table(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of FOUND from (query, ids, costs)."""
    ends = np.cumsum([0, *(len(ids) for _, ids, _ in found)], dtype="i4")
    ids = np.concatenate([np.zeros(0, "i8"), *(x for _, x, _ in found)])
    costs = np.concatenate([np.zeros(0), *(x for _, _, x in found)])
    pairs = pa.StructArray.from_arrays([pa.array(costs), pa.array(ids)], ["cost", "vec_id"])
    return pa.table({"query_id": pa.array([q for q, _, _ in found], pa.int64()), "found": pa.ListArray.from_arrays(ends, pairs)})


def merge_found(found: DataFrame, k: int, score: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best of all blocks.

    A query gathers at most k rows from each block that it has searched."""
    every = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return every.select("query_id", F.posexplode("found").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (F.lit(0.0) - F.col("hit.cost")).cast(score).alias("score")
    )
