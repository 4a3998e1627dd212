"""Exact search for the largest inner products with M-trees.

Adding one component sqrt(M^2 - |v|^2) to every vector, M being the largest norm,
and a zero to every query turns "largest inner product" into "nearest in Euclidean
distance", a metric.  Rows are dealt into blocks of a fixed size; each block's
M-tree has pages whose entries carry a covering radius and the distance to their
parent.  A search opens pages by their lower bound, nearest first, and skips every
entry that the triangle inequality rules out from the stored distances alone.
Queries are dealt into blocks too, and each pair of blocks is one independent group,
so no task holds more than two blocks whatever the table's size.

Vectors that are null, without an id, or hold null or non-finite components take no part; an empty
vector counts as zeros, as do missing components of a shorter one.  Repeated vectors
are ordinary rows, told apart by id, but an id is asked for only once.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import bucket, read
from citeweave.llm.vectors import FOUND, best, finite_vectors, found_table, matrix, merge_found, one_of_each

PAGE = 512
BLOCK_ROWS = 12_000
BLOCK_QUERIES = 12_000
#: Relative rounding error allowed for in distances, so that no bound rules out an equal score.
SLACK = 1e-9


class MTree:
    """A bulk-loaded tree; a page is (entries, their squared lengths, distances to the parent, radii, children, whether a leaf).

    Leaves have the points' places in their table instead of children."""

    def __init__(self, points: np.ndarray, page: int = PAGE):
        self.page = page
        self.root = self._build(points, np.arange(len(points)), points.mean(axis=0) if len(points) else np.zeros(points.shape[1]))

    def _build(self, points: np.ndarray, places: np.ndarray, parent: np.ndarray) -> tuple:
        apart = np.linalg.norm(points - parent, axis=1)
        if len(points) <= self.page:
            return points, (points**2).sum(axis=1), apart, np.zeros(len(points)), places, True
        fan = min(self.page, -(-2 * len(points) // self.page))
        order = np.argsort(apart, kind="stable")
        routing = points[order[np.linspace(0, len(points) - 1, fan).astype(int)]]
        near = (routing**2).sum(axis=1) - 2 * points @ routing.T
        home = near.argmin(axis=1)
        if np.bincount(home, minlength=fan).max() > len(points) // 2:  # many equal vectors: any even split will do
            home = np.arange(len(points)) * fan // len(points)
        children, radii, kept = [], [], []
        for i in range(fan):
            own = np.flatnonzero(home == i)
            if len(own):
                kept.append(i)
                radii.append(np.linalg.norm(points[own] - routing[i], axis=1).max())
                children.append(self._build(points[own], places[own], routing[i]))
        routing = routing[kept]
        return routing, (routing**2).sum(axis=1), np.linalg.norm(routing - parent, axis=1), np.array(radii), children, False

    def nearest(self, query: np.ndarray, k: int, skip: tuple[int, int] = (0, 0)) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the k nearest points and all that tie with them within SLACK, without the places in the range ``skip``."""
        places, near, limit = np.zeros(0, "i8"), np.zeros(0), np.inf
        queue: list[tuple[float, int, float | None, tuple]] = [(0.0, 0, None, self.root)]
        pages, own_length = 0, query @ query
        while queue and queue[0][0] <= limit:
            _, _, to_parent, (points, lengths, apart, radii, below, leaf) = heapq.heappop(queue)
            open_ = np.arange(len(points))
            if to_parent is not None and limit < np.inf:
                open_ = np.flatnonzero(np.abs(apart - to_parent) - radii <= limit)
            if not len(open_):
                continue
            products = points[open_] @ query if 2 * len(open_) < len(points) else (points @ query)[open_]
            far = np.sqrt(np.maximum(0.0, lengths[open_] - 2 * products + own_length))
            if leaf:
                own = below[open_]
                new = (far <= limit) & ((own < skip[0]) | (own >= skip[1]))
                places, near = np.concatenate([places, own[new]]), np.concatenate([near, far[new]])
                if len(near) > k:
                    limit = np.partition(near, k - 1)[k - 1] * (1 + SLACK) + SLACK
                    places, near = places[near <= limit], near[near <= limit]
                continue
            bounds = np.maximum(0.0, far - radii[open_])
            for i in np.flatnonzero(bounds <= limit):
                pages += 1
                heapq.heappush(queue, (float(bounds[i]), pages, float(far[i]), below[open_[i]]))
        return places, near


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, score: str = "double") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the k rows of largest inner product but its own.

    Both inputs hold ``vec_id, v``.  Scores are exact for whole numbers below 2^53."""
    width, longest, n = vectors.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()
    queries = one_of_each(queries)
    n_queries = queries.count()
    width, longest, scale = width or 1, longest or 0.0, 1.0 + (longest or 0.0) ** 0.5
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    grid = lambda df, own, n_own, other, n_other: df.select("vec_id", "v", bucket("vec_id", n_own).alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
    rows = grid(vectors, "block", blocks, "query_block", query_blocks)
    asked = grid(queries, "query_block", query_blocks, "block", blocks)

    def block(data: pa.Table, asks: pa.Table) -> pa.Table:
        if not data.num_rows or not asks.num_rows:
            return found_table([])
        v, q = matrix(data["v"], width), matrix(asks["v"], width)
        ids = data["vec_id"].to_numpy()
        order = np.argsort(ids)
        v, ids = v[order], ids[order]
        tree = MTree(np.column_stack([v, np.sqrt(np.maximum(0.0, longest - (v**2).sum(axis=1)))]) / scale)
        found = []
        for own, query in zip(asks["vec_id"].to_numpy(), q, strict=True):
            # a query's length doesn't change the order of its inner products
            length = np.linalg.norm(query) or 1.0
            near, _ = tree.nearest(np.append(query / length, 0.0), k, (np.searchsorted(ids, own), np.searchsorted(ids, own, "right")))
            found.append((own, *best(ids[near], -(v[near] * query).sum(axis=1), k)))
        return found_table(found)

    pairs = rows.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
    return merge_found(pairs.applyInArrow(block, FOUND), k, score)


def integer_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best rows for every twentieth vector, on components scaled by 64 and rounded down."""
    whole = finite_vectors(read(spark, tables_dir, "embeddings")).select("vec_id", F.transform("v", lambda x: F.floor(x * 64).cast("double")).alias("v"))
    return search(whole, whole.filter(F.col("vec_id") % 20 == 0), score="bigint")
