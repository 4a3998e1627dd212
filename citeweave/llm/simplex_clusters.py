"""Centroid clustering of whole-number vectors, with centroids filtered by an n-simplex projection.

Some vectors serve as pivots, the corners of a simplex.  A vector's distances to them
fix its place above that simplex: coordinates within the pivots' span, and a height.  The
distance of two such places is never above the true one, and with one of the heights
mirrored never below it.  The places of all vectors are worked out once and kept; in every
round they rule out most centroids, and exact whole-number distances decide among the rest.

Each task sums up its own vectors by centroid before anything is shuffled, so equal vectors
or one large cluster load no task more than others.  The driver holds the pivots and
centroids only.

Vectors without an id, of another width, or with null or non-finite components take no part.
Components are cut off at ``LARGEST``, so that distances fit 64 bits; sums of distances that
don't are null.  Rows that share an id are clustered row by row.  With fewer vectors than
centroids each one starts a centroid; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import cut, read
from citeweave.llm.vectors import finite_vectors

WIDTH, CENTROIDS, ROUNDS, PIVOTS = 64, 16, 3, 12
LARGEST = 1 << 27
#: Vectors compared at a time, and what bounds allow for rounding, relative to squared distances.
ROWS, SLACK = 2_000, 1e-6


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every other, rounded as doubles."""
    p, o = points.astype("f8"), others.astype("f8")
    return np.maximum(0.0, (p**2).sum(axis=1)[:, None] - 2 * p @ o.T + (o**2).sum(axis=1))


class Simplex:
    """Pivots that stand well apart, each chosen as the vector farthest from the span of those before it."""

    def __init__(self, vectors: np.ndarray, most: int = PIVOTS):
        offsets = (vectors - vectors[0]).astype("f8")
        left, chosen, axes = offsets.copy(), [0], []
        widest = (offsets**2).sum(axis=1).max(initial=0.0)
        while len(chosen) < most:
            heights = (left**2).sum(axis=1)
            far = int(heights.argmax())
            if heights[far] <= 1e-3 * widest:
                break
            axes.append(left[far] / np.sqrt(heights[far]))
            left -= np.outer(left @ axes[-1], axes[-1])
            chosen.append(far)
        self.pivots = vectors[chosen]
        self.corners = offsets[chosen[1:]] @ np.array(axes).reshape(-1, vectors.shape[1]).T

    def places(self, points: np.ndarray) -> np.ndarray:
        """Coordinates within the pivots' span, then the height above it, from distances to the pivots."""
        far = squares(points, self.pivots)
        known = (far[:, :1] + (self.corners**2).sum(axis=1) - far[:, 1:]) / 2
        flat = np.linalg.solve(self.corners, known.T).T if len(self.corners) else known
        height = np.sqrt(np.maximum(0.0, far[:, 0] - (flat**2).sum(axis=1)))
        return np.column_stack([flat, height])


def candidates(places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids, given by their places, may be nearest to each point."""
    flat = squares(places[:, :-1], centroids[:, :-1])
    height, other = places[:, -1:], centroids[:, -1]
    least, most = flat + (height - other) ** 2, flat + (height + other) ** 2
    slack = SLACK * ((places**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1).max())
    return least <= most.min(axis=1, keepdims=True) + slack


def nearest(points: np.ndarray, places: np.ndarray, centroids: np.ndarray, centroid_places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each point's nearest centroid, ties to the smaller number."""
    point, centroid = np.nonzero(candidates(places, centroid_places))
    apart = np.full((len(points), len(centroids)), np.iinfo("i8").max)
    apart[point, centroid] = ((points[point] - centroids[centroid]) ** 2).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(points)), best]


class Clusters(NamedTuple):
    """``vec_id, cluster, distance`` of every vector, and the centroids by number."""

    members: DataFrame
    centroids: np.ndarray


def _numbers(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype="i4") * rows.shape[1], pa.array(rows.ravel()))


def cluster(vectors: DataFrame, starts: DataFrame, width: int = WIDTH, rounds: int = ROUNDS) -> Clusters:
    """Cluster ``vec_id, v`` (whole numbers, ``width`` of them) around centroids that begin as ``starts``, in their order."""
    centroids = np.array([r.v for r in starts.select("v").collect()], "i8").reshape(-1, width)
    if not len(centroids):
        return Clusters(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")).limit(0), centroids)
    simplex = Simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(simplex.places(_numbers(batch.column(1), width)))], names=["vec_id", "v", "place"])

    placed = cut(vectors.select("vec_id", F.col("v").cast("array<bigint>").alias("v")).mapInArrow(place, "vec_id bigint, v array<bigint>, place array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        centroid_places = simplex.places(centroids)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                points = _numbers(part.column(1), width)
                yield part.column(0), points, *nearest(points, _numbers(part.column(2), centroid_places.shape[1]), centroids, centroid_places)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, number = np.zeros_like(centroids), np.zeros(len(centroids), "i8")
            for _, points, best, _ in assigned(batches, centroids):
                np.add.at(total, best, points)
                number += np.bincount(best, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(number), _lists(total)], names=["cluster", "n", "total"])

        parts = placed.mapInArrow(sums, "cluster bigint, n bigint, total array<bigint>").filter("n > 0")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row.cluster] = [component // row.n for component in row.total]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, best, apart in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype("i4")), pa.array(apart)], names=["vec_id", "cluster", "distance"])

    return Clusters(placed.mapInArrow(final, "vec_id bigint, cluster int, distance bigint"), centroids)


def whole_numbers(vectors: DataFrame, scale: int = 64, width: int = WIDTH) -> DataFrame:
    """``vec_id, v``: vectors of the given width with their components scaled and rounded down."""
    down = lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return finite_vectors(vectors).filter(F.size("v") == width).select("vec_id", F.transform("v", down).alias("v"))


def first_by_hash(vectors: DataFrame, n: int = CENTROIDS, seed: int = 1) -> DataFrame:
    """The n vectors whose ids have the smallest hashes, in that order."""
    return vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "v").limit(n)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, with each cluster's inertia and a digest of its centroid."""
    whole = whole_numbers(read(spark, tables_dir, "embeddings"))
    members, centroids = cluster(whole, first_by_hash(whole))
    members = cut(members)
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))  # a row for each centroid
    known = inertia.join(F.broadcast(named), "cluster").crossJoin(F.broadcast(members.agg(F.try_sum("distance").alias("inertia"))))
    return members.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
