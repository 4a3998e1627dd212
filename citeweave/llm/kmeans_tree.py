"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample (``SAMPLE`` vectors, chosen by a hash of
their ids) and every vector is filed in its leaf.  A query walks the tree best bin
first: a priority queue holds the branches it has passed by, nearest centre first,
and yields leaves in the order worth visiting.  How many leaves to visit is
calibrated: queries of the sample widen their visits until they find the wanted
share of their true neighbours, known by brute force over the sample.  A query whose
leaves hold fewer rows than it asks for goes on until they hold enough.

Leaves are cut into slots of about equal size, so a leaf of many equal vectors
spreads over many tasks; each slot scores its vectors exactly for the queries
that visit it.  "Nearest" is the largest inner product; one more component makes
it a distance, see ``mtree``.

Vectors that are null, zero, without an id, or hold null or non-finite components take no
part.  Repeated vectors are ordinary rows, but an id is asked for only once.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import partitions, read
from citeweave.llm.vectors import FOUND, best, finite_vectors, found_table, inner_products, matrix, merge_found, one_of_each

SAMPLE = 8_000
FAN = 8
LEAF = 64
#: Recall that the sample's queries must reach, and how many are tried.
RECALL, TRIALS = 0.97, 200
SLOT_ROWS = 1_000


class KMeansTree:
    """Centres of every split; a node is an array of centres and one child (node or leaf number) for each."""

    def __init__(self, points: np.ndarray):
        self.leaves = 0
        self.root = self._split(points)

    def _split(self, points: np.ndarray) -> tuple[np.ndarray, list]:
        centres = points[np.linspace(0, len(points) - 1, min(FAN, len(points))).astype(int)]
        for _ in range(8):
            home = self._home(points, centres)
            sizes = np.bincount(home, minlength=len(centres))
            sums = np.stack([points[home == i].sum(axis=0) for i in range(len(centres))])
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        used, home = np.unique(self._home(points, centres), return_inverse=True)
        centres = centres[used]  # equal points leave some centres without any
        children: list = []
        for i in range(len(centres)):
            own = points[home == i]
            if len(own) <= LEAF or len(own) == len(points):
                children.append(self.leaves)
                self.leaves += 1
            else:
                children.append(self._split(own))
        return centres, children

    @staticmethod
    def _home(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(points), "i4")
        open_ = [(self.root, np.arange(len(points)))]
        while open_:
            (centres, children), own = open_.pop()
            home = self._home(points[own], centres)
            for i, child in enumerate(children):
                if isinstance(child, int):
                    leaf[own[home == i]] = child
                elif (home == i).any():
                    open_.append((child, own[home == i]))
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves in best-bin-first order."""
        queue: list[tuple[float, int, object]] = [(0.0, 0, self.root)]
        pushed = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            centres, children = node
            for far, child in zip(((centres - query) ** 2).sum(axis=1).tolist(), children, strict=True):
                pushed += 1
                heapq.heappush(queue, (far, pushed, child))


def lifted(v: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([v, np.sqrt(np.maximum(0.0, longest**2 - (v**2).sum(axis=1)))])


def calibrate(tree: KMeansTree, v: np.ndarray, longest: float, k: int) -> int:
    """The fewest leaves with which sampled queries find RECALL of their k best sampled rows."""
    leaf = tree.leaf_of(lifted(v, longest))
    needed = []
    for i in range(0, len(v), max(1, len(v) // TRIALS)):
        scores = v @ v[i]
        scores[i] = -np.inf
        place = np.empty(tree.leaves)
        place[list(tree.visits(_direction(v[i], longest)))] = np.arange(1, tree.leaves + 1)
        needed.append(place[leaf[np.argsort(-scores)[: min(k, len(v) - 1)]]])
    every = np.sort(np.concatenate([np.ones(1), *needed]))
    return int(every[min(len(every) - 1, int(np.ceil(RECALL * len(every))))])


def _direction(query: np.ndarray, longest: float) -> np.ndarray:
    """A query as long as the longest row; its length doesn't change its neighbours."""
    return np.append(query * (longest / np.linalg.norm(query)), 0.0)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the k largest inner products for each query, but its own row.

    Both inputs hold ``vec_id, v``."""
    spark = vectors.sparkSession
    width, longest, n = vectors.agg(F.max(F.size("v")), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()
    if not n:
        return merge_found(spark.createDataFrame([], FOUND), k, "double")
    longest = longest**0.5
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    points = matrix(sample["v"], width)
    tree = KMeansTree(lifted(points, longest))
    most = calibrate(tree, points, longest, k)
    shared = spark.sparkContext.broadcast(tree)  # at most SAMPLE centres

    def file(batches):
        for batch in batches:
            leaf = shared.value.leaf_of(lifted(matrix(batch.column(1), width), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "v", "leaf"])

    filed = vectors.select("vec_id", "v").mapInArrow(file, "vec_id bigint, v array<double>, leaf int")
    slot_rows = max(SLOT_ROWS, n // (2 * partitions(spark)))
    sizes = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row for each leaf
    first, slots, filled = {}, {}, 0
    for leaf in range(tree.leaves):  # small leaves share a slot, large ones take several
        size = sizes.get(leaf, 0)
        first[leaf], slots[leaf] = filled // slot_rows, -(-max(1, size) // slot_rows)
        filled += size
    firsts, counts = (F.array(*[F.lit(x[i]) for i in range(tree.leaves)]) for x in (first, slots))
    placed = filed.withColumn("slot", F.get(firsts, F.col("leaf")) + F.pmod(F.xxhash64("vec_id"), F.get(counts, F.col("leaf"))).cast("int"))

    def ask(batches):
        for batch in batches:
            rows, slot, leaves = [], [], []
            for i, (query, own) in enumerate(zip(matrix(batch.column(1), width), batch.column(2).to_pylist(), strict=True)):
                by_slot: dict[int, list[int]] = {}
                held = 0
                for visited, leaf in enumerate(shared.value.visits(_direction(query, longest))):
                    if visited >= most and held >= k + own:
                        break
                    held += sizes.get(leaf, 0)
                    for s in range(slots[leaf]):
                        by_slot.setdefault(first[leaf] + s, []).append(leaf)
                rows += [i] * len(by_slot)
                slot += by_slot
                leaves += by_slot.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns[:2], pa.array(slot, pa.int32()), pa.array(leaves, pa.list_(pa.int32()))], names=["vec_id", "v", "slot", "leaves"])

    own = vectors.groupBy("vec_id").agg(F.count("*").alias("own"))  # rows that a query's list leaves out
    counted = one_of_each(queries).join(own, "vec_id", "left").select("vec_id", "v", F.coalesce("own", F.lit(0)).alias("own"))
    asked = counted.mapInArrow(ask, "vec_id bigint, v array<double>, slot int, leaves array<int>")

    def score(data: pa.Table, asks: pa.Table) -> pa.Table:
        if not data.num_rows or not asks.num_rows:
            return found_table([])
        v, ids, leaf = matrix(data["v"], width), data["vec_id"].to_numpy(), data["leaf"].to_numpy()
        found = []
        for own, query, visited in zip(asks["vec_id"].to_numpy(), matrix(asks["v"], width), asks["leaves"].to_pylist(), strict=True):
            near = np.flatnonzero(np.isin(leaf, visited) & (ids != own))
            if len(near) > k:
                rough = v[near] @ query
                near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - 1e-9 * longest * np.linalg.norm(query)]
            found.append((own, *best(ids[near], -inner_products(v[near], query), k)))
        return found_table(found)

    return merge_found(placed.groupBy("slot").cogroup(asked.groupBy("slot")).applyInArrow(score, FOUND), k, "double")


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest rows for every twentieth vector, searched among all."""
    vectors = finite_vectors(read(spark, tables_dir, "embeddings")).filter(F.exists("v", lambda x: x != 0))
    return search(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
