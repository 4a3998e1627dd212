"""Groups of near-duplicate documents: an exact Jaccard join on five-word shingles.

Two sets of shingles with a similarity of 3/4 or more differ in few shingles, at most a
seventh of their sizes together.  So the universe of shingle hashes is cut into more
ranges than that, as many as a document's size band needs: linked documents must then
agree in whole ranges.  A document sends one key for the shingles of each range and, for
some ranges, also the keys without one of its shingles, which tolerate one difference;
the split between both kinds is the cheapest by keys sent and by how little a range tells.
As there are some ranges to spare, a document may ignore its costliest keys, those that
most documents share, such as the keys of boilerplate, and still no link is lost.

Documents whose remaining keys meet form a family.  Similarities are then computed exactly
within each family, in blocks; a block reports a spanning forest of its links, never all
pairs.  Equal sets are one class from the start and only their smallest id is compared.

Keys travel as packed arrays, and each task first settles equal sets among its own
documents, so a text found everywhere reaches a shard once from each task.

Null and empty texts have no shingles and are linked with nothing; a text of fewer than
five words is one shingle.  Rows that share an id are one document, and stay or go
together.  A document without an id is compared with none and is in no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import cut, partitions, read, texts
from citeweave.llm.hashing import mix, window_hashes, word_hashes
from citeweave.llm.line_dedup import LOWERED
from citeweave.llm.passage_dedup import pack_ids, unpack_ids

WORDS = 5
#: Keys that a task holds before it sends them on.
HELD = 2_000_000
#: Documents of a family that are compared at a time, and shingles counted at a time.
BLOCK, TOKENS = 1_000, 4_096
#: What an empty range costs, in keys.
EMPTY = 20


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of every five lower-cased words."""
    words = word_hashes(text.translate(LOWERED))
    return np.unique(window_hashes(words, min(WORDS, len(words)))) if len(words) else words


@cache
def bands() -> np.ndarray:
    """The largest size in each band; linked sets are in the same band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, (tops[-1] + 1) * 4 // 3))
    return np.array(tops)


@cache
def allocation(top: int) -> tuple[int, int]:
    """Ranges for sets of up to ``top`` shingles, and how many of them tolerate a difference."""
    wanted, choices = 2 * top // 7 + 3 + top // 16, []
    for tolerant in range(min(wanted // 2, 8) + 1):
        ranges = wanted - tolerant
        each = top / ranges
        choices.append(((ranges + tolerant * each) * (1 + EMPTY * exp(-each)), ranges, tolerant))
    return min(choices)[1:]


def range_keys(own: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of a set for a band, what ignoring each costs, and how much may be ignored."""
    n, top = len(own), int(bands()[band])
    ranges, tolerant = allocation(top)
    spare = ranges + tolerant - 1 - (n + min(top, n * 4 // 3)) // 7
    place = ((own >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    value = mix(own + np.uint64(1))
    ends = np.searchsorted(place, np.arange(ranges + 1))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(value, dtype="u8")])
    sums = sums[ends[1:]] - sums[ends[:-1]]
    within = place[: ends[tolerant]].astype("i8")
    sums = np.concatenate([sums, sums[within] - value[: ends[tolerant]]])
    where = np.concatenate([np.arange(ranges), within])
    cost = np.where(where < tolerant, 2, 1)
    empty = sums == 0
    if cost[empty].sum() <= spare:  # the costliest keys of all
        spare -= int(cost[empty].sum())
        sums, where, cost = sums[~empty], where[~empty], cost[~empty]
    else:
        spare = 0
    return mix(sums + mix(where.astype("u8") + np.uint64(band << 40))), cost, spare


def keys_of(own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Keys for the set's own band and for those of larger sets that it may be linked with."""
    if len(own) < 3:
        return []  # linked with equal sets only
    first, last = np.searchsorted(bands(), [len(own), len(own) * 4 // 3])
    return [range_keys(own, band) for band in range(first, last + 1)]


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, spare, first``: set sizes, what may be ignored in each band, and the smallest id with the same set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py().encode("utf-8")) for text in batch.column(1)]
            marks = [int(mix(own).sum(dtype="u8") ^ mix(own + np.uint64(7)).sum(dtype="u8") << np.uint64(1)) - (1 << 63) if len(own) and doc.is_valid else None for doc, own in zip(batch.column(0), sets, strict=True)]
            spare = [[s for _, _, s in keys_of(own)] for own in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.int64()), pa.array(spare, pa.list_(pa.int32()))], names=["doc_id", "n_shingles", "mark", "spare"])

    every = cut(docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, mark bigint, spare array<int>"))
    firsts = every.filter("mark is not null").groupBy("mark").agg(F.min("doc_id").alias("first"))
    return every.join(firsts, "mark", "left").select("doc_id", "n_shingles", "spare", F.coalesce("first", "doc_id").alias("first"))


def meetings(docs: DataFrame, n: int) -> DataFrame:
    """Keys that several documents sent, packed by bucket of the document: its id, the first document with the key, and how many have it.

    The count's lowest bits are the key's band, counted from the document's own, and its cost."""
    bits = max(8, (n - 1).bit_length())
    fields = {"part": pa.int32(), "keys": pa.binary(), "docs": pa.binary(), "marks": pa.binary()}

    def send(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, docs, marks = (np.concatenate(x) for x in zip(*held, strict=True))
        part = (keys >> np.uint64(64 - bits)).astype("i4")
        order = np.lexsort((docs, part))
        keys, docs, marks, part = keys[order], docs[order], marks[order], part[order]
        ends = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        cuts = list(zip(ends, ends[1:], strict=False))
        columns = [[int(part[a]) for a, _ in cuts], [keys[a:b].tobytes() for a, b in cuts], [pack_ids(docs[a:b]) for a, b in cuts], [marks[a:b].tobytes() for a, b in cuts]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], names=list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()
        for batch in batches:
            for doc, text in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                own = shingles(text.encode("utf-8"))
                if hash(own.tobytes()) in seen:
                    continue
                for i, (keys, cost, _) in enumerate(keys_of(own)):
                    held.append((keys, np.full(len(keys), doc, "i8"), (2 * i + cost - 1).astype("u1")))
                    size += len(keys)
                seen.add(hash(own.tobytes()))
                if size > HELD:
                    yield send(held)
                    held, size, seen = [], 0, set()
        if held:
            yield send(held)

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, "u8") for x in table["keys"].to_pylist()])
        docs = np.concatenate([unpack_ids(x) for x in table["docs"].to_pylist()])
        marks = np.concatenate([np.frombuffer(x, "u1") for x in table["marks"].to_pylist()])
        order = np.lexsort((docs, keys))
        keys, docs, marks = keys[order], docs[order], marks[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ np.uint64(1)))
        sizes = np.diff([*starts, len(keys)])
        firsts, counts = np.repeat(docs[starts], sizes), np.repeat(sizes, sizes)
        several = np.repeat(docs[starts + sizes - 1], sizes) != firsts
        docs, firsts, marks = docs[several], firsts[several], (np.minimum(counts[several], 2**28) * 8 + marks[several]).astype("u4")
        home = docs % n
        order = np.lexsort((docs, home))
        docs, firsts, marks, home = docs[order], firsts[order], marks[order], home[order]
        ends = [*np.flatnonzero(np.diff(home, prepend=-1)), len(home)]
        cuts = list(zip(ends, ends[1:], strict=False))
        return pa.table({"bucket": pa.array([int(home[a]) for a, _ in cuts], pa.int32()), "docs": pa.array([pack_ids(docs[a:b]) for a, b in cuts], pa.binary()), "firsts": pa.array([firsts[a:b].tobytes() for a, b in cuts], pa.binary()), "marks": pa.array([marks[a:b].tobytes() for a, b in cuts], pa.binary())})

    sent = docs.mapInArrow(run, "part int, keys binary, docs binary, marks binary")
    return sent.groupBy("part").applyInArrow(meet, "bucket int, docs binary, firsts binary, marks binary")


def candidates(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``a, b``: documents and the first documents with the same key, for all keys that can't be ignored."""
    n = 2 * partitions(docs.sparkSession) + 1

    def keep(table: pa.Table, found: pa.Table) -> pa.Table:
        ids = np.concatenate([np.zeros(0, "i8"), *(unpack_ids(x) for x in found["docs"].to_pylist())])
        firsts, marks = (np.concatenate([np.zeros(0, t), *(np.frombuffer(x, t) for x in found[c].to_pylist())]) for c, t in (("firsts", "i8"), ("marks", "u4")))
        order = np.lexsort((firsts, -(marks >> 3).astype("i8"), marks >> 1 & 3, ids))
        ids, firsts, marks = ids[order], firsts[order], marks[order]
        spare = dict(zip(table["doc_id"].to_pylist(), table["spare"].to_pylist(), strict=True))
        ends = [*np.flatnonzero(np.diff(ids * 4 + (marks >> 1 & 3), prepend=-1)), len(ids)]
        edges = set()
        for a, b in zip(ends, ends[1:], strict=False):
            doc = int(ids[a])
            # a key found in more documents is ignored before one found in fewer
            ignored = np.searchsorted(np.cumsum((marks[a:b] & 1) + 1), spare[doc][marks[a] >> 1 & 3], side="right")
            edges.update((doc, first) for first in np.unique(firsts[a + ignored : b]).tolist() if first != doc)
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    own = known.select("doc_id", "spare", F.pmod("doc_id", F.lit(n)).cast("int").alias("bucket"))
    return own.groupBy("bucket").cogroup(meetings(docs, n).groupBy("bucket")).applyInArrow(keep, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``a, b``: every node of a component but its smallest, with the smallest.

    Alternates linking each node's larger and smaller neighbours to its smallest one, until
    every component is a star."""
    edges, before = cut(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = cut(small.filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges
        before = now


def forest(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Each set's place with that of the first set it is linked to, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], (np.cumsum(count > 1) - 1)[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), "f4")
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, TOKENS):
        a, b = np.searchsorted(token, [first, first + TOKENS])
        holds = np.zeros((len(sets), min(TOKENS, int(token[-1]) + 1 - first)), "f4")
        holds[owner[a:b], token[a:b] - first] = 1
        common += holds @ holds.T
    linked = 7 * common.astype("f8") >= 3 * (sizes[:, None] + sizes)
    edges, open_ = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if open_[root]:
            open_[root], queue = False, [root]
            while queue:
                new = np.flatnonzero(linked[queue.pop()] & open_)
                open_[new] = False
                queue += new.tolist()
                edges += [(i, root) for i in new.tolist()]
    return edges


def links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """``a, b``: links that connect what is connected, for ``a, b`` of each member and its family's first."""
    tasks = 4 * partitions(docs.sparkSession)
    members = families.unionByName(families.select(F.col("b").alias("a"), "b").distinct())
    blocks = families.groupBy("b").agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "b").select(F.col("a").alias("doc_id"), F.col("b").alias("family"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "blocks")
    placed = placed.filter("blocks = 1 or own != other").withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
    # small families share a task; each pair of a large one's blocks has its own
    placed = placed.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", "pair")))

    def compare(table: pa.Table) -> pa.Table:
        groups: dict[tuple[int, int], list[int]] = {}
        for i, key in enumerate(zip(table["family"].to_pylist(), table["pair"].to_pylist(), strict=True)):
            groups.setdefault(key, []).append(i)
        ids, edges = table["doc_id"].to_pylist(), []
        for rows in groups.values():
            found = forest([shingles(table["text"][i].as_py().encode("utf-8")) for i in rows])
            edges += [(ids[rows[i]], ids[rows[j]]) for i, j in found]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return docs.join(placed.select("doc_id", "family", "pair", "task"), "doc_id").groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document's group, named by its smallest id."""
    docs = texts(docs)
    every = cut(classes(docs))
    docs, known = (df.filter("doc_id is not null") for df in (docs, every))
    first = lambda name: known.select(F.col("doc_id").alias(name), F.col("first").alias(f"first_{name}")).distinct()
    near = candidates(docs, known).join(first("a"), "a").join(first("b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = components(links(docs, components(near)))
    return every.join(groups, F.col("first") == F.col("a"), "left").select("doc_id", "n_shingles", F.coalesce("b", "first").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller id."""
    others = group_near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return group_near_duplicates(read(spark, tables_dir, "documents"))
