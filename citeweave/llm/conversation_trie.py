"""The prefix trie of all conversations, with what sharing prefixes would save.

Every distinct turn gets an id of 16 bytes, a digest read as a big-endian number, and a
conversation's key is its turns' ids in a row.  Conversations are dealt into ranges of
(key, conv_id), so that each task holds one stretch of the trie, and also a conversation
that a third of all rows repeat is spread over tasks.  A task puts its keys into an
adaptive radix tree; of the bytes where that tree branches or keys end, only the depths
at the end of a turn are nodes of the trie.

A node that reaches over the edge of a range lies on the paths of the keys at that edge.
The driver learns these two keys of each range and tells each task how far they agree with
their neighbours' keys and which conversation is the smallest below each shared node.  So
every count is made by exactly one task and the parts of a shared node add up.  Its list
of conversations is digested as a stream, without ever being held as a whole.

Turns are ordered by number, nulls first, and equal numbers by their content's digest.  A null role or text is
empty; repeated rows are repeated turns.  Rows without a conv_id take no part.  An empty
table has no conversations and so no root.  One conversation is held by one task, at about
20 bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.common import cut, partitions, read
from citeweave.llm.mixing import words
from citeweave.llm.radix_tree import RadixTree, shared_length

TURN = 16
#: Conversations that begin alike are rebuilt in blocks of so many ids, from at most HEAD - 1 turns of the first.
BLOCK, HEAD = 20, 4
#: Ids in one row of a shared node's list.
PIECE = 2_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", ends_sha256 string"
PART = NODE + ", ends string, part int, piece int"
ENDS = "part int, first binary, last binary, first_least array<bigint>, last_least array<bigint>"
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}


def turn_lists(turns: DataFrame) -> DataFrame:
    """``block, conv_id, turns``: each conversation's turns in order, as (turn, id, words)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        (F.col("conv_id") - F.col("conv_id") % BLOCK).cast("bigint").alias("block"), F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", F.substring(F.unhex(F.sha2(content, 256)), 1, TURN).alias("id"), words(text).alias("words")).alias("t"))
    dealt = rows.repartition(partitions(turns.sparkSession), "block")  # serves both the lists and the blocks
    return dealt.groupBy("block", "conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def rebuilt(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation with its first turns taken from the first one of its block.

    How many is a checksum of its id; as many of its own first turns are left out."""
    count = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEAD).cast("int")
    first = F.max(F.when(F.col("conv_id") == F.col("block"), F.slice("turns", 1, HEAD - 1))).over(Window.partitionBy("block"))
    own = F.slice("turns", count + 1, F.greatest(F.size("turns") - count, F.lit(0)))
    head = F.when(first.isNotNull(), F.slice(first, F.lit(1), count)).otherwise(F.slice("turns", 1, 0))
    return conversations.select("conv_id", F.concat(head, own).alias("turns"))


def keys(conversations: DataFrame) -> DataFrame:
    """``conv_id, key, words``: the ids of all turns in a row, and each turn's number of words."""
    def every(take) -> Column:
        return F.transform("turns", take)

    return conversations.select("conv_id", F.unhex(F.array_join(every(lambda t: F.hex(t["id"])), "")).alias("key"), every(lambda t: t["words"]).alias("words"))


class Edge(NamedTuple):
    """A range's least and greatest key, and of the paths to them what neighbouring ranges hold too:
    the depth down to which they share it (-1: nothing), and the smallest conversation below each shared node."""

    first: bytes
    last: bytes
    before: int = -1
    after: int = -1
    first_least: tuple[int, ...] = ()
    last_least: tuple[int, ...] = ()


def arrow(columns: str) -> pa.Schema:
    return pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, columns.split(", "))])


def whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a range, or None for an empty one."""
    held = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(held) if held else None


def least_below(key: bytes, others: list[bytes], ids: np.ndarray) -> list[int]:
    """The smallest id among the keys that share the first d turns with ``key``, for each d."""
    shared = [shared_length(key, other) // TURN if key[:TURN] == other[:TURN] else 0 for other in others]
    least = np.full(len(key) // TURN + 1, np.iinfo("i8").max)
    np.minimum.at(least, shared, ids)
    return np.minimum.accumulate(least[::-1])[::-1].tolist()


def edges(ranges: DataFrame) -> dict[int, Edge]:
    """What each range has to know of its neighbours, by its number."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = whole(batches)
        if table:
            own, ids = table["key"].to_pylist(), table["conv_id"].to_numpy()
            first, last = min(own), max(own)
            row = {"part": table["part"][0].as_py(), "first": first, "last": last, "first_least": least_below(first, own, ids), "last_least": least_below(last, own, ids)}
            yield pa.RecordBatch.from_pylist([row], arrow(ENDS))

    found = ranges.select("part", "conv_id", "key").mapInArrow(ends, ENDS)
    open_: list[list[int]] = []  # for each node on the path to the last key so far: the smallest id, filled in as ranges follow
    last, paths = None, []
    for row in sorted(found.collect(), key=lambda r: r.part):
        shared = -1 if last is None else shared_length(last, bytes(row.first)) // TURN
        path = [*open_[: shared + 1], *([x] for x in row.first_least[shared + 1 :])]
        within = shared_length(bytes(row.first), bytes(row.last)) // TURN
        open_ = [*path[: within + 1], *([x] for x in row.last_least[within + 1 :])]
        for nodes, least in ((path, row.first_least), (open_, row.last_least)):
            for node, x in zip(nodes, least, strict=True):
                node[0] = min(node[0], x)
        paths.append((row.part, bytes(row.first), bytes(row.last), shared, path, open_))
        last = bytes(row.last)
    after = [shared for _, _, _, shared, _, _ in paths[1:]] + [-1]
    return {part: Edge(first, last, before, below, tuple(x[0] for x in path[: before + 1]), tuple(x[0] for x in end[: below + 1]))
            for (part, first, last, before, path, end), below in zip(paths, after)}


class Below:
    """What is known of everything below a place in the tree."""

    __slots__ = ("convs", "least", "leaves", "saved", "children", "open", "words", "first", "last")

    def __init__(self) -> None:
        self.convs = self.leaves = self.saved = self.children = 0
        self.least = np.iinfo("i8").max
        self.open: list[int] = []  # rows that wait for their parent
        self.words: list[int] = []  # of the turns of any conversation below
        self.first = self.last = False  # whether the range's least and greatest key are below

    def add(self, other: Below) -> None:
        self.convs += other.convs
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.least = min(self.least, other.least)
        if len(self.open) < len(other.open):
            self.open, other.open = other.open, self.open
        self.open += other.open
        self.words = self.words or other.words
        self.first |= other.first
        self.last |= other.last


def trie_nodes(table: pa.Table, edge: Edge) -> list[dict]:
    """Rows of PART for all nodes of one range of ``conv_id, key, words``."""
    tree = RadixTree()
    for key, conv_id, turn_words in zip(*(table[c].to_pylist() for c in ("key", "conv_id", "words")), strict=True):
        values = tree.values(key)
        if not values:
            values.append(turn_words)
        values.append(conv_id)
    first, last = tree.values(edge.first), tree.values(edge.last)

    visits = [(tree.root, 0, -1)]  # node, where its path starts, its parent's place in this list
    for at, (node, start, _) in enumerate(visits):
        visits.extend((child, start + len(node.path), at) for child in node.below())
    below, rows = [Below() for _ in visits], []
    for at in range(len(visits) - 1, -1, -1):
        node, start, parent = visits[at]
        here, end, ids = below[at], start + len(node.path), sorted(node.values[1:])
        if ids:
            here.convs += len(ids)
            here.least = min(here.least, ids[0])
            here.words = node.values[0]
            here.first |= node.values is first
            here.last |= node.values is last
        top = 0 if parent < 0 else start // TURN + 1
        for depth in range(end // TURN, top - 1, -1):
            before, after = here.first and depth <= edge.before, here.last and depth <= edge.after
            conv_id = edge.first_least[depth] if before else edge.last_least[depth] if after else here.least
            if not here.open and not after:  # else the next range knows whether it has children
                here.leaves += 1
            if depth:
                here.saved += (here.convs - (not before)) * here.words[depth - 1]
            for row in here.open:
                rows[row]["parent_conv_id"] = conv_id
            own = ids if depth * TURN == end else []
            row = {"conv_id": conv_id, "depth": depth, "parent_conv_id": None, "n_convs": here.convs, "n_children": here.children, "n_leaves": here.leaves, "saved_tokens": here.saved}
            here.open, here.children = [len(rows)], int(not before)
            if before or after:
                rows.append(row | {"ends": ",".join(map(str, own[:PIECE])), "piece": 0})
                for i in range(PIECE, len(own), PIECE):
                    here.open.append(len(rows))
                    rows.append(row | dict.fromkeys(COUNTS, 0) | {"ends": ",".join(map(str, own[i : i + PIECE])), "piece": i // PIECE})
            else:
                rows.append(row | {"ends_sha256": sha256(",".join(map(str, own)).encode()).hexdigest()})
        if parent >= 0:
            below[parent].add(here)
    return rows


def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each shared node, which come one after another in the order of its list."""
    schema = arrow(NODE)
    node, digest, listed, done = None, sha256(), False, []
    for batch in batches:
        for row in batch.to_pylist():
            if node is None or (row["conv_id"], row["depth"]) != (node["conv_id"], node["depth"]):
                if node is not None:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, listed = {c: row[c] for c in schema.names}, sha256(), False
            else:
                for c in COUNTS:
                    node[c] += row[c]
            if row["ends"]:
                digest.update((("," if listed else "") + row["ends"]).encode())
                listed = True
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    if node is not None:
        yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], schema)


def trie(keyed: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conv_id, key, words``: for each its smallest conversation and depth, which
    name it, its parent's, its conversations, children, childless nodes below and words saved below, and a digest
    of the conversations that end there."""
    ranges = cut(cut(keyed).repartitionByRange(partitions(keyed.sparkSession), "key", "conv_id").withColumn("part", F.spark_partition_id()))
    known = keyed.sparkSession.sparkContext.broadcast(edges(ranges))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = whole(batches)
        if table:
            part = table["part"][0].as_py()
            rows = trie_nodes(table, known.value[part])
            for i in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist([row | {"part": part} for row in rows[i : i + 10_000]], arrow(PART))

    found = cut(ranges.mapInArrow(nodes, PART))
    shared = found.filter(F.col("ends").isNotNull()).repartition(partitions(keyed.sparkSession), "conv_id", "depth")
    joined = shared.sortWithinPartitions("conv_id", "depth", "part", "piece").mapInArrow(join_parts, NODE)
    return found.filter(F.col("ends").isNull()).select(arrow(NODE).names).unionByName(joined)


def prefix_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each rebuilt to begin like the first one of its block."""
    return trie(keys(rebuilt(turn_lists(read(spark, tables_dir, "conversations")))))
