"""Removal of lines that many documents repeat.

Every distinct line is known by a 128-bit hash.  The hashes are dealt into shards,
and a minimal perfect hash gives each hash of a shard its own slot in compact arrays:
a fingerprint, the number of documents holding the line, and the largest of their
ids.  Documents are dealt into buckets; each bucket asks every shard once for each
distinct line it holds and gets back the repeated ones.  So a line found everywhere
costs a shard one question per bucket, and lines are never joined to lines.

A null or empty text is one empty line, which stays.  Lines whose key is shorter
than ``MIN_CHARS`` stay.  A line repeated within one document counts once, and all
its copies go or stay together.  Documents that share an id are one holder.  A document
without an id is no holder and keeps all its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import LOWER, UPPER, bucket, cut, own_key, partitions, read, texts
from citeweave.llm.hashing import mix

MIN_CHARS, MIN_DOCS = 20, 3
LOWERED = bytes.maketrans(UPPER.encode(), LOWER.encode())


class PerfectHash:
    """Slots 0 to n-1 for n distinct 128-bit keys.

    Each level has two bits of room for each key left; a key that is alone in its
    place stays there, the others go on to the next level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(x, dtype="i8") - 1 for x in levels]

    @staticmethod
    def place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high ^ mix(low + np.uint64(level))) % np.uint64(size)).astype("i8")

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            size = -(-len(high) // 4) * 8  # whole bytes
            places = cls.place(high, low, len(levels), size)
            levels.append(np.bincount(places, minlength=size) == 1)
            left = ~levels[-1][places]
            high, low = high[left], low[left]
        return cls(levels)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        slots, before, open_ = np.full(len(high), -1, "i8"), 0, np.arange(len(high))
        for level, (taken, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = self.place(high[open_], low[open_], level, len(taken))
            here = taken[places]
            slots[open_[here]] = before + ranks[places[here]]
            before, open_ = before + int(ranks[-1]) + 1, open_[~here]
        return slots

    def pack(self) -> list[bytes]:
        return [np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, "u1")).astype(bool) for x in packed])


def line_keys(text: bytes) -> list[bytes | None]:
    """The hash of each line's key; none for short lines."""
    keys: list[bytes | None] = []
    for line in text.translate(LOWERED).split(b"\n"):
        line = line.strip()
        long = len(line) >= MIN_CHARS and (line.isascii() or len(line.decode("utf-8", "replace")) >= MIN_CHARS)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct keys, as two numbers."""
    for batch in batches:
        own = [set(line_keys(text.as_py().encode("utf-8"))) - {None} for text in batch.column(1)]
        ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in own])
        pairs = np.frombuffer(b"".join(k for keys in own for k in keys), "i8").reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["doc_id", "high", "low"])


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[n].to_numpy().view("u8") for n in names]


def build_index(held: DataFrame, shards: int) -> DataFrame:
    """``shard, places, fingerprints, counts, latest``: one row of arrays for each shard.

    ``held`` has ``high, low, n, latest`` for groups of documents."""

    def build(table: pa.Table) -> pa.Table:
        high, low = _numbers(table, "high", "low")
        index = PerfectHash.build(high, low)
        order = np.argsort(index.slots(high, low))
        arrays = [low[order].astype("u4"), np.minimum(table["n"].to_numpy()[order], 2**31 - 1).astype("i4"), table["latest"].to_numpy()[order]]
        return pa.table({"shard": table["shard"][:1], "places": pa.array([index.pack()], pa.list_(pa.binary())), **{n: pa.array([x.tobytes()], pa.binary()) for n, x in zip(("fingerprints", "counts", "latest"), arrays, strict=True)}})

    keys = held.groupBy("high", "low").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    return keys.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        build, "shard int, places array<binary>, fingerprints binary, counts binary, latest binary")


def probe(index: DataFrame, asked: DataFrame, shards: int, min_docs: int = MIN_DOCS) -> DataFrame:
    """The rows of ``asked`` (``bucket, high, low``) whose line is in at least ``min_docs`` documents, with the latest of these."""

    def look_up(arrays: pa.Table, table: pa.Table) -> pa.Table:
        if arrays.num_rows:
            high, low = _numbers(table, "high", "low")
            slots = PerfectHash.unpack(arrays["places"][0].as_py()).slots(high, low)
            prints, counts, latest = (np.frombuffer(arrays[n][0].as_py(), t) for n, t in (("fingerprints", "u4"), ("counts", "i4"), ("latest", "i8")))
            known = np.flatnonzero(slots >= 0)
            hit = known[(prints[slots[known]] == low[known].astype("u4")) & (counts[slots[known]] >= min_docs)]
            table = table.take(hit).append_column("latest", pa.array(latest[slots[hit]]))
        else:
            table = table.slice(0, 0).append_column("latest", pa.array([], pa.int64()))
        return table.select(["bucket", "high", "low", "latest"])

    asked = asked.select("bucket", "high", "low", F.pmod("high", F.lit(shards)).cast("int").alias("shard"))
    return index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(look_up, "bucket int, high bigint, low bigint, latest bigint")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, rest, kept, n_lines, n_dropped``: texts without the lines that a later document holds too, if at least MIN_DOCS do.

    ``rest`` holds the other columns of the input."""
    n = 2 * partitions(docs.sparkSession)
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    spread = texts(docs, rest.alias("rest")).withColumn("bucket", bucket(own_key(), n))
    docs = texts(docs).filter("doc_id is not null")
    held = docs.mapInArrow(_held, "doc_id bigint, high bigint, low bigint").withColumn("bucket", bucket("doc_id", n))
    held = cut(held.groupBy("bucket", "high", "low").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("latest")))
    repeated = probe(build_index(held, n), held, n)

    def rewrite(table: pa.Table, lines: pa.Table) -> pa.Table:
        keys = np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).astype("i8").tobytes()
        latest = {keys[16 * i : 16 * i + 16]: doc for i, doc in enumerate(lines["latest"].to_pylist())}
        kept, n_lines, n_dropped = [], [], []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True):
            raw = text.encode("utf-8")
            split, own = raw.split(b"\n"), line_keys(raw)
            stay = [line for line, key in zip(split, own, strict=True) if doc is None or latest.get(key, doc) == doc]
            kept.append(b"\n".join(stay).decode("utf-8"))
            n_lines.append(len(split))
            n_dropped.append(len(split) - len(stay))
        return pa.table({"doc_id": table["doc_id"], "rest": table["rest"], "kept": pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    schema = f"doc_id bigint, rest {spread.schema['rest'].dataType.simpleString()}, kept string, n_lines bigint, n_dropped bigint"
    return spread.groupBy("bucket").cogroup(repeated.groupBy("bucket")).applyInArrow(rewrite, schema)


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that is left."""
    kept = drop_repeated_lines(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
