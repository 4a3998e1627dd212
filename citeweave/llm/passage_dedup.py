"""Removal of passages that an earlier document holds too.

Every window of ``WIDTH`` consecutive words gets a 64-bit Rabin-Karp hash.  Windows
are dealt by their hash into shards, which find the smallest document id of each
window; the answers go back to the documents, where repeated windows merge into
maximal intervals of words to remove.

To keep the shuffle small, windows travel as packed arrays, seven bytes for a hash
(the shard's number holds the eighth).  Before that, each task settles repeats among
its own documents, so a passage found everywhere reaches its shard once from each
task.  Two different windows share a hash with a chance of about one in 10^19.

Null texts have no words.  Documents shorter than a window lose nothing.  Rows that
share an id count as one document, so they don't remove each other's words.  A document
without an id is never the earlier one and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import own_key, partitions, read, texts
from citeweave.llm.hashing import window_hashes, word_hashes

WIDTH = 13
#: Windows that a task holds before it sends them on.
HELD = 1_500_000
ROWS = "part int, hashes binary, docs binary, known binary, known_docs binary"


def _short(hashes: np.ndarray) -> bytes:
    return hashes.view("u1").reshape(-1, 8)[:, :7].tobytes()


def _full(packed: bytes, top: int) -> np.ndarray:
    out = np.full((len(packed) // 7, 8), top, "u1")
    out[:, :7] = np.frombuffer(packed, "u1").reshape(-1, 7)
    return out.reshape(-1).view("u8")


def pack_ids(ids: np.ndarray) -> bytes:
    """Ascending ids as a first one and steps of as few bytes as they need."""
    if not len(ids):
        return b""
    steps = np.diff(ids).view("u8")
    size = next(s for s in (1, 2, 4, 8) if s == 8 or not len(steps) or steps.max() < 256**s)
    return bytes([size]) + ids[:1].tobytes() + steps.astype(f"u{size}").tobytes()


def unpack_ids(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, "i8")
    steps = np.frombuffer(packed, f"u{packed[0]}", offset=9).astype("i8")
    return np.cumsum(np.concatenate([np.frombuffer(packed, "i8", 1, 1), steps]))


def _by_document(hashes: np.ndarray, docs: np.ndarray) -> tuple[bytes, bytes]:
    order = np.argsort(docs, kind="stable")
    return _short(hashes[order]), pack_ids(docs[order])


def earliest(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over windows sorted by hash and document: the first of each hash, and those of a later document."""
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    home = docs[np.maximum.accumulate(np.where(first, np.arange(len(hashes)), 0))] if len(docs) else docs
    new = first.copy()
    new[1:] |= docs[1:] != docs[:-1]
    return first, new & (docs != home)


def _sorted(hashes: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, ids = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((ids, every))
    return every[order], ids[order]


def repeated_windows(docs: DataFrame, n: int) -> DataFrame:
    """Hashes of windows that also start in an earlier document, packed by bucket of the later document."""
    bits = max(8, (n - 1).bit_length())

    def send(hashes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        every, owner = _sorted(hashes, ids)
        first, later = earliest(every, owner)
        parts = []
        edges = (np.arange(1, 1 << bits, dtype="u8") << np.uint64(64 - bits))
        for mask in (first, later):
            own, doc = every[mask], owner[mask]
            ends = [0, *np.searchsorted(own, edges), len(own)]
            parts.append([_by_document(own[a:b], doc[a:b]) for a, b in zip(ends, ends[1:], strict=False)])
        rows = [(i, *a, *b) for i, (a, b) in enumerate(zip(*parts, strict=True)) if a[0]]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)], names=["part", "hashes", "docs", "known", "known_docs"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = window_hashes(word_hashes(text.as_py().encode("utf-8")), WIDTH)
                if len(own):
                    hashes.append(own)
                    ids.append(np.full(len(own), doc, "i8"))
                    held += len(own)
                if held > HELD:
                    yield send(hashes, ids)
                    hashes, ids, held = [], [], 0
        if held:
            yield send(hashes, ids)

    def settle(table: pa.Table) -> pa.Table:
        top = table["part"][0].as_py() >> (bits - 8)
        of = lambda h, d: ([_full(x, top) for x in table[h].to_pylist()], [unpack_ids(x) for x in table[d].to_pylist()])
        every, owner = _sorted(*of("hashes", "docs"))
        _, later = earliest(every, owner)
        known, known_docs = of("known", "known_docs")
        every, owner = np.concatenate([every[later], *known]), np.concatenate([owner[later], *known_docs])
        home = owner % n
        order = np.lexsort((owner, home))
        every, owner, home = every[order], owner[order], home[order]
        ends = [*np.flatnonzero(np.diff(home, prepend=n)), len(home)] if len(home) else [0]
        cuts = list(zip(ends, ends[1:], strict=False))
        return pa.table({"bucket": pa.array([int(home[a]) for a, _ in cuts], pa.int32()), "hashes": pa.array([every[a:b].tobytes() for a, b in cuts], pa.binary()), "docs": pa.array([pack_ids(owner[a:b]) for a, b in cuts], pa.binary())})

    return texts(docs).mapInArrow(windows, ROWS).groupBy("part").applyInArrow(settle, "bucket int, hashes binary, docs binary")


def intervals(repeated: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Maximal runs of words covered by repeated windows, as rows of first word and end."""
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return np.zeros((0, 2), "i8")
    gaps = np.flatnonzero(np.diff(starts) > width)
    return np.column_stack([starts[[0, *(gaps + 1)]], starts[[*gaps, -1]] + width])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_words, removed``: kept words joined by one space, and the removed intervals of words."""
    n = 2 * partitions(docs.sparkSession) + 1
    docs = texts(docs)

    def rewrite(table: pa.Table, found: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.zeros(0, "u8"), *(np.frombuffer(x, "u8") for x in found["hashes"].to_pylist())])
        owner = np.concatenate([np.zeros(0, "i8"), *(unpack_ids(x) for x in found["docs"].to_pylist())])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
        kept, n_words, removed = [], [], []
        for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True):
            raw = text.encode("utf-8")
            words = raw.split()
            a, b = (0, 0) if doc is None else np.searchsorted(owner, [doc, doc + 1])
            runs = intervals(np.isin(window_hashes(word_hashes(raw), WIDTH), hashes[a:b])) if a < b else []
            n_words.append(len(words))
            if len(runs):
                stay = np.ones(len(words), bool)
                for first, end in runs:
                    stay[first:end] = False
                words = compress(words, stay)
            kept.append(b" ".join(words).decode("utf-8"))
            removed.append([{"first": int(x), "end": int(y)} for x, y in runs])
        return pa.table({"doc_id": table["doc_id"], "kept": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "removed": pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))})

    return docs.withColumn("bucket", F.pmod(own_key(), F.lit(n)).cast("int")).groupBy("bucket").cogroup(repeated_windows(docs.filter("doc_id is not null"), n).groupBy("bucket")).applyInArrow(
        rewrite, "doc_id bigint, kept string, n_words bigint, removed array<struct<first: bigint, end: bigint>>")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and removed words of every document, with a digest of the text that is left."""
    kept = drop_repeated_passages(read(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda s, x: s + x["end"] - x["first"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
