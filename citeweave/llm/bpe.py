"""Byte-level BPE encoding and decoding with a rank file.

Each piece of the split pattern is encoded on its own: a segment tree over its
byte positions holds, for every live token, the rank of the pair it forms with
its right neighbour, and its root is the leftmost pair of the smallest rank.  A
merge changes three leaves, so a piece of n bytes takes O(n log n) steps however
long it is.  Documents are independent of each other: the job is a single pass
without a shuffle, and each Python process keeps the words it has met.

Null texts are encoded as empty ones; an empty text has no ids and decodes to no
bytes.  Repeated rows and ids are encoded row by row.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import read, texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and symbol runs with a leading space, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{O}]+|\s+(?!\S)|\s+"
#: A space before other white space or at the end.
UNEVEN_SPACE = re.compile(r" (?:\s|$)")
#: Words that a process remembers before it starts afresh.
REMEMBERED = 250_000


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content; its size is that of the vocabulary, not of the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return lines.read()


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the adjacent pair of the smallest rank, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves, none = 1 << (n - 1).bit_length(), len(ranks) * n + n
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [none] * (2 * leaves)

    def pair(i: int) -> int:
        rank = ranks.get(piece[i : end[end[i]]]) if end[i] < n else None
        return none if rank is None else rank * n + i

    def put(i: int, value: int) -> None:
        i += leaves
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            value = value if value < other else other
            i >>= 1
            if tree[i] == value:
                break
            tree[i] = value

    for i in range(n - 1):
        tree[leaves + i] = pair(i)
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    while tree[1] < none:
        i = tree[1] % n
        gone = end[i]
        end[i] = end[gone]
        if end[i] < n:
            before[end[i]] = i
        put(gone, none)
        put(i, pair(i))
        if i:
            put(before[i], pair(before[i]))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def _letters(kind: str) -> str:
    """The letters or numbers of tiktoken's Unicode version, as a set for ``regex``."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    probe = tiktoken.Encoding("probe", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    known = set(probe.decode(probe.encode_ordinary(every)))
    newer = sorted(ord(c) for c in regex.findall(kind, every) if c not in known)
    spans: list[list[int]] = []
    for c in newer:
        if spans and spans[-1][1] == c - 1:
            spans[-1][1] = c
        else:
            spans.append([c, c])
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in spans)


@cache
def _split_patterns() -> tuple[regex.Pattern, regex.Pattern, str]:
    """For common texts, for all, and the first letter or number that tiktoken's Unicode version lacks."""
    newer = {k: _letters(rf"\p{{{k}}}") for k in "LN"}
    plain = SPLIT_PATTERN.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}").replace("{O}", r"\p{L}\p{N}")
    if not any(newer.values()):
        return regex.compile(plain), regex.compile(plain), chr(0x10FFFF)
    sets = {k: rf"[\p{{{k}}}--[{v}]]" if v else rf"\p{{{k}}}" for k, v in newer.items()}
    rest = rf"(?:[^\s\p{{L}}\p{{N}}]|[{''.join(newer.values())}])"
    every = SPLIT_PATTERN.replace("{L}", sets["L"]).replace("{N}", sets["N"]).replace(r"[^\s{O}]", rest)
    first = min(chr(int(v[2:10], 16)) for v in newer.values() if v)
    return regex.compile(plain), regex.compile(every, regex.V1), first


def split(text: str) -> list[str]:
    """The pieces that are encoded each on their own."""
    plain, every, first = _split_patterns()
    return (plain if text.isascii() or max(text) < first else every).findall(text)


class _Words(dict):
    """Native 32-bit ids of each word with the space before it, encoded when first met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        out = []
        for piece in split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", encode_piece(piece.encode("utf-8"), self.ranks)).tobytes()
                if len(piece) < 100:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def forget(self) -> None:
        """Start afresh when the memory given to remembered words is full."""
        for known in (self, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()

    def __missing__(self, word: str) -> bytes:
        found = self.encode(" " + word)
        if len(word) < 100:
            self[word] = found
        return found

    def whole(self, text: str) -> bytes:
        """A piece always begins at a space before a visible character, so there the text may be cut."""
        if UNEVEN_SPACE.search(text):
            return self.encode(text)
        first, *others = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, others))


@cache
def _words(lines: bytes) -> _Words:
    return _Words({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [words.whole(text) for text in part.column(1).to_pylist()]
                words.forget()
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype="i4")
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), "i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in _words(shared.value).ranks.items()}.__getitem__
        for batch in batches:
            decoded = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_dir)
    return decode(encode(read(spark, tables_dir, "documents"), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
