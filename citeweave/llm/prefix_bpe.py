"""BPE encoding by dynamic programming over prefixes, and decoding, with a tokenizer file.

Merging pairs by rank gives every prefix of a piece one last token.  So the encoder
never merges: reading a piece from left to right, an automaton names the vocabulary's
tokens that are suffixes of the prefix read so far, and the last token is the one that
is compatible with the last token of what stands before it.  Two tokens are compatible
when no merge would have crossed the boundary between them; undoing the merges of both,
latest first, shows that without looking at anything else.  Stored last tokens are back
pointers, which lead from the end of the piece to its ids.  A piece of n bytes takes
time in proportion to n.

Ids are packed as little-endian unsigned 32-bit numbers, as token files for training
hold them.  The file's added tokens are looked up in the text before anything else.
Null texts are encoded as empty ones; an empty text has no ids and decodes to an empty
one.  Repeated rows and ids are encoded row by row, in one pass without a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from citeweave.llm.common import read, texts

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces of the split pattern never cross the start of a single space between visible characters.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Words and pairs of tokens that a process remembers before it starts afresh, and the longest such word.
REMEMBERED, LONGEST = 200_000, 100
#: Characters below this one are split without the library; their classes are the same in all versions of Unicode.
LATIN_END = "\u0250"


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """The tokenizer file's content; its size is that of the vocabulary, not of the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def latin_pattern() -> re.Pattern:
    """The split pattern (contractions, words, numbers and symbol runs with a leading space, white space) for Latin text."""
    latin = [chr(c) for c in range(ord(LATIN_END))]
    letter, number = "".join(filter(str.isalpha, latin)), "".join(filter(str.isnumeric, latin))
    space = r" \t-\r\x85\xa0"
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


class PrefixEncoder:
    def __init__(self, file: bytes):
        settings = json.loads(file)
        vocabulary = settings["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.added_text = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in settings["model"]["merges"]]
        #: Rank of each pair of tokens that merges; rank and parts of each token that a merge makes.
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in reversed(list(enumerate(merges)))}
        byte = {letter: value for value, letter in enumerate(byte_letters())}
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in vocabulary.items()}
        self.bytes |= {i: token.encode("utf-8") for token, i in self.added.items()}
        self.suffixes = ahocorasick.Automaton()
        for i in vocabulary.values():
            if self.stable(i):
                self.suffixes.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.suffixes.make_automaton()
        self.latin, self.other = latin_pattern(), pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def apart(self, left: int, right: int, until: float = inf) -> bool:
        """Whether no merge of a rank below ``until`` crosses the boundary of two tokens.

        Going back in time, each step undoes the later of the two merges that made the
        tokens next to the boundary.  A pair merges across it unless one of them has by
        then been merged with its other neighbour; of equal pairs the left one goes first."""
        left_ends = right_ends = inf
        while True:
            across = self.ranks.get((left, right), inf)
            if across < until and across < left_ends and across <= right_ends:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                left_ends, _, left = left_made
            elif right_made:
                right_ends, right, _ = right_made
            else:
                return True

    def stable(self, token: int) -> bool:
        """Whether a token's own text is encoded as that token."""
        open_ = [token]
        while open_:
            made = self.made.get(open_.pop())
            if made:
                rank, left, right = made
                if not self.apart(left, right, rank):
                    return False
                open_ += left, right
        return True

    def encode_piece(self, text: str) -> list[int]:
        piece = text.encode("utf-8").decode("latin-1")  # a character for each byte
        last: list[tuple[int, int] | None] = [None] * len(piece)
        for end, token in self.suffixes.iter(piece):
            if last[end] is None:
                start = end - token[1]
                if start >= 0:
                    pair = last[start][0], token[0]
                    fits = self.pairs.get(pair)
                    if fits is None:
                        fits = self.pairs[pair] = self.apart(*pair)
                    if not fits:
                        continue
                last[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            i, length = last[end]
            ids.append(i)
            end -= length
        return ids[::-1]

    def split(self, text: str) -> list[str]:
        """The pieces that are encoded each on their own."""
        if text.isascii() or max(text) < LATIN_END:
            return self.latin.findall(text)
        return [text[start:end] for _, (start, end) in self.other.pre_tokenize_str(text)]

    def encode_word(self, word: str) -> bytes:
        packed = []
        for piece in self.split(word):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("I", self.encode_piece(piece)).tobytes()
                if len(piece) <= LONGEST:
                    self.pieces[piece] = ids
            packed.append(ids)
        return b"".join(packed)

    def encode_plain(self, text: str) -> list[bytes]:
        """Packed ids of a text without added tokens, word by word."""
        packed, words = [], self.words
        for word in WORD_START.split(text):
            ids = words.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= LONGEST:
                    words[word] = ids
            packed.append(ids)
        return packed

    def encode(self, text: str) -> bytes:
        for known in (self.words, self.pieces, self.pairs):
            if len(known) > REMEMBERED:
                known.clear()
        packed, start = [], 0
        for found in self.added_text.finditer(text):
            packed += self.encode_plain(text[start : found.start()])
            packed.append(array("I", [self.added[found[0]]]).tobytes())
            start = found.end()
        return b"".join([*packed, *self.encode_plain(text[start:])])

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@cache
def encoder(tokenizer: bytes) -> PrefixEncoder:
    """The tokenizer's encoder, built once in each process."""
    return PrefixEncoder(tokenizer)


def encode(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id, ids``: the packed token ids of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = encoder(shared.value).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = pa.array([pack(text.as_py()) for text in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the text that packed ids stand for; null ids give an empty one."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = encoder(shared.value).decode
        for batch in batches:
            decoded = pa.array([unpack(ids.as_py() or b"") for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded string")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their packed ids and of the decoded texts."""
    tokenizer = read_tokenizer(tokenizer_dir)
    return decode(encode(read(spark, tables_dir, "documents"), tokenizer), tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
