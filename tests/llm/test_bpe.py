"""Encoding against the tiktoken library and exact round trips, on texts made up for the tests."""

import base64
import os
import random

import pytest
import tiktoken

from citeweave.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "\n\n  \t x", "I'll say it's 42% done!!  ", "Größe été ñandú 東京 12½ 　 a\x85b\x1cc",
    "a" * 30_000, "ab" * 7_000 + "!" * 5_000, "\U000323b0՘ ࢏7 <|endoftext|>", "same", "same", "\U0001f600‍ x\r\n",
]


@pytest.fixture(scope="module")
def library():
    lines = bpe.read_ranks().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(4)
    made = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF)])) for _ in range(200)) for _ in range(50)]
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS + made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    ranks = bpe.read_ranks()
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i].ids == library.encode_ordinary(text or ""), i
        assert bytes(got[i].decoded) == (text or "").encode("utf-8")


def test_empty_table(spark):
    ranks = bpe.read_ranks()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).collect() == []
