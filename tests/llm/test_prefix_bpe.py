"""Encoding and decoding against the tokenizers library, on texts made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

from citeweave.llm import prefix_bpe

TEXTS = [
    None, "", " ", "\n\n  \t x", "I'll say it's 42% done!!  ", "Größe été ñandú 東京 12½ 　 a\x85b\x1cc",
    "a" * 30_000, "ab" * 7_000 + "!" * 5_000, "x <|endoftext|><|endoftext|> y<|endoftext|", "same", "same", "\U0001f600‍ x\r\n",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], prefix_bpe.TOKENIZER_FILE))


def ids(packed):
    return list(memoryview(bytes(packed)).cast("I"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(4)
    made = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF)])) for _ in range(200)) for _ in range(50)]
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS + made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    tokenizer = prefix_bpe.read_tokenizer()
    got = {r.doc_id: r for r in prefix_bpe.decode(prefix_bpe.encode(docs, tokenizer), tokenizer).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids(got[i].ids) == expected, i
        assert got[i].decoded == library.decode(expected, skip_special_tokens=False)


def test_overlapping_merges_of_repeated_letters(library):
    encoder = prefix_bpe.encoder(prefix_bpe.read_tokenizer())
    rng = random.Random(5)
    for n in range(1, 60):
        for unit in ("a", "ab", "aab", " ", "\n ", "-", "é"):
            assert ids(encoder.encode(unit * n)) == library.encode(unit * n, add_special_tokens=False).ids
        word = "".join(rng.choices("einrst", k=n))
        assert ids(encoder.encode(word)) == library.encode(word, add_special_tokens=False).ids


def test_every_character_is_split_as_the_library_does(library):
    encoder = prefix_bpe.encoder(prefix_bpe.read_tokenizer())
    every = [chr(c) for c in (*range(0x3100), *range(0x1F000, 0x1FB00))]
    for c in every:
        text = f"a{c} {c}1{c}"
        assert ids(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_empty_table(spark):
    tokenizer = prefix_bpe.read_tokenizer()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert prefix_bpe.decode(prefix_bpe.encode(docs, tokenizer), tokenizer).collect() == []
