"""Line and passage removal against plain loops, on texts made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from citeweave.llm import hashing, line_dedup, passage_dedup

SPACE = r"[\x20\x09-\x0D]"


def made():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "ß", "x" * 1500]
    shared = [" ".join(rng.choices(words, k=k)) for k in (6, 12, 13, 14, 30, 60)]
    texts = [None, "", " \n\t\n", "\n", "Same Line of twenty chars!\n same line OF twenty chars! \r\nother", "é" * 19 + "\n" + "é" * 20]
    for i in range(120):
        parts = [rng.choice(shared).upper() if rng.random() < 0.2 else rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(rng.randrange(1, 7))]
        texts.append(rng.choice(["\n", " ", " \n", "\x0b"]).join(parts))
    texts += texts[:30] + ["same line of twenty chars!"] * 3 + [" ".join(rng.choices(words, k=5000)) + " " + shared[5]] + [" ".join(["tick"] * 40)] * 2
    return [(i * 3 - 50, t, "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("docs")
    spark.createDataFrame(made(), "doc_id long, text string, kept string, bucket int").repartition(5).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_lines(spark, docs):
    lower = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = defaultdict(set)
    for doc, text, *_ in made():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    for r in line_dedup.line_report(spark, docs).collect():
        text = dict((d, t) for d, t, *_ in made())[r.doc_id] or ""
        kept = [x for x in text.split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped) == (text.count("\n") + 1, text.count("\n") + 1 - len(kept)), (r.doc_id, text, kept)
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (text.count("\n") + 1, text.count("\n") + 1 - len(kept), sha("\n".join(kept))), r.doc_id


def test_passages(spark, docs, monkeypatch):
    first, texts = {}, {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t, *_ in made()}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 12):
            first.setdefault(tuple(texts[doc][i : i + 13]), doc)
    got = passage_dedup.passage_report(spark, docs).collect()
    assert len(got) == len(texts)
    for r in got:
        words = texts[r.doc_id]
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < r.doc_id for j in range(i, i + 13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))), r.doc_id


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(none).collect() == [] == passage_dedup.drop_repeated_passages(none).collect()


def test_word_hashes_do_not_depend_on_chunks(monkeypatch):
    text = " ".join(t or "" for _, t, *_ in made()).encode() + b" " + b"y" * 5000
    whole = hashing.word_hashes(text)
    assert len(whole) == len(text.split()) and len(set(whole.tolist())) == len(set(text.split()))
    monkeypatch.setattr(hashing, "CHUNK", 999)
    assert (hashing.word_hashes(text) == whole).all()


def test_perfect_hash_gives_every_key_its_slot():
    keys = np.arange(10_000, dtype="u8")
    index = line_dedup.PerfectHash.build(keys % np.uint64(7), keys)
    assert sorted(index.slots(keys % np.uint64(7), keys)) == list(range(10_000))
