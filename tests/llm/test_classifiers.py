"""Classifiers by their accuracy on held-out documents, on words made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from citeweave.llm import line_crf, toxicity


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean prose, prose with an invented insult (some with inserted characters), and documents that end in junk lines."""
    rng, folder = random.Random(9), tmp_path_factory.mktemp("labelled")
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vor"]) for _ in range(rng.randrange(1, 5)))
    insults = ["grobnik", "zwapfel", "quexxol"]
    rows, labels = [(5000, None, "x", 0.5), (5001, "", "x", 0.5), (5002, "g r o b n i k", "x", 0.5), (5003, "w" * 50_000, "x", 0.5)], []
    for i in range(1200):
        lines = [[word() for _ in range(12)] for _ in range(rng.randrange(1, 8))]
        toxic, good = int(i % 7 == 0), int(i % 5 != 0)
        if toxic:
            insult = rng.choice(insults)
            at = rng.randrange(1, len(insult))
            rng.choice(lines)[3] = insult if rng.random() < 0.6 else insult[:at] + rng.choice(".*-") + insult[at:]
        text = [" ".join(x).capitalize() + "." for x in lines] + ([] if good else ["$$ ## | %% | " + word().upper() + " !!" for _ in range(4)])
        rows.append((i, "\n".join(text), "x", 0.5))
        labels.append((i, good, toxic, "x"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([*labels, (5000, None, None, "x")], "doc_id long, quality int, toxic int, text string").write.parquet(str(folder / "labels.parquet"))
    return str(folder), {i: (q, t) for i, q, t, _ in labels}


@pytest.mark.parametrize("query, place", [(line_crf.document_quality, 0), (toxicity.document_toxicity, 1)])
def test_held_out_documents(spark, tables, query, place):
    folder, labels = tables
    got = {r.doc_id: r for r in query(spark, folder).collect()}
    assert len(got) == 1204 and all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    held = [(labels[i][place], r.predicted) for i, r in got.items() if r.held_out and i in labels]
    assert np.mean([a == b for a, b in held]) > 0.97
    if place:
        assert got[5002].predicted == 1 and not got[5000].predicted and not got[5001].predicted


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, none).count() == 2
    assert docs.limit(0).select(line_crf.scorer(docs.limit(0), none)(docs.text)).collect() == []


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(0)
    scores, links = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    good, _ = line_crf.marginals(scores, links)
    for chain, own in zip(scores, good, strict=True):
        total, each = 0.0, np.zeros(5)
        for bits in np.ndindex(*[2] * 5):
            p = np.exp(chain @ bits + sum(links[a, b] for a, b in zip(bits, bits[1:])))
            total, each = total + p, each + p * np.array(bits)
        assert own == pytest.approx(each / total)


def test_insults_inside_long_unspaced_text():
    """The labelled texts and their insult are invented for the test."""
    rng = random.Random(4)
    run = lambda n: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vor"]) for _ in range(n))
    toxic = np.arange(400) % 2
    machine = toxicity.train([run(40) + ("grobnik" if t else "") + run(20) for t in toxic], toxic)
    assert machine.score(["grobnik", run(40) + "grobnik" + run(20)]).min() > 0
    assert np.mean(machine.score([run(60) for _ in range(200)]) < 0) > 0.95


def test_insults_of_three_letters():
    """The words and insults are invented for the test."""
    rng = random.Random(5)
    plain = ["ka", "lom", "mir", "tus", "vor", "karen", "lotusa", "mivor", "renka", "salomi"]
    text = lambda *more: " ".join(rng.sample([*rng.choices(plain, k=9), *more], 9 + len(more))) + "."
    toxic = np.arange(400) % 2
    machine = toxicity.train([text(*[rng.choice(["zug", "q0x0b"])] * t) for t in toxic], toxic)
    assert machine.score(["zug", "q0x0b", "z.ug"]).min() > 0 > machine.score(plain).max()
