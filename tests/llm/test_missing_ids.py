"""Rows without an id and repeated rows, on texts made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from citeweave.llm import bpe, kmeans_tree, line_dedup, mixing, mtree, near_duplicates, passage_dedup, vectors

LINE = "a line of more than twenty characters"
PASSAGE = " ".join(f"word{i}" for i in range(40))
ROWS = [(1, LINE), (2, LINE), (3, LINE), (3, LINE), (None, LINE), (None, LINE), (4, PASSAGE), (5, PASSAGE), (None, PASSAGE), (None, None), (6, "short")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "clash") for i, t in ROWS], "doc_id long, text string, source string, copies string").repartition(3)


def test_lines_stay_in_documents_without_an_id(docs):
    got = Counter((r.doc_id, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == Counter({(1, 1): 1, (2, 1): 1, (3, 0): 2, (None, 0): 4, (4, 0): 1, (5, 0): 1, (6, 0): 1})


def test_passages_stay_in_documents_without_an_id(docs):
    got = Counter((r.doc_id, len(r.removed)) for r in passage_dedup.drop_repeated_passages(docs).collect())
    assert got == Counter({(1, 0): 1, (2, 0): 1, (3, 0): 2, (None, 0): 4, (4, 0): 1, (5, 1): 1, (6, 0): 1})


def test_documents_without_an_id_are_in_no_group(docs):
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates.group_near_duplicates(docs).collect())
    assert got == Counter({(1, 1): 1, (2, 1): 1, (3, 1): 2, (None, None): 4, (4, 4): 1, (5, 4): 1, (6, 6): 1})
    assert Counter(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == Counter({1: 1, None: 4, 4: 1, 6: 1})


def test_few_unrelated_documents(spark):
    few = spark.createDataFrame([(1, PASSAGE), (2, " ".join(reversed(PASSAGE.split())))], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_duplicates.group_near_duplicates(few).collect()} == {(1, 1), (2, 2)}


def test_equal_documents_are_mixed_equally_often(spark, docs):
    other = spark.createDataFrame([(7, PASSAGE, "t", "clash"), (7, PASSAGE, None, "clash")], docs.schema)
    docs = docs.unionByName(other)
    mixed = mixing.mix(docs).collect()
    assert Counter(r.doc_id for r in mixed) == Counter([i for i, _ in ROWS] + [7, 7])
    assert len({r.copies for r in mixed if r.doc_id == 3}) == 1
    taken = mixing.take(docs)
    assert taken.columns == docs.columns
    assert Counter(r.doc_id for r in taken.collect()) == sum((Counter({r.doc_id: r.copies}) for r in mixed), Counter())


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (None, [9.0, 9.0])]
    every = vectors.finite_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    for search in (mtree.search, kmeans_tree.search):
        found = search(every, every.filter("vec_id = 0")).orderBy("rank").collect()
        assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 2)]


def test_tokens_of_rows_without_an_id(docs):
    ids = [r.ids for r in bpe.encode(docs, bpe.read_ranks()).collect() if r.doc_id is None]
    assert len(ids) == 4 and [] in ids


def test_stages_keep_clean_documents_without_an_id(spark, docs):
    docs = docs.withColumn("kept", docs.source)
    assert corpus_pipeline.drop_repeated_lines(spark, docs, "").columns == docs.columns
    assert corpus_pipeline.drop_repeated_lines(spark, docs, "").filter("doc_id is null").count() == 4
