"""Terms are counted within the row of their document."""

import re

from citeweave.operators import text


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_in_the_row_of_their_document(spark):
    docs = spark.createDataFrame([(1, "spin gauge spin"), (1, "spin"), (2, None), (3, " "), (None, "gauge"), (None, "gauge spin")],
                                 "paper_id bigint, t string")
    counts = text.term_counts(docs, "t", 1000)
    assert sorted((r.paper_id or 0, r.bucket, r.tf) for r in counts.collect()) == [
        (0, 409, 1), (0, 571, 2), (1, 409, 3), (1, 571, 1), (2, 372, 1)]
    plan = executed(counts)
    assert not re.search(r"keys=\[[^\]]*,", plan)
    assert "size(" not in "".join(line for line in plan.splitlines() if "Filter" in line)


def test_arrays_hold_the_same_weights_as_long_form(spark):
    docs = spark.createDataFrame([(1, "spin gauge spin a"), (2, "gauge a"), (3, "a"), (4, "theory a the")], "paper_id bigint, t string")
    long = {(r.paper_id, r.bucket): r.weight for r in text.tfidf(docs, "t", 1000).collect()}
    rows = text.tfidf_arrays(docs, "t", 1000).collect()
    assert {(r.paper_id, b): w for r in rows for b, w in zip(r.buckets, r.weights, strict=True)} == long
    assert {r.paper_id: r.buckets for r in rows} == {1: [409, 571], 2: [571], 3: [], 4: [524, 710]}
