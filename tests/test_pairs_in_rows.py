"""Vectors of pairs are compared within the pair's row: no table has a row for each bucket of each pair."""

from citeweave.operators import vectors


def test_pairs_are_compared_without_a_row_for_each_shared_bucket(spark):
    arrays = spark.createDataFrame([(1, [1, 2, 5], [1.0, 2.0, 3.0]), (2, [2, 5, 7], [4.0, 0.5, 1.0])],
                                   "paper_id bigint, v_buckets array<int>, v_weights array<double>")
    pairs = spark.createDataFrame([(1, 2), (2, 1), (1, 9), (None, 2)], "id1 bigint, id2 bigint")
    stats = vectors.attach_array_stats(pairs, arrays, ["v"])
    got = {(r.id1, r.id2): (r.v_dot, r.v_sq1, r.v_sq2, r.v_shared, r.v_n1, r.v_n2) for r in stats.collect()}
    assert got == {(1, 2): (9.5, 14.0, 17.25, 2, 3, 3), (2, 1): (9.5, 17.25, 14.0, 2, 3, 3),
                   (1, 9): (0.0, 14.0, 0.0, 0, 3, 0), (None, 2): (0.0, 0.0, 17.25, 0, 0, 3)}
    long = spark.createDataFrame([(1, "v", 1, 1.0), (2, "v", 1, 2.0)], "paper_id bigint, field string, bucket int, weight double")
    for attach in (vectors.attach_vector_stats, vectors.attach_squared_differences):
        assert "keys=[id1" not in attach(pairs, long, ["v"])._jdf.queryExecution().executedPlan().toString()
