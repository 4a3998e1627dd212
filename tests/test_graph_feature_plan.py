"""Graph features bring the vectors of both papers to each pair once."""

import re

from citeweave.plans import features


def test_vectors_are_joined_to_pairs_once_for_each_end(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "vectors": table([(1, [3], [2.0], [4], [1.0]), (2, [3], [1.0], [4], [1.0])],
                         "paper_id bigint, abstract_buckets array<int>, abstract_weights array<double>, "
                         "title_buckets array<int>, title_weights array<double>"),
        "nb": table([(1, 2, 1), (2, 1, 1)], "paper_id bigint, neighbor bigint, mult bigint"),
        "deg": table([(1, 0), (2, 1)], "paper_id bigint, in_degree int"),
        "years": table([(1, 2001), (2, 1999)], "paper_id bigint, year int"),
    }
    feats = features.graph_features_with(table([(1, 2, 1)], "id1 bigint, id2 bigint, label int"), tables)
    assert [tuple(r) for r in feats.collect()] == [(1, 2, 1, 0.5, 0, 2, 1.0, 1)]
    plan = feats._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"LogicalRDD \[paper_id#\d+L, abstract_buckets", plan)) == 2
