"""The stages one after another on a small data folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        counts.append(docs.count())
        assert docs.columns == (columns if i < 4 else ["doc_id", "ids"])
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0 and counts[4] == counts[5]


def test_run_returns_tokens_of_kept_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} < ids


def test_run_on_an_empty_table(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
