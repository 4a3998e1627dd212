"""Streams over tables that are folders of part files end like the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from citeweave.plans import cleaning
from citeweave.streaming import jobs
from citeweave.streaming.jobs import fixed_scoring_model
from citeweave.streaming.runner import stream_paths


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("parts")
    for name in ("papers", "citations", "edge_file_lines", "pair_labels", "pair_queries"):
        table = pq.read_table(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        (root / f"{name}.parquet").mkdir()
        for i in range(2):
            pq.write_table(table.slice(i * (table.num_rows // 2), table.num_rows // 2 + i), root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_paper_upserts, cleaning.current_papers), (jobs.stream_citation_edges, cleaning.ingest_citations),
    (jobs.stream_edge_file_lines, cleaning.parse_edge_file)])
def test_stream_equals_batch(spark, folders, stream, batch):
    got, wanted = stream(spark, folders), batch(spark, folders)
    assert got.count() == wanted.count() > 0
    assert got.select(wanted.columns).exceptAll(wanted).count() == 0


ONE_BATCH = {
    "in_degree": jobs.stream_in_degree,
    "citation_edges": jobs.stream_citation_edges,
    "paper_upserts": jobs.stream_paper_upserts,
    "monthly_citations": jobs.stream_monthly_citations,
    "query_outcomes": jobs.stream_query_outcomes,
    "query_scoring": jobs.stream_query_scoring,
}


@pytest.mark.parametrize("name", ONE_BATCH)
def test_files_that_have_arrived_are_one_batch(spark, folders, name):
    ONE_BATCH[name](spark, folders)
    checkpoint, _ = stream_paths(spark, folders, name)
    assert [n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()] == ["0"]


def test_counting_streams_read_folders(spark, folders):
    citations = spark.read.parquet(f"{folders}/citations.parquet")
    assert jobs.stream_monthly_citations(spark, folders).agg({"listings": "sum"}).first()[0] == citations.count()
    edges = citations.filter("citing_id != cited_id").select("citing_id", "cited_id").distinct()
    assert jobs.stream_in_degree(spark, folders).agg({"citing_papers": "sum"}).first()[0] == edges.count()


def test_scoring_keeps_its_first_model(spark, folders, tmp_path):
    scores = {(r.id1, r.id2): r.probability for r in jobs.stream_query_scoring(spark, folders).collect()}
    assert scores and all(0 <= p <= 1 for p in scores.values())
    first, _ = fixed_scoring_model(spark, folders, str(tmp_path / "model"))
    again, tables = fixed_scoring_model(spark, "/nowhere", str(tmp_path / "model"))  # nothing is trained
    assert again.toDebugString == first.toDebugString and tables["years"].count() > 0
