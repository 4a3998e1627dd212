"""Streaming jobs: chunked input processed across a stop and restart, and a
replayed batch, must end equal to the batch result."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave import schemas
from citeweave.sources import cleaning
from citeweave.streaming import jobs
from citeweave.streaming.keyed import KeyedTable
from tests.compare import rows_of


def _chunks(table, folder: str, n: int, start: int = 0, stop: int | None = None):
    """Write rows in order as n parquet files; only files start..stop-1 are placed."""
    size = -(-table.num_rows // n)
    stop = n if stop is None else stop
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _same(df_a, df_b):
    assert rows_of([r.asDict() for r in df_a.collect()], df_a.columns) == \
        rows_of([r.asDict() for r in df_b.select(*df_a.columns).collect()], df_a.columns)


def _run_twice(spark, pdf, schema, run, n=4):
    src = tempfile.mkdtemp(prefix="src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    ckpt = tempfile.mkdtemp(prefix="ck-", dir="/tmp")
    _chunks(pdf, src, n, 0, 2)
    run(_stream(spark, src, schema), out, ckpt)
    _chunks(pdf, src, n, 2, n)
    result = run(_stream(spark, src, schema), out, ckpt)
    return result, src, out, ckpt


def _replay_last(spark, src, schema, run, out, ckpt):
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return run(_stream(spark, src, schema), out, ckpt)


@pytest.fixture(scope="module")
def raw(data_root):
    d = os.path.join(data_root, "odd")
    names = ["papers", "citations", "edge_file_lines", "pair_queries"]
    out = {t: pq.read_table(os.path.join(d, f"{t}.parquet")) for t in names}
    return out | {f"{t}_pd": out[t].to_pandas() for t in names} | {"dir": d}


def test_citation_edges_survive_restart_and_replay(spark, raw):
    papers = spark.read.schema(schemas.PAPERS).parquet(os.path.join(raw["dir"], "papers.parquet"))
    full = spark.read.schema(schemas.CITATIONS).parquet(os.path.join(raw["dir"], "citations.parquet"))

    def run(stream, out, ckpt):
        return jobs.run_citation_edges(stream, papers, out, ckpt)

    got, src, out, ckpt = _run_twice(spark, raw["citations"], schemas.CITATIONS, run)
    want = cleaning.clean_citations(full, papers).clean
    _same(want, got)
    _same(want, _replay_last(spark, src, schemas.CITATIONS, run, out, ckpt))


def test_paper_upserts_keep_latest_version(spark, raw):
    full = spark.read.schema(schemas.PAPERS).parquet(os.path.join(raw["dir"], "papers.parquet"))
    got, src, out, ckpt = _run_twice(spark, raw["papers"], schemas.PAPERS, jobs.run_paper_upserts)
    want = cleaning.current_papers(full)
    _same(want, got)
    _same(want, _replay_last(spark, src, schemas.PAPERS, jobs.run_paper_upserts, out, ckpt))


def test_in_degree_counts_distinct_citing_papers(spark, raw):
    c = raw["citations_pd"]
    c = c[c.citing_id != c.cited_id].drop_duplicates(["citing_id", "cited_id"])
    want = c.groupby("cited_id").size().to_dict()
    got, src, out, ckpt = _run_twice(spark, raw["citations"], schemas.CITATIONS, jobs.run_in_degree)
    assert {r.cited_id: r.citing_papers for r in got.collect()} == want
    again = _replay_last(spark, src, schemas.CITATIONS, jobs.run_in_degree, out, ckpt)
    assert {r.cited_id: r.citing_papers for r in again.collect()} == want


def test_monthly_counts_place_late_rows_in_their_month(spark, raw):
    c = raw["citations_pd"].copy()
    c["month"] = c.listed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.to_timestamp()
    listings = c.groupby("month").size()
    first = c.groupby(["citing_id", "cited_id"]).month.min()
    new_edges = first.value_counts()
    want = {m: (int(listings[m]), int(new_edges.get(m, 0))) for m in listings.index}
    got, src, out, ckpt = _run_twice(spark, raw["citations"], schemas.CITATIONS, jobs.run_monthly_citations)
    rows = {pd.Timestamp(r.month): (r.listings, r.new_edges) for r in got.collect()}
    assert rows == want
    assert sum(v[1] for v in rows.values()) == len(first)
    again = _replay_last(spark, src, schemas.CITATIONS, jobs.run_monthly_citations, out, ckpt)
    assert {pd.Timestamp(r.month): (r.listings, r.new_edges) for r in again.collect()} == want


def test_outcomes_whichever_side_comes_first(spark, raw):
    """Questions arrive before, between and after listings, over a restart and a replayed batch."""
    asked = raw["pair_queries_pd"].groupby(["id1", "id2"]).asked_at.min()
    listed = raw["citations_pd"].groupby(["citing_id", "cited_id"]).listed_at.min().to_dict()
    want = {(a, b, at, listed.get((a, b))) for (a, b), at in asked.items()}
    late = tempfile.mkdtemp(prefix="asked-", dir="/tmp")
    _chunks(raw["pair_queries"], late, 3, 0, 1)

    def run(citations, out, ckpt):
        got = jobs.run_query_outcomes(_stream(spark, late, schemas.PAIR_QUERIES), citations, out, ckpt)
        _chunks(raw["pair_queries"], late, 3, 1, 3)
        return got

    def rows(df):
        utc = lambda t: t and pd.Timestamp(t, tz="UTC")
        found = [(r.id1, r.id2, utc(r.first_asked_at), utc(r.first_listed_at)) for r in df.collect()]
        assert len(found) == len(set(found))
        return set(found)

    got, src, out, ckpt = _run_twice(spark, raw["citations"], schemas.CITATIONS, run)
    assert rows(got) == want and any(r[3] for r in want) and not all(r[3] for r in want)
    assert rows(_replay_last(spark, src, schemas.CITATIONS, run, out, ckpt)) == want


def test_late_row_rewrites_only_its_bucket(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    def table():
        return KeyedTable(spark, str(tmp_path), ["k"], schema, lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), 8)
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    first = table()
    first.merge(0, batch(*[(k, 1) for k in range(100)]))
    before = first.newest()
    for _ in range(2):  # the second time as a replay after a restart
        again = table()
        again.merge(1, batch((7, 5)))
        after = again.newest()
        assert set(after) == set(before) and sum(after[b] != before[b] for b in before) == 1
        assert {r.k: r.n for r in again.read().collect()} == {k: 6 if k == 7 else 1 for k in range(100)}
    again.merge(2, batch())
    again.merge(3, batch((7, 1)))
    again.merge(4, batch((7, 1)))
    assert {r.k: r.n for r in again.read().collect()} == {k: 8 if k == 7 else 1 for k in range(100)}
    # what this run wrote and later batches replaced is gone, the rest stays
    assert {p.name for p in tmp_path.glob("batch=*")} == {f"batch={i:012d}" for i in (0, 3, 4)}


def test_edge_file_lines_output_each_line_once(spark, raw):
    full = spark.read.schema(schemas.EDGE_FILE_LINES).parquet(os.path.join(raw["dir"], "edge_file_lines.parquet"))
    got, src, out, ckpt = _run_twice(spark, raw["edge_file_lines"], schemas.EDGE_FILE_LINES,
                                     jobs.run_edge_file_lines)
    want = cleaning.parse_edge_lines(full).clean
    _same(want, got)
    _same(want, _replay_last(spark, src, schemas.EDGE_FILE_LINES, jobs.run_edge_file_lines, out, ckpt))


def test_utc_month_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2001-03-31 23:30:00",)], "s string").select(
        F.to_utc_timestamp(F.col("s"), "UTC").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(F.date_format(jobs.utc_month(F.col("ts"), "America/New_York"), "yyyy-MM-dd HH:mm")
                        .alias("m")).first().m
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        shown = spark.createDataFrame([(got,)], "m string").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2001-03-31 23:30 UTC is in March; its month starts 2001-03-01 00:00 UTC,
    # which New York shows as 2001-02-28 19:00.
    assert shown == "2001-02-28 19:00"
