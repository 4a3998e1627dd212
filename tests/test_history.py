"""Features as they stood when asked, citation forecasts, and the choice of a link model."""

import datetime as dt
from math import log1p
from statistics import mean, median
from pyspark.sql import functions as F
from citeweave.plans import history
from citeweave.plans.inputs import Inputs
from citeweave.sources import cleaning
from tests.compare import assert_same

EDGES = "citing_id bigint, cited_id bigint, first_listed_at timestamp"


def test_features_of_odd_questions(spark, odd):
    assert_same(history.query_features_as_asked(spark, odd), odd, history.FEATURES_WHEN_ASKED_SQL)


def test_later_rows_change_nothing(spark):
    at = lambda h, m=0: dt.datetime(2001, 5, 1, h, m)
    queries = spark.createDataFrame([(1, 2, at(9, 30)), (1, 2, at(12)), (3, 3, at(12)), (8, 9, at(12))],
                                    "id1 bigint, id2 bigint, asked_at timestamp")
    papers = [(1, 1999, at(1)), (2, 1990, at(1)), (2, 1995, at(10)), (3, 2000, at(13))]
    citations = [(1, 2, at(2)), (4, 2, at(9, 10)), (5, 2, at(9, 40)), (5, 2, at(11)), (4, 1, at(8)), (1, 4, at(11)), (2, 4, at(11)), (3, 4, at(1)), (2, 2, at(1))]
    wanted = {(1, 2, at(9, 30), 9, 0, 1), (1, 2, at(12), 4, 1, 2), (3, 3, at(12), None, 0, 1), (8, 9, at(12), None, 0, 0)}
    later = [(p, 1900, at(20)) for p in (1, 2, 3)], [(a, b, at(20)) for a in range(6, 9) for b in range(1, 4)]
    for more_papers, more_citations in (([], []), later):
        got = history.features_as_asked(queries.union(queries), spark.createDataFrame(papers + more_papers, "paper_id bigint, year int, revised_at timestamp"),
                                        spark.createDataFrame(citations + more_citations, "citing_id bigint, cited_id bigint, listed_at timestamp"))
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, wanted))


def test_histories_count_each_year(spark):
    day = lambda year, month=6: dt.datetime(year, month, 1)
    papers = spark.createDataFrame([(1, day(1999)), (1, day(2001)), (2, day(2001)), (3, day(2003))], "paper_id bigint, revised_at timestamp")
    edges = spark.createDataFrame([(9, 1, day(2000)), (8, 1, day(2001)), (7, 1, day(2001)), (6, 1, day(2002, 1)), (5, 2, day(2003))], EDGES)
    got = {(r.paper_id, r.year): (r["last"], r.second_last, r.third_last, r.before, r.age, r.actual)
           for r in history.citation_histories(papers, edges, [2001, 2002, 2003]).collect()}
    assert got == {(1, 2001): (1, 0, 0, 1, 2, 2), (1, 2002): (2, 1, 0, 3, 3, 1), (1, 2003): (1, 2, 1, 4, 4, 0),
                   (2, 2002): (0, 0, 0, 0, 1, 0), (2, 2003): (0, 0, 0, 0, 2, 1)}


def test_forecast_beats_last_years_counts(spark, sf001):
    rows = history.citation_forecast(spark, sf001).collect()
    inp = Inputs(spark, sf001)
    edges = [(r.cited_id, r.first_listed_at.year) for r in cleaning.clean_citations(inp.citations, inp.papers).clean.collect()]
    last, actual = {}, {}
    for paper, year in edges:
        for counts, wanted in ((last, 2002), (actual, 2003)):
            counts[paper] = counts.get(paper, 0) + (year == wanted)
    born = {r.paper_id for r in inp.papers.groupBy("paper_id").agg(F.min("revised_at").alias("at")).filter("at < '2003-01-01'").collect()}
    assert {r.paper_id: r.actual for r in rows} == {p: actual.get(p, 0) for p in born} and len(rows) == len(born)
    assert sum(r.citations_before for r in rows) == sum(p in born and year < 2003 for p, year in edges)
    error = lambda guess: mean((log1p(guess(r)) - log1p(r.actual)) ** 2 for r in rows)
    assert error(lambda r: r.predicted) < error(lambda r: last.get(r.paper_id, 0))
    middle = median(r.predicted for r in rows)
    assert mean(r.actual for r in rows if r.predicted > middle) > mean(r.actual for r in rows if r.predicted <= middle)
