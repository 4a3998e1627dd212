"""Url verdicts and source mixes against plain loops, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from citeweave.llm import mixing, url_filter

URLS = [
    None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x#y", "https://example.org/en/12", "https://example.org/en/2", "https://myexample.org/es/",
    "https://example.org.evil.net/es/", "http://x.com/fr/", "http://x.com/de/a?b", "http://x.com", "http://com/de/", "http://m.casino-win.example.net/a",
    "http://ads-track.example.com/fr/1", "http://org", "http://..org/\nx", "a://b://c.org/x", "http://x.com?/de/", "http://org/", "http://org/",
]


def verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in url_filter.ALLOWED + url_filter.BLOCKED for h, _, p in [r.partition("/")] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
    rule = max(fits, key=len, default=None)
    blocked = rule in url_filter.BLOCKED if rule else any(("." + host).endswith("." + h) for h in url_filter.BLOCKED_HOSTS)
    return host, path, rule, "block" if blocked else "allow"


def test_hosts_with_very_many_labels(spark):
    """A host of 40 KB, made up for the test, is judged by the few labels at its end."""
    pages = spark.createDataFrame([(1, "http://" + "a." * 20_000 + "example.org/es/x"), (2, "http://" + "b." * 20_000 + url_filter.BLOCKED_HOSTS[0])], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, url_filter.ALLOWED, url_filter.BLOCKED).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: (None, "block")}


def test_urls(spark, tmp_path):
    urls = URLS + [f"http://h{i}.example.{t}/{lang}/{i}" for i in range(300) for t in ("com", "org", "net") for lang in ("de", "fr", "en", "es")]
    spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == verdict(url), url


def test_cascade_is_exact_for_its_universe(spark):
    every = spark.range(20_000).selectExpr("cast(id as string) key")
    cascade = url_filter.build_cascade(every.filter("key % 50 = 0"), every)
    assert len(cascade.bits) > 1
    assert every.filter(cascade.lists(every.key) != (every.key % 50 == 0)).count() == 0


def test_block_list_as_a_table(spark):
    pages = spark.range(2_000).selectExpr("id page_id", "concat('http://www.h', id, '.net/') url")
    hosts = spark.range(0, 100_000, 3).selectExpr("concat('h', id, '.net') key").union(spark.createDataFrame([(None,)], "key string"))
    got = url_filter.judge(pages, url_filter.ALLOWED, url_filter.BLOCKED, hosts).collect()
    assert len(got) == 2_000 and all(r.verdict == ("allow" if r.page_id % 3 else "block") for r in got)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge(none, url_filter.ALLOWED, url_filter.BLOCKED, ()).collect() == []


def shares(sizes, weights):
    total, out, open_ = sum(sizes.values()), {}, dict(weights)
    while open_:
        level = (total - sum(out.values())) / sum(open_.values())
        full = [s for s in open_ if 3 * sizes[s] < open_[s] * level]
        if not full:
            return out | {s: w * level for s, w in open_.items()}
        for s in full:
            out[s] = 3 * sizes[s]
            del open_[s]
    return out


@pytest.mark.parametrize("block", [2_000, 50])
def test_mix(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 20, 90])), rng.choice(["a", "a", "a", "b", "", "Z", None, "é"]), "x") for i in range(1500)]
    rows += [(2000, None, "a", "x"), (2001, " \n ", "empty", "x"), (2002, "one\x0btwo", "tiny", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, target string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in mixing.source_mix(spark, str(tmp_path)).collect()}
    again = {r.doc_id: r for r in mixing.source_mix(spark, str(tmp_path)).collect()}
    assert got == again and len(got) == len(rows)
    sizes, taken, largest = Counter(), Counter(), defaultdict(int)
    for i, text, source, _ in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[i].size == n and got[i].taken % max(n, 1) == 0 and got[i].taken <= 3 * n
        sizes[source] += n
        taken[source] += got[i].taken
        largest[source] = max(largest[source], n)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    for i, _, source, _ in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(wanted[source])
    for s in order:
        assert abs(taken[s] - wanted[s]) <= 2 * largest[s], s


def test_empty_mix(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_settling_keeps_sums():
    rng = np.random.default_rng(1)
    chance, size = rng.random(3000), rng.integers(0, 900, 3000)
    out = mixing.settle(chance, size, rng.random(3000), land=False)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and (out * size).sum() == pytest.approx((chance * size).sum())
