"""URL filters whose lists are tested exactly, by Bloom filter cascades.

A cascade holds a list of keys against the universe of all keys that will ever be
asked about.  Its first Bloom filter encodes the listed keys; the next one encodes
the unlisted keys that the first lets through, the third the listed keys that the
second lets through, and so on until none is let through.  The depth at which a key
first misses a filter then tells exactly whether it is listed.  The filters are a
few bits for each listed key, whatever the size of the universe, so they travel as
constants of the query: pages are judged in one pass, without a join.

Everything here is DataFrame functions.  A null url, or one without ``://``, has an
empty host and path and fits no rule.  Repeated pages are judged row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.common import LOWER, UPPER, cut, read

#: Host and path of each rule; a rule also holds for the host's subdomains.
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
#: Blocked where no rule fits, unless the caller of ``judge`` has a list of its own.
BLOCKED_HOSTS = ("ads-track.example.com", "casino-win.example.net")
HASHES = 3


class Cascade:
    """Filters as arrays of 64-bit words."""

    def __init__(self, filters: list[list[int]]):
        # parsed once while the query is planned
        self.words = [F.split(F.lit(",".join(map(str, x))), ",").cast("array<bigint>") for x in filters]
        self.bits = [64 * len(x) for x in filters]

    @staticmethod
    def places(key: Column, level: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]

    def _passes(self, key: Column, level: int) -> Column:
        found = F.lit(True)
        for place in self.places(key, level, self.bits[level]):
            word = F.get(self.words[level], F.shiftright(place, 6).cast("int"))
            found = found & (F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1)
        return found

    def lists(self, key: Column) -> Column:
        """Is the key listed?  Exact for every key of the universe."""
        answer = F.lit(len(self.bits) % 2 == 1)
        for level in reversed(range(len(self.bits))):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for ``listed`` keys among those of ``universe``; both have a column ``key``."""
    members, others, filters = listed.select("key").distinct(), universe.select("key").distinct().join(listed.select("key").distinct(), "key", "left_anti"), []
    count = members.count()
    while count:
        level = len(filters)
        words = math.ceil(count * HASHES * 2.5 / 64)
        bits = members.select(F.explode(F.array(*Cascade.places(F.col("key"), level, 64 * words))).alias("place"))
        rows = bits.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(place, 64) as int))")).alias("bits")).collect()
        found = {r.word: r.bits for r in rows}
        filters.append([found.get(i, 0) for i in range(words)])
        passed = cut(others.filter(Cascade(filters)._passes(F.col("key"), level)))
        members, others, count = passed, members, passed.count()
    return Cascade(filters)


def parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def suffixes(host: Column, most: int) -> Column:
    """A host and its parent domains, longest first, as far as they have at most ``most`` labels: none of more labels can be listed."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.greatest(F.size(labels) - (most - 1), F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rule_keys(host: Column, path: Column, lengths: list[int], most: int) -> Column:
    """Every host suffix with every start of the path as long as some rule's, longest first."""
    own = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]
    keys = F.flatten(F.transform(suffixes(host, most), lambda h: F.transform(F.array_compact(F.array(*own)), lambda p: F.concat(h, p))))
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key")))))


def judge(pages: DataFrame, allowed: tuple[str, ...], blocked: tuple[str, ...], hosts: DataFrame | tuple[str, ...] = BLOCKED_HOSTS) -> DataFrame:
    """``page_id, host, path, rule, verdict``; a page that no rule fits is blocked if its host or a parent domain is listed.

    ``hosts`` is the block list: lower-case host names, as a table of any size with a column ``key`` or as a tuple.  The two
    built-in hosts are only a default, no list to filter a crawl with.  Of a large list, only hosts that the pages have
    take up room in the filters."""
    spark = pages.sparkSession
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    lengths = sorted({len(r) - r.index("/") for r in (*allowed, *blocked)}, reverse=True)
    hosts = hosts if isinstance(hosts, DataFrame) else table(hosts)
    listed_labels = hosts.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 1
    most = max(listed_labels, *(r[: r.index("/")].count(".") + 1 for r in (*allowed, *blocked)))
    host, path = parts(F.col("url"))
    pages = pages.select(F.col("page_id"), host.alias("host"), path.alias("path"))
    keys = F.transform(rule_keys(F.col("host"), F.col("path"), lengths, most), lambda k: k["key"])
    asked = pages.select(F.explode(keys).alias("key"))
    rules = build_cascade(table((*allowed, *blocked)), asked)
    blocks = build_cascade(table(blocked), table((*allowed, *blocked)))
    domains = cut(pages.select("host").distinct().select(F.explode(suffixes(F.col("host"), most)).alias("key")).distinct())
    listed = build_cascade(cut(hosts.select("key").distinct().join(domains, "key", "left_semi")), domains)
    judged = pages.withColumn("rule", F.get(F.filter(keys, rules.lists), F.lit(0)))
    verdict = F.when(F.col("rule").isNotNull(), blocks.lists(F.col("rule"))).otherwise(F.exists(suffixes(F.col("host"), most), listed.lists))
    return judged.withColumn("verdict", F.when(verdict, "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the url rules and the list of blocked hosts let through."""
    return judge(read(spark, tables_dir, "pages"), ALLOWED, BLOCKED, BLOCKED_HOSTS)
