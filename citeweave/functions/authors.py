"""Author-list expressions over comma-separated name strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.text import WHITESPACE, lower_each


def raw_names(authors: Column) -> Column:
    """Names split at every comma, untrimmed; trailing empty names are dropped,
    leading and inner ones kept.  Null or empty text gives no names."""
    body = F.regexp_replace(authors, r",+\z", "")
    return F.when(body.isNull() | (body == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, ",", -1)
    )


def normalized_names(authors: Column) -> Column:
    """Distinct names, each trimmed of white space and lower-cased; empty names dropped."""
    parts = F.split(F.coalesce(authors, F.lit("")), ",", -1)
    cleaned = F.transform(
        parts, lambda x: lower_each(F.regexp_replace(x, "^" + WHITESPACE + "+|" + WHITESPACE + r"+\z", ""))
    )
    return F.array_distinct(F.filter(cleaned, lambda x: x != ""))


def equal_name_pairs(names1: Column, names2: Column) -> Column:
    """Number of (name in list 1, name in list 2) with equal strings; repeats multiply."""
    return F.aggregate(
        names1, F.lit(0), lambda acc, x: acc + F.size(F.filter(names2, lambda y: y == x))
    ).cast("int")


def shared_name_count(set1: Column, set2: Column) -> Column:
    """Size of the intersection of two name sets."""
    return F.size(F.array_intersect(set1, set2)).cast("int")
