"""Text expressions: tokens, hashed buckets and portable string hashes.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for tokens: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# White space for blank checks and line trimming: space, tab, carriage return, line feed.
BLANK_CHARS = " \t\r\n"


def lower_each(text: Column) -> Column:
    """Lower case character by character: a capital sigma is never a final one, and a
    dotted capital I is one letter."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def tokens(text: Column) -> Column:
    """Lower-cased tokens split at every single white-space character.

    A null text counts as ''.  '' gives [''], text of only white space gives [],
    otherwise trailing white space is removed and the rest is split at each
    white-space character, so leading or doubled white space leaves empty tokens.
    """
    lowered = lower_each(F.coalesce(text, F.lit("")))
    stripped = F.regexp_replace(lowered, WHITESPACE + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WHITESPACE, -1))
    )


def murmur_bucket(token: Column, num_features: int) -> Column:
    """Bucket of a token: Spark's 32-bit Murmur3 of its UTF-8 bytes (seed 42), taken
    non-negative modulo ``num_features``.  Spark's string hash mixes each trailing
    byte alone, which is the hashing of the classic term-frequency hasher."""
    return F.pmod(F.hash(token), F.lit(num_features)).cast("int")


def md5_uint32(text: Column) -> Column:
    """The first 8 hexadecimal digits of the MD5 of ``text``, as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_uint32_value(text: str) -> int:
    """Driver-side twin of :func:`md5_uint32` for constants."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only spaces, tabs, CR and LF."""
    return text.isNull() | (F.btrim(text, F.lit(BLANK_CHARS)) == "")


def trim_line(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(BLANK_CHARS))
