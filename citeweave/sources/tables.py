"""Readers: the Parquet tables of a data folder and the classic text files.

``read_table`` reads ``<folder>/<name>.parquet`` with the declared schema.  The
text readers cover the headerless node CSV file, space-separated labelled
pairs and tab-separated edge lists; malformed fields become null instead of
failing the job.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave import schemas


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one raw table of a data folder as a file stream, in file order.

    The table is a single file or a folder of part files.  A stream only accepts a
    single file's path when it is a pattern, so the last letter is written as one."""
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def conform_columns(df: DataFrame, types: dict[str, str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and cast columns; a value that does not cast becomes null."""
    renames = renames or {}
    return df.select(
        *[F.col(c).try_cast(t).alias(renames.get(c, c)) for c, t in types.items()]
    )


def read_nodes(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Headerless six-column node CSV (id, year, title, authors, journal, abstract), with records ending in ``line_end``.

    Quoted fields may hold commas, line breaks and doubled quotes, and come back character for character; empty
    fields are null.  Ids become long and years int, with unparsable values null.  As a record may hold line breaks,
    one task reads a whole file: deliver a large table in many files."""
    raw = spark.read.csv(path, schema=schemas.NODE_FILE, header=False, multiLine=True, escape='"', lineSep=line_end)
    return conform_columns(
        raw,
        {"id": "bigint", "year": "int", "title": "string", "authors": "string",
         "journal": "string", "abstract": "string"},
        {"id": "paper_id"},
    )


def read_labeled_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Lines of 'id1 id2 label' split at single spaces; a missing or bad field is null."""
    parts = F.split(F.col("value"), " ", -1)
    return spark.read.text(path).select(
        _field(parts, 0).try_cast("bigint").alias("id1"),
        _field(parts, 1).try_cast("bigint").alias("id2"),
        _field(parts, 2).try_cast("int").alias("label"),
    )


def read_edge_list(spark: SparkSession, path: str, comment: str | None = None) -> DataFrame:
    """Lines of 'src<TAB>dst'.  With ``comment``, lines starting with it are skipped;
    without it every non-blank line counts, as the classic job read its file."""
    lines = spark.read.text(path)
    if comment is not None:
        lines = lines.filter(~F.col("value").startswith(comment))
    lines = lines.filter(F.trim(F.col("value")) != "")
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        _field(parts, 0).try_cast("bigint").alias("src"),
        _field(parts, 1).try_cast("bigint").alias("dst"),
    )


def fill_missing_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace null text in ``cols`` with ''."""
    return df.fillna("", subset=cols)
