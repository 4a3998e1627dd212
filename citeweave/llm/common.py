"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import shared_dir
from citeweave.sources.tables import table_path

WHITESPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Ids and whole texts, null texts as empty; of other columns only those asked for, so that none can clash."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def own_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """A document's id, or for one without an id a hash of its text, so that such rows spread over all tasks."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(text))


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its user sets by data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and go on from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def bucket(key: Column | str, n: int) -> Column:
    """An even spread of keys over n buckets."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
