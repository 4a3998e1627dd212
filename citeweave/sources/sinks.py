"""Writing job outputs: every write replaces the previous output of the same job."""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession

from citeweave.session import warehouse_dir


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return posixpath.join(warehouse_dir(spark, tables_dir), name)


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """Names of what lies directly below ``root``, in order; none if there is no such folder."""
    p = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders below ``root`` that Spark has finished writing."""
    return [n for n in folder_names(spark, root) if "_SUCCESS" in folder_names(spark, posixpath.join(root, n))]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run left, and
    return the written table read back, so later steps start from the file."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_run_record(spark: SparkSession, path: str, record: dict) -> DataFrame:
    """Write a one-row record of a run (counts, metrics, parameters) as JSON."""
    df = spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "record string")
    df.coalesce(1).write.mode("overwrite").text(path)
    return df
