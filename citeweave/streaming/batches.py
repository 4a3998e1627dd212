"""Append-only tables with one folder per micro-batch.

``foreachBatch`` sinks write what a batch adds, already aggregated by key, and readers
combine the batches.  So a batch costs what it brings, not what the table holds, and a
batch replayed after a failure overwrites its own folder: each row counts once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


class BatchFolders:
    """An append-only table written as one folder per micro-batch; a replayed
    batch overwrites its own folder, so each row lands once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(posixpath.join(self.root, f"batch={batch_id:012d}"))

    def read(self, empty: DataFrame) -> DataFrame:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p) or len(fs.listStatus(p)) == 0:
            return empty
        return self.spark.read.option("basePath", self.root).parquet(self.root).select(*empty.columns)
