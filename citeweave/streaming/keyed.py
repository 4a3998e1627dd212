"""Tables that stay merged by key while batches arrive.

A table is dealt into buckets by a hash of its key.  A batch writes anew only the buckets
that its rows fall in, below a folder of its own, and a bucket's newest folder holds its
rows.  So reading costs what the table holds, however many batches have built it, and a
batch replayed after a failure starts from the folders before it: each row counts once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.session import delete_written
from citeweave.sources.sinks import committed_folders, folder_names

#: One task merges a bucket, so large tables need more.  A table keeps the number it began with.
BUCKETS = 16


class KeyedTable:
    """A table of ``schema`` with one row for each value of ``keys``.

    ``combine`` turns stored rows and a batch's rows together into one row for each key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType,
                 combine: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), keys, schema
        self.combine, self.buckets = combine, buckets
        self.written: set[str] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def newest(self, before: int | None = None) -> dict[int, str]:
        """The newest folder of each bucket, as the batches before ``before`` left them."""
        found = {}
        for batch in committed_folders(self.spark, self.root):
            if before is None or int(batch.removeprefix("batch=")) < before:
                folder = posixpath.join(self.root, batch)
                found |= {int(name.removeprefix("bucket=")): posixpath.join(folder, name)
                          for name in folder_names(self.spark, folder) if name.startswith("bucket=")}
        return found

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The whole table."""
        return self._load(list(self.newest().values()))

    def stored(self, rows: DataFrame, before: int) -> DataFrame:
        """What the batches before ``before`` left in the buckets that ``rows`` fall in."""
        touched = {r[0] for r in rows.select(self.bucket()).distinct().collect()}
        return self._load([folder for b, folder in self.newest(before).items() if b in touched])

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Combine the rows of a batch with those stored for the same buckets."""
        self._drop_replaced(batch_id)
        rows = rows.select(*self.schema.names).persist()
        merged = self.combine(self.stored(rows, batch_id).unionByName(rows)).withColumn("bucket", self.bucket())
        folder = posixpath.join(self.root, f"batch={batch_id:012d}")
        merged.repartition(self.buckets, "bucket").write.partitionBy("bucket").mode("overwrite").parquet(folder)
        self.written.add(folder)
        rows.unpersist()

    def _drop_replaced(self, batch_id: int) -> None:
        """Delete this run's batch folders in which every bucket has been replaced.

        The last batch is complete by now, so that no replay needs them."""
        needed = {posixpath.dirname(folder) for folder in self.newest(batch_id).values()}
        for folder in self.written - needed:
            delete_written(self.spark, folder)
        self.written &= needed
