"""Session-level settings: shared folders for written tables and checkpoints.

Jobs write their outputs and streaming checkpoints below the shared folder the
cluster names in ``spark.checkpoint.dir``.  ``citeweave.warehouse.dir``
overrides the place of written tables.  Only a local session without either
setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_KEY = "citeweave.warehouse.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    A local session that names none gets a new scratch folder, registered as
    its checkpoint folder; a cluster session must name one.
    """
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="citeweave-")
    spark.sparkContext.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return scratch


def dataset_tag(tables_dir: str) -> str:
    """A short folder name that keeps outputs of different input folders apart."""
    clean = tables_dir.rstrip("/")
    base = posixpath.basename(clean) or "tables"
    digest = hashlib.md5(clean.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def warehouse_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the tables written by jobs over ``tables_dir``."""
    root = _conf(spark, WAREHOUSE_KEY) or posixpath.join(shared_dir(spark), "citeweave-warehouse")
    return posixpath.join(root.rstrip("/"), dataset_tag(tables_dir))


def checkpoint_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the streaming checkpoints of jobs over ``tables_dir``."""
    return posixpath.join(shared_dir(spark), "citeweave-streams", dataset_tag(tables_dir))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and go on from there, so that a lost
    executor costs no more than the steps since."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def delete_written(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has written itself and needs no more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
