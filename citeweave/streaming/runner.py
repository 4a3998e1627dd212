"""Running a streaming job to the end of its available input."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from citeweave.session import checkpoint_root

# Bumped when the layout of stream state or outputs changes, so old checkpoints are not reused.
STREAM_LAYOUT = "s4"

# Keeps the keys that deduplicating streams remember on disk instead of in executor memory.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(checkpoint folder, output folder) of stream ``name`` over ``tables_dir``.

    Both are below one folder, so a checkpoint never outlives its output."""
    root = posixpath.join(checkpoint_root(spark, tables_dir), STREAM_LAYOUT, name)
    return posixpath.join(root, "checkpoint"), posixpath.join(root, "output")


def run_available(stream: DataFrame, batch_fn, checkpoint: str, name: str, available_now: bool = True):
    """Start ``stream`` with ``batch_fn`` as its foreachBatch sink.  With
    ``available_now`` the query processes everything available and stops;
    otherwise the started query is returned for the caller to manage.  A session that
    names no state store gets the one on disk."""
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_KEY, None) is None:
        conf.set(STATE_STORE_KEY, DISK_STATE_STORE)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.start()
