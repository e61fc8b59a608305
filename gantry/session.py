"""Session-level helpers: shared scratch folders, lineage cuts, size-checked broadcast and shuffles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count a dimension or parameter table may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here, never to a machine-local
    temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that all executors share"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Survives executor loss, unlike a local checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unhinted, so Spark plans a shuffle join (and adaptive execution may still
    switch to broadcast from runtime sizes).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


#: Most rows of a large table that one task should sort.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share a shuffle of ``df``, so that a larger table means more tasks and not larger ones.

    0 for a table that the cores of the session can share as it is: Spark may
    then choose. Otherwise at least the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    needed = -(-df.count() // ROWS_PER_TASK)
    if needed <= spark.sparkContext.defaultParallelism:
        return 0
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` to the number of tasks that :func:`tasks_for` gave."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


#: Session settings the jobs are designed for; applied only where the user has set nothing.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Window state of the live jobs lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_for_scale(spark: SparkSession) -> dict[str, str]:
    """Turn on adaptive execution, skew-join splitting and partition sizing.

    A setting given at launch (``spark-submit --conf`` or the builder) is
    left as it is. Returns the settings that were applied.
    """
    launch = dict(spark.sparkContext.getConf().getAll())
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        if key not in launch:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
