"""Where jobs keep what they write: warehouse databases, checkpoints and stream state.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`. Only a local session may have none; the catalog's
warehouse folder `spark.sql.warehouse.dir` is then used instead. Each job run takes
a fresh sub-folder, so runs never collide and nothing earlier is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from the session's settings."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/playmart/{label}-{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the work root when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or new_work_dir(spark, "checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Streaming state on the executors' disks instead of in their memory, saved by its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for large runs. Adaptive execution measures every shuffle: it
# broadcasts a join side only when its measured size is under the threshold,
# splits a skewed partition (one hot song or listener) into several tasks on
# the skewed side, and merges small shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
} | STATE_SETTINGS


# Set when the session starts (a static setting): a session that runs many
# jobs keeps their generated code instead of compiling it again. The typing
# and checking projections of the loaders generate large classes.
STARTUP_SETTINGS = {"spark.sql.codegen.cache.maxEntries": "2000"}


def apply_scale_settings(spark: SparkSession) -> None:
    """Set SCALE_SETTINGS on the session (callers opt in by calling this)."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written to a new work folder; what was shuffled for them is then removed."""
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most `rows` rows at a time to Python workers, which suits rows that hold whole texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > rows:
        spark.conf.set(name, rows)
