"""Checkpointing, caching and scratch paths for intermediate results that must tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabsieve.session import is_local, settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark already compresses blocks written to disk. Columnar compression of text on top is expensive and saves little.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, creating it under the configured shared directory if needed.

    Only local mode, where all tasks share a disk, can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not base_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="tabsieve-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame in the checkpoint directory, so that all downstream reads see the same rows."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist the DataFrame in executor memory or on disk, and unpersist it on exit. Lost partitions are recomputed.

    With ``on_disk``, rows are streamed to and from disk, so no task holds an entire partition in memory.
    """
    if on_disk:
        with settings(rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
            rows.persist(StorageLevel.DISK_ONLY)
    else:
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
