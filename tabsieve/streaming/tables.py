"""Parquet tables that a stream can write to exactly once.

After a stop, Spark repeats the unfinished batch with the same id and the same lines. The tables here give
each batch a folder of its own, so that repeating a batch repairs it rather than doubling it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabsieve.sources.files import glob_paths, leave_marker
from tabsieve.sources.results import write_parquet

_BATCH_MARKER = "_BATCH_"


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by ``batch_id``."""

    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Batches must arrive in order; the latest may be replayed."""
        if glob_paths(df.sparkSession, f"{self.path}/batch_id={batch_id + 1}"):
            raise ValueError(
                f"{self.path} has later batches and cannot take batch {batch_id}."
            )
        write_parquet(df, f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop("batch_id")


@dataclass(frozen=True)
class SnapshotTable:
    """A small table replaced by every batch. Readers see the last committed snapshot while the next is written."""

    path: str
    slots: int = 4

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Write the snapshot for a batch. Batches must arrive in order; the latest may be replayed."""
        if _is_new_batch(df.sparkSession, self.path, batch_id):
            _commit_batch(df, self._folder(batch_id), batch_id)
        else:
            # Force evaluation: Spark only commits a batch's aggregation state when the batch is computed.
            df.write.format("noop").mode("overwrite").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(
            self._folder(_get_readable_batch_id(spark, self.path))
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % self.slots}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, which may be too large to rewrite on every batch.

    ``merge`` reduces rows to one per key and must give the same result however the rows are batched.
    Most batches write only a merged delta; every ``compact_every``-th writes a full snapshot. Readers merge
    the latest snapshot with subsequent deltas. The directories form a ring buffer of two compaction cycles,
    so storage is bounded and a directory is reused only long after readers have stopped needing it.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 16

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batches must arrive in order; the latest may be replayed."""
        if _is_new_batch(df.sparkSession, self.path, batch_id):
            if batch_id > 0 and batch_id % self.compact_every == 0:
                df = df.unionByName(self._live_rows(df.sparkSession, batch_id - 1))
            _commit_batch(self.merge(df), self._folder(batch_id), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        latest = _get_readable_batch_id(spark, self.path)
        df = self._live_rows(spark, latest)
        return self.merge(df) if latest % self.compact_every else df

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * self.compact_every)}"

    def _live_rows(self, spark: SparkSession, latest: int) -> DataFrame:
        batch_ids = range(latest - latest % self.compact_every, latest + 1)
        return spark.read.parquet(*map(self._folder, batch_ids))


def _get_latest_batch_id(spark: SparkSession, path: str) -> int:
    markers = glob_paths(spark, f"{path}/slot-*/{_BATCH_MARKER}*")
    return max(
        (int(marker.rpartition(_BATCH_MARKER)[2]) for marker in markers), default=-1
    )


def _get_readable_batch_id(spark: SparkSession, path: str) -> int:
    if (latest := _get_latest_batch_id(spark, path)) < 0:
        raise FileNotFoundError(f"No batch has been stored in {path}.")
    return latest


def _is_new_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return True for the next batch and False for a replay of the latest. Raise for any other batch ID."""
    latest = _get_latest_batch_id(spark, path)
    if batch_id not in (latest, latest + 1):
        raise ValueError(
            f"{path} is at batch {latest} and cannot take batch {batch_id}."
        )
    return batch_id > latest


def _commit_batch(df: DataFrame, batch_dir: str, batch_id: int) -> None:
    """Write the batch, then its commit marker. Readers ignore the directory until the marker exists."""
    write_parquet(df, batch_dir)
    leave_marker(df.sparkSession, f"{batch_dir}/{_BATCH_MARKER}{batch_id}")
