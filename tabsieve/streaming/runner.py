"""Helpers for starting resumable streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabsieve.concurrency import meanwhile
from tabsieve.session import settings
from tabsieve.sources.lines import numbered
from tabsieve.sources.scratch import cached
from tabsieve.streaming.tables import AppendTable

BatchWriter = Callable[[DataFrame, int], object]
Transform = Callable[[DataFrame], DataFrame]

# A streaming aggregation has one state store per shuffle partition, and every micro-batch writes files for each.
# These aggregates have only a few rows, so a cluster's thousands of partitions would be almost entirely overhead.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "2"}

_LINE_IDS_PER_BATCH = 10**11


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings.

    If ``every_seconds`` is set, the query keeps polling for files. Otherwise, it processes available input and stops.
    """

    files_per_batch: int = 1000
    every_seconds: int | None = None


AVAILABLE_NOW = Pace()


def start(
    df: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    pace: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new rows, or all aggregates in 'complete' mode.

    Restarting with the same ``checkpoint_dir`` resumes where the query stopped.
    """
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if pace.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace.every_seconds} seconds")
    # The query keeps its own copy of the session settings from when it started.
    with settings(
        df.sparkSession, _STATE_PARTITION_SETTINGS if mode == "complete" else {}
    ):
        return writer.foreachBatch(write_batch).start()


def with_cache_and_quarantine(
    write_batch: BatchWriter,
    get_rejected: Transform,
    quarantine_table: AppendTable,
    parse: Transform | None = None,
) -> BatchWriter:
    """Wrap ``write_batch`` to read each micro-batch's files only once and quarantine the rows from ``get_rejected``.

    Put shared preprocessing in ``parse``. Its output is cached on disk and passed to both functions in place of the
    raw lines. It must return one row per input line, because text lines are numbered after parsing.
    """

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        batch_df = parse(raw_df) if parse else raw_df
        with cached(batch_df, on_disk=parse is not None):
            # Materialise the cache first, or the two concurrent jobs would both read the source files.
            batch_df.count()
            lines = numbered(batch_df, ids_after=batch_id * _LINE_IDS_PER_BATCH)
            with meanwhile(
                batch_df.sparkSession,
                lambda: quarantine_table.append(get_rejected(lines), batch_id),
            ):
                write_batch(lines, batch_id)

    return process_batch
