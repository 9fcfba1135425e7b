"""Shared helpers for quarantining rejected lines in batch jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tabsieve.concurrency import meanwhile
from tabsieve.console import log_progress
from tabsieve.sources.results import write_parquet


def write_rejected(rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected lines as Parquet. Rejects are rare, so rebalance to avoid one small file per input split."""
    return write_parquet(rejected.hint("rebalance"), path)


@contextmanager
def setting_aside(rejected: DataFrame, output: str) -> Iterator[None]:
    """Write rejected lines to ``<output>/rejected`` in the background while the block runs, then log their count."""
    rejected_path = f"{output}/rejected"
    with meanwhile(
        rejected.sparkSession, lambda: write_rejected(rejected, rejected_path).count()
    ) as (count_future,):
        yield
    log_progress(f"{count_future.result()} lines were set aside in {rejected_path}")
