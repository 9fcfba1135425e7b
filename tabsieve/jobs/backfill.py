"""Resumable backfill of the enriched table, partitioned by arrival day so that days can be reprocessed."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabsieve.concurrency import run_concurrently
from tabsieve.console import log_progress
from tabsieve.functions.times import utc_day, within_utc_days
from tabsieve.operators.actions import get_enrichable_actions
from tabsieve.operators.enrichment import ENRICHED_COLUMNS, Enricher
from tabsieve.operators.postings import get_valid_postings
from tabsieve.sources.files import glob_paths, leave_marker
from tabsieve.sources.lines import LOG_SCHEMA, read_lines_without_stable_ids
from tabsieve.sources.results import write_parquet
from tabsieve.sources.tables import read_schools

DAYS_PER_STEP = 7

# Marker files in a partition directory. Overwriting the partition removes both.
_LOADED = "_LOADED"
_TO_REPLACE = "_TO_REPLACE"


def load_days(
    spark: SparkSession,
    actions_path: str,
    schools_path: str,
    postings_path: str,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
    resume: bool = False,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Backfill UTC arrival days ``first_day`` through ``last_day`` and return the days loaded.

    Each day overwrites only its own partition, ``<output>/arrival_day=<day>``. Days are processed in batches,
    with one log scan per batch, and then marked as loaded. With ``resume``, days already loaded are skipped.
    """
    log = read_lines_without_stable_ids(spark, actions_path, LOG_SCHEMA)
    arrival_day_rows = (
        _filter_by_arrival_day(log, first_day, last_day)
        .select("arrival_day")
        .distinct()
        .collect()
    )
    existing_days = {
        day
        for day in _list_partition_days(spark, output)
        if first_day <= day <= last_day
    }
    # Include existing partitions so that those with no remaining source rows are emptied.
    pending_days = {row.arrival_day for row in arrival_day_rows} | existing_days
    if resume:
        pending_days -= _list_partition_days(
            spark, output, _LOADED
        ) - _list_partition_days(spark, output, _TO_REPLACE)
    if not pending_days:
        return []
    for day in pending_days & existing_days:
        leave_marker(spark, f"{_folder(output, day)}/{_TO_REPLACE}")

    postings = get_valid_postings(read_lines_without_stable_ids(spark, postings_path))
    enricher = Enricher.prepare(postings, read_schools(spark, schools_path))
    steps = [
        partial(_overwrite_daily_partitions, log, enricher, days, output)
        for days in batched(sorted(pending_days), days_per_step)
    ]
    run_concurrently(spark, *steps)
    return sorted(pending_days)


def read_daily_partitions(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched table, returning an empty DataFrame if no partitions exist."""
    if _list_partition_days(spark, output):
        return spark.read.parquet(output)
    string_cols = [lit(None).cast("string").alias(name) for name in ENRICHED_COLUMNS]
    return spark.range(0).select(
        *string_cols, lit(None).cast("date").alias("arrival_day")
    )


def _filter_by_arrival_day(
    log: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    arrived_at = col("arrived_at")
    filtered_log = log.filter(within_utc_days(arrived_at, first_day, last_day))
    return filtered_log.withColumn("arrival_day", utc_day(arrived_at))


def _folder(output: str, day: date | str) -> str:
    return f"{output}/arrival_day={day}"


def _list_partition_days(
    spark: SparkSession, output: str, marker: str = ""
) -> set[date]:
    """Return the dates of existing partitions, optionally only those containing the ``marker`` file."""
    paths = glob_paths(spark, f"{_folder(output, '*')}/{marker}")
    return {
        date.fromisoformat(path.rpartition("=")[2].partition("/")[0]) for path in paths
    }


def _overwrite_daily_partitions(
    log: DataFrame, enricher: Enricher, days: Sequence[date], output: str
) -> None:
    lines = _filter_by_arrival_day(log, days[0], days[-1]).filter(
        col("arrival_day").cast("string").isin(*map(str, days))
    )
    enriched = enricher.enrich(get_enrichable_actions(lines)).select(
        *ENRICHED_COLUMNS, "arrival_day"
    )
    writer = enriched.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("arrival_day").parquet(output)

    spark = log.sparkSession
    for partition_path in (_folder(output, day) for day in days):
        # Dynamic partition overwrite skips partitions with no new rows, so empty those explicitly.
        if glob_paths(spark, f"{partition_path}/{_TO_REPLACE}"):
            write_parquet(enriched.drop("arrival_day").limit(0), partition_path)
        if glob_paths(spark, partition_path):
            leave_marker(spark, f"{partition_path}/{_LOADED}")
    log_progress(f"Loaded {days[0]} to {days[-1]}")
