"""Streaming queries over the action log. No watermark is set, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tabsieve.functions.times import utc_day, utc_hour
from tabsieve.operators.actions import (
    classify_actions,
    get_enrichable_actions,
    parse_actions,
    rejected_actions,
)
from tabsieve.operators.enrichment import ENRICHED_COLUMNS, Enricher
from tabsieve.operators.postings import get_valid_postings
from tabsieve.operators.regions import (
    daily_counts,
    get_daily_count_increments,
    build_job_region_lookup,
)
from tabsieve.sources.lines import (
    LOG_SCHEMA,
    read_lines_without_stable_ids,
    stream_lines,
)
from tabsieve.sources.scratch import cached
from tabsieve.sources.tables import read_schools
from tabsieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    with_cache_and_quarantine,
    start,
)
from tabsieve.streaming.tables import AppendTable, SnapshotTable, UpsertTable


def enriched_table(output: str) -> AppendTable:
    """Return the output table of ``start_enrichment``."""
    return AppendTable(f"{output}/enriched")


def rejected_table(output: str) -> AppendTable:
    """Return the table where ``start_enrichment`` quarantines malformed lines."""
    return AppendTable(f"{output}/rejected_actions")


def start_enrichment(
    spark: SparkSession,
    actions_path: str,
    schools_path: str,
    postings_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append enriched actions to ``<output>/enriched`` and malformed lines to ``<output>/rejected_actions``.

    Postings and schools are read once, at startup.
    """
    postings_df = get_valid_postings(
        read_lines_without_stable_ids(spark, postings_path)
    )
    enricher = Enricher.prepare(postings_df, read_schools(spark, schools_path))

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return parse_actions(batch_df).drop("action_time", "arrived_at")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions_df = get_enrichable_actions(batch_df)
        enriched_df = (
            enricher.narrowed_to(actions_df)
            .enrich(actions_df)
            .select("line_id", *ENRICHED_COLUMNS)
        )
        enriched_table(output).append(enriched_df, batch_id)

    log_df = stream_lines(spark, actions_path, LOG_SCHEMA, pace.files_per_batch)
    process_batch = with_cache_and_quarantine(
        write_batch, rejected_actions, rejected_table(output), parse_batch
    )
    return start(log_df, process_batch, f"{output}/checkpoints/enriched", pace)


def health_table(output: str) -> SnapshotTable:
    """Return the output table of ``start_log_health``."""
    return SnapshotTable(f"{output}/health")


def start_log_health(
    spark: SparkSession, actions_path: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain line counts per UTC arrival hour and outcome in ``<output>/health``.

    The counts are kept in Spark's state store, which grows by at most 96 rows a day regardless of input volume.
    """
    arrived_at = col("arrived_at")
    counts_df = (
        classify_actions(
            stream_lines(spark, actions_path, LOG_SCHEMA, pace.files_per_batch)
        )
        .groupBy(
            utc_day(arrived_at).alias("arrival_day"),
            utc_hour(arrived_at).alias("arrival_hour"),
            "outcome",
        )
        .agg(count("*").alias("line_count"))
    )
    return start(
        counts_df,
        health_table(output).replace,
        f"{output}/checkpoints/health",
        pace,
        "complete",
    )


def daily_counts_table(output: str) -> UpsertTable:
    """Return the output table of ``start_daily_counts``."""
    return UpsertTable(f"{output}/daily_counts", daily_counts)


def start_daily_counts(
    spark: SparkSession,
    actions_path: str,
    postings_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count enriched actions per event date and job region. Late data updates the count for its event date.

    Malformed lines are quarantined in ``<output>/rejected_by_daily_counts``.
    """
    region_lookup = build_job_region_lookup(
        get_valid_postings(read_lines_without_stable_ids(spark, postings_path))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_enrichable_actions(batch_df).select("line_id", "s_JobId", "action_time")
        ) as actions_df:
            daily_counts_table(output).upsert(
                get_daily_count_increments(
                    actions_df, region_lookup.narrowed_to(actions_df)
                ),
                batch_id,
            )

    log_df = stream_lines(spark, actions_path, LOG_SCHEMA, pace.files_per_batch)
    process_batch = with_cache_and_quarantine(
        write_batch, rejected_actions, AppendTable(f"{output}/rejected_by_daily_counts")
    )
    return start(log_df, process_batch, f"{output}/checkpoints/daily_counts", pace)
