"""Aggregate enriched actions by region without materializing the enriched table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tabsieve.functions.times import parse_timestamp_date
from tabsieve.operators.enrichment import (
    build_lookups,
    enriched_row_count,
    count_job_copies,
    build_job_lookup,
    left_join_row_count,
    count_school_copies,
)
from tabsieve.operators.lookup import Lookup, counted_left_join, left_join
from tabsieve.operators.quality import filter_binary_labels
from tabsieve.operators.sketches import estimate_distinct_counts
from tabsieve.operators.thresholds import build_score_histogram, build_threshold_report


def compute_region_flows(
    actions: DataFrame, postings: DataFrame, schools: DataFrame
) -> DataFrame:
    """Count enriched rows and distinct users per school region, job region and action.

    ``share`` is the job region's fraction of all rows with the same school region and action.
    """
    lookups = build_lookups(
        count_job_copies(postings, "regionId"),
        count_school_copies(schools, "region_code"),
    )
    counts = (
        left_join(actions, *lookups)
        .groupBy("region_code", "regionId", "action")
        .agg(
            F.sum(enriched_row_count()).alias("row_count"),
            count_distinct("UserID").alias("user_count"),
        )
    )
    # The window runs after aggregation, over one row per job region.
    total_rows = F.sum("row_count").over(Window.partitionBy("region_code", "action"))
    return counts.withColumn("share", col("row_count") / total_rows)


def estimate_region_reach(
    actions: DataFrame, postings: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return the exact enriched row count and HyperLogLog estimates of distinct users and jobs per job region."""
    # Only duplicate school IDs affect the result, because they cause join fan-out.
    lookups = build_lookups(
        count_job_copies(postings, "regionId"),
        count_school_copies(schools).filter("school_copies > 1"),
    )
    distinct_cols = {"approx_users": "UserID", "approx_jobs": "s_JobId"}
    return estimate_distinct_counts(
        left_join(actions, *lookups),
        "regionId",
        distinct_cols,
        weight=enriched_row_count(),
    )


def build_job_region_lookup(postings: DataFrame) -> Lookup:
    """Build a lookup of each job's distinct regions, with the posting count as ``job_copies``."""
    return build_job_lookup(count_job_copies(postings, "regionId"))


def get_daily_count_increments(actions: DataFrame, region_lookup: Lookup) -> DataFrame:
    """Return ``action_count`` increments keyed by job region and the date as written in each action's timestamp."""
    dated_actions = actions.select(
        "line_id",
        "s_JobId",
        parse_timestamp_date(col("action_time")).alias("action_day"),
    )
    action_count = col("line_count") * left_join_row_count("job_copies")
    return counted_left_join(dated_actions, region_lookup).select(
        "action_day", "regionId", action_count.alias("action_count")
    )


def daily_counts(dated: DataFrame) -> DataFrame:
    """Sum the output of ``get_daily_count_increments``, or earlier results of this function, by day and region."""
    return dated.groupBy("action_day", "regionId").agg(
        F.sum("action_count").alias("action_count")
    )


def build_region_threshold_report(
    scored: DataFrame, actions: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build the threshold report per job region. A row labeled 0 or 1 counts once in each region its user acted in.

    Both sides are aggregated per user before the join, so even a high-volume user such as a crawler contributes
    only one row per region and at most eleven histogram bins.
    """
    user_regions = (
        left_join(actions, build_job_region_lookup(postings))
        .filter(col("regionId").isNotNull())
        .select(col("UserID").alias("uid"), "regionId")
        .distinct()
    )
    return build_threshold_report(
        user_regions.join(
            build_score_histogram(filter_binary_labels(scored), ["uid"]), "uid"
        ),
        ["regionId"],
    )
