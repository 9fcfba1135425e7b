"""Aggregation of line-level scores into user-level scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by


def to_user_summaries(scored_df: DataFrame) -> DataFrame:
    """Convert each scored line to a partial user summary with a ``line_count`` of 1."""
    return scored_df.select(
        "uid", "line_id", "score", lit(1).cast("bigint").alias("line_count")
    )


def merge_users(summaries: DataFrame) -> DataFrame:
    """Merge summaries per user, in any order, keeping the score with the highest ``line_id`` and summing counts."""
    return summaries.groupBy("uid").agg(
        F.max("line_id").alias("line_id"),
        max_by("score", "line_id").alias("score"),
        F.sum("line_count").alias("line_count"),
    )


def get_latest_scores(scored_df: DataFrame) -> DataFrame:
    """Return the ``uid`` and ``score`` of each user's latest line."""
    return merge_users(to_user_summaries(scored_df)).select("uid", "score")
