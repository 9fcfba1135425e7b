"""Plans that run each streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.models.boosted import BoostedTrees
from tabsieve.operators.thresholds import REPORT_COLUMNS
from tabsieve.plans.sql_parts import (
    UNNEST_THRESHOLDS,
    REPORT_COUNTS,
    WITH_PARSED_INPUTS,
)
from tabsieve.sources.scratch import scratch_folder
from tabsieve.sources.tables import DataFolder
from tabsieve.streaming import actions, scores


def stream_enrich_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich action lines as their files arrive and append them to the output table.

    Once all input is processed, the table contains the same rows as ``enrich_actions``, each with its ``line_id``.
    Late-arriving lines are never dropped.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "schools", "job_postings")
    output_dir = scratch_folder(spark, "stream")
    actions.start_enrichment(spark, *paths, output_dir).awaitTermination()
    return actions.enriched_table(output_dir).read(spark)


ENRICHED_LINES_SQL = (
    f"{WITH_PARSED_INPUTS} SELECT * EXCLUDE (arrived_utc) FROM enriched"
)


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the action lines that enrichment keeps, filters out or rejects per arrival hour.

    A spike in rejected lines reveals a broken producer within the hour. Returns one row per UTC ``arrival_day``,
    ``arrival_hour`` and ``outcome``.
    """
    output_dir = scratch_folder(spark, "stream")
    actions.start_log_health(
        spark, DataFolder(spark, data_dir).path("action_log"), output_dir
    ).awaitTermination()
    return actions.health_table(output_dir).read(spark)


LOG_HEALTH_SQL = f"""{WITH_PARSED_INPUTS}
SELECT arrived_utc::DATE AS arrival_day, hour(arrived_utc)::INT AS arrival_hour, outcome, count(*) AS line_count
FROM action_lines
GROUP BY ALL
"""


def stream_region_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily action counts per job region, updating earlier days when late data arrives.

    Returns one row per ``action_day`` and ``regionId``. The day comes from the line's event time and is null if
    that timestamp is invalid. The region is null for unknown jobs.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "job_postings")
    output_dir = scratch_folder(spark, "stream")
    actions.start_daily_counts(spark, *paths, output_dir).awaitTermination()
    return actions.daily_counts_table(output_dir).read(spark)


DAILY_COUNTS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT CASE WHEN length(action_time) = 19 AND moment::VARCHAR = action_time THEN moment::DATE END AS action_day,
       regionId, count(*) AS action_count
FROM (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS moment FROM kept)
LEFT JOIN postings ON s_JobId = JobId
GROUP BY ALL
"""


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming feature lines with the latest compatible model and append them to the output table.

    Returns one row per well-formed line, as in ``score_saved_models``. The result is empty if no saved model
    matches the feature layout.
    """
    paths = DataFolder(spark, data_dir).paths("test_lines", "saved_models")
    output_dir = scratch_folder(spark, "stream")
    scores.start_scoring(spark, *paths, output_dir).awaitTermination()
    return scores.scores_table(output_dir).read(spark).drop("model_id")


LATEST_MODEL_SCORES_SQL = (
    f"{WITH_PARSED_INPUTS} SELECT * EXCLUDE (model_id) FROM newest_scores"
)


def stream_boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted model, then load it for streaming inference on incoming feature lines.

    Returns one row per well-formed line, with ``line_id``, ``uid``, ``label`` and ``prediction``.
    """
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "stream")
    BoostedTrees.fit(data.lines("train_lines")).save(spark, f"{output_dir}/model")
    scores.start_model_scoring(
        spark, data.path("test_lines"), f"{output_dir}/model", output_dir
    ).awaitTermination()
    return scores.scores_table(output_dir).read(spark)


def stream_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest compatible model's ten-threshold report as labelled lines arrive.

    Only running totals are stored, so refreshing the report never reprocesses earlier lines. The result is empty
    if no saved model matches the feature layout.
    """
    paths = DataFolder(spark, data_dir).paths("test_lines", "saved_models")
    output_dir = scratch_folder(spark, "stream")
    scores.start_threshold_report(spark, *paths, output_dir).awaitTermination()
    return scores.report_table(output_dir).read(spark).select(*REPORT_COLUMNS)


LATEST_MODEL_REPORT_SQL = f"""{WITH_PARSED_INPUTS}
SELECT threshold, {REPORT_COUNTS}
FROM (SELECT model_id, {UNNEST_THRESHOLDS} FROM newest_model)
LEFT JOIN scores USING (model_id)
GROUP BY threshold
"""


def stream_upsert_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest score as new feature lines arrive.

    Returns one row per ``uid``, with the highest ``line_id`` so far, that line's ``score`` and the user's
    ``line_count``, regardless of arrival order.
    """
    paths = DataFolder(spark, data_dir).paths("test_lines", "saved_models")
    output_dir = scratch_folder(spark, "stream")
    scores.start_user_scores(spark, *paths, output_dir).awaitTermination()
    return scores.user_scores_table(output_dir).read(spark)


USER_SCORES_SQL = f"{WITH_PARSED_INPUTS} SELECT * FROM user_scores"
