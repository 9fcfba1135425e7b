"""Tests that every plan expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from tabsieve.plans import enrichment, inputs, scoring, streams
from tabsieve.session import settings
from tests.helpers import assert_matches_sql, get_physical_plan

INPUT_PLANS = {
    inputs.ingest_action_log: inputs.VALID_ACTIONS_SQL,
    inputs.ingest_job_postings: inputs.VALID_POSTINGS_SQL,
    inputs.ingest_feature_records: inputs.FEATURE_RECORDS_SQL,
    inputs.ingest_labeled_vectors: inputs.LABELED_VECTORS_SQL,
    inputs.quarantine_enrich_lines: inputs.ENRICHMENT_REJECTS_SQL,
    inputs.quarantine_feature_lines: inputs.MODEL_REJECTS_SQL,
    inputs.field_count_profile: inputs.FIELD_COUNTS_SQL,
    inputs.group_code_profile: inputs.GROUP_CODES_SQL,
    inputs.zero_filled_values: inputs.VALUE_KINDS_SQL,
    inputs.label_counts: inputs.CLASS_COUNTS_SQL,
    inputs.feature_drift: inputs.DRIFT_SQL,
    streams.stream_log_health: streams.LOG_HEALTH_SQL,
}
JOIN_PLANS = {
    enrichment.enrich_actions: enrichment.ENRICHED_ACTIONS_SQL,
    enrichment.enrich_actions_sql: enrichment.ENRICHED_ACTIONS_SQL,
    enrichment.enrich_actions_numeric_school: enrichment.ENRICHED_BY_SCHOOL_NUMBER_SQL,
    enrichment.enrich_actions_by_day: enrichment.ENRICHED_BY_DAY_SQL,
    enrichment.enrich_row_accounting: enrichment.ROW_ACCOUNTING_SQL,
    enrichment.unmatched_join_keys: enrichment.UNMATCHED_KEYS_SQL,
    enrichment.repairable_join_keys: enrichment.REPAIRABLE_KEYS_SQL,
    enrichment.join_fanout_keys: enrichment.FANOUT_KEYS_SQL,
    enrichment.region_flows: enrichment.REGION_FLOWS_SQL,
    enrichment.sql_region_overview: enrichment.REGION_OVERVIEW_SQL,
    streams.stream_enrich_actions: streams.ENRICHED_LINES_SQL,
    streams.stream_region_daily_actions: streams.DAILY_COUNTS_SQL,
}
SCORE_PLANS = {
    enrichment.enriched_actions_with_scores: enrichment.ENRICHED_WITH_SCORES_SQL,
    enrichment.sweep_by_region: enrichment.REPORT_BY_REGION_SQL,
    scoring.score_saved_models: scoring.SCORES_SQL,
    scoring.saved_model_sweep: scoring.REPORT_BY_MODEL_SQL,
    scoring.best_threshold: scoring.BEST_THRESHOLD_SQL,
    scoring.saved_model_quality: scoring.MODEL_QUALITY_SQL,
    scoring.score_calibration: scoring.CALIBRATION_SQL,
    scoring.precision_recall_curve: scoring.PRECISION_RECALL_SQL,
    scoring.top_scored_users: scoring.TOP_USERS_SQL,
    streams.stream_score_lines: streams.LATEST_MODEL_SCORES_SQL,
    streams.stream_threshold_sweep: streams.LATEST_MODEL_REPORT_SQL,
    streams.stream_upsert_user_scores: streams.USER_SCORES_SQL,
}
SQL_BY_PLAN = INPUT_PLANS | JOIN_PLANS | SCORE_PLANS

# Physical operators that run outside the JVM or compare every pair of rows.
SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

ALTERNATE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
}


def parametrize_plans(plans):
    return pytest.mark.parametrize("plan", plans, ids=lambda plan: plan.__name__)


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_and_avoids_slow_operators(spark, medium_dir, stored_plans, plan):
    result = plan(spark, medium_dir)
    assert_matches_sql(result, SQL_BY_PLAN[plan], medium_dir)
    physical_plans = "\n".join([get_physical_plan(result), *stored_plans])
    assert not [operator for operator in SLOW_OPERATORS if operator in physical_plans]
    assert plan not in JOIN_PLANS or "Join" in physical_plans


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_edge_cases(spark, odd_dir, plan):
    assert_matches_sql(plan(spark, odd_dir), SQL_BY_PLAN[plan], odd_dir)


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_edge_cases_with_alternate_spark_conf(spark, odd_dir, plan):
    with settings(spark, ALTERNATE_SPARK_CONF):
        assert_matches_sql(plan(spark, odd_dir), SQL_BY_PLAN[plan], odd_dir)


@parametrize_plans(SQL_BY_PLAN)
def test_matches_sql_on_empty_input(spark, no_lines_dir, plan):
    assert_matches_sql(plan(spark, no_lines_dir), SQL_BY_PLAN[plan], no_lines_dir)


@parametrize_plans(SCORE_PLANS)
def test_matches_sql_without_usable_model(spark, no_models_dir, plan):
    assert_matches_sql(plan(spark, no_models_dir), SQL_BY_PLAN[plan], no_models_dir)
