"""Plans for action enrichment, join audits and summary reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsieve.concurrency import run_concurrently
from tabsieve.jobs.backfill import load_days, read_daily_partitions
from tabsieve.jobs.enrich import enrich
from tabsieve.jobs.query import run_statement
from tabsieve.models.stored import StoredModels
from tabsieve.operators import join_audit, regions
from tabsieve.operators.actions import get_enrichable_actions
from tabsieve.operators.enrichment import ENRICHED_COLUMNS, Enricher, with_numeric_ids
from tabsieve.operators.lookup import Lookup
from tabsieve.operators.postings import get_valid_postings
from tabsieve.operators.sketches import estimate_frequent_values
from tabsieve.operators.thresholds import REPORT_COLUMNS
from tabsieve.operators.users import get_latest_scores
from tabsieve.plans.sql_parts import (
    UNNEST_THRESHOLDS,
    REPORT_COUNTS,
    WITH_PARSED_INPUTS,
)
from tabsieve.sources.scratch import scratch_folder
from tabsieve.sources.tables import DataFolder

# A join key is considered hot if it appears in at least this fraction of the enrichable actions.
HOT_KEY_FRACTION = 0.01


def _load_postings(data: DataFolder) -> DataFrame:
    return get_valid_postings(data.lines("job_postings"))


def _load_enrichable_actions(data: DataFolder) -> DataFrame:
    return get_enrichable_actions(data.lines("action_log"))


def _score_with_latest_model(data: DataFolder) -> DataFrame:
    return StoredModels.newest(data.saved_models()).score(data.lines("test_lines"))


def enrich_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job, adding job and school regions to the valid actions in group 0.

    Returns the job's Parquet output; the job also writes a CSV and the rejected lines. There is one row per
    combination of action, matching posting and matching school, with nulls for an unmatched side.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "schools", "job_postings")
    return enrich(spark, *paths, scratch_folder(spark, "enrich"))


def enrich_actions_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job as one SQL statement over named views.

    Returns the same rows as ``enrich_actions`` but writes only Parquet. The full parsed inputs remain registered
    in the session as the views ``parsed_actions``, ``parsed_postings`` and ``parsed_schools`` for further queries.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "schools", "job_postings")
    return enrich(spark, *paths, scratch_folder(spark, "enrich"), form="sql")


ENRICHED_ACTIONS_SQL = (
    f"{WITH_PARSED_INPUTS} SELECT * EXCLUDE (line_id, arrived_utc) FROM enriched"
)


def enrich_actions_numeric_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich actions by joining on numeric school ids, as happens when the school file stores them as integers.

    For example, '01', '+1' and ' 1 ' all match school 1, while an id that overflows 64 bits matches nothing. Job
    ids are still compared as strings, and all output values keep their original formatting.
    """
    data = DataFolder(spark, data_dir)
    enricher = Enricher.prepare(_load_postings(data), with_numeric_ids(data.schools()))
    return enricher.enrich(_load_enrichable_actions(data)).select(*ENRICHED_COLUMNS)


ENRICHED_BY_SCHOOL_NUMBER_SQL = f"""{WITH_PARSED_INPUTS}
SELECT regionId, region_code, city_code, bg, UserID, s_JobId, s_SchoolId, action
FROM kept
LEFT JOIN postings ON s_JobId = JobId
LEFT JOIN (SELECT * FROM schools WHERE regexp_full_match(id, ' *[+-]?[0-9]+ *'))
       ON try_cast(s_SchoolId AS BIGINT) = try_cast(id AS BIGINT)
"""


def enrich_actions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched table by arrival day, then reload the latest partition, which may be incomplete.

    Returns the stored table: the same rows as ``enrich_actions``, plus the UTC ``arrival_day`` of each source
    line.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "schools", "job_postings")
    output_path = scratch_folder(spark, "backfill")
    if days := load_days(spark, *paths, output_path):
        load_days(spark, *paths, output_path, first_day=days[-1], last_day=days[-1])
    return read_daily_partitions(spark, output_path)


ENRICHED_BY_DAY_SQL = f"""{WITH_PARSED_INPUTS}
SELECT * EXCLUDE (line_id, arrived_utc), arrived_utc::DATE AS arrival_day FROM enriched
"""


def enriched_actions_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enriched action to its user's latest score from the latest usable model.

    The score comes from the user's test line with the highest ``line_id``. ``score`` is null for users with no
    test line, and the join preserves the row count.
    """
    data = DataFolder(spark, data_dir)
    score_lookup, enricher = run_concurrently(
        spark,
        lambda: Lookup.prepare(
            get_latest_scores(_score_with_latest_model(data)), "uid", on=col("UserID")
        ),
        lambda: Enricher.prepare(_load_postings(data), data.schools()),
    )
    return enricher.enrich(_load_enrichable_actions(data), score_lookup).select(
        *ENRICHED_COLUMNS, "score"
    )


ENRICHED_WITH_SCORES_SQL = f"""{WITH_PARSED_INPUTS}
SELECT enriched.* EXCLUDE (line_id, arrived_utc), score FROM enriched LEFT JOIN user_scores ON UserID = uid
"""


def enrich_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the enrichment's input, rejected, filtered, unmatched and output row counts.

    Returns one row explaining the size difference between the log and the enriched table. Short, bad-id,
    other-group and kept lines sum to ``lines_read``, and ``output_rows`` is the row count of ``enrich_actions``.
    """
    data = DataFolder(spark, data_dir)
    return join_audit.reconcile_row_counts(
        data.lines("action_log"), _load_postings(data), data.schools()
    )


ROW_ACCOUNTING_SQL = f"""{WITH_PARSED_INPUTS}
SELECT count(*) AS lines_read,
       count(*) FILTER (outcome = 'too_few_fields') AS short_lines,
       count(*) FILTER (outcome = 'bad_id') AS bad_id_lines,
       count(*) FILTER (outcome = 'other_bg') AS other_bg_lines,
       count(*) FILTER (outcome = 'kept') AS kept_lines,
       (SELECT count(*) FROM kept ANTI JOIN postings ON s_JobId = JobId) AS lines_without_job,
       (SELECT count(*) FROM kept ANTI JOIN schools ON s_SchoolId = id) AS lines_without_school,
       (SELECT count(*) FROM enriched) AS output_rows
FROM action_lines
"""


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the job and school ids referenced by actions but missing from the lookup tables.

    These actions are enriched with nulls. Returns one row per ``side`` and ``id``, with the number of enrichable
    actions and distinct users affected.
    """
    data = DataFolder(spark, data_dir)
    return join_audit.find_unmatched_keys(
        _load_enrichable_actions(data), _load_postings(data), data.schools()
    )


UNMATCHED_KEYS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT side, id, count(*) AS line_count, count(DISTINCT UserID) AS user_count
FROM named_ids ANTI JOIN known_ids USING (side, id)
GROUP BY side, id
"""


def repairable_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched ids that would match after fixing a malformed posting or normalising a numeric id.

    Returns one row per ``side`` and ``id``, with the number of enrichable actions affected, the ``cause``, and the
    ``known_id`` they would match.
    """
    data = DataFolder(spark, data_dir)
    return join_audit.find_repairable_keys(
        _load_enrichable_actions(data), data.lines("job_postings"), data.schools()
    )


REPAIRABLE_KEYS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT side, id, line_count, if(is_broken, 'broken_posting', 'other_spelling') AS cause,
       if(is_broken, id, other_id) AS known_id
FROM (
    SELECT *, side = 'job' AND id IN (SELECT JobId FROM posting_lines WHERE field_count <= 50) AS is_broken,
           (SELECT min(k.id) FROM known_ids k
            WHERE k.side = u.side AND regexp_full_match(k.id, ' *[+-]?[0-9]+ *')
              AND try_cast(k.id AS BIGINT) = try_cast(u.id AS BIGINT)) AS other_id
    FROM (SELECT side, id, count(*) AS line_count FROM named_ids ANTI JOIN known_ids USING (side, id) GROUP BY ALL) u
)
WHERE known_id IS NOT NULL
"""


def join_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate job and school ids that cause join fan-out, and whether their values conflict.

    Returns one row per ``side`` and duplicate ``id``, with counts of its lookup rows (``copies``), their distinct
    values (``variants``), the enrichable actions that reference it, and the resulting ``extra_rows``.
    """
    data = DataFolder(spark, data_dir)
    return join_audit.find_fanout_keys(
        _load_enrichable_actions(data), _load_postings(data), data.schools()
    )


FANOUT_KEYS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT side, id, copies, variants, count(UserID) AS line_count, line_count * (copies - 1) AS extra_rows
FROM (SELECT side, id, count(*) AS copies, count(DISTINCT value) AS variants FROM known_ids GROUP BY side, id)
LEFT JOIN named_ids USING (side, id)
WHERE copies > 1
GROUP BY side, id, copies, variants
"""


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot job and school ids that skew the enrichment joins.

    For each ``side``, returns every id that appears in at least 1% of ``kept_lines``, and none below 0.9%.
    ``approx_lines`` comes from a sketch, which avoids shuffling the ids.
    """
    join_keys_df = join_audit.unpivot_join_keys(
        _load_enrichable_actions(DataFolder(spark, data_dir))
    )
    hot_keys_df = estimate_frequent_values(join_keys_df, "side", "id", HOT_KEY_FRACTION)
    return hot_keys_df.withColumnsRenamed(
        {"approx_count": "approx_lines", "row_count": "kept_lines"}
    )


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the enriched actions into flows from school region to job region, by action type.

    Shows where each region's students look for work. Returns one row per ``region_code``, ``regionId`` and
    ``action``, with its row count, distinct user count and ``share`` of the school region's rows for that action.
    """
    data = DataFolder(spark, data_dir)
    return regions.compute_region_flows(
        _load_enrichable_actions(data), _load_postings(data), data.schools()
    )


REGION_FLOWS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT region_code, regionId, action, count(*) AS row_count, count(DISTINCT UserID) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region_code, action) AS share
FROM enriched
GROUP BY region_code, regionId, action
"""


def approx_region_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and jobs in the enriched actions for each job region.

    Returns one row per ``regionId``, including null. ``row_count`` is exact; the two estimates are typically
    within 1% and avoid shuffling all user ids.
    """
    data = DataFolder(spark, data_dir)
    return regions.estimate_region_reach(
        _load_enrichable_actions(data), _load_postings(data), data.schools()
    )


def sweep_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest usable model's threshold report per job region to compare regional performance.

    A test line labelled 0 or 1 counts once in each region where its user has at least one enrichable action.
    Returns ten rows for each region with such a line.
    """
    data = DataFolder(spark, data_dir)
    report_df = regions.build_region_threshold_report(
        _score_with_latest_model(data),
        _load_enrichable_actions(data),
        _load_postings(data),
    )
    return report_df.select("regionId", *REPORT_COLUMNS)


REPORT_BY_REGION_SQL = f"""{WITH_PARSED_INPUTS}
SELECT regionId, threshold, {REPORT_COUNTS}
FROM (SELECT *, {UNNEST_THRESHOLDS} FROM newest_scores WHERE label IN (0, 1))
JOIN (SELECT DISTINCT UserID, regionId FROM enriched WHERE regionId IS NOT NULL) ON uid = UserID
GROUP BY regionId, threshold
"""


# Spark SQL. Scans the log once and pre-aggregates both sides by id to avoid join skew from hot keys.
_REGION_OVERVIEW_STATEMENT = """
WITH named AS (
    SELECT kind, id, count(*) AS lines
    FROM (SELECT stack(3, 'job', s_JobId, 'school', s_SchoolId, 'owner', UserID) AS (kind, id) FROM parsed_actions)
    GROUP BY ALL
),
known AS (
    SELECT 'job' AS kind, JobId AS id, regionId AS region, count(*) AS copies FROM parsed_postings GROUP BY ALL
    UNION ALL
    SELECT kind, id, string(region_code), count(*)
    FROM (SELECT stack(2, 'school', string(id), 'owner', string(user_id)) AS (kind, id), region_code
          FROM parsed_schools)
    GROUP BY ALL
)
SELECT region,
       sum(if(kind = 'job', copies, 0)) AS posting_rows,
       sum(if(kind = 'job' AND lines IS NULL, copies, 0)) AS idle_postings,
       sum(if(kind = 'school', copies, 0)) AS school_rows,
       count_if(kind = 'owner' AND id IS NOT NULL) AS owners,
       count_if(kind = 'owner' AND lines IS NOT NULL) AS active_owners,
       sum(if(kind = 'school', coalesce(lines, 0), 0)) AS action_lines
FROM known LEFT JOIN named USING (kind, id)
GROUP BY region
"""


def sql_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise postings, schools, school owners and activity per region using SQL over the parsed input views.

    Returns one row per posting or school ``region``. ``idle_postings`` have no actions in any group,
    ``active_owners`` have an action in any region, and ``action_lines`` reference one of the region's schools.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "schools", "job_postings")
    return run_statement(
        spark, *paths, scratch_folder(spark, "sql"), _REGION_OVERVIEW_STATEMENT
    )


REGION_OVERVIEW_SQL = f"""{WITH_PARSED_INPUTS},
valid AS (SELECT * FROM action_lines WHERE reason IS NULL)
SELECT region,
       (SELECT count(*) FROM postings WHERE regionId IS NOT DISTINCT FROM region) AS posting_rows,
       (SELECT count(*) FROM postings
        WHERE regionId IS NOT DISTINCT FROM region AND JobId NOT IN (SELECT s_JobId FROM valid)) AS idle_postings,
       (SELECT count(*) FROM schools WHERE region_code IS NOT DISTINCT FROM region) AS school_rows,
       (SELECT count(DISTINCT user_id) FROM schools WHERE region_code IS NOT DISTINCT FROM region) AS owners,
       (SELECT count(DISTINCT user_id) FROM schools JOIN valid ON user_id = UserID
        WHERE region_code IS NOT DISTINCT FROM region) AS active_owners,
       (SELECT count(DISTINCT line_id) FROM schools JOIN valid ON id = s_SchoolId
        WHERE region_code IS NOT DISTINCT FROM region) AS action_lines
FROM (SELECT regionId AS region FROM postings UNION SELECT region_code FROM schools)
"""
