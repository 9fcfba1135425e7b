"""Plans for ingesting, quarantining and profiling the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.jobs import ingest
from tabsieve.operators.actions import get_valid_actions
from tabsieve.operators.drift import compute_drift
from tabsieve.operators.features import feature_records, labeled_vectors
from tabsieve.operators.frames import transform_per_source
from tabsieve.operators.profiles import (
    profile_class_counts,
    profile_field_counts,
    profile_group_codes,
    value_kinds,
)
from tabsieve.plans.sql_parts import WITH_PARSED_INPUTS
from tabsieve.sources.scratch import scratch_folder
from tabsieve.sources.tables import DataFolder


def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the validated actions from all groups so that downstream jobs do not have to re-parse the log.

    Returns one row per line with six fields and integer user, job and school ids, containing ``line_id`` and the
    raw field values.
    """
    data = DataFolder(spark, data_dir)
    return ingest.store_actions(
        spark, data.path("action_log"), scratch_folder(spark, "ingest")
    )


VALID_ACTIONS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT line_id, bg, UserID, s_JobId, s_SchoolId, action FROM action_lines WHERE reason IS NULL
"""


def ingest_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job ids and regions from the wide postings export and store them as a table.

    Returns ``line_id``, ``JobId`` and ``regionId`` for each line with more than 50 fields. Ids are not
    deduplicated, because the enrichment produces a row for every match.
    """
    data = DataFolder(spark, data_dir)
    return ingest.store_postings(
        spark, data.path("job_postings"), scratch_folder(spark, "ingest")
    )


VALID_POSTINGS_SQL = (
    f"{WITH_PARSED_INPUTS} SELECT line_id, JobId, regionId FROM postings"
)


def ingest_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training and test lines as typed records, replacing unparseable numbers with zero.

    Returns one row per line with at least 11 fields and no numeric overflow. The columns are ``source`` (the input
    table), ``line_id``, ``uid``, ``label`` and ``feature1`` to ``feature9``.
    """
    paths = DataFolder(spark, data_dir).paths("train_lines", "test_lines")
    return ingest.store_features(spark, *paths, scratch_folder(spark, "ingest"))


FEATURE_RECORDS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT source, line_id, uid, label, {", ".join(f"numbers[{n + 1}] AS feature{n}" for n in range(1, 10))}
FROM records
"""


def ingest_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the training and test lines into labelled, variable-length feature vectors.

    Useful for exploration before the feature count is fixed. Returns one row per line with a label and no numeric
    overflow, with all remaining fields in the ``features`` array.
    """
    return transform_per_source(
        DataFolder(spark, data_dir).named_lines("train_lines", "test_lines"),
        labeled_vectors,
    )


LABELED_VECTORS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT source, line_id, uid, label, numbers[2:] AS features
FROM feature_lines WHERE field_count >= 2 AND len([x FOR x IN numbers IF isinf(x)]) = 0
"""


def quarantine_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the action and posting lines rejected by the enrichment so that they can be repaired.

    Returns exactly the lines that ``ingest_action_log`` and ``ingest_job_postings`` drop, unmodified, with
    their ``source``, ``reason`` and ``field_count``.
    """
    paths = DataFolder(spark, data_dir).paths("action_log", "job_postings")
    return ingest.quarantine_enrichment(
        spark, *paths, scratch_folder(spark, "quarantine")
    )


ENRICHMENT_REJECTS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT 'action_log' AS source, line_id, reason, field_count::INT AS field_count, line
FROM action_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'job_postings', line_id, 'too_few_fields', field_count::INT, line
FROM posting_lines WHERE field_count <= 50
"""


def quarantine_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the training and test lines rejected by each model job, with the reason, for later repair.

    Returns one row per ``job`` and rejected line. All jobs reject lines with too few fields or numeric overflow.
    The plain logistic job also rejects extra fields, and both logistic jobs reject training labels other than 0 or 1.
    """
    paths = DataFolder(spark, data_dir).paths("train_lines", "test_lines")
    return ingest.quarantine_features(
        spark, *paths, scratch_folder(spark, "quarantine")
    )


MODEL_REJECTS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT job, source, line_id,
       CASE WHEN field_count < 11 THEN 'too_few_fields'
            WHEN field_count > 11 AND job = 'logistic_plain' THEN 'too_many_fields'
            WHEN overflows THEN 'overflow'
            WHEN label NOT IN (0, 1) AND source = 'train_lines' AND job <> 'boosted_trees' THEN 'bad_label'
       END AS reason,
       line
FROM (SELECT *, unnest(['logistic_plain', 'logistic_ridge', 'boosted_trees']) AS job FROM feature_lines)
WHERE reason IS NOT NULL
"""


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of fields per line in each text input to detect schema changes before a run.

    Returns one row per ``source`` and ``field_count``, with the line count, its ``share`` of the input, and the
    first line id as an example to inspect.
    """
    data = DataFolder(spark, data_dir)
    return profile_field_counts(
        data.named_lines("action_log", "job_postings", "train_lines", "test_lines")
    )


FIELD_COUNTS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT source, field_count::INT AS field_count, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share, min(line_id) AS first_line_id
FROM (
    SELECT source, field_count, line_id FROM feature_lines
    UNION ALL SELECT 'action_log', field_count, line_id FROM action_lines
    UNION ALL SELECT 'job_postings', field_count, line_id FROM posting_lines
)
GROUP BY source, field_count
"""


def group_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw group code and whether it passes the enrichment filter.

    If a producer started writing group 0 as '0.0', its lines would be silently filtered out rather than rejected.
    Returns one row per ``bg`` value in the valid lines; ``near_zero`` flags such codes.
    """
    return profile_group_codes(
        get_valid_actions(DataFolder(spark, data_dir).lines("action_log"))
    )


GROUP_CODES_SQL = f"""{WITH_PARSED_INPUTS}
SELECT bg, count(*) AS line_count, min(line_id) AS first_line_id, outcome = 'kept' AS kept,
       regexp_full_match(bg, ' *[+-]?[0-9]*[.][0-9]* *') AND coalesce(abs(try_cast(bg AS DOUBLE)) < 1, false)
           AS near_zero
FROM action_lines WHERE reason IS NULL
GROUP BY bg, outcome
"""


def zero_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silently zero-filled values in each field, which the boosted model treats as missing.

    Returns one row per ``source`` and ``field_name``. Every value in a line with at least 11 fields is counted
    under ``zero_filled``, ``overflowing``, ``true_zeros`` or ``nonzeros``.
    """
    return transform_per_source(
        DataFolder(spark, data_dir).named_lines("train_lines", "test_lines"),
        value_kinds,
    )


VALUE_KINDS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT source, if(i = 1, 'label', 'feature' || (i - 1)) AS field_name,
       count(line_id) FILTER (parsed[i] IS NULL) AS zero_filled,
       count(*) FILTER (isinf(parsed[i])) AS overflowing,
       count(*) FILTER (parsed[i] = 0) AS true_zeros,
       count(*) FILTER (parsed[i] <> 0 AND isfinite(parsed[i])) AS nonzeros
FROM (SELECT source, unnest(range(1, 11)) AS i FROM (SELECT unnest(['train_lines', 'test_lines']) AS source))
LEFT JOIN (SELECT * FROM feature_lines WHERE field_count >= 11) USING (source)
GROUP BY source, i
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and other labels under both label rules used in reports.

    The 'exact' rule uses the label as is, while 'truncated' rounds it toward zero, so the counts show how comparable
    reports under the two rules are. Returns one row per ``source`` and ``label_rule``.
    """
    inputs = DataFolder(spark, data_dir).named_lines("train_lines", "test_lines")
    return transform_per_source(
        inputs, lambda lines_df: profile_class_counts(feature_records(lines_df))
    )


CLASS_COUNTS_SQL = f"""{WITH_PARSED_INPUTS}
SELECT source, label_rule, count(*) FILTER (class = 1) AS positives, count(*) FILTER (class = 0) AS negatives,
       count(*) FILTER (class NOT IN (0, 1)) AS others
FROM (
    SELECT source, label_rule, if(label_rule = 'exact', label, trunc(label)) AS class
    FROM (
        SELECT source, unnest(['exact', 'truncated']) AS label_rule
        FROM (SELECT unnest(['train_lines', 'test_lines']) AS source)
    )
    LEFT JOIN records USING (source)
)
GROUP BY source, label_rule
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label and feature distributions between the training and test sets to detect drift before scoring.

    Returns one row per ``field_name``. ``distance`` is the two-sample Kolmogorov-Smirnov statistic, and
    ``outside_range`` counts test values outside the training range. Both are null if either set is empty.
    """
    data = DataFolder(spark, data_dir)
    return compute_drift(
        feature_records(data.lines("train_lines")),
        feature_records(data.lines("test_lines")),
    )


DRIFT_SQL = f"""{WITH_PARSED_INPUTS},
field_values AS (
    SELECT source = 'train_lines' AS is_train, unnest(range(10)) AS field, unnest(numbers[1:10]) AS value FROM records
),
shares AS (
    SELECT *, sum(is_train::INT) OVER up_to / nullif(sum(is_train::INT) OVER whole, 0)
              - sum((NOT is_train)::INT) OVER up_to / nullif(sum((NOT is_train)::INT) OVER whole, 0) AS gap,
           value NOT BETWEEN min(if(is_train, value, NULL)) OVER whole
                         AND max(if(is_train, value, NULL)) OVER whole AS is_outside
    FROM field_values
    WINDOW whole AS (PARTITION BY field), up_to AS (PARTITION BY field ORDER BY value)
)
SELECT if(field = 0, 'label', 'feature' || field) AS field_name,
       count(*) FILTER (is_train) AS train_count, count(*) FILTER (NOT is_train) AS test_count,
       (list(value ORDER BY value) FILTER (is_train))[(train_count + 1) // 2] AS train_median,
       (list(value ORDER BY value) FILTER (NOT is_train))[(test_count + 1) // 2] AS test_median,
       max(abs(gap)) AS distance, if(distance IS NULL, NULL, count(*) FILTER (is_outside)) AS outside_range
FROM (SELECT unnest(range(10)) AS field)
LEFT JOIN shares USING (field)
GROUP BY field
"""
