"""Shared DuckDB CTEs and SQL fragments that implement the parsing and scoring rules for the plans' queries."""

_INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# DuckDB list indexes are 1-based.
WITH_PARSED_INPUTS = f"""
WITH action_lines AS (
    SELECT line_id, line, timezone('UTC', arrived_at) AS arrived_utc, len(f) AS field_count,
           f[1] AS bg, f[2] AS action, f[3] AS UserID, f[4] AS action_time,
           f[5] AS s_SchoolId, f[6] AS s_JobId,
           CASE WHEN len(f) < 6 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[3], {_INTEGER_PATTERN}) THEN 'bad_user_id'
                WHEN NOT regexp_full_match(f[6], {_INTEGER_PATTERN}) THEN 'bad_job_id'
                WHEN NOT regexp_full_match(f[5], {_INTEGER_PATTERN}) THEN 'bad_school_id' END AS reason,
           CASE WHEN reason = 'too_few_fields' THEN reason
                WHEN reason IS NOT NULL THEN 'bad_id'
                WHEN regexp_full_match(f[1], ' *[+-]?0+ *') THEN 'kept'
                ELSE 'other_bg' END AS outcome
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM action_log)
),
kept AS (SELECT * FROM action_lines WHERE outcome = 'kept'),
named_ids AS (
    SELECT 'job' AS side, s_JobId AS id, UserID FROM kept
    UNION ALL SELECT 'school', s_SchoolId, UserID FROM kept
),
posting_lines AS (
    SELECT line_id, line, len(f) AS field_count, f[1] AS JobId, f[3] AS regionId
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM job_postings)
),
postings AS (SELECT * FROM posting_lines WHERE field_count > 50),
known_ids AS (
    SELECT 'job' AS side, JobId AS id, [regionId] AS value FROM postings
    UNION ALL SELECT 'school', id, [region_code, city_code] FROM schools WHERE id IS NOT NULL
),
enriched AS (
    SELECT line_id, arrived_utc, regionId, region_code, city_code, bg, UserID, s_JobId, s_SchoolId, action
    FROM kept
    LEFT JOIN (SELECT JobId, regionId FROM postings) ON s_JobId = JobId
    LEFT JOIN schools ON s_SchoolId = id
),
feature_lines AS (
    SELECT source, line_id, line, len(f) AS field_count, f[1] AS uid,
           [CASE WHEN regexp_full_match(x, {_DECIMAL_PATTERN}) THEN try_cast(x AS DOUBLE) END FOR x IN f[2:]] AS parsed,
           [coalesce(x, 0) FOR x IN parsed] AS numbers,
           numbers[1] AS label,
           len([x FOR x IN numbers[1:10] IF isinf(x)]) > 0 AS overflows
    FROM (
        SELECT 'train_lines' AS source, *, string_split(line, chr(9)) AS f FROM train_lines
        UNION ALL SELECT 'test_lines', *, string_split(line, chr(9)) FROM test_lines
    )
),
records AS (SELECT * FROM feature_lines WHERE field_count >= 11 AND NOT overflows),
usable_models AS (SELECT * FROM saved_models WHERE len(weights) = 9),
newest_model AS (SELECT model_id FROM usable_models ORDER BY model_id DESC LIMIT 1),
scores AS (
    SELECT m.model_id AS model_id, line_id, uid, label,
           1 / (1 + exp(-(m.intercept + list_reduce(
               [m.weights[i] * numbers[i + 1] FOR i IN range(1, 10)], lambda a, b: a + b)))) AS score,
           CASE WHEN m.threshold IS NULL THEN score ELSE (score > m.threshold)::DOUBLE END AS prediction
    FROM (SELECT *, unnest((SELECT list(u) FROM usable_models u)) AS m FROM records WHERE source = 'test_lines')
),
newest_scores AS (SELECT * FROM scores JOIN newest_model USING (model_id)),
user_scores AS (
    SELECT uid, max(line_id) AS line_id, arg_max(score, line_id) AS score, count(*) AS line_count
    FROM newest_scores GROUP BY uid
)"""

# Select this alongside the grouping columns to expand each group to one row per report threshold.
UNNEST_THRESHOLDS = "unnest(range(10))::DOUBLE / 10 AS threshold"

# Confusion matrix counts, precision and recall. Requires label, score and threshold columns.
REPORT_COUNTS = """
    count(*) FILTER (label = 1 AND score > threshold) AS tp,
    count(*) FILTER (label = 1 AND score <= threshold) AS fn,
    count(*) FILTER (label = 0 AND score > threshold) AS fp,
    count(*) FILTER (label = 0 AND score <= threshold) AS tn,
    tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall"""
