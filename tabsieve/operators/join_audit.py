"""Audit the enrichment joins for dropped lines, unmatched keys and fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tabsieve.functions.fields import field_at, integer_value
from tabsieve.functions.scores import total
from tabsieve.operators.actions import classify_actions
from tabsieve.operators.enrichment import (
    build_lookups,
    enriched_row_count,
    count_job_copies,
    count_school_copies,
)
from tabsieve.operators.frames import explode_rows, union_with_source
from tabsieve.operators.lookup import Lookup, counted_left_join, left_join
from tabsieve.operators.postings import (
    POSTING_FIELDS,
    get_rejected_postings,
    get_valid_postings,
)

# The action column used as the join key for each side of the enrichment.
JOIN_KEYS_BY_SIDE = {"job": "s_JobId", "school": "s_SchoolId"}


def unpivot_join_keys(actions: DataFrame) -> DataFrame:
    """Unpivot each action's job and school join keys into two (``side``, ``id``) rows."""
    return actions.select(
        explode_rows(
            {"side": side, "id": col(key)} for side, key in JOIN_KEYS_BY_SIDE.items()
        )
    )


def _build_match_count_lookups(postings: DataFrame, schools: DataFrame) -> list[Lookup]:
    """Build lookups that add each action's match count per side (null if unmatched) without fan-out."""
    return build_lookups(count_job_copies(postings), count_school_copies(schools))


def reconcile_row_counts(
    lines: DataFrame, postings: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return a one-row summary reconciling the raw action line count with the enriched row count."""
    outcome = col("outcome")
    line_count = col("line_count")
    is_kept = outcome == "kept"

    def count_lines_where(condition: Column) -> Column:
        return total(when(condition, line_count))

    join_keys = [
        when(is_kept, col(key)).alias(key) for key in JOIN_KEYS_BY_SIDE.values()
    ]
    outcomes = classify_actions(lines).select("line_id", "outcome", *join_keys)
    return counted_left_join(
        outcomes, *_build_match_count_lookups(postings, schools)
    ).agg(
        total(line_count).alias("lines_read"),
        count_lines_where(outcome == "too_few_fields").alias("short_lines"),
        count_lines_where(outcome == "bad_id").alias("bad_id_lines"),
        count_lines_where(outcome == "other_bg").alias("other_bg_lines"),
        count_lines_where(is_kept).alias("kept_lines"),
        count_lines_where(is_kept & isnull("job_copies")).alias("lines_without_job"),
        count_lines_where(is_kept & isnull("school_copies")).alias(
            "lines_without_school"
        ),
        total(when(is_kept, line_count * enriched_row_count())).alias("output_rows"),
    )


def find_unmatched_keys(
    actions: DataFrame, postings: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return action join keys with no matching posting or school, with counts of affected lines and users."""
    match_counts = explode_rows(
        {"side": side, "id": col(key), "copies": col(f"{side}_copies")}
        for side, key in JOIN_KEYS_BY_SIDE.items()
    )
    return (
        left_join(actions, *_build_match_count_lookups(postings, schools))
        .select("UserID", match_counts)
        .filter(col("copies").isNull())
        .groupBy("side", "id")
        .agg(
            count("*").alias("line_count"), count_distinct("UserID").alias("user_count")
        )
    )


def find_repairable_keys(
    actions: DataFrame, posting_lines: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return unmatched keys that would match if the inputs were repaired, with their ``cause`` and ``known_id``.

    The cause is 'broken_posting' if the ID is the first field of a rejected posting line, and otherwise
    'other_spelling' if the same 64-bit integer exists in a different string format. Both sides are reduced to
    one row per ID before the join.
    """
    ids_by_side = {
        "job": _ids(get_valid_postings(posting_lines), "JobId"),
        "school": _ids(schools, "id"),
    }
    known_ids = union_with_source(ids_by_side, "side").distinct()
    fragment_ids = get_rejected_postings(posting_lines).select(
        field_at(col("line"), POSTING_FIELDS["JobId"]).alias("id")
    )
    rejected_ids = fragment_ids.distinct().withColumns(
        {"side": lit("job"), "broken_id": col("id")}
    )

    normalized_id = coalesce(integer_value(col("id")).cast("string"), "id")
    id_variants = known_ids.groupBy("side", normalized_id.alias("number")).agg(
        F.min("id").alias("other_id")
    )
    unmatched = (
        _count_actions_per_key(actions)
        .join(known_ids, ["side", "id"], "anti")
        .withColumn("number", normalized_id)
    )
    cause = when(isnotnull("broken_id"), "broken_posting").otherwise("other_spelling")
    return (
        unmatched.join(rejected_ids, ["side", "id"], "left")
        .join(id_variants, ["side", "number"], "left")
        .withColumns({"cause": cause, "known_id": coalesce("broken_id", "other_id")})
        .filter(isnotnull("known_id"))
        .select("side", "id", "line_count", "cause", "known_id")
    )


def find_fanout_keys(
    actions: DataFrame, postings: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return duplicate lookup keys and the number of extra rows each adds to its join."""
    duplicates_by_side = {
        "job": _find_duplicate_ids(postings, "JobId", "regionId"),
        "school": _find_duplicate_ids(schools, "id", "region_code", "city_code"),
    }
    return (
        union_with_source(duplicates_by_side, "side")
        .join(_count_actions_per_key(actions), ["side", "id"], "left")
        .fillna(0, ["line_count"])
        .withColumn("extra_rows", col("line_count") * (col("copies") - 1))
    )


def _count_actions_per_key(actions: DataFrame) -> DataFrame:
    return (
        unpivot_join_keys(actions)
        .groupBy("side", "id")
        .agg(count("*").alias("line_count"))
    )


def _ids(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    return df.select(col(key_col).cast("string").alias("id"), *value_cols).filter(
        col("id").isNotNull()
    )


def _find_duplicate_ids(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    return (
        _ids(df, key_col, *value_cols)
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*value_cols)).alias("variants"),
        )
        .filter(col("copies") > 1)
    )
