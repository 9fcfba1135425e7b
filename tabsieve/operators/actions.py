"""Parsing and validation of the action log, which records user interactions with job postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from tabsieve.functions.fields import (
    is_integer_text,
    is_zero_text,
    evaluate_once,
    split_fields,
)
from tabsieve.sources.lines import origin

# The fields of an action line, in order. Extra fields are ignored.
ACTION_FIELDS = ("bg", "action", "UserID", "action_time", "s_SchoolId", "s_JobId")

# The columns of the validated table.
ACTION_COLUMNS = ("line_id", "bg", "UserID", "s_JobId", "s_SchoolId", "action")

# Rejection reason for each field that must be an integer string, in validation order.
_ID_REJECT_REASONS = {
    "UserID": "bad_user_id",
    "s_JobId": "bad_job_id",
    "s_SchoolId": "bad_school_id",
}


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a raw string column for each field. Fields missing from a short line are null."""
    field_exprs = [
        f"get(fields, {index}) AS {name}" for index, name in enumerate(ACTION_FIELDS)
    ]
    return lines.withColumn(
        "fields", evaluate_once(split_fields(col("line")))
    ).selectExpr(*lines.columns, *field_exprs)


def _has_too_few_fields() -> Column:
    return isnull(ACTION_FIELDS[-1])


def _is_valid() -> Column:
    return is_integer_text(*map(col, _ID_REJECT_REASONS))


def _in_group_zero() -> Column:
    return is_zero_text(col("bg"))


def _ensure_validated(lines: DataFrame) -> DataFrame:
    """Add the field columns and the ``is_valid`` flag, unless ``parse_actions`` already added them."""
    return (
        lines
        if "is_valid" in lines.columns
        else _with_fields(lines).withColumn("is_valid", _is_valid())
    )


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse and validate all lines. Only malformed lines keep their raw text, which makes caching cheaper.

    ``get_valid_actions``, ``get_enrichable_actions`` and ``rejected_actions`` filter the result without reparsing.
    """
    return _ensure_validated(lines).withColumn(
        "line", when(~col("is_valid"), col("line"))
    )


def parse_enrichment_actions(lines: DataFrame) -> DataFrame:
    """Apply ``parse_actions`` and drop valid lines outside group 0, which enrichment does not use."""
    return parse_actions(lines).filter(_in_group_zero() | ~col("is_valid"))


def get_valid_actions(lines: DataFrame) -> DataFrame:
    """Return the valid actions from all groups."""
    return (
        _ensure_validated(lines)
        .filter("is_valid")
        .drop("line", "is_valid", *origin(lines))
    )


def get_enrichable_actions(lines: DataFrame) -> DataFrame:
    """Return the valid actions in group 0, the only group that is enriched."""
    return (
        _ensure_validated(lines)
        .filter(_in_group_zero() & col("is_valid"))
        .drop("line", "is_valid", *origin(lines))
    )


def rejected_actions(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with the first matching rejection ``reason``."""
    reason = when(_has_too_few_fields(), "too_few_fields")
    for id_col, reason_code in _ID_REJECT_REASONS.items():
        reason = reason.when(~is_integer_text(col(id_col)), reason_code)
    return (
        _ensure_validated(lines)
        .filter("NOT is_valid")
        .select("line_id", reason.alias("reason"), "line", *origin(lines))
    )


def classify_actions(lines: DataFrame) -> DataFrame:
    """Add the field columns and an ``outcome`` to each line: 'too_few_fields', 'bad_id', 'other_bg' or 'kept'."""
    outcome = (
        when(_has_too_few_fields(), "too_few_fields")
        .when(~_is_valid(), "bad_id")
        .when(~_in_group_zero(), "other_bg")
        .otherwise("kept")
    )
    return _with_fields(lines).withColumn("outcome", evaluate_once(outcome))
