"""Quarantine rejected lines with their reject reason and origin so that they can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabsieve.functions.fields import field_count
from tabsieve.operators.actions import rejected_actions
from tabsieve.operators.features import FeatureLayout, get_rejected_features_by_job
from tabsieve.operators.frames import union_with_source
from tabsieve.operators.postings import get_rejected_postings
from tabsieve.sources.lines import origin


def get_enrichment_rejects(
    action_lines: DataFrame, posting_lines: DataFrame
) -> DataFrame:
    """Return all malformed action and posting lines."""
    rejects_by_source = {
        "action_log": rejected_actions(action_lines),
        "job_postings": get_rejected_postings(posting_lines),
    }
    rejects = union_with_source(rejects_by_source, "source")
    num_fields = field_count(col("line")).alias("field_count")
    return rejects.select(
        "source", "line_id", "reason", num_fields, "line", *origin(rejects)
    )


def get_model_rejects(
    train_lines: DataFrame, test_lines: DataFrame, layouts: dict[str, FeatureLayout]
) -> DataFrame:
    """Return rejected training and test lines, with one row for each job in ``layouts`` that rejects the line."""
    scoring_layouts = {job: layout.for_scoring() for job, layout in layouts.items()}
    rejects_by_source = {
        "train_lines": get_rejected_features_by_job(train_lines, layouts),
        "test_lines": get_rejected_features_by_job(test_lines, scoring_layouts),
    }
    rejects = union_with_source(rejects_by_source, "source")
    return rejects.select(
        "job", "source", "line_id", "reason", "line", *origin(rejects)
    )
