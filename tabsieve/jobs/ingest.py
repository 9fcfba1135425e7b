"""Ingestion jobs that parse raw lines once and write the valid or rejected records as Parquet.

Each job overwrites one subdirectory of its output and returns the written table.
"""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.jobs.rejects import write_rejected
from tabsieve.models.kinds import JOB_MODELS
from tabsieve.operators.actions import ACTION_COLUMNS, get_valid_actions
from tabsieve.operators.features import feature_records
from tabsieve.operators.frames import transform_per_source
from tabsieve.operators.postings import get_valid_postings
from tabsieve.operators.quarantine import get_enrichment_rejects, get_model_rejects
from tabsieve.sources.lines import read_lines
from tabsieve.sources.results import write_parquet


def store_actions(spark: SparkSession, actions_path: str, output: str) -> DataFrame:
    """Write valid actions from all groups to ``<output>/actions``."""
    actions = get_valid_actions(read_lines(spark, actions_path)).select(*ACTION_COLUMNS)
    return write_parquet(actions, f"{output}/actions")


def store_postings(spark: SparkSession, postings_path: str, output: str) -> DataFrame:
    """Write the id and region of each valid posting to ``<output>/postings``."""
    return write_parquet(
        get_valid_postings(read_lines(spark, postings_path)), f"{output}/postings"
    )


def store_features(
    spark: SparkSession, train_path: str, test_path: str, output: str
) -> DataFrame:
    """Write typed training and test records to ``<output>/features``."""
    inputs = {
        "train_lines": read_lines(spark, train_path),
        "test_lines": read_lines(spark, test_path),
    }
    return write_parquet(
        transform_per_source(inputs, feature_records), f"{output}/features"
    )


def quarantine_enrichment(
    spark: SparkSession, actions_path: str, postings_path: str, output: str
) -> DataFrame:
    """Store the malformed action and posting lines in ``<output>/rejected_by_enrichment``."""
    rejects = get_enrichment_rejects(
        read_lines(spark, actions_path), read_lines(spark, postings_path)
    )
    return write_rejected(rejects, f"{output}/rejected_by_enrichment")


def quarantine_features(
    spark: SparkSession, train_path: str, test_path: str, output: str
) -> DataFrame:
    """Write the lines rejected by each of the three model jobs to ``<output>/rejected_by_models``."""
    layouts = {model_cls.name: model_cls.layout_for() for model_cls in JOB_MODELS}
    rejects = get_model_rejects(
        read_lines(spark, train_path), read_lines(spark, test_path), layouts
    )
    return write_rejected(rejects, f"{output}/rejected_by_models")
