"""Run ad hoc SQL against the parsed inputs."""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.console import log_progress, preview
from tabsieve.jobs.rejects import setting_aside
from tabsieve.operators.actions import get_valid_actions
from tabsieve.operators.enrichment import register_input_views
from tabsieve.operators.postings import get_valid_postings
from tabsieve.operators.quarantine import get_enrichment_rejects
from tabsieve.sources.lines import read_lines, repartition_if_needed
from tabsieve.sources.results import write_parquet
from tabsieve.sources.tables import read_schools


def run_statement(
    spark: SparkSession,
    actions_path: str,
    schools_path: str,
    postings_path: str,
    output: str,
    statement: str,
) -> DataFrame:
    """Run a SQL statement against the parsed inputs and return the rows written to ``<output>/result``.

    The following views contain all valid rows with their original values:

        parsed_actions   bg, UserID, s_JobId, s_SchoolId, action
        parsed_postings  JobId, regionId
        parsed_schools   id, user_id, city_code, region_code

    Malformed lines are quarantined in ``<output>/rejected``.
    """
    action_lines = read_lines(spark, actions_path)
    posting_lines = read_lines(spark, postings_path)
    register_input_views(
        get_valid_actions(repartition_if_needed(action_lines)),
        get_valid_postings(posting_lines),
        read_schools(spark, schools_path),
    )
    # Fail fast on invalid SQL, before any previous output is overwritten.
    result_df = spark.sql(statement)
    with setting_aside(get_enrichment_rejects(action_lines, posting_lines), output):
        written_df = write_parquet(result_df, f"{output}/result")
    preview(written_df, 20, "Result")
    log_progress(f"Output is in {output}")
    return written_df
