"""Enrichment job that parses the raw action log and adds regions to group 0 actions."""

from pyspark.sql import DataFrame, SparkSession

from tabsieve.concurrency import meanwhile
from tabsieve.console import log_progress, preview
from tabsieve.jobs.rejects import setting_aside
from tabsieve.operators.actions import (
    get_enrichable_actions,
    parse_enrichment_actions,
    get_valid_actions,
)
from tabsieve.operators.enrichment import (
    ENRICHED_COLUMNS,
    Enricher,
    register_input_views,
)
from tabsieve.operators.postings import get_valid_postings
from tabsieve.operators.quarantine import get_enrichment_rejects
from tabsieve.sources.files import glob_paths
from tabsieve.sources.lines import read_lines, repartition_if_needed
from tabsieve.sources.results import write_csv, clear_result, write_parquet
from tabsieve.sources.scratch import cached
from tabsieve.sources.tables import read_schools

FORMS = ("dataframe", "sql")


def enrich(
    spark: SparkSession,
    actions_path: str,
    schools_path: str,
    postings_path: str,
    output: str,
    form: str = "dataframe",
) -> DataFrame:
    """Enrich the actions and return the rows written to ``<output>/parquet``.

    The 'dataframe' form also writes ``<output>/csv``. The 'sql' form produces the same rows with one statement,
    writes only Parquet, and registers the full parsed inputs as the temporary views ``parsed_actions``,
    ``parsed_postings`` and ``parsed_schools``. Malformed lines are quarantined in ``<output>/rejected``.
    """
    if form not in FORMS:
        raise ValueError(f"The form must be one of {FORMS}, not {form!r}.")
    action_lines = read_lines(spark, actions_path)
    posting_lines = read_lines(spark, postings_path)
    postings = get_valid_postings(posting_lines)
    schools = read_schools(spark, schools_path)

    def preview_inputs() -> None:
        for title, df in {
            "Actions": get_valid_actions(action_lines),
            "Postings": postings,
            "Schools": schools,
        }.items():
            preview(df, 5, title)

    log = repartition_if_needed(action_lines)
    with cached(
        parse_enrichment_actions(log).drop("action_time"), on_disk=True
    ) as parsed:
        # Writing the rejects populates the cache. Run the joins afterwards to avoid scanning the log again.
        with setting_aside(
            get_enrichment_rejects(parsed, posting_lines), output
        ), meanwhile(spark, preview_inputs):
            enricher = Enricher.prepare(postings, schools)
        if form == "sql":
            register_input_views(get_valid_actions(log), postings, schools)
            enriched = _write_parquet_only(
                enricher.enrich_with_sql(get_valid_actions(parsed)), output
            )
        else:
            enriched = _write_parquet_and_csv(
                enricher.enrich(get_enrichable_actions(parsed)), parsed, output
            )
    preview(enriched, 20, "Enriched actions")
    log_progress(f"Output is in {output}")
    return enriched


def _write_parquet_and_csv(
    df: DataFrame, cached_df: DataFrame, output: str
) -> DataFrame:
    """Write Parquet and copy it to CSV, so the joins run once and their cached input can be unpersisted early."""
    written_df = write_parquet(df.select(*ENRICHED_COLUMNS), f"{output}/parquet")
    cached_df.unpersist()
    write_csv(written_df, f"{output}/csv")
    return written_df


def _write_parquet_only(df: DataFrame, output: str) -> DataFrame:
    written_df = write_parquet(df, f"{output}/parquet")
    if glob_paths(df.sparkSession, f"{output}/csv"):
        log_progress(
            "Emptying the CSV of an earlier run, which no longer matches the Parquet"
        )
        clear_result(df.sparkSession, f"{output}/csv")
    return written_df
