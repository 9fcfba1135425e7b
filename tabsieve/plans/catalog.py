"""Registry for running predefined plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabsieve.console import preview
from tabsieve.plans import enrichment, inputs, scoring, streams, training
from tabsieve.sources.results import write_parquet

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (inputs, enrichment, training, scoring, streams)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def run_plan(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined plan on a data directory and write the result as Parquet to ``<output>/<name>``."""
    result_df = write_parquet(PLANS[name](spark, data_dir), f"{output}/{name}")
    preview(result_df, 20, name)
    return result_df
