"""Scoring and evaluation jobs that use saved training artifacts without refitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabsieve.console import log_progress
from tabsieve.jobs.rejects import setting_aside
from tabsieve.models.kinds import SCORE_COLUMNS, load_model
from tabsieve.operators.features import rejected_features
from tabsieve.operators.thresholds import REPORT_COLUMNS, sweep_thresholds
from tabsieve.sources.lines import read_lines
from tabsieve.sources.results import read_csv_header, read_csv, read_tsv, write_csv

SCORE_READERS = {"tsv": read_tsv, "csv": read_csv}


def score(
    spark: SparkSession, model_path: str, test_path: str, output: str
) -> DataFrame:
    """Score lines with a saved model of any type, using the model's feature layout.

    Writes ``<output>/scores`` as CSV and ``<output>/rejected``, and returns the scored records.
    """
    model = load_model(spark, model_path)
    lines = read_lines(spark, test_path)
    scored = model.score(lines)
    with setting_aside(rejected_features(lines, model.layout.for_scoring()), output):
        write_csv(scored.select("uid", "label", *model.outputs), f"{output}/scores")
    log_progress(f"Output is in {output}")
    return scored


def report_score_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    outputs: Sequence[str] = (),
    label_rule: str = "exact",
    score_column: str | None = None,
) -> DataFrame:
    """Build a threshold report, including a ``rows_read`` count, from a directory of 'tsv' or 'csv' score files.

    The files contain uid, label and the model's ``outputs`` columns. By default, ``outputs`` is inferred from
    the CSV header, falling back to a single score column. ``score_column`` defaults to the ``SCORE_COLUMNS``
    entry for those outputs, falling back to the last output column.
    """
    outputs = tuple(
        outputs
        or (read_csv_header(spark, path)[2:] if file_format == "csv" else ())
        or ["score"]
    )
    numeric_fields = [StructField(name, DoubleType()) for name in ("label", *outputs)]
    scores = SCORE_READERS[file_format](
        spark, path, StructType([StructField("uid", StringType()), *numeric_fields])
    )
    report = sweep_thresholds(
        scores, score_column or SCORE_COLUMNS.get(outputs, outputs[-1]), label_rule
    )
    return report.select(*REPORT_COLUMNS, col("lines").alias("rows_read"))
