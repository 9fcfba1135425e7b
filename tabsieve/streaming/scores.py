"""Streaming queries over feature lines. Those reading a models table use the latest valid model at startup."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabsieve.models.base import Model
from tabsieve.models.kinds import load_model
from tabsieve.models.stored import StoredModels
from tabsieve.operators.features import rejected_features
from tabsieve.operators.frames import pad_groups
from tabsieve.operators.thresholds import build_score_histogram, build_threshold_report
from tabsieve.operators.users import merge_users, to_user_summaries
from tabsieve.sources.files import glob_paths, leave_marker
from tabsieve.sources.lines import LINE_SCHEMA, is_parquet_path, stream_lines
from tabsieve.sources.tables import read_saved_models
from tabsieve.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    with_cache_and_quarantine,
    start,
)
from tabsieve.streaming.tables import AppendTable, SnapshotTable, UpsertTable

_MODEL_MARKER = "_MODEL_"


def scores_table(output: str) -> AppendTable:
    """Return the output table of ``start_scoring`` and ``start_model_scoring``."""
    return AppendTable(f"{output}/scores")


def rejected_table(output: str) -> AppendTable:
    """Return the table where ``start_scoring`` and ``start_model_scoring`` quarantine malformed lines."""
    return AppendTable(f"{output}/rejected_features")


def start_scoring(
    spark: SparkSession,
    lines_path: str,
    models_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each line's score to ``<output>/scores`` and malformed lines to ``<output>/rejected_features``."""
    return _append_scores(
        spark,
        StoredModels.newest(read_saved_models(spark, models_path)),
        lines_path,
        output,
        pace,
    )


def start_model_scoring(
    spark: SparkSession,
    lines_path: str,
    model_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score lines with a model of any type saved by a training job, appending to ``<output>/scores``."""
    return _append_scores(
        spark, load_model(spark, model_path), lines_path, output, pace
    )


def _append_scores(
    spark: SparkSession,
    model: Model | StoredModels,
    lines_path: str,
    output: str,
    pace: Pace,
) -> StreamingQuery:
    layout = model.layout.for_scoring()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table(output).append(
            model.score(batch_df).drop(*layout.features), batch_id
        )

    stream_df = stream_lines(spark, lines_path, LINE_SCHEMA, pace.files_per_batch)
    batch_fn = with_cache_and_quarantine(
        write_batch, partial(rejected_features, layout=layout), rejected_table(output)
    )
    return start(stream_df, batch_fn, f"{output}/checkpoints/scores", pace)


def _load_pinned_model(
    spark: SparkSession, models_path: str, checkpoint: str
) -> StoredModels:
    """Load the latest valid model and pin it to the checkpoint, since cumulative results cannot mix models."""
    model = StoredModels.newest(read_saved_models(spark, models_path))
    (signature,) = model.signatures() or ["none"]
    for marker in glob_paths(spark, f"{checkpoint}/{_MODEL_MARKER}*"):
        if (pinned := marker.rpartition(_MODEL_MARKER)[2]) != signature:
            raise ValueError(
                f"The stream in {checkpoint} has scored with model {pinned}, but the newest is now {signature}. "
                "Give it a new output folder to score all lines again, or a table that ends with the earlier model."
            )
    leave_marker(spark, f"{checkpoint}/{_MODEL_MARKER}{signature}")
    return model


def report_table(output: str) -> SnapshotTable:
    """Return the output table of ``start_threshold_report``."""
    return SnapshotTable(f"{output}/report")


def start_threshold_report(
    spark: SparkSession,
    lines_path: str,
    models_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refresh the ten-threshold report in ``<output>/report`` after every batch.

    The state is an eleven-bucket score histogram tied to one model, so restarting with a different model fails.
    """
    checkpoint = f"{output}/checkpoints/report"
    model = _load_pinned_model(spark, models_path, checkpoint)
    stream_df = stream_lines(spark, lines_path, LINE_SCHEMA, pace.files_per_batch)

    def write_batch(counts_df: DataFrame, batch_id: int) -> None:
        report_table(output).replace(
            build_threshold_report(pad_groups(counts_df, model.ids), ["model_id"]),
            batch_id,
        )

    return start(
        build_score_histogram(model.score(stream_df), ["model_id"]),
        write_batch,
        checkpoint,
        pace,
        "complete",
    )


def user_scores_table(output: str) -> UpsertTable:
    """Return the output table of ``start_user_scores``."""
    return UpsertTable(f"{output}/user_scores", merge_users)


def start_user_scores(
    spark: SparkSession,
    lines_path: str,
    models_path: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each user's latest score and line count. A late-arriving line never overwrites a newer score.

    All scores must come from one model, so restarting with a different model fails. Malformed lines are
    quarantined in ``<output>/rejected_by_user_scores``.
    """
    if not is_parquet_path(lines_path):
        raise ValueError(
            "Text files do not say which line is the later one; give a Parquet table of lines."
        )
    checkpoint = f"{output}/checkpoints/user_scores"
    model = _load_pinned_model(spark, models_path, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_scores_table(output).upsert(
            to_user_summaries(model.score(batch_df)), batch_id
        )

    stream_df = stream_lines(spark, lines_path, LINE_SCHEMA, pace.files_per_batch)
    batch_fn = with_cache_and_quarantine(
        write_batch, rejected_features, AppendTable(f"{output}/rejected_by_user_scores")
    )
    return start(stream_df, batch_fn, checkpoint, pace)
