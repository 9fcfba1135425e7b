"""Threshold-independent model evaluation metrics.

Classification inputs have ``score`` and ``label`` columns; labels other than 0 or 1 are ignored. Tied scores are
aggregated before sorting to avoid skew, even if a model gives a third of all rows the same score.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    sqrt,
    try_divide,
)

from tabsieve.functions.scores import log_loss, count_thresholds_exceeded
from tabsieve.operators.running import with_running_totals
from tabsieve.operators.thresholds import REPORT_STEPS, class_flags, class_totals

CURVE_LEVELS = 1_000_000

# Scale factor for errors that would overflow when squared.
_OVERFLOW_SCALE = 2.0**600


def filter_binary_labels(scored: DataFrame) -> DataFrame:
    """Keep rows labeled 0 or 1 and add ``positives`` and ``negatives`` indicator columns."""
    return scored.filter(col("label").isin(0, 1)).select(
        "*", *class_flags(col("label"))
    )


def _count_classes_by(scored: DataFrame, *group_cols: str | Column) -> DataFrame:
    return filter_binary_labels(scored).groupBy(*group_cols).agg(*class_totals())


def compute_model_metrics(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute class counts, exact ROC AUC, RMSE and log loss for each group.

    AUC is computed from ranks rather than pairwise comparisons: for each positive, lower-scored negatives count
    as concordant pairs and ties count as half. Undefined metrics are null.
    """
    group_cols = groups.columns
    score, positives, negatives = map(col, ("score", "positives", "negatives"))
    ranked = with_running_totals(
        _count_classes_by(scored, *group_cols, score),
        [score],
        {"not_higher": negatives},
        group_cols,
    )

    row_count = F.sum(positives + negatives)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    concordant_pairs = F.sum(positives * (col("not_higher") - negatives / 2))
    squared_error = F.sum(
        positives * (1 - score) * (1 - score) + negatives * score * score
    )
    metrics = ranked.groupBy(group_cols).agg(
        *class_totals(),
        try_divide(concordant_pairs, total_pairs).alias("auc"),
        sqrt(squared_error / row_count).alias("rmse"),
        (F.sum(log_loss(score, positives, negatives)) / row_count).alias("log_loss"),
    )
    return groups.join(metrics, group_cols, "left").fillna(
        0, ["positives", "negatives"]
    )


def compute_precision_recall_curve(scored: DataFrame) -> DataFrame:
    """Compute precision and recall using each ``score_level`` (in millionths) as an inclusive threshold."""
    level = floor(col("score") * CURVE_LEVELS).cast("int").alias("score_level")
    sum_cols = {"tp": col("positives"), "fp": col("negatives")}
    curve = with_running_totals(
        _count_classes_by(scored, level), [-col("score_level")], sum_cols
    )
    return curve.select(
        "score_level",
        "tp",
        "fp",
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
        try_divide("tp", "final.tp").alias("recall"),
    )


def compute_calibration(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the mean score and observed positive rate in ten score bands; band k covers (k/10, (k+1)/10]."""
    band = greatest(count_thresholds_exceeded(col("score"), REPORT_STEPS) - 1, lit(0))
    return (
        filter_binary_labels(scored)
        .groupBy(*group_cols, band.alias("band"))
        .agg(
            count("*").alias("line_count"),
            F.sum("positives").alias("positives"),
            avg("score").alias("mean_score"),
            avg("positives").alias("positive_rate"),
        )
    )


def compute_mean_log_loss(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean log loss of each non-empty group as ``loss``."""
    loss = log_loss(col("score"), col("positives"), col("negatives"))
    return (
        filter_binary_labels(scored).groupBy(*group_cols).agg(avg(loss).alias("loss"))
    )


def compute_rmse(predictions: DataFrame) -> float | None:
    """Return the RMSE of ``prediction`` against ``label``, or None for empty input. Labels need not be binary."""

    def rmse(scale: float) -> Column:
        return (
            sqrt(avg((col("prediction") / scale - col("label") / scale) ** 2)) * scale
        )

    unscaled_rmse, rescaled_rmse = predictions.agg(
        rmse(1.0), rmse(_OVERFLOW_SCALE)
    ).first()
    return rescaled_rmse if unscaled_rmse == math.inf else unscaled_rmse
