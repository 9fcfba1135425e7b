"""Confusion matrices, precision and recall at evenly spaced decision thresholds.

Metrics are computed from *score histograms*. Each bin is keyed by ``passed``, the number of thresholds a score
strictly exceeds, and holds the counts ``lines``, ``positives`` and ``negatives``. Histograms merge in any order,
so one pass over the scores covers all thresholds, and they can be pre-aggregated per user or per micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from tabsieve.functions.scores import LABEL_RULES, count_thresholds_exceeded, total
from tabsieve.operators.frames import explode_rows, pad_groups

REPORT_STEPS = 10
SEARCH_STEPS = 1000

REPORT_COLUMNS = ("threshold", "tp", "fn", "fp", "tn", "precision", "recall")


def class_flags(label: Column) -> list[Column]:
    """Return ``positives`` and ``negatives`` indicator columns. Labels other than 1 or 0 count as neither."""
    return [
        (label == 1).cast("bigint").alias("positives"),
        (label == 0).cast("bigint").alias("negatives"),
    ]


def class_totals() -> list[Column]:
    """Return aggregate expressions that sum ``positives`` and ``negatives``."""
    return [
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
    ]


def build_score_histogram(
    scored_df: DataFrame, group_cols: Sequence[str] = (), steps: int = REPORT_STEPS
) -> DataFrame:
    """Aggregate rows with ``score`` and ``label`` into at most ``steps + 1`` histogram bins per group."""
    score_bin = count_thresholds_exceeded(col("score"), steps).alias("passed")
    flagged_df = scored_df.select(*group_cols, score_bin, *class_flags(col("label")))
    return flagged_df.groupBy(*group_cols, "passed").agg(
        *class_totals(), count("*").alias("lines")
    )


def explode_label_rules(scored_df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``label_rule``, applying that rule to its label."""
    raw_label = col("written_label")
    exploded_rules = explode_rows(
        {"label_rule": name, "label": rule(raw_label)}
        for name, rule in LABEL_RULES.items()
    )
    return (
        scored_df.withColumnRenamed("label", "written_label")
        .select("*", exploded_rules)
        .drop("written_label")
    )


def build_threshold_report(
    histogram_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's metrics and totals at the ten thresholds 0.0 to 0.9. Division by zero yields null."""

    def sum_above_thresholds(count_col: str) -> Column:
        sum_exprs = (
            f"coalesce(sum({count_col}) FILTER (WHERE passed > {k}), 0)"
            for k in range(REPORT_STEPS)
        )
        return expr(f"array({', '.join(sum_exprs)})")

    predicted_positives = (
        sum_above_thresholds("positives").alias("tp"),
        sum_above_thresholds("negatives").alias("fp"),
    )
    total_cols = ("positives", "negatives", "lines")
    return (
        histogram_df.groupBy(*group_cols)
        .agg(*predicted_positives, *class_totals(), total("lines").alias("lines"))
        .select(
            *group_cols,
            *total_cols,
            posexplode(arrays_zip("tp", "fp")).alias("k", "above"),
        )
        .selectExpr(
            *group_cols,
            f"k / {REPORT_STEPS} AS threshold",
            "above.tp",
            "positives - above.tp AS fn",
            "above.fp",
            "negatives - above.fp AS tn",
            "try_divide(above.tp, above.tp + above.fp) AS precision",
            "try_divide(above.tp, positives) AS recall",
            *total_cols,
        )
    )


def sweep_thresholds(
    scored_df: DataFrame, score_col: str = "score", label_rule: str = "exact"
) -> DataFrame:
    """Build the ten-threshold report for a single model's scores."""
    label = LABEL_RULES[label_rule](col("label"))
    return build_threshold_report(
        build_score_histogram(
            scored_df.select(col(score_col).alias("score"), label.alias("label"))
        )
    )


def find_best_f1_threshold(
    scored_df: DataFrame, groups_df: DataFrame, steps: int = SEARCH_STEPS
) -> DataFrame:
    """Find the threshold k/steps that maximises F1 for each group, breaking ties by lowest threshold."""
    group_cols = groups_df.columns
    # Counts only change at non-empty bins, so the lowest optimal threshold is either 0 or at one of those bins.
    candidates_df = pad_groups(
        build_score_histogram(scored_df, group_cols, steps),
        groups_df.withColumn("passed", lit(0)),
    ).fillna(0)
    group_window = Window.partitionBy(group_cols)
    higher_bins_window = group_window.orderBy(desc("passed")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    return (
        candidates_df.withColumn(
            "tp", coalesce(F.sum("positives").over(higher_bins_window), lit(0))
        )
        .withColumn("fp", coalesce(F.sum("negatives").over(higher_bins_window), lit(0)))
        .withColumn("fn", F.sum("positives").over(group_window) - tp)
        .withColumn("f1", coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0)))
        .filter(col("passed") < steps)
        .withColumn(
            "place", row_number().over(group_window.orderBy(desc("f1"), "passed"))
        )
        .filter(col("place") == 1)
        .select(
            *group_cols, (col("passed") / steps).alias("threshold"), tp, fp, fn, "f1"
        )
    )
