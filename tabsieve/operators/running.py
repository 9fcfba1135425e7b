"""Distributed running totals and ranks over a global ordering."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tabsieve.operators.frames import bounded_sample
from tabsieve.sources.scratch import checkpoint_eagerly

_CUTOFF_RANK_ERROR = 0.001

# Use several small ranges per task to limit skew when multiple ranges hash to the same partition.
_RANGES_PER_TASK = 4
_SAMPLED_ROWS_PER_RANGE = 16


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column],
    sum_exprs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in ``sum_exprs``.

    The ``final`` struct column holds the totals for the whole group. ``order_cols`` must be ascending and
    uniquely identify a row within its group, and ``group_cols`` must not contain nulls.

    A plain window would sort an entire group in one task. Instead, rows are split into ranges of roughly equal
    size and shuffled once by range. Each range is summed independently, then offset by the preceding ranges' totals.
    """
    ranged_df = _with_range_ids(
        checkpoint_eagerly(df), struct(*group_cols, *order_cols)
    )
    range_keys = [*group_cols, "range"]

    range_totals_df = ranged_df.groupBy(range_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    # There is one row per range, so these windows only process a few rows per shuffle partition.
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in sum_exprs
    ]
    total_cols = [F.sum(name).over(group_window).alias(name) for name in sum_exprs]
    offsets_df = range_totals_df.select(
        *range_keys,
        struct(offset_cols).alias("carried"),
        struct(total_cols).alias("final")
    )

    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("carried")[name] + F.sum(expr).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        ranged_df.join(offsets_df, range_keys)
        .withColumns(running_totals)
        .drop("range", "carried")
    )


def _with_range_ids(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a ``range`` id by binary search over sampled boundaries. Sampling affects only how balanced the ranges are."""
    num_ranges = _RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = bounded_sample(
        df.select(sort_key.alias("key")),
        col("key"),
        num_ranges * _SAMPLED_ROWS_PER_RANGE,
        df.count(),
    )
    sorted_keys = sort_array(collect_list("key"))
    boundaries = checkpoint_eagerly(
        sample_df.agg(
            F.filter(sorted_keys, lambda _, i: i % _SAMPLED_ROWS_PER_RANGE == 0)
        )
    ).scalar()
    df = df.withColumn("range", lit(0))
    for power in reversed(range((num_ranges - 1).bit_length())):
        candidate = col("range") + 2**power
        df = df.withColumn(
            "range",
            when(get(boundaries, candidate) <= sort_key, candidate).otherwise(
                col("range")
            ),
        )
    return df


def select_top_fraction(
    df: DataFrame, score_col: str, tiebreak_col: str, fraction: Fraction
) -> DataFrame:
    """Return the top ``fraction`` of rows by score, rounded up, with their exact 1-based rank in ``place``.

    The result grows with the input, so ``limit`` would not scale. To avoid a full sort, rows are first filtered
    by an approximate quantile that is at or below the lowest selected score even with worst-case error.
    """
    df = checkpoint_eagerly(df)
    top_n = math.ceil(df.count() * fraction)
    cutoff_quantile = max(0.0, 1 - float(fraction) - 2 * _CUTOFF_RANK_ERROR)
    for cutoff in df.approxQuantile(score_col, [cutoff_quantile], _CUTOFF_RANK_ERROR):
        df = df.filter(col(score_col) >= cutoff)
    ranked_df = with_running_totals(
        df, [-col(score_col), col(tiebreak_col)], {"place": lit(1)}
    )
    return ranked_df.filter(col("place") <= top_n).drop("final")
