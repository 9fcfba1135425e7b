"""Single-pass approximate aggregations in bounded memory.

Each task builds a sketch. Sketches are merged in two stages so that no single task has to merge the sketches
of every input split, which may number a hundred thousand.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
)

_MERGE_GROUPS = 256

# A frequent-items sketch with m slots overcounts by at most 3.5/m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# A HyperLogLog sketch with 2^14 registers has a relative standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a normalised rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_frequent_values(
    df: DataFrame, group_col: str, value_col: str, min_fraction: float
) -> DataFrame:
    """Estimate which values account for at least ``min_fraction`` of the rows in each group.

    ``approx_count`` never undercounts, and overcounts by at most ``min_fraction / 10`` of the exact
    ``row_count``. There are no false negatives, and any false positives are just below the threshold.
    """
    max_error = min_fraction / 10
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    max_frequent_items = lit(math.ceil(1 / (min_fraction - max_error)))
    sketch = call_function(
        "approx_top_k_accumulate", F.col(value_col), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = call_function(
        "approx_top_k_estimate", F.col("sketch"), max_frequent_items
    )
    return (
        df.select(group_col, value_col, _merge_group())
        .groupBy(group_col, "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("row_count"))
        .groupBy(group_col)
        .agg(merged_sketch.alias("sketch"), F.sum("row_count").alias("row_count"))
        .select(
            group_col, inline(top_items).alias(value_col, "approx_count"), "row_count"
        )
        .filter(F.col("approx_count") / F.col("row_count") >= min_fraction)
    )


def estimate_distinct_counts(
    df: DataFrame, group_col: str, distinct_cols: Mapping[str, str], weight: Column
) -> DataFrame:
    """Return approximate distinct counts per group, with the exact sum of ``weight`` as ``row_count``.

    ``distinct_cols`` maps each output column to the input column whose distinct values it counts.
    """
    sketches = [
        hll_sketch_agg(col, _DISTINCT_SKETCH_BITS).alias(name)
        for name, col in distinct_cols.items()
    ]
    merged_sketches = [hll_union_agg(name).alias(name) for name in distinct_cols]
    # A sketch that was never merged uses an estimator that depends on row order. Merging each sketch with itself
    # makes the estimate depend only on the set of values.
    approx_counts = [
        hll_sketch_estimate(hll_union(name, name)).alias(name) for name in distinct_cols
    ]
    return (
        df.select(
            group_col,
            *distinct_cols.values(),
            weight.alias("row_count"),
            _merge_group(),
        )
        .groupBy(group_col, "merge_group")
        .agg(F.sum("row_count").alias("row_count"), *sketches)
        .groupBy(group_col)
        .agg(F.sum("row_count").alias("row_count"), *merged_sketches)
        .select(group_col, "row_count", *approx_counts)
    )


def estimate_percentiles(df: DataFrame, value_col: str) -> DataFrame:
    """Return approximate percentiles 1 to 99 with the exact ``row_count``. Each ``cutoff`` is an observed value."""
    ranks = lit([percent / 100 for percent in range(1, 100)])
    cutoffs = kll_sketch_get_quantile_double("sketch", ranks)
    return (
        df.select(value_col, _merge_group())
        .groupBy("merge_group")
        .agg(
            kll_sketch_agg_double(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            count("*").alias("n"),
        )
        .agg(
            kll_merge_agg_double("sketch").alias("sketch"),
            F.sum("n").alias("row_count"),
        )
        .filter(F.col("row_count") > 0)
        .select(posexplode(cutoffs).alias("position", "cutoff"), "row_count")
        .select((F.col("position") + 1).alias("percentile"), "cutoff", "row_count")
    )
