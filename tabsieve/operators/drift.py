"""Label and feature distribution drift between two datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr, get, lit, posexplode

from tabsieve.operators.features import DEFAULT_LAYOUT, FeatureLayout
from tabsieve.operators.frames import pad_groups, union_with_source
from tabsieve.operators.running import with_running_totals


def compute_drift(
    train_df: DataFrame, test_df: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return per-field train and test counts and lower medians, Kolmogorov-Smirnov ``distance`` and ``outside_range``.

    ``outside_range`` counts test values below the training minimum or above the training maximum. All metrics are
    exact: rows are counted per distinct value, then running totals are computed in value order, range by range.
    """
    splits = {"train": train_df, "test": test_df}
    values_df = union_with_source(splits, "side").select(
        "side", posexplode(array(*layout.numbers)).alias("field", "value")
    )
    counts_df = values_df.groupBy("field", "value").agg(
        *(count_if(col("side") == s).alias(s) for s in splits)
    )
    ranked_df = with_running_totals(
        counts_df, [col("value")], {f"{s}_rank": col(s) for s in splits}, ["field"]
    )
    fields_df = train_df.sparkSession.range(
        len(layout.numbers), numPartitions=1
    ).selectExpr("int(id) AS field")
    metric_exprs = [
        *(f"coalesce(sum({s}), 0) AS {s}_count" for s in splits),
        *(
            f"min(value) FILTER (WHERE {s} > 0 AND 2 * {s}_rank >= final.{s}_rank) AS {s}_median"
            for s in splits
        ),
        "max(abs(try_divide(train_rank, final.train_rank) - try_divide(test_rank, final.test_rank))) AS distance",
        """sum(if(train = 0 AND train_rank IN (0, final.train_rank), test, 0))
            FILTER (WHERE least(final.train_rank, final.test_rank) > 0) AS outside_range""",
    ]
    field_name = get(lit(layout.numbers), "field").alias("field_name")
    return (
        pad_groups(ranked_df, fields_df)
        .groupBy("field")
        .agg(field_name, *map(expr, metric_exprs))
        .drop("field")
    )
