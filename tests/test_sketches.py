"""Tests that estimates stay within their error bounds, even when the input far exceeds sketch capacity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, get, lit, sequence, when

from tabsieve.operators.sketches import (
    estimate_distinct_counts,
    estimate_frequent_values,
    estimate_percentiles,
)
from tabsieve.plans import enrichment, scoring, streams
from tabsieve.plans.sql_parts import WITH_PARSED_INPUTS
from tests.helpers import run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["large_dir", "odd_dir", "no_lines_dir"]
)


def assert_heavy_hitters(estimates, exact_counts, num_rows):
    assert {
        value for value, count in exact_counts.items() if count >= num_rows / 100
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= num_rows * 0.009
        assert 0 <= estimate - exact_counts[value] <= num_rows * 0.001


def assert_percentiles(rows, values):
    values = np.sort(values)
    assert [row[0] for row in sorted(rows)] == (
        list(range(1, 100)) if len(values) else []
    )
    assert sorted(rows) == sorted(rows, key=lambda row: (row[1], row[0]))
    for percentile, cutoff, count in rows:
        lower_rank, upper_rank = np.searchsorted(
            values, [cutoff - 1e-15, cutoff + 1e-15]
        )
        assert count == len(values) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def test_finds_frequent_values_in_long_tailed_data(spark):
    frequencies = {"third": 3333, "just enough": 100, "near miss": 95, "too rare": 49}
    pattern = lit(
        [value for value, frequency in frequencies.items() for _ in range(frequency)]
    )
    value = coalesce(
        get(pattern, (col("id") % 10_000).cast("int")), col("id").cast("string")
    )
    df = spark.range(0, 1_000_000, 1, 300).select(
        lit("job").alias("side"), value.alias("value")
    )
    rows = estimate_frequent_values(df, "side", "value", 0.01).collect()
    assert {row.row_count for row in rows} == {1_000_000}
    counts = {value: frequency * 100 for value, frequency in frequencies.items()}
    assert_heavy_hitters(
        {row.value: row.approx_count for row in rows}, counts, 1_000_000
    )


def test_distinct_counts_do_not_depend_on_duplicates_or_order(spark):
    sizes = [1, 7, 40, 900, 2000, 5000, 20_000, 300_000]
    df = spark.range(1).select(explode(lit(sizes)).alias("size"))
    df = df.select(
        "size", explode(sequence(lit(1), "size").cast("array<string>")).alias("user")
    )

    def estimate_user_counts(df):
        counts_df = estimate_distinct_counts(
            df, "size", {"users": "user"}, weight=lit(1)
        )
        return dict(counts_df.select("size", "users").collect())

    baseline = estimate_user_counts(df)
    assert baseline == {size: pytest.approx(size, rel=0.03) for size in sizes}
    assert estimate_user_counts(df.union(df).repartition(13)) == baseline
    assert estimate_user_counts(df.sortWithinPartitions(desc("user"))) == baseline


def test_percentiles_on_large_input_with_ties(spark):
    value = when(col("id") % 3 == 0, 0.5).otherwise(F.pow(col("id") / 1_000_000, 3))
    df = spark.range(0, 1_000_000, 1, 5).select(value.alias("value"))
    assert_percentiles(
        estimate_percentiles(df, "value").collect(), df.toArrow()["value"].to_numpy()
    )


@parametrize_data_dirs
def test_hot_join_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = enrichment.approx_hot_join_keys(spark, data_dir).collect()
    _, keys = run_sql(f"{WITH_PARSED_INPUTS} SELECT side, id FROM named_ids", data_dir)
    assert all(row.kept_lines == len(keys) / 2 for row in rows)
    for side in ("job", "school"):
        counts = Counter(key for key_side, key in keys if key_side == side)
        assert_heavy_hitters(
            {row.id: row.approx_lines for row in rows if row.side == side},
            counts,
            len(keys) / 2,
        )


@parametrize_data_dirs
def test_region_users(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    count_exprs = "count(*), count(DISTINCT UserID), count(DISTINCT s_JobId)"
    _, exact = run_sql(
        f"{WITH_PARSED_INPUTS} SELECT regionId, {count_exprs} FROM enriched GROUP BY ALL",
        data_dir,
    )
    assert {
        row[0]: row[1:]
        for row in enrichment.approx_region_users(spark, data_dir).collect()
    } == {
        region: (
            num_rows,
            pytest.approx(num_users, rel=0.05),
            pytest.approx(num_jobs, rel=0.05),
        )
        for region, num_rows, num_users, num_jobs in exact
    }


@parametrize_data_dirs
def test_score_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns, scored_rows = run_sql(streams.LATEST_MODEL_SCORES_SQL, data_dir)
    scores = [row[columns.index("score")] for row in scored_rows]
    assert_percentiles(
        scoring.approx_score_quantiles(spark, data_dir).collect(), scores
    )
