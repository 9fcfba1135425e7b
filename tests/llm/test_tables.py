"""Tests for the size-limited broadcasts used in the corpus operators' joins."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, repeat, spark_partition_id

from tabsieve.llm import tables
from tabsieve.llm.tables import (
    broadcast_if_small,
    deduplicate_rows,
    get_top_rows_by_weight,
    look_up,
)
from tabsieve.operators.lookup import HASH_TABLE_SETTING
from tabsieve.session import settings


def test_top_rows_by_weight_excludes_ties_at_cutoff(spark):
    weights_df = spark.range(1).select(explode(lit([9, 5, 5, 1])).alias("weight"))
    row_counts = [
        get_top_rows_by_weight(weights_df, col("weight"), limit).count()
        for limit in range(6)
    ]
    assert row_counts == [0, 1, 1, 3, 4, 4]


def test_broadcasts_only_tables_within_size_limit(spark):
    small_df, large_df = (
        spark.range(10).withColumn("text", repeat(lit("x"), length))
        for length in (1, 1000)
    )
    with settings(spark, {HASH_TABLE_SETTING: "5000"}):
        assert (
            broadcast_if_small(small_df) is not small_df
            and broadcast_if_small(large_df) is large_df
        )


@pytest.mark.parametrize("limit", ["1", "5000"])
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 1), (None, 2)],
        [*[("a", 1)] * 50, ("same hash", 1), (None, 2), (None, 2), ("", 2), ("b", 3)],
    ],
    ids=["empty", "unique", "repeated"],
)
def test_deduplication_is_exact_despite_hash_collisions(spark, rows, limit):
    texts_df = tables.materialise(
        spark.createDataFrame(rows, "text string, digest long"), "texts"
    )
    with settings(spark, {HASH_TABLE_SETTING: limit}):
        assert Counter(deduplicate_rows(texts_df, "digest").collect()) == Counter(
            set(rows)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_does_not_shuffle_hot_key_rows(spark, no_broadcasts, monkeypatch, how):
    monkeypatch.setattr(tables, "_MAX_HOT_KEYS", 3)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 1000) AS key"
    )
    lookup_df = skewed_df.filter("key < 900").groupBy("key").count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            look_up(skewed_df, lookup_df, "key", "count", how)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 30_000 / 8
