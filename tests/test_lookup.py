"""Tests that the skew-safe left join matches a plain left join and distributes hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, size, spark_partition_id, when

from tabsieve import session
from tabsieve.operators import lookup
from tabsieve.operators.enrichment import ENRICHED_COLUMNS, Enricher
from tabsieve.operators.lookup import (
    HASH_TABLE_SETTING,
    Lookup,
    counted_left_join,
    left_join,
    plan_salting,
)
from tabsieve.session import settings
from tests.helpers import assert_same_rows, get_physical_plan

HOT_KEY = "7"


def table(spark, num_rows, hot_key, num_cold_keys):
    """Build a skewed DataFrame in which every third row has the hot key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(
        (col("id") % num_cold_keys).cast("string")
    )
    return spark.range(num_rows).select(col("id").alias("line_id"), key.alias("key"))


def values(df):
    return df.toDF("value", "id")


def prepare_lookup(lookup_df):
    return Lookup.prepare(lookup_df, "id", on=col("key"))


def plain_left_join(facts, lookup_df):
    return facts.join(lookup_df, facts.key == lookup_df.id, "left").select(
        "line_id", "key", "value"
    )


def get_max_partition_share(joined):
    """Return the fraction of rows in the largest partition of the join output."""
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def test_join_strategy_depends_on_measured_lookup_size(spark):
    facts = table(spark, 100, HOT_KEY, 50)
    base_df = spark.range(10).select(col("id").cast("string"), lit("x").alias("value"))
    lookup_dfs = [
        base_df.withColumn("value", repeat("value", length))
        for length in (1, 1000, 10_000)
    ]
    with settings(spark, {HASH_TABLE_SETTING: "5000"}):
        small, medium, large = (
            get_physical_plan(left_join(facts, prepare_lookup(df))) for df in lookup_dfs
        )
    assert "SortMergeJoin" not in small and "hashpartitioning" not in small
    assert "ShuffledHashJoin" in medium
    assert "SortMergeJoin" in large


def test_executor_heap_limits_broadcast_size_on_cluster(spark, monkeypatch):
    lookup_df = spark.range(100).select(
        col("id").cast("string"), repeat(lit("x"), 2**20).alias("value")
    )
    assert prepare_lookup(lookup_df).is_broadcast
    # Executor memory defaults to 1 GiB.
    monkeypatch.setattr(session, "is_local", lambda _: False)
    assert not prepare_lookup(lookup_df).is_broadcast


@pytest.mark.parametrize("hot_key", ["7", "unknown", None])
def test_join_balances_partitions_with_skewed_facts(spark, many_tasks, hot_key):
    facts = table(spark, 150_000, hot_key, 5000)
    lookup_df = spark.range(4000).select(
        col("id").alias("value"), col("id").cast("string")
    )
    joined = left_join(facts, prepare_lookup(lookup_df)).select(
        "line_id", "key", "value"
    )
    assert Counter(joined.collect()) == Counter(
        plain_left_join(facts, lookup_df).collect()
    )
    assert get_max_partition_share(plain_left_join(facts, lookup_df)) > 0.33
    assert get_max_partition_share(joined) < 0.1


def test_join_balances_partitions_with_skewed_lookup(spark, many_tasks):
    facts = spark.range(1000).select(
        col("id").alias("line_id"), col("id").cast("string").alias("key")
    )
    lookup_df = values(table(spark, 150_000, HOT_KEY, 900))
    joined = left_join(facts, prepare_lookup(lookup_df)).select(
        "line_id", "key", "value"
    )
    assert Counter(joined.collect()) == Counter(
        plain_left_join(facts, lookup_df).collect()
    )
    assert get_max_partition_share(joined) < 0.1


def test_small_batch_does_not_shuffle_large_lookup(spark):
    batch = table(spark, 20, "unknown", 12)
    lookup_df = values(table(spark, 3000, None, 1000))
    with settings(spark, {HASH_TABLE_SETTING: "5000"}):
        full_lookup = prepare_lookup(lookup_df)
        pruned_lookup = full_lookup.narrowed_to(batch)
        assert not full_lookup.is_broadcast and pruned_lookup.is_broadcast
        joined = left_join(batch, pruned_lookup).select("line_id", "key", "value")
        assert_same_rows(joined.collect(), plain_left_join(batch, lookup_df).collect())
        many_rows = table(spark, 30_000, HOT_KEY, 12)
        many_keys = table(spark, 100, HOT_KEY, 100)
        assert (
            full_lookup.narrowed_to(many_rows) is full_lookup
            and full_lookup.narrowed_to(many_keys) is full_lookup
        )


def test_pre_aggregated_join_matches_plain_join_counts(spark, many_tasks):
    facts = table(spark, 3000, None, 50)
    lookup_df = values(table(spark, 60, HOT_KEY, 40))
    joined = counted_left_join(facts, prepare_lookup(lookup_df)).select(
        "key", "value", "line_count"
    )
    assert_same_rows(
        joined.collect(),
        plain_left_join(facts, lookup_df).groupBy("key", "value").count().collect(),
    )


def test_salting_replicates_only_hot_keys(spark, many_tasks):
    lookup_df = spark.range(4000).select(col("id").cast("string"))
    (salting,) = plan_salting(
        table(spark, 150_000, HOT_KEY, 5000), [prepare_lookup(lookup_df)]
    )
    assert [
        row.id for row in salting.salt_lookup().filter(size("salts") > 1).collect()
    ] == ["7"]


@pytest.fixture
def finest_grids(monkeypatch, many_tasks):
    """Salt keys so finely that small inputs leave many cells of the salt grid empty."""
    monkeypatch.setattr(lookup, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(lookup, "_MIN_SAMPLED_ROWS_PER_PART", 1)


def test_hot_key_on_both_sides_produces_each_pair_once(spark, finest_grids):
    facts = table(spark, 300, HOT_KEY, 40)
    lookup_df = values(table(spark, 60, HOT_KEY, 20))
    joined = left_join(facts, prepare_lookup(lookup_df)).select(
        "line_id", "key", "value"
    )
    assert_same_rows(joined.collect(), plain_left_join(facts, lookup_df).collect())


def test_salted_dataframe_and_sql_enrichment_match_plain_joins(spark, finest_grids):
    actions = table(spark, 120, HOT_KEY, 40).select(
        "line_id",
        (col("line_id") % 2).cast("string").alias("bg"),
        col("line_id").cast("string").alias("UserID"),
        col("key").alias("s_JobId"),
        (col("line_id") % 11).cast("string").alias("s_SchoolId"),
        lit("view").alias("action"),
    )
    postings = table(spark, 30, HOT_KEY, 20).toDF("regionId", "JobId")
    schools = (
        table(spark, 20, HOT_KEY, 5)
        .toDF("region_code", "id")
        .withColumn("city_code", lit("020101"))
    )
    expected = (
        actions.filter("bg = '0'")
        .join(postings, col("s_JobId") == col("JobId"), "left")
        .join(schools, col("s_SchoolId") == col("id"), "left")
        .select(*ENRICHED_COLUMNS)
        .collect()
    )
    enricher = Enricher.prepare(postings, schools)
    assert_same_rows(
        enricher.enrich(actions.filter("bg = '0'")).select(*ENRICHED_COLUMNS).collect(),
        expected,
    )
    assert_same_rows(enricher.enrich_with_sql(actions).collect(), expected)


@pytest.mark.parametrize(
    "form", [Enricher.enrich, Enricher.enrich_with_sql], ids=["dataframe", "sql"]
)
def test_school_join_handles_skew_from_job_join_fanout(spark, many_tasks, form):
    id_exprs = [f"string(id) AS {name}" for name in ("UserID", "s_JobId", "s_SchoolId")]
    actions = spark.range(900).selectExpr(
        "id AS line_id", "'0' AS bg", *id_exprs, "'view' AS action"
    )
    postings = table(spark, 150_000, HOT_KEY, 900).toDF("regionId", "JobId")
    schools = spark.range(900).selectExpr(
        "string(id) AS id", "'201' AS region_code", "'020101' AS city_code"
    )
    enriched = form(Enricher.prepare(postings, schools), actions)
    assert (
        enriched.filter("region_code = '201' AND regionId IS NOT NULL").count()
        == 150_000
    )
    assert get_max_partition_share(enriched) < 0.1
