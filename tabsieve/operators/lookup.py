"""Skew-tolerant left joins from a large fact table to lookup tables of any size.

Each lookup table is measured first and broadcast only if it is small. Otherwise both sides are shuffled on the
join key and a salt. A hot key's salts form a grid: facts are hashed to grid rows and lookup rows to grid columns.
Each fact is replicated across its grid row and each lookup row across its grid column, so every pair joins
exactly once and tasks stay roughly balanced whichever side is skewed.

Non-skewed keys have a single salt and are not replicated. Rows produced by fan-out in one join are salted
independently in the next and counted individually when sizing its grids. Sampling only determines grid sizes;
it does not affect the join result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tabsieve.concurrency import run_concurrently
from tabsieve.functions.chance import stable_random
from tabsieve.functions.scores import total
from tabsieve.operators.frames import union_with_source
from tabsieve.session import get_min_heap_bytes
from tabsieve.sources.scratch import cached, checkpoint_eagerly

# Session config key for the maximum size of a join hash table. If unset, the limit is derived from the heap size.
HASH_TABLE_SETTING = "spark.tabsieve.hashTableBytes"
_HEAP_FRACTION = 1 / 16
_MAX_BROADCAST_BYTES = 512 * 2**20
_MAX_BYTES_PER_TASK = 64 * 2**20

# Hash table overhead per row and per value, excluding the string data itself.
_ROW_BYTES = 96
_VALUE_BYTES = 16

# Hot keys are detected by sampling. Buckets are smaller than tasks because several may hash to the same task.
_SAMPLE_SHARE = 0.01
_BUCKETS_PER_TASK = 4
_MIN_SAMPLED_ROWS_PER_PART = 20

# A lookup key sampled at least this many times causes enough fan-out to affect downstream joins.
_MIN_SAMPLED_COPIES = 3

# Maximum ratio of fact rows to lookup rows for a batch to be considered small.
_SMALL_BATCH_RATIO = 0.2


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialized and measured once, then reused across joins.

    Its ``key`` column is joined to ``on``, an expression over the fact table.
    """

    rows: DataFrame
    key: str
    on: Column
    row_count: int
    strategy: str

    @classmethod
    def prepare(cls, df: DataFrame, key: str, on: Column) -> Self:
        """Checkpoint rows with non-null keys to shared storage and choose a join strategy based on their size."""
        df = checkpoint_eagerly(df.filter(isnotnull(key)))
        row_count, size = df.agg(count("*"), total(estimate_row_bytes(df))).first()
        return cls(df, key, on, row_count, _choose_join_strategy(df.sparkSession, size))

    @property
    def is_broadcast(self) -> bool:
        return self.strategy == "broadcast"

    def narrowed_to(self, facts: DataFrame) -> Self:
        """Prune the lookup to the keys in ``facts`` if the batch is much smaller than the lookup.

        The large table is then scanned instead of shuffled. The join result is unchanged.
        """
        if (
            self.is_broadcast
            or _sample_by_id(facts, "line_id").count()
            > _SMALL_BATCH_RATIO * _SAMPLE_SHARE * self.row_count
        ):
            return self
        batch_keys = self.prepare(
            facts.select(self.on.alias(self.key)).distinct(), self.key, self.on
        )
        if not batch_keys.is_broadcast:
            return self
        return self.prepare(
            self.rows.join(broadcast(batch_keys.rows), self.key, "semi"),
            self.key,
            self.on,
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcast joins."""
    return (
        -1
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
        else _get_hash_table_limit(spark)
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a hash table, in bytes."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return octet_length(row_text) + (_ROW_BYTES + _VALUE_BYTES * len(df.columns))


def _get_hash_table_limit(spark: SparkSession) -> int:
    default_limit = min(
        _MAX_BROADCAST_BYTES, _HEAP_FRACTION * get_min_heap_bytes(spark)
    )
    return int(spark.conf.get(HASH_TABLE_SETTING, None) or default_limit)


def _choose_join_strategy(spark: SparkSession, size: int) -> str:
    """Return the hint for the cheapest join that stays within the hash table limit for a lookup of ``size`` bytes."""
    if size <= get_broadcast_threshold(spark):
        return "broadcast"
    fits_in_task = size / _get_shuffle_partitions(spark) <= min(
        _get_hash_table_limit(spark), _MAX_BYTES_PER_TASK
    )
    return "shuffle_hash" if fits_in_task else "merge"


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fact_salts_sql(grid: str, key: str, identity: str) -> str:
    """Return a SQL expression for a fact's salts: the grid row selected by hashing ``identity``."""
    first_salt = f"pmod(hash({identity}), {grid}.fact_parts) * {grid}.lookup_parts"
    # Null keys never match, so their rows can be spread across any partitions.
    single_salt = f"array(if({key} IS NULL, hash({identity}), 0))"
    return f"if({grid} IS NULL, {single_salt}, sequence({first_salt}, {first_salt} + {grid}.lookup_parts - 1))"


@dataclass(frozen=True)
class SaltingPlan:
    """Salting plan for one lookup join. ``hot_keys`` holds each grid's ``fact_parts`` and ``lookup_parts``."""

    lookup: Lookup
    hot_keys: DataFrame | None = None

    def with_grid(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add each row's salt grid dimensions as the struct column ``name``, which is null for non-skewed keys."""
        if self.hot_keys is None:
            return df.withColumn(
                name, lit(None).cast("struct<fact_parts: bigint, lookup_parts: bigint>")
            )
        # Safe to broadcast: the number of join tasks bounds the number of hot keys; see _build_salting_plan.
        grids = broadcast(
            self.hot_keys.select(
                "hot_key", struct("fact_parts", "lookup_parts").alias(name)
            )
        )
        return df.join(grids, key == col("hot_key"), "left").drop("hot_key")

    def salt_lookup(self) -> DataFrame:
        """Return the lookup rows with a ``salts`` array and a ``row_id``, without replicating them yet."""
        first_salt = "pmod(hash(row_id), grid.lookup_parts)"
        max_salt = "grid.fact_parts * grid.lookup_parts - 1"
        salts = expr(
            f"if(grid IS NULL, array(0), sequence({first_salt}, {max_salt}, grid.lookup_parts))"
        )
        lookup_with_grid = self.with_grid(
            _with_row_ids(self.lookup), col(self.lookup.key), "grid"
        )
        return (
            lookup_with_grid.withColumn("salts", salts)
            .drop("grid")
            .hint(self.lookup.strategy)
        )

    def left_join(self, facts: DataFrame) -> DataFrame:
        """Left join ``facts``, salting by their required ``identity`` column. Each output row gets a new identity."""
        key = col(self.lookup.key)
        left = self.with_grid(
            facts.withColumn("fact_key", self.lookup.on), col("fact_key"), "grid"
        ).selectExpr(
            "*",
            "coalesce(grid.lookup_parts > 1, false) AS is_copy",
            f"explode_outer({fact_salts_sql('grid', 'fact_key', 'identity')}) AS fact_salt",
        )
        right = self.salt_lookup().selectExpr("*", "explode_outer(salts) AS salt")
        joined = left.join(
            right, (self.lookup.on == key) & (col("fact_salt") == col("salt")), "left"
        )
        lookup_cols = [
            name for name in self.lookup.rows.columns if name != self.lookup.key
        ]
        # Facts are replicated only if their key exists in the lookup, so unmatched replicas are safe to drop.
        filtered = joined.filter(key.isNotNull() | ~col("is_copy"))
        return filtered.withColumn("identity", F.hash("identity", "row_id")).select(
            *facts.columns, *lookup_cols
        )


def left_join(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left join ``facts`` to each lookup, adding its non-key columns.

    Standard left join semantics apply: duplicate keys fan out, and a null or unmatched key yields one row with
    nulls. ``facts`` must have a ``line_id`` so that even identical rows can be spread across partitions.
    """
    return _join_all(facts, plan_salting(facts, lookups))


def counted_left_join(facts: DataFrame, *lookups: Lookup) -> DataFrame:
    """Like ``left_join``, for callers that only need counts: each row represents ``line_count`` facts.

    If the join requires a shuffle, facts that differ only in ``line_id`` are pre-aggregated.
    """
    if all(lookup.is_broadcast for lookup in lookups):
        fact_counts = facts.withColumn("line_count", lit(1).cast("bigint"))
    else:
        grouped = facts.groupBy([name for name in facts.columns if name != "line_id"])
        fact_counts = grouped.agg(
            F.min("line_id").alias("line_id"), count("*").alias("line_count")
        )
    # Plan from the original facts; sampling the aggregated rows would run the full aggregation twice.
    return _join_all(fact_counts, plan_salting(facts, lookups))


def _join_all(facts: DataFrame, plans: Sequence[SaltingPlan]) -> DataFrame:
    facts = facts.withColumn("identity", F.hash("line_id"))
    # Run broadcast joins last to avoid shuffling the rows and columns they add.
    for plan in sorted(plans, key=lambda plan: plan.lookup.is_broadcast):
        lookup = plan.lookup
        if lookup.is_broadcast:
            facts = facts.join(
                broadcast(lookup.rows), lookup.on == col(lookup.key), "left"
            ).drop(lookup.key)
        else:
            facts = plan.left_join(facts)
    return facts.drop("identity")


def plan_salting(facts: DataFrame, lookups: Sequence[Lookup]) -> list[SaltingPlan]:
    """Build a salting plan for each lookup, assuming the given join order. Broadcast joins need no salt grids."""
    if all(lookup.is_broadcast for lookup in lookups):
        return [SaltingPlan(lookup) for lookup in lookups]

    join_keys = [lookup.on.alias(f"key{index}") for index, lookup in enumerate(lookups)]
    with cached(_sample_by_id(facts, "line_id").select(join_keys)) as sample:
        sample_count = sample.count()

        def build_plan(index: int, lookup: Lookup) -> SaltingPlan:
            if lookup.is_broadcast:
                return SaltingPlan(lookup)
            weights = sample.select(f"key{index}", lit(1))
            total_weight = sample_count
            for upstream_lookup in lookups[:index]:
                if (
                    fanout := _estimate_fanout_weights(
                        facts, upstream_lookup, lookup.on
                    )
                ) is not None:
                    weights = weights.union(fanout)
                    total_weight = total_weight + fanout.agg(total("weight")).first()[0]
            return _build_salting_plan(lookup, weights, total_weight)

        return run_concurrently(
            facts.sparkSession,
            *(partial(build_plan, *pair) for pair in enumerate(lookups)),
        )


def _estimate_fanout_weights(
    facts: DataFrame, lookup: Lookup, downstream_key: Column
) -> DataFrame | None:
    """Estimate fan-out from the lookup's most duplicated keys, as a ``weight`` in sampled rows per downstream key.

    A single fact can fan out to many rows, so this scans all facts. If no key is heavily duplicated, it skips
    the scan and returns None.
    """
    key_counts = (
        _sample_by_id(_with_row_ids(lookup), "row_id")
        .groupBy(col(lookup.key).alias("repeated_key"))
        .count()
    )
    duplicate_keys = key_counts.filter(col("count") >= _MIN_SAMPLED_COPIES)
    if duplicate_keys.isEmpty():
        return None
    num_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(facts.sparkSession)
    top_keys = broadcast(duplicate_keys.orderBy(desc("count")).limit(num_buckets))
    matched_facts = facts.select(
        lookup.on.alias("repeated_key"), downstream_key.alias("key")
    ).join(top_keys, "repeated_key")
    return checkpoint_eagerly(
        matched_facts.groupBy("key").agg(F.sum("count").alias("weight"))
    )


def _build_salting_plan(
    lookup: Lookup, fact_weights: DataFrame, total_fact_weight: int
) -> SaltingPlan:
    """Size the salt grids by dividing each side's sample into equal buckets, a few per task.

    A key is hot if it needs more than one bucket, so neither side can have more hot keys than buckets,
    regardless of table size.
    """
    num_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(fact_weights.sparkSession)

    def count_buckets(side: str, total_weight: float) -> Column:
        key_weight = total(when(col("side") == side, col("weight")))
        required_buckets = ceil(
            key_weight / max(total_weight / num_buckets, _MIN_SAMPLED_ROWS_PER_PART)
        )
        return greatest(required_buckets, lit(1)).alias(f"{side}_parts")

    side_weights = {
        "fact": fact_weights,
        "lookup": _sample_by_id(_with_row_ids(lookup), "row_id").select(
            lookup.key, lit(1)
        ),
    }
    grids = (
        union_with_source(
            {
                side: weights.toDF("hot_key", "weight")
                for side, weights in side_weights.items()
            },
            "side",
        )
        .groupBy("hot_key")
        .agg(
            count_buckets("fact", total_fact_weight),
            count_buckets("lookup", lookup.row_count * _SAMPLE_SHARE),
        )
    )
    return SaltingPlan(
        lookup, checkpoint_eagerly(grids.filter("fact_parts * lookup_parts > 1"))
    )


def _sample_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Sample deterministically with a filter on the ID, which Spark pushes down ahead of line parsing."""
    return df.filter(stable_random(col(id_col), "sample") < _SAMPLE_SHARE)


def _with_row_ids(lookup: Lookup) -> DataFrame:
    """Add a ``row_id``. The checkpoint fixes the row order, so IDs are stable across task retries."""
    return lookup.rows.withColumn("row_id", monotonically_increasing_id())
