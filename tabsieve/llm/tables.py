"""Helpers for materialising and joining tables whose size and skew are not known in advance."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tabsieve.operators.lookup import get_broadcast_threshold, estimate_row_bytes
from tabsieve.sources.results import write_parquet
from tabsieve.sources.scratch import scratch_folder

_MAX_HOT_KEYS = 10_000
_MAX_HOT_BYTES = 16 * 2**20


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write a DataFrame to shared scratch storage as Parquet, so that it survives executor loss."""
    return write_parquet(df, scratch_folder(df.sparkSession, purpose))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if its measured size is within the broadcast threshold."""
    size_bytes, _ = _measure_size_bytes(df)
    return (
        broadcast(df) if size_bytes <= get_broadcast_threshold(df.sparkSession) else df
    )


def deduplicate_rows(df: DataFrame, digest: str) -> DataFrame:
    """Deduplicate a materialised table of wide rows, where the ``digest`` column is a hash of the other columns.

    Digests are counted first, so only rows that share one are shuffled and compared in full. Falls back to a full
    ``distinct`` if there are too many duplicate digests to broadcast.
    """
    duplicate_digests = materialise(
        df.groupBy(digest).count().filter("count > 1").select(digest), "repeated"
    )
    size_bytes, _ = _measure_size_bytes(duplicate_digests)
    if size_bytes == 0:
        return df
    if size_bytes > get_broadcast_threshold(df.sparkSession):
        return materialise(df.distinct(), "distinct")
    deduplicated_df = materialise(
        df.join(broadcast(duplicate_digests), digest, "semi").distinct(), "distinct"
    )
    return (
        df.join(broadcast(duplicate_digests), digest, "anti")
        .unionByName(deduplicated_df)
        .select(df.columns)
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    frequency_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, where ``frequency_col`` counts the rows that reference each key.

    A small lookup table is broadcast in full. Otherwise only the hot keys are broadcast, up to 10,000 rows and
    16 MiB. This limits skew: rows with hot keys avoid the shuffle, and every shuffled key is rarer than any hot key.
    """
    size_bytes, max_row_bytes = _measure_size_bytes(lookup_df)
    if size_bytes <= get_broadcast_threshold(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)
    hot_keys_df = broadcast(
        get_top_rows_by_weight(
            lookup_df,
            col(frequency_col),
            min(_MAX_HOT_KEYS, _MAX_HOT_BYTES // max_row_bytes),
        )
    )
    return df.join(hot_keys_df, key).unionByName(
        df.join(hot_keys_df, key, "anti").join(lookup_df, key, how)
    )


def get_top_rows_by_weight(df: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialised table with the highest integer weights.

    Tied rows are all excluded if they would exceed the limit. The cutoff is computed from the distinct weights,
    because sorting the rows would send ``limit`` rows from every task to a single task.
    """
    weight_counts = (
        df.groupBy(weight.alias("weight"))
        .count()
        .orderBy(desc("weight"))
        .limit(limit + 1)
        .collect()
    )
    for row, cumulative_count in zip(
        weight_counts, accumulate(row["count"] for row in weight_counts)
    ):
        if cumulative_count > limit:
            return df.filter(weight > row.weight)
    return df


def _measure_size_bytes(df: DataFrame) -> tuple[int, int]:
    """Return the estimated total size and largest row size, in bytes."""
    total_bytes, max_row_bytes = (
        df.select(estimate_row_bytes(df).alias("bytes"))
        .agg(F.sum("bytes"), F.max("bytes"))
        .first()
    )
    return total_bytes or 0, max_row_bytes or 1
