"""DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tabsieve.functions.chance import stable_random


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that expands each input row into ``rows``, whose values are columns or literals."""
    structs = [
        struct([lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from literals, such as model weights. Reading it requires no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def create_typed_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Like ``create_literal_df``, with an explicit schema. ``rows`` may be empty, and missing values become null."""
    struct_type = StructType.fromDDL(schema)
    structs = array(
        [struct([lit(row.get(name)) for name in struct_type.names]) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(ArrayType(struct_type)))
    )


def bounded_sample(
    df: DataFrame, row_id: Column, limit: int, row_count: int
) -> DataFrame:
    """Sample at most ``limit`` of the ``row_count`` rows, selected and ordered by a hash of ``row_id``."""
    random_value = stable_random(row_id, "bounded sample")
    # Without the prefilter, every task would send its top ``limit`` rows to the final merge task.
    return (
        df.filter(random_value * row_count < 2 * limit)
        .orderBy(random_value)
        .limit(limit)
    )


def pad_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Append one null-padded row per group so that empty groups still appear in aggregations."""
    return df.unionByName(groups, allowMissingColumns=True)


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables by column name, prepending ``source_col`` with the name of each row's source table.

    Missing columns are filled with nulls.
    """
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def transform_per_source(
    inputs: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each input and union the results, with the input's name as ``source``."""
    return union_with_source(
        {name: transform(df) for name, df in inputs.items()}, "source"
    )
