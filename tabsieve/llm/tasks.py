"""Running Arrow and NumPy code in Spark tasks, a few megabytes of rows at a time.

The working arrays of a step are many times as large as its input, so whole Arrow batches would be too much.
Unless the session has chosen a size for those batches, it is set to that of a chunk.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from tabsieve.llm.ragged import slice_by_size

CHUNK_SIZE = 2 * 2**20

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def sanitise_text(column: str) -> Column:
    """A text column as the operators see it: null is empty, and bytes that are not UTF-8 are U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def map_chunks_to_column(
    step: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    chunk_size: int = CHUNK_SIZE
) -> Column:
    """A column computed by ``step``, which takes one Arrow array for each of the columns."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch.flatten(), chunk_size):
                yield step(*chunk)

    apply.__name__ = step.__name__
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, result_type)(struct(*columns))


def map_chunks_to_rows(
    rows: DataFrame,
    step: Callable[..., dict],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """The rows whose columns ``step`` makes from the columns of each chunk."""

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_size):
                yield pa.record_batch(step(*chunk))

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def aggregate_counts(
    rows: DataFrame,
    add_to: Callable[..., None],
    cells: int,
    chunk_size: int = CHUNK_SIZE,
) -> np.ndarray:
    """A table of a fixed number of counters, after ``add_to(table, *columns)`` has seen all rows.

    Each task fills its own table and Spark adds those up, so at most ``cells`` rows are collected.
    """

    def count(batches: Batches) -> Batches:
        own = np.zeros(cells, np.int64)
        for batch in batches:
            for chunk in _iter_chunks(batch.columns, chunk_size):
                add_to(own, *chunk)
        used = np.flatnonzero(own)
        yield pa.record_batch({"cell": used, "uses": own[used]})

    _limit_arrow_batch_size(rows.sparkSession)
    sums = (
        rows.mapInArrow(count, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    table = np.zeros(cells, np.int64)
    table[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    return table


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """An executor holds several copies of a batch outside its heap, and by default a batch may have 64 MiB."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, CHUNK_SIZE)


def _iter_chunks(columns: list[pa.Array], chunk_size: int) -> Iterator[list[pa.Array]]:
    """Whole rows, so a row that is larger than a chunk makes its chunk larger."""
    columns = [
        column.cast(pa.string()) if pa.types.is_large_string(column.type) else column
        for column in columns
    ]
    for portion in slice_by_size(sum(map(_sizes, columns)), chunk_size):
        yield [column[portion] for column in columns]


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_string(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)
