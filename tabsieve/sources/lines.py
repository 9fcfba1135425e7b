"""Raw lines, from text files or from a Parquet table that holds one line per row.

Either way a reader gives ``line_id`` and ``line``, plus ``arrived_at`` for the action log. Lines of text also
say in which ``file`` they stand and at which ``line_number``, and they arrived when that file was last written.
"""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tabsieve.session import get_setting_bytes
from tabsieve.sources.files import get_file_size
from tabsieve.sources.scratch import checkpoint_eagerly

LINE_SCHEMA = StructType().add("line_id", LongType()).add("line", StringType())
LOG_SCHEMA = StructType(list(LINE_SCHEMA)).add("arrived_at", TimestampType())

TEXT_ORIGIN_COLUMNS = ("file", "line_number")

_MIN_BYTES_PER_TASK = 400_000
_SAMPLE_LINES_PER_CORE = 10_000

# By default, a file stream silently skips files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"

# Spark divides a micro-batch into one split per core, up to 128 MiB each. Compressed input is several times larger
# when cached, and a task reads back a whole split. Cap the split size so that larger batches get more splits instead.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_STREAM_SPLIT_BYTES = 16 * 2**20


def is_parquet_path(path: str) -> bool:
    """Return whether the path ends in ``.parquet``. Any other path is treated as a text file, directory or glob."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, path: str, schema: StructType = LINE_SCHEMA
) -> DataFrame:
    """Read lines from Parquet or from plain or compressed text. Blank lines are kept and quotes are not parsed."""
    if is_parquet_path(path):
        return spark.read.schema(schema).parquet(path)
    return numbered(
        _with_fixed_splits(_with_file_metadata(spark.read.text(path), schema))
    )


def read_lines_without_stable_ids(
    spark: SparkSession, path: str, schema: StructType = LINE_SCHEMA
) -> DataFrame:
    """Read lines like ``read_lines``, for jobs that use ``line_id`` only as a partitioning key.

    For text input, this skips the counting pass and lets a filter on ``arrived_at`` prune whole files.
    """
    if is_parquet_path(path):
        return read_lines(spark, path, schema)
    lines = _with_file_metadata(spark.read.text(path), schema)
    # Use a hash because a sequential ID would block predicate pushdown to the scan.
    return lines.withColumn("line_id", xxhash64("line", "file", "split")).select(
        schema.names
    )


def numbered(lines: DataFrame, ids_after: int = 0) -> DataFrame:
    """Assign text lines a 1-based ``line_number`` per file and a global ``line_id`` in file path order.

    This takes one pass to count the lines in each split, and the numbering is independent of split boundaries.
    The input row order must be deterministic. Lines from a Parquet table are returned unchanged.
    """
    if "split" not in lines.columns:
        return lines
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    splits_df = indexed_df.groupBy("file", "split").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    windows = {
        "line_id": Window.orderBy("file", "split"),
        "line_number": Window.partitionBy("file").orderBy("split"),
    }
    last_index = col("first") + col("lines") - 1
    offsets = [
        (F.sum("lines").over(window) - last_index).alias(name)
        for name, window in windows.items()
    ]
    # Safe to broadcast: with one row per split, this is no larger than the split list used to plan the scan.
    offsets_df = broadcast(
        checkpoint_eagerly(
            splits_df.select("file", "split", struct(offsets).alias("shift"))
        )
    )
    id_exprs = {name: col("place") + col("shift")[name] for name in windows}
    id_exprs["line_id"] += ids_after
    columns = [name for name in lines.columns if name != "split"]
    return (
        indexed_df.join(offsets_df, ["file", "split"], "left")
        .withColumns(id_exprs)
        .select(*columns, "line_number")
    )


def origin(lines: DataFrame) -> list[str]:
    """Return the provenance columns that locate a line in its text file, or an empty list for Parquet input."""
    return [name for name in TEXT_ORIGIN_COLUMNS if name in lines.columns]


def repartition_if_needed(lines: DataFrame) -> DataFrame:
    """Repartition input with too few partitions, such as one large gzip file, before expensive processing.

    The shuffle is skipped if the input already uses most cores or is too small to benefit.
    """
    spark = lines.sparkSession
    num_partitions = max(1, lines.rdd.getNumPartitions())
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * num_partitions > num_cores:
        return lines
    if files := lines.inputFiles():
        size_bytes = sum(get_file_size(spark, unquote(uri)) for uri in files)
    else:
        size_bytes = (
            lines.limit(num_cores * _SAMPLE_LINES_PER_CORE)
            .agg(F.sum(octet_length("line")))
            .first()[0]
            or 0
        )
    target_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        lines.repartition(target_partitions, "line_id")
        if target_partitions >= 2 * num_partitions
        else lines
    )


def stream_lines(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read lines like ``read_lines``, streaming new files as they arrive. Apply ``numbered`` to text per batch."""
    reader = _clone_session_with_small_splits(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if is_parquet_path(path):
        # The file source requires a directory or a glob. Use a glob because the table may be a single file.
        parent, slash, name = path.rstrip("/").rpartition("/")
        return _rebind_to_session(
            spark, reader.schema(schema).parquet(f"{parent}{slash}{{{name}}}")
        )
    return _rebind_to_session(spark, _with_file_metadata(reader.text(path), schema))


def _clone_session_with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session and cap its split size.

    A file source reads the split size from its session on every micro-batch, so a temporary override is not enough.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        _SPLIT_SETTING,
        str(min(get_setting_bytes(spark, _SPLIT_SETTING), _MAX_STREAM_SPLIT_BYTES)),
    )
    return cloned_session


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark``, so that its streaming queries are listed and monitored there."""
    view_name = f"lines_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _with_file_metadata(text: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns plus the source ``file`` and ``split`` byte offset, leaving ``line_id`` null."""
    column_exprs = {
        "line_id": "bigint(NULL)",
        "line": "value",
        "arrived_at": "_metadata.file_modification_time",
    }
    select_exprs = (f"{column_exprs[name]} AS {name}" for name in schema.names)
    return text.selectExpr(
        *select_exprs,
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the scan's file splits without copying the data.

    Otherwise, each query would recompute the splits based on the cores available at that time.
    """
    spark, jdf = df.sparkSession, df._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)
