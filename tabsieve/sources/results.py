"""Readers and writers for result directories in Parquet, CSV and TSV format.

Every writer overwrites any output from a previous run, whether complete or partial.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit
from pyspark.sql.types import StructType

from tabsieve.functions.fields import TAB, evaluate_once, split_fields

# RFC 4180 CSV, preserving leading and trailing whitespace. A null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without this option, the reader drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return the written table, so that downstream steps do not recompute the rows."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def clear_result(spark: SparkSession, path: str) -> None:
    """Clear a result directory. Unlike writing an empty result, this leaves no header or ``_SUCCESS`` marker."""
    writer = (
        spark.range(0)
        .withColumn("value", lit(""))
        .write.mode("overwrite")
        .partitionBy("id")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header, preserving surrounding whitespace and distinguishing nulls from empty strings."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False
) -> DataFrame:
    """Read the output of ``write_csv``, failing if the header does not match the schema.

    Set ``line_breaks`` to allow multiline values. Each file is then unsplittable and read by a single task.
    """
    # By default, "" is read as null. A null sentinel that no field can contain keeps empty strings distinct.
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\t\0",
        "multiLine": line_breaks,
        "enforceSchema": False,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def write_tsv(rows: DataFrame, path: str) -> None:
    """Write tab-separated text without a header or quoting; doubles keep their full precision."""
    fields = [coalesce(col(name).cast("string"), lit("")) for name in rows.columns]
    rows.select(concat_ws(TAB, *fields)).write.mode("overwrite").text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_tsv``. Fields that are missing or cannot be cast to their type become null."""
    fields_df = spark.read.text(path).select(
        evaluate_once(split_fields(col("value"))).alias("fields")
    )
    return fields_df.select(
        [
            get("fields", index).try_cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )
