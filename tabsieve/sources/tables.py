"""Readers for the Parquet inputs and the data directory that holds all six tables under their standard names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabsieve.sources.lines import read_lines

SCHOOL_COLUMNS = ("id", "user_id", "city_code", "region_code")
SAVED_MODEL_SCHEMA = (
    "model_id bigint, weights array<double>, intercept double, threshold double"
)


def read_schools(spark: SparkSession, path: str) -> DataFrame:
    """Read the school records, using the column types from the Parquet schema."""
    return spark.read.parquet(path).select(*SCHOOL_COLUMNS)


def read_saved_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved logistic models, one per row. A higher ``model_id`` means a newer model."""
    return spark.read.schema(SAVED_MODEL_SCHEMA).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A data directory in which each table is a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        return [self.path(table) for table in tables]

    def lines(self, table: str) -> DataFrame:
        return read_lines(self.spark, self.path(table))

    def named_lines(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.lines(table) for table in tables}

    def schools(self) -> DataFrame:
        return read_schools(self.spark, self.path("schools"))

    def saved_models(self) -> DataFrame:
        return read_saved_models(self.spark, self.path("saved_models"))
