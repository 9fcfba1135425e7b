import os

import pytest
from pyspark.sql import SparkSession

from tabsieve.session import settings
from tests import odd_rows
from tests.helpers import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # Tests are too short to benefit from the C2 JIT compiler, and many reuse the same generated code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the plans used for production-sized lookup tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every written or checkpointed DataFrame, since reading it back loses the lineage."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    return plans


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def no_lines_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("no_lines"), saved_models=odd_rows.SAVED_MODELS
    )


@pytest.fixture(scope="session")
def no_models_dir(tmp_path_factory):
    invalid_models = [(1, [1.0, 2.0], 0.0, None)]
    return write_tables(
        tmp_path_factory.mktemp("no_models"),
        **{**odd_rows.TABLES, "saved_models": invalid_models}
    )
