"""SparkSession setup for the CLI, and helpers for inspecting and configuring any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Clean up this run's checkpoints once they are no longer referenced. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions, which can be oversized even without a single hot key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Also the minimum split size. Parsing costs far more than reading, so even small files benefit from parallelism.
    "spark.sql.files.openCostInBytes": "1m",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder configured with ``SESSION_SETTINGS``.

    Master, memory and the checkpoint directory are left to ``spark-submit`` and the cluster defaults.
    """
    return SparkSession.builder.appName(f"tabsieve {name}").config(map=SESSION_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as '128m', in bytes."""
    return spark.sparkContext._jvm.org.apache.spark.SparkConf(False).getSizeAsBytes(
        name, spark.conf.get(name)
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to 1 MiB, unless the session already sets a limit.

    Large rows fill Spark's default 64 MiB batches, which are copied repeatedly as they grow while Python sits idle.
    """
    return settings(
        spark,
        (
            {}
            if spark.conf.get(ARROW_BATCH_SETTING, None)
            else {ARROW_BATCH_SETTING: "1m"}
        ),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes in bytes, since a broadcast must fit in both."""
    sc = spark.sparkContext
    driver_heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(spark)
        else min(driver_heap, sc._jsc.sc().executorMemory() * 2**20)
    )
