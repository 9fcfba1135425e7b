"""Training data preparation for iterative algorithms."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tabsieve.operators.features import FeatureLayout, feature_records
from tabsieve.sources.lines import repartition_if_needed
from tabsieve.sources.scratch import cached

# Each pass does little work per row, so scheduling overhead would dominate with one task per input split.
_TASKS_PER_CORE = 2
_MAX_LINES_PER_TASK = 10_000_000


@contextmanager
def training_set(lines: DataFrame, layout: FeatureLayout) -> Iterator[DataFrame]:
    """Yield the records that match the layout, parsed once and cached until the context exits."""
    target_partitions = (
        _TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    with cached(
        feature_records(repartition_if_needed(lines), layout).drop("uid")
    ) as records:
        if lines.rdd.getNumPartitions() <= target_partitions:
            yield records
        else:
            yield records.coalesce(
                max(target_partitions, math.ceil(records.count() / _MAX_LINES_PER_TASK))
            )
