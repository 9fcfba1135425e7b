"""Compute quantile bin edges for each feature from a histogram of all its values.

Values are counted in log-scale cells, so the result is independent of row order and needs no sampling, and the
number of cells is bounded by the range of a double. Any cell holding more values than the target bin size is
recounted at a finer resolution, as happens when a feature is tightly clustered around a large value.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    lit,
    log2,
    posexplode,
    sign,
)

from tabsieve.models.forest import build_bin_edges

_CELLS_PER_DOUBLING = 128


def compute_quantile_edges(
    records: DataFrame, features: Sequence[str], bins: int
) -> np.ndarray:
    """Return edges that divide each feature's non-missing values into approximately equal-frequency bins."""
    values = records.select(
        posexplode(array(*features)).alias("feature", "value")
    ).where("value <> 0")
    cells = _aggregate_cells(values.withColumn("origin", lit(0.0)))
    while (refine_mask := _needs_refinement(cells, bins)).any():
        # Small enough to broadcast: at most one row per feature and bin.
        ranges = records.sparkSession.createDataFrame(
            pa.Table.from_pandas(cells[refine_mask], preserve_index=False)
        )
        values_in_range = values.join(broadcast(ranges), "feature").where(
            "value BETWEEN low AND high"
        )
        cells = pd.concat(
            [
                cells[~refine_mask],
                _aggregate_cells(values_in_range.withColumnRenamed("low", "origin")),
            ],
            ignore_index=True,
        )

    cut_points = [()] * len(features)
    for feature, feature_cells in cells.sort_values("low").groupby("feature"):
        cum_counts = feature_cells["lines"].cumsum().to_numpy()
        cut_points[feature] = feature_cells["high"].to_numpy()[
            cum_counts.searchsorted(
                cum_counts[-1] * np.arange(1, bins - 1) / (bins - 1)
            )
        ]
    return build_bin_edges(cut_points)


def _aggregate_cells(values: DataFrame) -> pd.DataFrame:
    """Return each cell's count (``lines``) and range (``low``, ``high``). Cells widen with distance from ``origin``."""
    distance = col("value") - col("origin")
    magnitude = floor(_CELLS_PER_DOUBLING * log2(F.abs(distance)))
    cells = values.groupBy("feature", "origin", sign(distance), magnitude)
    cell_stats = cells.agg(
        count("*").alias("lines"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return cell_stats.select("feature", "lines", "low", "high").toArrow().to_pandas()


def _needs_refinement(cells: pd.DataFrame, bins: int) -> pd.Series:
    is_large = cells["lines"] * (bins - 1) > cells.groupby("feature")[
        "lines"
    ].transform("sum")
    return is_large & (cells["low"] < cells["high"])
