"""Fit gradient-boosted trees sequentially, with one Spark aggregation per tree level.

Features are binned once. In each pass, every task sums the gradients and Hessians of its rows per leaf, feature
and bin, and Spark merges the resulting histograms. Histogram size depends on the hyperparameters, not the row
count, and the histograms are sufficient to find each leaf's best split (Friedman 2001; Friedman, Hastie and
Tibshirani 2000). Forests that differ only in learning rate are trained together in the same passes.

MLlib's ``GBTRegressor`` is not used because it does not support missing values or leaf value regularisation,
and does not apply the learning rate to its first tree.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import BinaryType, StructType

from tabsieve.functions.chance import stable_random
from tabsieve.models.binning import compute_quantile_edges
from tabsieve.models.forest import ROOT, Forest, Split, Tree
from tabsieve.models.trees import (
    MAX_BINS,
    MISSING_BIN,
    Batches,
    BinnedTree,
    TrainingBlock,
    Derivatives,
    TreeLevel,
    Rounds,
    sum_histograms,
    bin_features,
    unpack_blocks,
    compute_histogram,
    pack_arrays,
)
from tabsieve.session import small_arrow_batches
from tabsieve.sources.scratch import cached, checkpoint_eagerly

_PACKED_SCHEMA = StructType().add("arrays", BinaryType())

# Checkpoint interval for row margins. Each pass applies the trees added since the last checkpoint on the fly.
_TREES_PER_CHECKPOINT = 5

# With more tasks than this, histograms are merged in multiple stages (tree aggregation).
_HISTOGRAMS_PER_MERGE = 64

# Gains within this tolerance of each other or of 0 are treated as equal, to absorb floating-point error.
_GAIN_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    ``row_share`` is the fraction of rows sampled per tree and ``feature_share`` the fraction of features sampled
    per level. A leaf's weight is the sum of its rows' Hessians, which equals the row count for squared error.
    ``leaf_penalty`` is an L2 regularisation term added to that weight, shrinking the values of small leaves.
    """

    trees: int = 50
    max_depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 0.7
    feature_share: float = 0.7
    holdout_share: float = 0.1
    seed: int = 123
    bins: int = 64
    leaf_penalty: float = 1.0
    min_leaf_weight: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.max_depth, self.learning_rate, self.min_leaf_weight)
            <= 0
            or self.leaf_penalty < 0
        ):
            raise ValueError(
                "Trees, depth, learning rate and leaf weight must be positive, the penalty at least 0."
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.row_share, self.feature_share, 1 - self.holdout_share)
        ):
            raise ValueError(
                "Shares lie between 0 and 1, and must leave something to fit on."
            )
        if not 3 <= self.bins <= MAX_BINS:
            raise ValueError(f"There must be between 3 and {MAX_BINS} bins.")

    def is_held_out(self) -> Column:
        """Return whether a record is in the holdout set, which is excluded from training and used for evaluation."""
        return stable_random(col("line_id"), self.seed) < self.holdout_share


def fit_forest(
    records: DataFrame,
    features: Sequence[str],
    start: float,
    derivatives: Derivatives,
    boosting: BoostingParams,
) -> Forest:
    """Fit a forest on all the given records. The base margin ``start`` is added to the first tree's leaves.

    Sampling depends only on the seed and each ``line_id``, so it is unaffected by partitioning and task retries.
    """
    return fit_forests(
        records, features, start, derivatives, boosting, [boosting.learning_rate]
    )[0]


def fit_forests(
    records: DataFrame,
    features: Sequence[str],
    start: float,
    derivatives: Derivatives,
    boosting: BoostingParams,
    learning_rates: Sequence[float],
) -> list[Forest]:
    """Fit one forest per learning rate. All forests sample the same rows and features, so they share each pass."""
    edges = compute_quantile_edges(records, features, boosting.bins)
    forests = [
        _init_trees(replace(boosting, learning_rate=rate), edges)
        for rate in learning_rates
    ]

    blocks = _build_blocks(records, features, edges, start, len(forests), boosting.seed)
    with small_arrow_batches(records.sparkSession):
        for round_batch in batched(zip(*forests), _TREES_PER_CHECKPOINT):
            blocks, recent_rounds = checkpoint_eagerly(blocks), []
            tasks = blocks.rdd.getNumPartitions()
            with cached(blocks):
                for trees in round_batch:
                    for _ in range(boosting.max_depth):
                        level = TreeLevel(
                            [tree.so_far() for tree in trees], *trees[0].next_draw()
                        )
                        histogram = _one_pass(
                            blocks, tasks, recent_rounds, level, derivatives
                        )
                        for forest_idx, tree in enumerate(trees):
                            tree.deepen(histogram[:, :, forest_idx])
                    recent_rounds.append([tree.so_far() for tree in trees])
            blocks = _update_margins(blocks, recent_rounds)
    return [
        Forest(features, [first.finished(start), *(tree.finished() for tree in rest)])
        for first, *rest in forests
    ]


def _init_trees(boosting: BoostingParams, edges: np.ndarray) -> list["_GrowingTree"]:
    rng = np.random.default_rng(boosting.seed)
    return [_GrowingTree(boosting, edges, rng) for _ in range(boosting.trees)]


def _build_blocks(
    records: DataFrame,
    features: Sequence[str],
    edges: np.ndarray,
    start: float,
    forest_count: int,
    seed: int,
) -> DataFrame:
    """Bin the records and pack them into training blocks, one row per Arrow batch."""

    def bin_and_pack(batches: Batches) -> Batches:
        for labels, row_hashes, *columns in (batch.columns for batch in batches):
            bins = bin_features(columns, edges)
            margins = np.full((forest_count, len(labels)), start, float)
            yield TrainingBlock(
                bins, labels.to_numpy(), margins, row_hashes.to_numpy().view(np.uint64)
            ).packed()

    row_hash = xxhash64(lit("ticket"), lit(seed), "line_id")
    return _map_partitions(
        records.select("label", row_hash.alias("ticket"), *features), bin_and_pack
    )


def _update_margins(blocks: DataFrame, complete: Rounds) -> DataFrame:
    return _map_partitions(
        blocks,
        lambda batches: (
            block.after(complete).packed() for block in unpack_blocks(batches)
        ),
    )


def _one_pass(
    blocks: DataFrame,
    tasks: int,
    complete: Rounds,
    level: TreeLevel,
    derivatives: Derivatives,
) -> np.ndarray:
    """Aggregate the histogram for one tree level across all blocks."""
    histograms = _map_partitions(
        blocks,
        lambda batches: [
            pack_arrays(
                [
                    compute_histogram(
                        unpack_blocks(batches), complete, level, derivatives
                    )
                ]
            )
        ],
    )
    while tasks > _HISTOGRAMS_PER_MERGE:
        tasks = math.ceil(tasks / _HISTOGRAMS_PER_MERGE)
        histograms = histograms.repartitionById(tasks, spark_partition_id())
        histograms = _map_partitions(
            histograms, lambda batches: [pack_arrays([sum_histograms(batches, level)])]
        )
    return sum_histograms(histograms.toArrow().to_batches(), level)


def _map_partitions(df: DataFrame, func: Callable[[Batches], Batches]) -> DataFrame:
    return df.mapInArrow(func, _PACKED_SCHEMA)


class _GrowingTree:
    """A tree under construction, tracking its splits and each leaf's gradient and Hessian sums."""

    def __init__(
        self, boosting: BoostingParams, edges: np.ndarray, rng: np.random.Generator
    ) -> None:
        self._boosting = boosting
        self._edges = edges
        self._splits: dict[int, Split] = {}
        self._leaf_sums = {ROOT: np.zeros(2)}
        self._multiplier = 2 * int(rng.integers(2**63)) + 1
        features_per_level = max(1, round(boosting.feature_share * len(edges)))
        self._offers = [
            rng.permutation(len(edges))[:features_per_level].tolist()
            for _ in range(boosting.max_depth)
        ]

    def so_far(self) -> BinnedTree:
        return Tree(self._splits, self._leaves()).for_bins(self._edges)

    def next_draw(self) -> tuple[list[int], int, int]:
        """Return the sampling parameters (``features``, ``multiplier``, ``ticket_limit``) of the next ``TreeLevel``."""
        return (
            self._offers[0],
            self._multiplier,
            math.ceil(self._boosting.row_share * 2**64) - 1,
        )

    def deepen(self, histogram: np.ndarray) -> None:
        """Grow the tree by one level from its histogram, splitting each leaf that has a positive gain."""
        candidate_features = self._offers.pop(0)
        for node, node_histogram in zip(
            list(self._leaf_sums), np.moveaxis(histogram, 2, 0)
        ):
            self._leaf_sums[node] = node_histogram[:, 0].sum(axis=-1)
            self._split_at_best_bin(node, candidate_features, node_histogram)

    def finished(self, start: float = 0.0) -> Tree:
        """Return the final tree, with split gains computed and ``start`` added to its leaves."""
        sums, splits = dict(self._leaf_sums), {}
        for node, split in sorted(self._splits.items(), reverse=True):
            left, right = sums[2 * node], sums[2 * node + 1]
            sums[node] = left + right
            gain = (
                self._error_removed(left)
                + self._error_removed(right)
                - self._error_removed(sums[node])
            )
            splits[node] = split._replace(gain=float(gain))
        return Tree(splits, self._leaves(start))

    def _split_at_best_bin(
        self, node: int, candidate_features: Sequence[int], node_histogram: np.ndarray
    ) -> None:
        """Split on the best candidate feature and upper bin edge, trying missing values on both sides."""
        cum_sums = node_histogram.cumsum(axis=-1)
        left = np.stack(
            [cum_sums, cum_sums - node_histogram[..., [MISSING_BIN]]], axis=-1
        )
        right = self._leaf_sums[node].reshape(2, 1, 1, 1) - left
        gains = (
            self._worth(left) + self._worth(right) - self._worth(self._leaf_sums[node])
        )
        gains[np.minimum(left[1], right[1]) < self._boosting.min_leaf_weight] = 0
        if gains.max() <= _GAIN_TOLERANCE:
            return
        # Break ties by taking the first candidate, so the result does not depend on histogram merge order.
        best = np.unravel_index(
            np.argmax(gains > gains.max() * (1 - _GAIN_TOLERANCE)), gains.shape
        )
        feature = candidate_features[best[0]]
        split_bin = best[1]
        missing_goes_right = best[2]
        self._splits[node] = Split(
            feature, float(self._edges[feature, split_bin]), not missing_goes_right
        )
        del self._leaf_sums[node]
        self._leaf_sums |= {
            2 * node: left[:, *best].copy(),
            2 * node + 1: right[:, *best].copy(),
        }

    def _leaves(self, start: float = 0.0) -> dict[int, float]:
        return {
            node: start + float(self._value(sums))
            for node, sums in self._leaf_sums.items()
        }

    def _value(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf value for these sums: the Newton step scaled by the learning rate."""
        gradient = sums[0]
        hessian = np.maximum(sums[1], self._boosting.min_leaf_weight)
        return (
            -self._boosting.learning_rate
            * gradient
            / (hessian + self._boosting.leaf_penalty)
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        """Return a score proportional to the regularised loss reduction of a leaf with these sums."""
        return -sums[0] * self._value(sums)

    def _error_removed(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in squared error or, for log loss, a second-order estimate of the deviance reduction."""
        (gradient, hessian), value = sums, self._value(sums)
        return -value * (2 * gradient + value * hessian)
