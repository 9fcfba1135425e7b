"""Regression tree ensembles: scoring records, and converting to and from a node table."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabsieve.models.trees import (
    LEAVES_PER_WORD,
    MISSING_BIN,
    Batches,
    BinnedTree,
    bin_features,
)

ROOT = 1

NODE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "split_value": pa.float64(),
        "zero_goes_left": pa.bool_(),
        "leaf_value": pa.float64(),
        "gain": pa.float64(),
        "unit": pa.float64(),
    }
)


class Split(NamedTuple):
    """A tree split. ``feature`` is a zero-based index and ``gain`` is the reduction in training error."""

    feature: int
    split_value: float
    zero_goes_left: bool
    gain: float = 0.0


@dataclass
class Tree:
    """Splits and leaf values keyed by node ID. Node n has children 2n (left) and 2n+1 (right)."""

    splits: dict[int, Split] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def for_bins(self, edges: np.ndarray) -> BinnedTree:
        """Convert the tree to the bitmask form that executors apply to rows binned by ``edges``."""
        num_words = math.ceil(len(self.leaves) / LEAVES_PER_WORD)
        # Mark each subtree's leaves bottom-up. For each bin, a split excludes the leaves of the branch not taken.
        subtree_leaves = dict(
            zip(
                self.leaves,
                np.eye(len(self.leaves), num_words * LEAVES_PER_WORD, dtype=bool),
            )
        )
        excluded = np.zeros((*edges.shape, num_words * LEAVES_PER_WORD), bool)
        for node, split in sorted(self.splits.items(), reverse=True):
            left = subtree_leaves[2 * node]
            right = subtree_leaves[2 * node + 1]
            subtree_leaves[node] = left | right
            goes_left = edges[split.feature] <= split.split_value
            goes_left[MISSING_BIN] = split.zero_goes_left
            excluded[split.feature] |= np.where(goes_left[:, np.newaxis], right, left)
        masks = (
            np.packbits(subtree_leaves[ROOT] & ~excluded, axis=-1, bitorder="little")
            .view("<u8")
            .transpose(2, 0, 1)
        )
        features_used = sorted({split.feature for split in self.splits.values()})
        return BinnedTree(
            masks.copy(), features_used, np.array(list(self.leaves.values()))
        )


def build_bin_edges(cut_points: Sequence[Iterable[float]]) -> np.ndarray:
    """Return each bin's inclusive upper bound from per-feature cut points. The missing-value bin comes first."""
    rows = [sorted({-np.inf, *values, np.inf}) for values in cut_points]
    num_bins = max(map(len, rows))
    return np.array([row + [np.inf] * (num_bins - len(row)) for row in rows])


@dataclass(frozen=True)
class Forest:
    """An additive tree ensemble. A row's margin is the sum of its leaf values, one per tree.

    Gains are stored in multiples of ``unit`` squared, so they stay finite for arbitrarily large labels.
    """

    features: Sequence[str]
    trees: Sequence[Tree]
    unit: float = 1.0

    def scaled(self, unit: float) -> Self:
        """Return the forest rescaled for labels multiplied by ``unit``."""
        trees = [
            Tree(
                tree.splits, {node: unit * value for node, value in tree.leaves.items()}
            )
            for tree in self.trees
        ]
        return type(self)(self.features, trees, unit * self.unit)

    def splits(self) -> Iterator[Split]:
        """Iterate over the splits of all trees."""
        return (split for tree in self.trees for split in tree.splits.values())

    def margin(self, feature_cols: Sequence[Column] = ()) -> Column:
        """Compute the margin with a vectorised UDF over ``feature_cols``, which defaults to ``self.features``."""
        edges, trees = self._for_tasks()

        @arrow_udf("double")
        def forest_margin(*columns: pa.Array) -> pa.Array:
            bins = bin_features(columns, edges)
            return pa.array(sum(tree.values(bins) for tree in trees))

        return forest_margin(*(feature_cols or self.features))

    def squared_errors(
        self, records: DataFrame, held_out: Column, units: Sequence[float]
    ) -> DataFrame:
        """Return per-partition ``lines`` and ``squared_error`` totals by number of ``trees`` and ``held_out``.

        Training residuals are divided by ``units[0]`` and holdout residuals by ``units[1]``.
        """
        edges, trees = self._for_tasks()

        def compute_staged_errors(batches: Batches) -> Batches:
            row_counts = np.zeros(2, np.int64)
            errors = np.zeros((len(trees), 2))
            for batch in batches:
                holdout_flags, labels = (
                    column.to_numpy() for column in batch.columns[:2]
                )
                bins = bin_features(batch.columns[2:], edges)
                unit = np.take(units, holdout_flags)
                residuals = labels / unit
                row_counts += np.bincount(holdout_flags, minlength=2)
                for tree_index, tree in enumerate(trees):
                    residuals = residuals - tree.values(bins) / unit
                    errors[tree_index] += np.bincount(
                        holdout_flags, residuals * residuals, minlength=2
                    )
            tree_indices, holdout_flags = np.indices(errors.shape, np.int32).reshape(
                2, -1
            )
            totals = {
                "lines": row_counts[holdout_flags],
                "squared_error": errors.reshape(-1),
            }
            yield pa.record_batch(
                {"trees": tree_indices + 1, "held_out": holdout_flags == 1, **totals}
            )

        # An empty input may launch no tasks, so always include a set of zero totals.
        zero_totals_df = records.sparkSession.createDataFrame(
            pa.Table.from_batches(compute_staged_errors([]))
        )
        input_df = records.select(
            held_out.cast("bigint").alias("held_out"), "label", *self.features
        )
        return input_df.mapInArrow(compute_staged_errors, zero_totals_df.schema).union(
            zero_totals_df.coalesce(1)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with one-based tree and feature indices; see ``NODE_SCHEMA``.

        A record goes left if its ``feature`` is 0 and ``zero_goes_left`` is set, or if it is nonzero and at most
        ``split_value``. Only leaves have a ``leaf_value``.
        """
        return spark.createDataFrame(
            pa.Table.from_pylist(list(self.node_rows()), NODE_SCHEMA)
        )

    @classmethod
    def from_nodes(cls, features: Sequence[str], nodes: Iterable[Mapping]) -> Self:
        """Rebuild a forest from the output of ``node_rows``."""
        trees, unit = defaultdict(Tree), 1.0
        for row in nodes:
            if row.get("feature") is None:
                trees[row["tree"]].leaves[row["node"]] = row["leaf_value"]
            else:
                split = Split(*(row[name] for name in Split._fields))
                unit = row.get("unit", 1.0)
                trees[row["tree"]].splits[row["node"]] = split._replace(
                    feature=split.feature - 1
                )
        return cls(features, [trees[tree_id] for tree_id in sorted(trees)], unit)

    def node_rows(self) -> Iterator[dict]:
        """Yield the rows of ``nodes`` as dicts, omitting null fields."""
        for tree_id, tree in enumerate(self.trees, start=1):
            for node, split in tree.splits.items():
                yield {
                    "tree": tree_id,
                    "node": node,
                    **split._asdict(),
                    "feature": split.feature + 1,
                    "unit": self.unit,
                }
            for node, value in tree.leaves.items():
                yield {"tree": tree_id, "node": node, "leaf_value": value}

    def _for_tasks(self) -> tuple[np.ndarray, list[BinnedTree]]:
        """Return bin edges and binned trees. Every split value is an edge, so binning preserves all comparisons."""
        cut_points = [set() for _ in self.features]
        for split in self.splits():
            cut_points[split.feature].add(split.split_value)
        edges = build_bin_edges(cut_points)
        return edges, [tree.for_bins(edges) for tree in self.trees]
