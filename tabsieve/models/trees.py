"""Executor-side regression tree operations: feature binning, leaf lookup and histogram aggregation.

A feature value of 0 means missing. Missing values have their own bin, and each split sets their default direction.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_BIN = 0
MAX_BINS = 256
LEAVES_PER_WORD = 64

Batches = Iterable[pa.RecordBatch]

# Maps labels and margins to the per-row gradient and Hessian of the loss.
Derivatives = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | float]]


def squared_error_derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the gradient and Hessian of half the squared error between margin and label."""
    return margins - labels, 1.0


def log_loss_derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the log loss, where the margin is the log-odds of label 1."""
    probabilities = 0.5 + 0.5 * np.tanh(0.5 * margins)
    return probabilities - labels, probabilities * (1 - probabilities)


def bin_features(columns: Sequence[pa.Array], edges: np.ndarray) -> np.ndarray:
    """Return one row of bin indices per feature. ``edges`` holds one row of inclusive upper bounds per feature."""
    features = zip((column.to_numpy() for column in columns), edges, strict=True)
    return np.array(
        [
            np.where(values == 0, MISSING_BIN, bounds.searchsorted(values))
            for values, bounds in features
        ]
    )


def _take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``array[..., indices]``, skipping the bounds check for speed. Indices must be in range."""
    return array.take(indices, axis=-1, mode="wrap")


class BinnedTree(NamedTuple):
    """A tree encoded as bitmasks for branchless leaf lookup (Lucchese et al. 2015).

    Bit i of ``masks[w, f, b]`` is set if a row with feature f in bin b can reach leaf 64w + i. ANDing the
    masks of all of a row's features selects exactly one leaf.
    """

    masks: np.ndarray
    features_used: Sequence[int]
    leaf_values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros(bins.shape[1], np.intp)
        for word, masks in enumerate(self.masks if self.features_used else ()):
            reachable = ~np.uint64(0)
            for feature in self.features_used:
                reachable &= _take_unchecked(masks[feature], bins[feature])
            bit_index = np.bitwise_count(reachable - 1).astype(np.intp)
            leaf_indices = (
                np.where(reachable, bit_index + word * LEAVES_PER_WORD, leaf_indices)
                if word
                else bit_index
            )
        return leaf_indices

    def values(self, bins: np.ndarray) -> np.ndarray:
        return _take_unchecked(self.leaf_values, self.leaves(bins))


# Trees of forests that are trained together, indexed by boosting round and then by forest.
Rounds = Sequence[Sequence[BinnedTree]]


class TrainingBlock(NamedTuple):
    """A few thousand training rows, with current margins per forest and random 64-bit sampling keys (``tickets``)."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    tickets: np.ndarray

    def after(self, rounds: Rounds) -> Self:
        """Return a block with the trees' predictions added to the margins and the bins upcast to the index dtype."""
        bins = self.bins.astype(np.intp)
        margins = self.margins.copy()
        for trees in rounds:
            for forest_margins, tree in zip(margins, trees, strict=True):
                forest_margins += tree.values(bins)
        return self._replace(bins=bins, margins=margins)

    def packed(self) -> pa.RecordBatch:
        return pack_arrays([self.bins.astype(np.uint8), *self[1:]])


def pack_arrays(arrays: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Serialise the arrays into a single binary Spark row to avoid per-value conversion."""
    return pa.record_batch(
        {"arrays": pa.array([pickle.dumps(arrays, protocol=5)], pa.binary())}
    )


def unpack_arrays(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Deserialise the arrays in each row produced by ``pack_arrays``."""
    return (
        pickle.loads(row.as_buffer())
        for batch in batches
        for row in batch.column("arrays")
    )


def unpack_blocks(batches: Batches) -> Iterator[TrainingBlock]:
    """Deserialise the blocks produced by ``TrainingBlock.packed``."""
    return (TrainingBlock(*arrays) for arrays in unpack_arrays(batches))


class TreeLevel(NamedTuple):
    """The trees to grow by one level, one per forest, and their candidate split features.

    A row is sampled for fitting if its sampling key times ``multiplier``, modulo 2^64, is at most ``ticket_limit``.
    """

    trees: Sequence[BinnedTree]
    features: Sequence[int]
    multiplier: int
    ticket_limit: int

    def drawn_from(self, block: TrainingBlock) -> TrainingBlock:
        """Return the subsample of the block used to fit the trees."""
        sampled_indices = np.flatnonzero(
            block.tickets * self.multiplier <= self.ticket_limit
        )
        return TrainingBlock(
            *(_take_unchecked(array, sampled_indices) for array in block)
        )

    def empty_histogram(self) -> np.ndarray:
        """Return a zeroed histogram indexed by derivative, candidate feature, tree, leaf and bin."""
        num_leaves = max(len(tree.leaf_values) for tree in self.trees)
        return np.zeros(
            (
                2,
                len(self.features),
                len(self.trees),
                num_leaves,
                self.trees[0].masks.shape[-1],
            )
        )


def compute_histogram(
    blocks: Iterable[TrainingBlock],
    completed_rounds: Rounds,
    level: TreeLevel,
    derivatives: Derivatives,
) -> np.ndarray:
    """Sum the gradients and Hessians of the level's sampled rows after applying ``completed_rounds``."""
    _, num_features, num_trees, num_leaves, num_bins = shape = (
        level.empty_histogram().shape
    )
    # Store the gradient and Hessian as real and imaginary parts to accumulate both in one operation.
    sums = np.zeros((num_features, num_trees, num_leaves * num_bins), complex)
    for block in blocks:
        bins, labels, margins, _ = level.drawn_from(block).after(completed_rounds)
        grad_hess = np.empty(len(labels), complex)
        for tree_index, tree in enumerate(level.trees):
            grad_hess.real, grad_hess.imag = derivatives(labels, margins[tree_index])
            leaf_offsets = tree.leaves(bins) * num_bins
            for histogram, feature in zip(sums[:, tree_index], level.features):
                # Sum per block to keep rounding error small regardless of partition size.
                block_histogram = np.zeros(len(histogram), complex)
                np.add.at(block_histogram, leaf_offsets + bins[feature], grad_hess)
                histogram += block_histogram
    return np.stack([sums.real, sums.imag]).reshape(shape)


def sum_histograms(batches: Batches, level: TreeLevel) -> np.ndarray:
    """Sum zero or more packed ``compute_histogram`` results."""
    return sum(
        (histogram for (histogram,) in unpack_arrays(batches)), level.empty_histogram()
    )
