"""Word shingles inside a task: their circulant MinHash signatures, and their exact overlaps."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tabsieve.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)

_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# So many shingles' rows of a signature, and so many columns of an incidence matrix, are in memory at once.
_SHINGLES_PER_BATCH = 256
_COLUMNS_PER_BATCH = 4096


class Shingles:
    """The runs of ``size`` words in each text, after lower-casing A to Z. A shorter text is one run."""

    def __init__(self, texts: pa.StringArray, size: int) -> None:
        self._words = split_words(pc.ascii_lower(texts))
        self._size = size
        word_counts = np.diff(self._words.offsets)
        self._counts = np.maximum(word_counts - size + 1, word_counts > 0)
        self.offsets = lengths_to_offsets(self._counts)

    def hashes(self) -> np.ndarray:
        """64 bits for each shingle that are the same in every task."""
        spelled = self._words.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*spelled, b""]), np.uint64
        )
        hashes = np.zeros(self.offsets[-1], np.uint64)
        for word in self._nth_words():
            hashes = (
                (hashes ^ (hashes >> np.uint64(29))) + word_hashes[word]
            ) * _HASH_MULTIPLIER
        return hashes

    def set_sizes(self) -> np.ndarray:
        """The exact number of distinct shingles in each text."""
        return np.bincount(self._memberships()[1], minlength=len(self._counts))

    def overlaps(self) -> np.ndarray:
        """The exact number of distinct shingles that each two texts share; the diagonal holds the set sizes."""
        shingle, text = self._memberships()
        sizes = np.bincount(text, minlength=len(self._counts))
        repeats = np.diff(shingle, prepend=-1) == 0
        is_shared = repeats | np.roll(repeats, -1)
        text = text[is_shared]
        column = np.cumsum(~repeats[is_shared]) - 1

        overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
        firsts = np.flatnonzero(np.diff(column // _COLUMNS_PER_BATCH, prepend=-1))
        for first, end in pairwise([*firsts, len(column)]):
            incidence = np.zeros(
                (len(overlaps), column[end - 1] - column[first] + 1), np.float32
            )
            incidence[text[first:end], column[first:end] - column[first]] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, sizes)
        return overlaps

    def _nth_words(self) -> Iterator[np.ndarray]:
        """The first word of every shingle, then the second and so on. Past its text's end stands an unused id."""
        starts = concat_ranges(self._words.offsets[:-1], self._counts)
        ends = np.repeat(self._words.offsets[1:], self._counts)
        for step in range(self._size):
            word = self._words.ids.take(starts + step, mode="clip")
            yield np.where(starts + step < ends, word, len(self._words.vocabulary))

    def _memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of shingle and text, sorted. Shingles are numbered by their words, not hashed."""
        base = max(len(self._words.vocabulary), len(self._counts)) + 1
        numbers = np.zeros(self.offsets[-1], np.int64)
        for digit in (*self._nth_words(), offsets_to_row_indices(self.offsets)):
            if numbers.max(initial=0) >= 2**62 // base:
                numbers = np.unique(numbers, return_inverse=True)[1]
            numbers = numbers * base + digit
        numbers.sort()
        return np.divmod(numbers[np.diff(numbers, prepend=-1) > 0], base)


class CirculantMinHash:
    """Signatures from two permutations instead of one for each coordinate (Li and Li, 2022).

    Shingles are hashed to slots, which the first permutation scatters. Coordinate ``k`` is the least value of
    the second permutation, shifted circularly by ``k``, over a text's slots. All coordinates of one shingle are
    therefore a contiguous window of that permutation.
    """

    def __init__(self, bands: int, band_rows: int, seed: int) -> None:
        chance = np.random.default_rng(seed)
        self._scatter = chance.permutation(np.arange(2**_SLOT_BITS, dtype=np.uint32))
        ring = chance.permutation(np.arange(2**_SLOT_BITS, dtype=np.uint32))
        self._ring = np.concatenate([ring, ring[: bands * band_rows - 1]])
        self._band_mixers = chance.integers(
            2**64, size=(bands, band_rows), dtype=np.uint64
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """One row of coordinates for each text."""
        shifted = sliding_window_view(self._ring, self._band_mixers.size)
        slots = self._scatter[shingles.hashes() >> np.uint64(64 - _SLOT_BITS)].astype(
            np.intp
        )
        signatures = np.full(
            (len(shingles.offsets) - 1, self._band_mixers.size),
            2**_SLOT_BITS,
            np.uint32,
        )
        for signature, (start, end) in zip(
            signatures, pairwise(shingles.offsets.tolist())
        ):
            for first in range(start, end, _SHINGLES_PER_BATCH):
                some = slots[first : min(end, first + _SHINGLES_PER_BATCH)]
                np.minimum(signature, shifted[some].min(axis=0), out=signature)
        return signatures

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """For each text and band, a number that texts share if they agree on the whole band."""
        banded = self.signatures(shingles).reshape(-1, *self._band_mixers.shape)
        return (banded * self._band_mixers).sum(axis=2).view(np.int64)
