"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

At most two pieces longer than a third of the capacity fit in one sequence, so these are paired greedily: the
longest remaining piece is paired with the longest that still fits. Smaller pieces are then packed using best-fit
decreasing: longest first, each into the smallest gap that fits.

Pieces of equal length are interchangeable. The packing plan for the whole corpus is therefore computed from the
length histogram, whose size depends only on the capacity, and each piece's placement is looked up by its rank
among pieces of that length. The result equals a single global packing, regardless of partitioning.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tabsieve.llm.bpe import Encoder
from tabsieve.llm.ragged import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tabsieve.llm.tables import materialise
from tabsieve.llm.tasks import map_chunks_to_column, sanitise_text

CAPACITY = 2048
END_OF_DOCUMENT = 0

_ID_TYPE = np.dtype("<u4")
_PARTITIONS_PER_TASK = 8

# A partition with up to this many rows may be twice its expected size by chance, and is not worth splitting.
_SMALL_PARTITION_ROWS = 1000


class Placement(NamedTuple):
    """A run of ``sequences`` sequences, each holding ``per_sequence`` pieces of one length, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first_sequence: int
    sequences: int


def tokenise_and_split(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each ``text``, append the end-of-document token ``eod_id``, and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (encoded as little-endian uint32). A null or empty text yields one piece containing only ``eod_id``. Rows
    with a null or duplicate ``doc_id`` are processed normally, and no other column is read.
    """

    def tokenise(texts: pa.StringArray) -> pa.ListArray:
        tokens = encoder.token_ids(texts)
        offsets = list_offsets(tokens)
        ids = np.insert(tokens.flatten().to_numpy(), offsets[1:], eod_id).astype(
            _ID_TYPE
        )
        offsets += np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        piece_starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        return to_list_array(
            to_binary_array(ids, np.append(piece_starts, len(ids))),
            lengths_to_offsets(piece_counts),
        )

    pieces = posexplode_outer(
        map_chunks_to_column(tokenise, "array<binary>", sanitise_text("text"))
    ).alias("piece", "ids")
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / _ID_TYPE.itemsize).cast("long")
    return docs.select("doc_id", pieces).select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece. Every ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are placed in an
    order determined by the ``identity`` columns, which may be null. Duplicate rows are each placed separately;
    for a heavily skewed identity, placement also depends on input order. Other columns are passed through, and
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = materialise(pieces.groupBy("length").count(), "lengths")
    counts = dict(histogram.limit(capacity + 1).collect())
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens.")
    file_metadata = pieces.metadataColumn("_metadata")
    keyed_pieces = pieces.select(
        "length",
        struct(*identity).alias("identity"),
        xxhash64(file_metadata["file_name"], file_metadata["row_index"]).alias(
            "address"
        ),
        struct("*").alias("given"),
    )
    placed = _rank_within_length(keyed_pieces, histogram, sum(counts.values())).select(
        "given", _lookup_placement(plan_packing(counts, capacity)).alias("place")
    )
    return placed.select("given.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``, in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    columns = [
        ids.alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    ]
    return (
        packed.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the packing plan from a mapping of piece length to piece count."""
    placements, runs = _pair_large_pieces(
        {length: n for length, n in counts.items() if 3 * length > capacity}, capacity
    )
    num_sequences = sum(run.sequences for run in runs)
    runs.sort()
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        remaining = counts[length]
        while remaining:
            best_fit_idx = bisect_left(runs, (length,))
            if best_fit_idx == len(runs):
                runs.append(
                    _SequenceRun(
                        capacity, num_sequences, -(-remaining // (capacity // length))
                    )
                )
                num_sequences += runs[-1].sequences
            gap, first_sequence, num_available = runs.pop(best_fit_idx)
            # After a piece is added, the same gap stays the best fit until it is too small for another.
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_available, remaining // per_sequence)
            placements.append(
                Placement(
                    length, first_sequence, num_filled, per_sequence, capacity - gap
                )
            )
            remaining -= num_filled * per_sequence
            insort(
                runs,
                _SequenceRun(gap - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < num_available:
                insort(
                    runs,
                    _SequenceRun(
                        gap, first_sequence + num_filled, num_available - num_filled
                    ),
                )
    return placements


def _pair_large_pieces(
    remaining: dict[int, int], capacity: int
) -> tuple[list[Placement], list[_SequenceRun]]:
    """Greedily pair large pieces, allocating one sequence per pair and one per unpaired piece."""
    placements, runs, num_sequences = [], [], 0
    for length in sorted(remaining, reverse=True):
        for other_length in range(min(length, capacity - length), capacity // 3, -1):
            num_pairs = (
                remaining[length] // 2
                if other_length == length
                else min(remaining[length], remaining.get(other_length, 0))
            )
            if num_pairs:
                placements += [
                    Placement(length, num_sequences, num_pairs, 1, 0),
                    Placement(other_length, num_sequences, num_pairs, 1, length),
                ]
                runs.append(
                    _SequenceRun(
                        capacity - length - other_length, num_sequences, num_pairs
                    )
                )
                remaining[length] -= num_pairs
                remaining[other_length] -= num_pairs
                num_sequences += num_pairs
        if num_unpaired := remaining[length]:
            placements.append(Placement(length, num_sequences, num_unpaired, 1, 0))
            runs.append(_SequenceRun(capacity - length, num_sequences, num_unpaired))
            num_sequences += num_unpaired
    return placements, runs


def _rank_within_length(
    df: DataFrame, histogram: DataFrame, row_count: int
) -> DataFrame:
    """Add each row's 0-based ``rank`` among rows of the same length.

    Frequent lengths are salted by ``identity`` and ranked in separate partitions. A partition skewed by a single
    identity is split again by ``address``, which is stable across task retries. Each broadcast table has at most
    one row per length plus a few per task.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = 1 + row_count // (_PARTITIONS_PER_TASK * num_tasks)
    partition_keys = ["length", "part"]
    split_keys = ["length", "part", "split"]
    partition_counts = histogram.select(
        "length", ceil(col("count") / partition_size).alias("parts")
    )
    salted = df.join(broadcast(partition_counts), "length").withColumn(
        "part", pmod(xxhash64("identity"), "parts")
    )
    split_counts = salted.groupBy(partition_keys).agg(
        ceil(count("*") / max(2 * partition_size, _SMALL_PARTITION_ROWS)).alias(
            "splits"
        )
    )
    salted = salted.join(broadcast(split_counts), partition_keys).withColumn(
        "split", pmod("address", "splits")
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part", "split")
    )
    rank_offsets = (
        salted.groupBy(split_keys)
        .count()
        .withColumn("first_rank", cumulative_count - col("count"))
    )
    local_rank = (
        row_number().over(Window.partitionBy(split_keys).orderBy("identity", "address"))
        - 1
    )
    return salted.join(broadcast(rank_offsets), split_keys).withColumn(
        "rank", col("first_rank") + local_rank
    )


def _lookup_placement(placements: Sequence[Placement]) -> Column:
    """Return a struct column with each piece's ``sequence_id`` and ``offset``, looked up by ``length`` and ``rank``."""
    lengths, first_sequences, sequence_counts, per_sequence, offsets = (
        np.array(sorted(placements), np.int64).reshape(-1, 5).T
    )
    placement_starts = lengths_to_offsets(sequence_counts * per_sequence)

    def locate_pieces(length: pa.Array, rank: pa.Array) -> pa.StructArray:
        position = (
            placement_starts[np.searchsorted(lengths, length.to_numpy())]
            + rank.to_numpy()
        )
        idx = np.searchsorted(placement_starts, position, side="right") - 1
        sequence, slot = np.divmod(position - placement_starts[idx], per_sequence[idx])
        return to_struct_array(
            sequence_id=first_sequences[idx] + sequence,
            offset=offsets[idx] + slot * lengths[idx],
        )

    return map_chunks_to_column(
        locate_pieces, "sequence_id long, offset long", col("length"), col("rank")
    )
