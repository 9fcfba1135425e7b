"""Tests that histogram-based packing matches sequential packing and preserves every token."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from tabsieve import session
from tabsieve.llm import plans
from tabsieve.llm.bpe import Encoder
from tabsieve.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    pack,
    plan_packing,
)
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    numbered,
    prose,
    add_sentinel_columns,
)


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time as a reference and return the sorted sequence lengths."""
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop(0))
        if paired_length := next(
            (n for n in large_lengths if sequence_lengths[-1] + n <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Assert that (sequence, offset, length) rows are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def collect_placements(packed_df):
    return packed_df.select("sequence_id", "offset", "length").collect()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_packing_plan_matches_sequential_packing(case):
    capacity, lengths = case
    placements = [
        (first_sequence + sequence_index, offset + slot * length, length)
        for length, first_sequence, num_sequences, per_sequence, offset in plan_packing(
            Counter(lengths), capacity
        )
        for sequence_index in range(num_sequences)
        for slot in range(per_sequence)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert get_contiguous_sequence_lengths(placements) == pack_sequentially(
        lengths, capacity
    )


def test_packing_plan_stays_small_for_billions_of_pieces():
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**9, 2048).tolist(), start=1)
    )
    placements = plan_packing(counts, 2048)
    assert len(placements) < 20_000
    assert sum(
        placement.sequences * placement.per_sequence for placement in placements
    ) == sum(counts.values())


def test_sequences_preserve_all_tokens_of_edge_case_documents(
    spark, vocabulary, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, "a " * 31, "a " * 32, "a " * 63, prose(20_000)]
    docs_df = add_sentinel_columns(numbered(spark, texts), "piece ids length")
    pieces_df = tokenise_and_split(docs_df, Encoder(vocabulary), capacity=32)
    packed_df = pack(pieces_df, capacity=32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) == 32 * row.piece
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_pack_balances_skewed_lengths_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 64, 1 + id % 61) AS length"
    )
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            pack(pieces_df, capacity=64)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    assert sorted(row[:-1] for row in rows) == sorted(
        pack(pieces_df.repartition(3), capacity=64).collect()
    )


def test_pack_spreads_heavily_duplicated_row_across_partitions(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece"
    )
    pieces_df = pieces_df.withColumn("length", expr("coalesce(1 + doc_id % 61, 7)"))
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            pack(pieces_df, capacity=64)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert len({row.task for row in rows if row.doc_id is None}) > 1
    sequence_lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert len(rows) == 30_000 and max(sequence_lengths) == 64


def test_duplicate_rows_and_null_ids_get_distinct_placements(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 3)] * 5 + [(None, None, 6)] * 2, "doc_id long, piece int, length long"
    )
    packed_df = pack(
        add_sentinel_columns(
            pieces_df, "offset rank part count given identity address _metadata"
        ),
        capacity=10,
    )
    assert get_contiguous_sequence_lengths(collect_placements(packed_df)) == [9, 9, 9]
    assert_sentinel_columns_unchanged(
        packed_df, "rank part count given identity address _metadata"
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            capacity=10,
        )


def test_packed_pieces_plan_matches_reference(spark, medium_dir, tokenizer):
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    2048 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_df = plans.packed_pieces(spark, medium_dir)
    assert sorted(row[:5] for row in packed_df.collect()) == sorted(expected)
    sequence_lengths = get_contiguous_sequence_lengths(collect_placements(packed_df))
    assert sequence_lengths == pack_sequentially([row[3] for row in expected], 2048)
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)
