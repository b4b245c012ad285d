"""Test that packing stores every token exactly once, without gaps, in a near-minimal number of sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from searchperf.llm import packing
from tests.helpers import count_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    end_offsets = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 20)))
def test_best_fit_matches_linear_search(sizes):
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in bins if load + size <= 20]:
            bins[bins.index(max(candidate_loads))] += size
        else:
            bins.append(size)
    bin_ids, _ = packing.best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(filter(None, np.bincount(bin_ids, sizes))) == sorted(bins)


def test_documents_round_trip_through_packed_sequences(documents, tokenizer_path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *(make_random_text(rng, rng.randrange(90)) for _ in range(150)),
            ]
        )
    )
    pieces_df = packing.split_into_pieces(
        documents(texts), tokenizer_path, 0, capacity=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64, group_size=32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }

    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == 64 * row.piece == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert max(get_sequence_lengths(packed_df)) <= 64


@pytest.mark.parametrize(
    "length, group_size", [("1", 16), ("1 + pmod(hash(id), 1500)", 512)]
)
def test_packing_is_near_optimal_and_independent_of_partitioning(
    spark, length, group_size
):
    """Merged sequences are never split again, so packing may use one sequence more than the minimum."""
    pieces_df = spark.range(4096).selectExpr(
        "id AS doc_id", "0 AS piece", f"bigint({length}) AS length"
    )
    packed_df = packing.pack_pieces(pieces_df, group_size=group_size)
    sizes = get_sequence_lengths(packed_df)
    assert max(sizes) <= 2048 and len(sizes) <= 1.01 * sum(sizes) / 2048 + 1
    assert count_rows(
        packing.pack_pieces(
            pieces_df.repartitionByRange(5, "length"), group_size=group_size
        )
    ) == count_rows(packed_df)


def test_pieces_too_large_to_combine_get_separate_sequences(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1100L AS length"
    )
    assert (
        get_sequence_lengths(packing.pack_pieces(pieces_df, group_size=32))
        == [1100] * 500
    )
