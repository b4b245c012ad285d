"""Tests for sharding and aggregating integer tables stored as compressed blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from searchperf.llm import blocks

LONGS = st.integers(-(2**63), 2**63 - 1) | st.sampled_from(
    [0, 1, 2**23 - 1, 2**23, 2**23 + 1, -(2**63), 2**63 - 1]
)


@given(st.lists(st.tuples(LONGS, LONGS, st.integers(0, 299))))
def test_partitioning_preserves_record_order_within_shards(records):
    table = np.array(records, np.int64).reshape(-1, 3).T
    block_rows = blocks.partition_by_shard(table, table[2], np.arange(300) + 5)
    unpacked = [
        tuple(record)
        for chunk in blocks.tables(block_rows)
        for record in chunk.T.tolist()
    ]
    assert unpacked == sorted(records, key=lambda record: record[2])
    assert (
        block_rows["shard"].to_pylist()
        == [tag - 5 for tag in block_rows["tag"].to_pylist()]
        == sorted(set(table[2]))
    )


def test_sums_by_key_across_multiple_batches(monkeypatch):
    monkeypatch.setattr(blocks, "_RECORDS_AT_ONCE", 70)
    table = np.random.default_rng(1).integers(-3, 4, (3, 1000))
    expected = Counter()
    for first_key, second_key, value in table.T.tolist():
        expected[first_key, second_key] += value
    block_rows = pa.Table.from_pylist(
        [blocks.block(chunk, 0, 0) for chunk in np.hsplit(table, 25)]
    )
    assert blocks.added(block_rows).T.tolist() == [
        [*key, value] for key, value in sorted(expected.items())
    ]
