"""Integer tables that Spark stores and shuffles as compressed blocks, using a few bytes per record.

Within a task, a table is an int64 matrix with one row per field and one column per record.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from searchperf.llm.batches import run_offsets

_INTEGER_FIELDS = dict.fromkeys(
    ["shard", "tag", "fields", "records", "size"], pa.int64()
)
_ARROW_SCHEMA = pa.schema({**_INTEGER_FIELDS, "packed": pa.binary()})
SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

# Keep row groups small, because Spark reads thousands of rows per batch unless the row group ends first.
PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
    "parquet.enable.dictionary": "false",
}

_RECORDS_AT_ONCE = 1 << 19

# Values below this take three bytes before compression. All others, and negative values, are stored separately.
_LARGE_SIZE_THRESHOLD = 1 << 23


def block(table: np.ndarray, shard: int, tag: int) -> dict:
    """Encode a table as one `SCHEMA` row. It compresses best if the first field ascends and the others are small."""
    values = np.concatenate([np.diff(table[0], prepend=0), *table[1:]]).view(np.uint64)
    clipped = np.minimum(values, _LARGE_SIZE_THRESHOLD).astype(np.uint32)
    buffers = [
        *((clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)),
        values[clipped == _LARGE_SIZE_THRESHOLD],
    ]
    return {
        "shard": shard,
        "tag": tag,
        "fields": len(table),
        "records": table.shape[1],
        "size": sum(buffer.nbytes for buffer in buffers),
        "packed": b"".join(
            pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers
        ),
    }


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by shard, which is the order `partition_by_shard` uses."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def partition_by_shard(
    table: np.ndarray, shards: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    """Partition the records by `shards` and encode one block per shard. `tags` is indexed by shard."""
    order = argsort_by_shard(shards)
    partitions = (
        order[start:stop] for start, stop in pairwise(run_offsets(shards[order]))
    )
    rows = [
        block(table.take(indices, axis=1), shards[indices[0]], tags[shards[indices[0]]])
        for indices in partitions
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def tables(rows: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Decode each `SCHEMA` row into a table."""
    for header, packed in zip(
        rows.select(["fields", "records", "size"]).to_pylist(), rows["packed"]
    ):
        data = np.frombuffer(
            pa.decompress(packed.as_buffer(), header["size"], "zstd"), np.uint8
        )
        byte_planes, overflow = np.split(
            data, [3 * header["fields"] * header["records"]]
        )
        low, middle, high = byte_planes.reshape(
            3, header["fields"], header["records"]
        ).astype(np.uint32)
        table = (high << 16 | middle << 8 | low).astype(np.int64)
        table[table == _LARGE_SIZE_THRESHOLD] = overflow.view(np.int64)
        table[0] = np.cumsum(table[0])
        yield table


def coalesce_tables(input_tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate many small tables into fewer tables of bounded size."""
    buffered, num_records = [], 0
    for table in input_tables:
        buffered.append(table)
        num_records += table.shape[1]
        if num_records >= _RECORDS_AT_ONCE:
            buffered, num_records = [np.hstack(buffered)], 0
            yield buffered.pop()
    if num_records:
        yield np.hstack(buffered)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal records."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sum_by_key(table: np.ndarray, num_key_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Group by the leading fields and sum the rest. Return the groups sorted by key, and each record's group index."""
    order = np.lexsort(table[:num_key_fields][::-1])
    starts = run_starts(table[:num_key_fields].take(order, axis=1))
    sums = np.empty((len(table), len(starts)), np.int64)
    for index, field in enumerate(table):
        sums[index] = (
            field[order[starts]]
            if index < num_key_fields
            else np.add.reduceat(field[order], starts)
        )
    group_indices = np.empty_like(order)
    group_indices[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    return sums, group_indices


def added(rows: pa.Table) -> np.ndarray:
    """Sum the last field across blocks, grouped by the other fields and in ascending key order."""
    sums = np.empty((rows["fields"][0].as_py(), 0), np.int64)
    for table in coalesce_tables(tables(rows)):
        sums, _ = sum_by_key(np.hstack([sums, table]), len(sums) - 1)
    return sums
