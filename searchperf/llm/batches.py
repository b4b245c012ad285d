"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Tasks process texts in chunks of about this size, which bounds their memory use regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `CHUNK_BYTES`, unless the session already sets a limit.

    By default a batch of texts is many times larger, and both the JVM and Python keep several buffers of that size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def indices_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, for contiguous segments of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that cover `texts`. A slice may exceed `max_bytes`, but by less than one text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds) for bounds in pairwise(run_offsets(starts // max_bytes).tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `batches` in chunks sized by the byte length of `column`."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch[column]))
        # Arrow's pool would otherwise retain freed memory, on top of what NumPy and the worker's later tasks need.
        pa.default_memory_pool().release_unused()


def lookup_indices(reference: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return each distinct value's index in the longer `reference` array, or -1. Only the shorter needs a hash table."""
    matches = pc.index_in(reference, distinct_values)
    indices = np.full(len(distinct_values), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def flatten_binary_column(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column as a flat `dtype` array, along with the row offsets into it."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one row per segment of `values`. Inverse of `flatten_binary_column`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
