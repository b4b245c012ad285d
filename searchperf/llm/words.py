"""Vectorized word counting and hashing on raw text bytes, without allocating a string per word.

Words are delimited by ASCII whitespace. A null text has no words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from searchperf.llm.batches import flatten_binary_column

_CHUNK_BYTES = 8
_PADDING = b" " * _CHUNK_BYTES
_SPACES = np.uint64(int.from_bytes(_PADDING))
_PREFIX_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)

# Words up to this length use vectorized hashing, one chunk at a time. Longer words are cheaper to hash individually.
_LONG_WORD_BYTES = 64


def words_per_text(texts: pa.Array) -> np.ndarray:
    """Return the word count of each text."""
    return _find_word_spans(texts)[-1]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full word across all texts, and the word count of each text."""
    data, starts, lengths, counts = _find_word_spans(texts)
    chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=1)

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Words contain no spaces, so after the XOR and mask only the bytes past the end of the word are 0.
        return (chunks[offsets] ^ _SPACES) & _PREFIX_MASKS.take(remaining, mode="clip")

    hashes = _mix64(read_chunks(starts, lengths))
    pending = np.flatnonzero((lengths > _CHUNK_BYTES) & (lengths <= _LONG_WORD_BYTES))
    for offset in range(_CHUNK_BYTES, _LONG_WORD_BYTES, _CHUNK_BYTES):
        remaining = lengths[pending] - offset
        hashes[pending] = _mix64(
            hashes[pending] ^ read_chunks(starts[pending] + offset, remaining)
        )
        pending = pending[remaining > _CHUNK_BYTES]
    long_word_indices = np.flatnonzero(lengths > _LONG_WORD_BYTES)
    view = memoryview(data)
    spans = zip(starts[long_word_indices].tolist(), lengths[long_word_indices].tolist())
    hashes[long_word_indices] = np.fromiter(
        (xxh3_64_intdigest(view[start : start + size]) for start, size in spans),
        np.uint64,
    )
    return hashes, counts


def _find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of the space-padded texts, the word offsets and lengths in it, and the word count per text."""
    # Prepend an empty text so that every word has whitespace on both sides.
    texts = pa.concat_arrays([pa.array([b""]), texts.cast(pa.binary())])
    data, offsets = flatten_binary_column(
        pc.binary_join_element_wise(texts, b"", _PADDING, null_handling="replace"),
        np.uint8,
    )
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    return (
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.diff(starts.searchsorted(offsets[1:])),
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is bijective, and each input bit affects all output bits."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values
