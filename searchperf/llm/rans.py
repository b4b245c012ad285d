"""Static, interleaved rANS for blocks of token ids (Duda, 2013; Giesen, "Interleaved entropy coders", 2014).

The i-th id of a block is assigned to lane i modulo the number of lanes. The lanes have 63-bit states, advance in
lockstep and share one stream of 32-bit words. The encoder saves all states at each checkpoint, which splits the block
into segments that can be decoded and verified independently. Segment layout (little-endian):

    u32 number of ids | u32 number of lanes | u32 CRC-32 of the ids as u32 | i64 state per lane | u32 words
"""

import struct
import zlib

import numpy as np

from searchperf.llm.batches import sizes_to_offsets
from searchperf.llm.tokens import ID_TYPE

PRECISION_BITS = 20
SEGMENT_IDS = 1 << 19

_MAX_LANES = 1024
_MIN_IDS_PER_LANE = 256
_STATE_LOWER_BOUND = 1 << 31
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class CorruptSegmentError(ValueError):
    """Raised when a segment does not decode to the ids that were written."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that sum to 2^PRECISION_BITS. Every id that occurs gets a nonzero frequency."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION_BITS) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << PRECISION_BITS} different ids")
    frequencies = is_present + np.floor(
        counts / max(1, counts.sum()) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """rANS encoder and decoder for a fixed frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies
        self._starts = sizes_to_offsets(frequencies)
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=ID_TYPE), frequencies
        )

    def encode(self, ids: np.ndarray) -> list[bytes]:
        """Encode a block of token ids into segments. All but the last contain `SEGMENT_IDS` ids."""
        num_lanes = min(
            _MAX_LANES, 1 << (len(ids) // (2 * _MIN_IDS_PER_LANE)).bit_length()
        )
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<i8")
        segments = []
        # rANS is last-in, first-out, so encode the ids in reverse order.
        for start in reversed(range(0, len(ids), SEGMENT_IDS)):
            chunk = ids[start : start + SEGMENT_IDS].astype(ID_TYPE)
            words = self._push(chunk, states)
            header = struct.pack(
                _HEADER_FORMAT, len(chunk), num_lanes, zlib.crc32(chunk)
            )
            segments.append(header + states.tobytes() + words.tobytes())
        return segments[::-1]

    def decode(self, segment: bytes) -> np.ndarray:
        """Decode one segment into token ids and verify its checksum."""
        try:
            num_ids, num_lanes, checksum = struct.unpack_from(_HEADER_FORMAT, segment)
            states = np.frombuffer(segment, "<i8", num_lanes, _HEADER_BYTES).copy()
            words = np.frombuffer(segment, "<u4", offset=_HEADER_BYTES + states.nbytes)
            ids = self._pop(min(num_ids, SEGMENT_IDS), states, words)
        except (ValueError, struct.error) as error:
            raise CorruptSegmentError("a segment is cut off or malformed") from error
        if zlib.crc32(ids) != checksum:
            raise CorruptSegmentError("a segment's checksum doesn't match its ids")
        return ids

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        frequencies = self._frequencies[ids]
        starts = self._starts[ids]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")
        words = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            frequency = frequencies[step]
            active_states = states[: len(frequency)]
            overflow_lanes = np.flatnonzero(
                active_states >> (63 - PRECISION_BITS) >= frequency
            )
            words.append(active_states[overflow_lanes])
            active_states[overflow_lanes] = words[-1] >> 32
            quotient, remainder = np.divmod(active_states, frequency)
            active_states[:] = (quotient << PRECISION_BITS) + remainder + starts[step]
        return np.concatenate(words[::-1]).astype("<u4")

    def _pop(self, num_ids: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        ids, cursor = np.empty(num_ids, ID_TYPE), 0
        for offset in range(0, num_ids, len(states)):
            states = states[: num_ids - offset]
            slots = states & ((1 << PRECISION_BITS) - 1)
            decoded = ids[offset : offset + len(states)] = self._id_of_slot.take(
                slots
            ).astype(np.int64)
            states = (
                self._frequencies.take(decoded) * (states >> PRECISION_BITS)
                + slots
                - self._starts.take(decoded)
            )
            underflow_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[underflow_lanes] = (
                states[underflow_lanes] << 32
                | words[cursor : cursor + len(underflow_lanes)]
            )
            cursor += len(underflow_lanes)
        return ids
