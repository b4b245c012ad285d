"""Parity sketches for sets of word shingles.

Each shingle flips the bit indexed by its 64-bit hash. Shingles common to two sets flip the same bits, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. This holds for any XOR-folding of
the sketch, and two variants are used:

- `build_folded_sketch` keeps 4 to 8 bits per shingle and gives a lower bound on the difference between two sets.
- `compute_block_keys` partitions the sketch into blocks and reduces each to the XOR of its flipped positions. Sets that
  differ in d shingles differ in at most d blocks, so by the pigeonhole principle they match in one of any d + 1.

Sets of very different sizes cannot be similar. A pair is assigned to the size band of its smaller set, where band b
covers sizes in [2^b, 2^(b+1)). The band determines the number of blocks.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from searchperf.llm.batches import run_offsets

# The low bits of a block key store its size band.
BAND_MASK = 63

_MIN_BLOCKS = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Similarity(NamedTuple):
    """A minimum Jaccard similarity of `shared / of` between sets of shingles, each shingle `words` words long."""

    words: int
    shared: int
    of: int

    @classmethod
    def at_least(cls, threshold: float, words: int) -> "Similarity":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a threshold must be above 0 and at most 1, not {threshold}"
            )
        return cls(words, *Fraction(str(threshold)).as_integer_ratio())

    def max_difference(self, size_sum: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference size for two similar sets whose sizes sum to `size_sum`."""
        return size_sum * (self.of - self.shared) // (self.of + self.shared)


class BandKeys(NamedTuple):
    """A set's block keys in one size band, and the minimum number of them that a similar set must share."""

    band: int
    keys: np.ndarray
    needed: int


def shingles(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased word n-grams of a UTF-8 text, or one shingle of all words if it is too short."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct hashes of the text's `shingles` in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(1, len(words) - shingle_size + 1)
    hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(words))):
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 32
        hashes += word_hashes[offset : offset + num_shingles]
    hashes.sort()
    return hashes[run_offsets(hashes)[:-1]]


def compute_block_keys(hashes: np.ndarray, similarity: Similarity) -> list[BandKeys]:
    """Compute the keys of a set's non-empty blocks for each size band that a pair containing it can fall in.

    A band has 1.5 times as many blocks as its pairs can differ in, so each set can skip its most frequent keys.
    Empty blocks would match everywhere, so they get no key. Sets that might match in no other block get a fallback key.
    """
    size, band_keys = len(hashes), []
    if not size:
        return band_keys
    min_match_size = -(-size * similarity.shared // similarity.of)
    for band in range(min_match_size.bit_length() - 1, size.bit_length()):
        band_end = 2 << band
        num_blocks = max(
            _MIN_BLOCKS,
            3
            * band_end
            * (similarity.of - similarity.shared)
            // (2 * similarity.shared),
        )
        block_xors = np.bitwise_xor.reduceat(
            hashes, run_offsets((hashes >> 32) * num_blocks >> 32)[:-1]
        )
        keys = block_xors.view(np.int64) & ~BAND_MASK | band
        max_match_size = (
            band_end - 1
            if size >= band_end
            else size * similarity.of // similarity.shared
        )
        required = len(keys) - similarity.max_difference(size + max_match_size)
        band_keys.append(
            BandKeys(band, keys, required)
            if required > 0
            else BandKeys(band, np.append(keys, band), 1)
        )
    return band_keys


def build_folded_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a parity sketch folded to a power-of-two bit width and packed into 64-bit words."""
    width = max(64, 4 << len(hashes).bit_length())
    flip_counts = np.bincount((hashes % width).astype(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).view(np.uint64)


def align_sketches(sketches: list[bytes]) -> np.ndarray:
    """XOR-fold the sketches to the width of the narrowest one and stack them as rows."""
    width = min(map(len, sketches)) // 8
    return np.stack(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
            for sketch in sketches
        ]
    )


def may_be_similar(
    sketches: np.ndarray,
    sizes: np.ndarray,
    row: int,
    others: slice,
    similarity: Similarity,
) -> np.ndarray:
    """Check which `others` pass the size and Hamming distance filters against `row` of the `align_sketches` output."""
    distances = np.bitwise_count(sketches[others] ^ sketches[row]).sum(
        axis=1, dtype=np.int64
    )
    return np.maximum(
        distances, np.abs(sizes[others] - sizes[row])
    ) <= similarity.max_difference(sizes[others] + sizes[row])
