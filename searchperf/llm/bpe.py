"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are split in half recursively, ignoring word boundaries, and the leaves are encoded in separate tasks. The
encodings are then merged bottom-up. Each merge re-encodes a window around the boundary, doubling it until its token
ids match those of both halves. A BPE encoding is correct if every pair of adjacent tokens is, so the result is
identical to encoding the whole text at once, even if it is a single word.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.llm.batches import to_binary_column, iter_chunks
from searchperf.llm.documents import get_document_texts
from searchperf.llm.tokens import ID_TYPE, TextCodec, broadcast_codec

Batches = Iterator[pa.RecordBatch]

# Initial window size on each side of a boundary. Longer than any special token, since a split may fall inside one.
_FIRST_WINDOW_CHARS = 128
# Minimum number of unchanged token ids between the changed ones and the edge of the window.
_MIN_MATCHING_IDS = 8


class EncodedText(NamedTuple):
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 1 << 15,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document without adding special tokens and return (doc_id, ids).

    Texts of up to `leaf_chars` characters form a single leaf and aren't shuffled. Null and empty texts yield no tokens.
    Rows with a null `doc_id` are dropped and the rest are deduplicated by it. `with_decoded` also computes the
    `decoded` column of `decode_documents` in the same tasks. Other columns are ignored, and empty input yields no rows.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)
    texts = get_document_texts(docs)

    def build_output(
        df: DataFrame, encode_fn: Callable[[Callable[[], TextCodec], Batches], Batches]
    ) -> DataFrame:
        def process_batches(batches: Batches) -> Batches:
            encoded = (
                batch.select(["doc_id", "ids"]) for batch in encode_fn(codec, batches)
            )
            return _add_decoded(codec, encoded) if with_decoded else encoded

        return df.mapInArrow(
            process_batches,
            "doc_id long, ids binary" + (", decoded string" if with_decoded else ""),
        )

    is_long = F.length("text") > leaf_chars
    leaves = (
        texts.filter(is_long)
        .mapInArrow(
            partial(_split_documents, leaf_chars), "doc_id long, leaf long, text string"
        )
        .repartition("doc_id", "leaf")
        .mapInArrow(
            partial(_add_token_ids, codec),
            "doc_id long, leaf long, text string, ids binary",
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "leaf")
    )
    return build_output(texts.filter(~is_long), _add_token_ids).unionByName(
        build_output(leaves, _merge_leaves)
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, ids, decoded), keeping special tokens and treating null `ids` as empty."""
    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    decode = partial(
        _add_decoded, broadcast_codec(encoded.sparkSession, tokenizer_path)
    )
    return df.mapInArrow(decode, "doc_id long, ids binary, decoded string")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split the text in half until each leaf has at most `leaf_chars` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(parts: Sequence[EncodedText], codec: TextCodec) -> EncodedText:
    """Merge separately encoded parts into the encoding of their concatenated text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = merge_encodings(parts[:middle], codec)
    right = merge_encodings(parts[middle:], codec)
    width = _FIRST_WINDOW_CHARS
    while (ids := _merge_at_boundary(left, right, width, codec)) is None:
        width *= 2
    return EncodedText(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedText, right: EncodedText, width: int, codec: TextCodec
) -> np.ndarray | None:
    """Re-encode the boundary and return the merged ids, or None if changes may extend beyond `width` characters."""
    tail_text = left.text[-width:]
    head_text = right.text[:width]
    tail_ids, head_ids, window_ids = map(
        codec.encode_one, (tail_text, head_text, tail_text + head_text)
    )
    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    if (
        not _matches_window(left.ids[::-1], tail_ids[::-1], prefix_len, tail_text)
        and tail_text != left.text
    ):
        return None
    if (
        not _matches_window(right.ids, head_ids, suffix_len, head_text)
        and head_text != right.text
    ):
        return None
    left_end = len(left.ids) - len(tail_ids) + prefix_len
    right_start = len(head_ids) - suffix_len
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate([left.ids[:left_end], boundary_ids, right.ids[right_start:]])


def _matches_window(
    half_ids: np.ndarray, side_ids: np.ndarray, num_unchanged: int, text: str
) -> bool:
    """Check that a half and its side of the window have matching token ids past the changed region.

    Both arrays are ordered outward from the boundary. Unicode normalisation can span any number of combining marks,
    so a side that contains only combining marks is inconclusive.
    """
    min_length = len(side_ids) - num_unchanged + _MIN_MATCHING_IDS
    return _common_prefix_length(half_ids, side_ids) >= min_length and not all(
        map(unicodedata.combining, text)
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())


def _split_documents(leaf_chars: int, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        leaves = split_into_leaves(row["text"], leaf_chars)
        yield pa.record_batch(
            {
                "doc_id": [row["doc_id"]] * len(leaves),
                "leaf": range(len(leaves)),
                "text": leaves,
            }
        )


def _add_token_ids(codec: Callable[[], TextCodec], batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        yield chunk.append_column(
            "ids", to_binary_column(*codec().encode(chunk["text"]))
        )


def _merge_leaves(codec: Callable[[], TextCodec], batches: Batches) -> Batches:
    for doc_id, leaves in groupby(_iter_rows(batches), itemgetter("doc_id")):
        merged = merge_encodings(
            [
                EncodedText(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
                for leaf in leaves
            ],
            codec(),
        )
        yield pa.record_batch({"doc_id": [doc_id], "ids": [merged.ids.tobytes()]})


def _add_decoded(codec: Callable[[], TextCodec], batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "ids"):
        yield chunk.append_column(
            "decoded",
            pa.array(map(codec().decode, chunk["ids"].to_pylist()), pa.string()),
        )
