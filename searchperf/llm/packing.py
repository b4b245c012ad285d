"""Hierarchical residual packing of documents into training sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full sequences are finalized. The rest are merged across groups and repacked as items at each level of a tree, up to
the root. Packing uses only piece lengths, and the result doesn't depend on how the input is partitioned.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.llm.batches import (
    to_binary_column,
    iter_chunks,
    indices_within_segments,
)
from searchperf.llm.documents import get_document_texts
from searchperf.llm.tokens import broadcast_codec
from searchperf.session import materialize

SEQUENCE_TOKENS = 2048

_FAN_IN = 8
_FILL_THRESHOLD = 0.99
_PLACEMENT_SCHEMA = "doc_id long, piece int, length long, group long, sequence_id long, offset long, is_open boolean"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into pieces of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids). Only a document's last piece can be shorter than `capacity`. A null or
    empty text yields one piece containing only `end_id`. Rows with a null id are dropped, and duplicate ids count
    once. Other columns are ignored, and empty input returns no rows.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, offsets = codec().encode(chunk["text"], end_id)
            pieces_per_doc = -(-np.diff(offsets) // capacity)
            piece_indices = indices_within_segments(pieces_per_doc)
            piece_offsets = np.append(
                np.repeat(offsets[:-1], pieces_per_doc) + piece_indices * capacity,
                len(ids),
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), pieces_per_doc),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_column(ids, piece_offsets),
                }
            )

    return get_document_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_size: int = 1 << 15
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Only doc_id, piece and length are required; other columns are passed through. Each task packs about `group_size`
    items at every level. Pieces of equal length are placed in id order.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    num_groups = max(1, -(-pieces.count() // group_size))
    items = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.pmod(F.xxhash64("doc_id", "piece"), num_groups).alias("group"),
    )
    final_placements = []
    while num_groups:
        placements = _pack_level(
            items, capacity, max_open=group_size // _FAN_IN if num_groups > 1 else 0
        )
        final_placements.append(
            placements.filter("NOT is_open").select(
                "doc_id", "piece", "sequence_id", "offset"
            )
        )
        num_groups = -(-num_groups // _FAN_IN) if num_groups > 1 else 0
        items = placements.filter("is_open").withColumn(
            "group", F.floor(F.col("group") / _FAN_IN)
        )
    return pieces.join(
        reduce(DataFrame.unionByName, final_placements), ["doc_id", "piece"]
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within that bin. A bin's id is the index of the first item placed in it."""
    if sizes.max(initial=0) > capacity:
        raise ValueError(
            f"a piece of {sizes.max()} tokens doesn't fit in a sequence of {capacity}"
        )
    bin_ids = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if (best_fit_index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


def _pack_level(items: DataFrame, capacity: int, max_open: int) -> DataFrame:
    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(pieces, capacity, max_open)

    return materialize(
        items.groupBy("group").applyInArrow(pack, _PLACEMENT_SCHEMA), "placed"
    )


def _pack_group(pieces: pa.Table, capacity: int, max_open: int) -> pa.Table:
    """Merge a group's sequences by bin packing. At the first level, each piece is its own sequence.

    Best fit leaves at most one sequence per group half empty, and only such a sequence can be merged into another at
    a higher level. The next level therefore needs only the `max_open` least-filled sequences, which keeps its groups
    as small as this one.
    """
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    if "sequence_id" in pieces.column_names:
        sequence_ids = pieces["sequence_id"].to_numpy()
        offsets = pieces["offset"].to_numpy()
    else:
        sequence_ids = (pieces["group"].to_numpy() << 32) + np.arange(len(pieces))
        offsets = 0
    unique_sequence_ids, item_indices = np.unique(sequence_ids, return_inverse=True)
    sizes = np.bincount(item_indices, pieces["length"].to_numpy()).astype(np.int64)
    bin_ids, item_offsets = best_fit_decreasing(sizes, capacity)

    bin_sizes = np.bincount(bin_ids, sizes)
    underfull_bins = np.flatnonzero(
        (bin_sizes > 0) & (bin_sizes < _FILL_THRESHOLD * capacity)
    )
    open_bins = underfull_bins[
        np.argsort(bin_sizes[underfull_bins], kind="stable")[:max_open]
    ]
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "piece", "length", "group")},
            "sequence_id": unique_sequence_ids[bin_ids][item_indices],
            "offset": offsets + item_offsets[item_indices],
            "is_open": np.isin(bin_ids, open_bins)[item_indices],
        }
    )
