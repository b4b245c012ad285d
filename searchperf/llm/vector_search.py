"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task processes one
(shard, block) pair. It sorts the shard by each dimension and scans the sorted lists from both ends, scoring each
vector on first encounter. The values at the scan positions give an upper bound on the score of any unseen vector, so
a query terminates once its k-th score exceeds that bound. The per-shard top-k results are then merged.

The search terminates early on sparse, skewed or low-dimensional vectors. On dense vectors with many similarly
distributed dimensions, most of a shard is scored first, and the cost is that of a blocked matrix multiplication.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.llm.batches import indices_within_segments, run_offsets
from searchperf.llm.documents import deduplicate_by_id
from searchperf.session import materialize

_LONG = np.iinfo(np.int64)
_VECTOR_BATCH_SIZE = 512


class Matches(NamedTuple):
    """Parallel arrays of query row indices, vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return (vec_id, vector), mapping each component x of `embedding` to floor(scale * x), clamped to the long range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored, and an empty input returns no rows.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_embeddings = deduplicate_by_id(
        embeddings.select("vec_id", "embedding").filter(is_finite),
        "vec_id",
        "embedding",
    )
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    return materialize(
        valid_embeddings.select(F.col("vec_id").cast("long"), vector), "vectors"
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` vectors by inner product.

    Both inputs must be in the format returned by `quantize`. A query never matches its own id, ties are broken by
    smallest id, and fewer than `k` rows are returned if there are too few vectors. Shorter vectors are zero-padded,
    and scores are clamped to the long range.
    """
    num_shards = vectors.count() // shard_size + 1
    num_blocks = queries.count() // block_size + 1

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucket_id = (
            F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int").alias(bucket_col)
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_col
        )
        return df.select(
            F.col("vec_id").alias("id"),
            F.col("vector").alias("values"),
            bucket_id,
            replica_id,
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["id"].to_numpy()
        top_matches, _ = threshold_search(
            query_ids, shard["id"].to_numpy(), *_to_matrices(block, shard), k
        )
        return pa.table(
            {
                "query_id": query_ids[top_matches.queries],
                "vec_id": top_matches.ids,
                "score": top_matches.scores,
            }
        )

    candidates = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(
                vectors, "shard", num_shards, "block", num_blocks
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def threshold_search(
    query_ids: np.ndarray,
    vector_ids: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[Matches, int]:
    """Return the top `k` matches per query and the number of vectors scored, using one pass for all queries."""
    sorted_indices = np.argsort(vectors, axis=0)
    dimensions = np.arange(vectors.shape[1])
    signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    top_matches = Matches(*(np.empty(0, np.int64) for _ in Matches._fields))
    kth_scores = np.full(len(queries), _LONG.min)
    active = np.arange(len(queries))
    is_seen = np.zeros(len(vectors), bool)
    depth = 0

    while len(active) and not is_seen.all():
        start = depth
        depth = min(len(vectors), depth + depth // 2 + 1)
        candidates = np.union1d(
            sorted_indices[start:depth], sorted_indices[::-1][start:depth]
        )
        candidates = candidates[~is_seen[candidates]]
        is_seen[candidates] = True
        for batch in np.array_split(
            candidates, len(candidates) // _VECTOR_BATCH_SIZE + 1
        ):
            scores = _inner_products(queries[active], vectors[batch])
            ids = vector_ids[batch]
            rows, columns = np.nonzero(
                (scores >= kth_scores[active, None]) & (query_ids[active, None] != ids)
            )
            top_matches, ranks = _merge_top_k(
                top_matches,
                Matches(active[rows], ids[columns], scores[rows, columns]),
                k,
            )
            kth_scores[top_matches.queries[ranks == k - 1]] = top_matches.scores[
                ranks == k - 1
            ]
        frontier = np.concatenate(
            [
                vectors[sorted_indices[-depth], dimensions],
                vectors[sorted_indices[depth - 1], dimensions],
            ]
        )
        # Use <= because an unseen vector that equals the k-th score could still win the tie-break.
        active = active[
            kth_scores[active]
            <= _inner_products(signed_parts[active], frontier[None])[:, 0]
        ]
    return top_matches, int(is_seen.sum())


def _merge_top_k(left: Matches, right: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Merge two sets of matches and return the top `k` per query with their zero-based ranks."""
    merged = Matches(*map(np.concatenate, zip(left, right)))
    order = np.lexsort((merged.ids, ~merged.scores, merged.queries))
    ranks = indices_within_segments(np.diff(run_offsets(merged.queries[order])))
    return Matches(*(values[order[ranks < k]] for values in merged)), ranks[ranks < k]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of rows, using doubles when lossless and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max(initial=0)
        * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's `values` column to a matrix, zero-padded to a common width."""
    lengths_per_table = [
        pc.list_value_length(table["values"]).to_numpy() for table in tables
    ]
    width = max(lengths.max(initial=1) for lengths in lengths_per_table)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, table, lengths in zip(matrices, tables, lengths_per_table):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["values"]
        ).to_numpy()
    return matrices
