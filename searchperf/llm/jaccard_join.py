"""Near-duplicate clustering with an exact Jaccard self-join on word shingles, using parity sketches.

1. Deduplicate identical shingle sets, using the document with the smallest id as the representative.
2. Emit the block keys of each representative's sketch and drop keys that occur in only one document.
3. If a set must share n keys with any match, drop its n - 1 most frequent keys. This prefix filtering removes
   boilerplate from the join without losing pairs. The remaining sets with the same key form a bucket.
4. Compare each bucket's members with its pivot (the most typical member). This links a group of near duplicates in
   linear time.
5. Compare members that are still in different groups by Hamming distance, in tiles of bounded size.

A pair is linked only after verification against the actual shingles. Clustering skips pairs that are already
connected; listing all similar pairs skips step 4.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchperf.llm import parity_sketch
from searchperf.llm.batches import (
    to_binary_column,
    iter_chunks,
    flatten_binary_column,
    run_offsets,
    configure_arrow_batch_size,
)
from searchperf.llm.documents import get_document_texts, exclude_documents
from searchperf.llm.parity_sketch import BAND_MASK, Similarity
from searchperf.operators.components import connected_components
from searchperf.operators.groups import join_per_group
from searchperf.operators.membership import bloom_filter_join, split_by_bloom_filter
from searchperf.session import materialize, shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_KEYS_PER_SHARD = 1 << 18

# Sample one in this many sets to detect hot keys, which would otherwise take up much of a shard and cause skew.
_SETS_PER_SAMPLE = 1024
_HOT_KEY_MIN_COUNT = 4
_MAX_HOT_KEYS = 1 << 20

# A tile compares two slices of a bucket. These limit a slice's member count and approximate sketch size in bytes.
_SLICE_MEMBERS = 512
_SLICE_BYTES = 1 << 21

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(
            pa.struct({"band": pa.int64(), "keys": pa.int64(), "needed": pa.int64()})
        ),
        "sampled_keys": pa.list_(pa.list_(pa.int64())),
    }
)


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id) for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`, and
    `component_id` is the smallest id in the connected component. The result is exact for any threshold above 0, but
    below about 0.7 blocking no longer prunes dissimilar sets.

    A text with fewer than `shingle_size` words is a single shingle. A null text or one without words has no shingles
    and is never linked. Rows with a null id are dropped and the rest are deduplicated by id. Texts are never
    truncated, other columns are ignored, and empty input yields no rows.
    """
    sets, duplicates, members, candidates, rule = _find_candidates(
        docs, Similarity.at_least(threshold, shingle_size)
    )
    non_pivots = members.where("doc_id != pivot")
    components = _find_components(
        _verified(non_pivots.select("pivot", "doc_id"), candidates, rule)
    )
    grouped = non_pivots.join(components, "doc_id", "left").withColumn(
        "group", F.coalesce("component_id", "doc_id")
    )
    new_edges = materialize(
        _verified(_find_cross_group_pairs(grouped, candidates, rule), candidates, rule),
        "links",
    )
    if not new_edges.isEmpty():
        components = _find_components(new_edges.drop("jaccard").union(components))
    return (
        _assign_representatives(sets, duplicates)
        .join(
            components.withColumnRenamed("doc_id", "representative"),
            "representative",
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "representative").alias("component_id"),
        )
    )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """List all similar pairs as defined by `find_near_duplicates`.

    This is far more expensive than clustering when many texts are nearly identical.

    Returns (first_id, second_id, jaccard) for pairs of distinct shingle sets, and (doc_id, n_shingles, representative)
    for each document. The representative is the smallest id with the same shingle set, and is the id used in the pairs.
    """
    sets, duplicates, members, candidates, rule = _find_candidates(
        docs, Similarity.at_least(threshold, shingle_size)
    )
    pairs = _find_cross_group_pairs(
        members.withColumn("group", F.col("doc_id")), candidates, rule
    )
    return _verified(pairs, candidates, rule).toDF(
        "first_id", "second_id", "jaccard"
    ), _assign_representatives(sets, duplicates)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each `find_near_duplicates` component, preserving all columns."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, threshold, shingle_size).where(
            "doc_id != component_id"
        ),
    )


class _Candidates(NamedTuple):
    """Shingle set summaries, documents with duplicate sets, bucket members, and those members' texts and sketches."""

    sets: DataFrame
    copies: DataFrame
    members: DataFrame
    suspects: DataFrame
    rule: Similarity


def _find_candidates(docs: DataFrame, rule: Similarity) -> _Candidates:
    configure_arrow_batch_size(docs.sparkSession)
    texts = get_document_texts(docs).select("doc_id", F.col("text").cast("binary"))
    sets = materialize(
        texts.mapInArrow(
            partial(_summarize_shingle_sets, rule),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        ),
        "shingle-sets",
    )
    duplicates = materialize(_find_duplicate_sets(sets), "equal-sets")
    shared_keys = _find_shared_keys(
        bloom_filter_join(texts, duplicates, ["doc_id"], "left_anti"), sets, rule
    )
    members = materialize(
        _build_buckets(_keep_rarest_keys(shared_keys, sets)), "buckets"
    )
    candidates = bloom_filter_join(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    candidates = candidates.mapInArrow(
        partial(_add_sketches, rule),
        "doc_id long, text binary, size long, sketch binary",
    )
    return _Candidates(
        sets, duplicates, members, materialize(candidates, "suspects"), rule
    )


def _assign_representatives(sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    representative = F.coalesce("representative", "doc_id").alias("representative")
    return sets.join(duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", representative
    )


def _hash_shingle_sets(chunk: pa.RecordBatch, rule: Similarity) -> list[np.ndarray]:
    return [
        parity_sketch.hash_shingles(text, rule.words)
        for text in chunk["text"].to_pylist()
    ]


def _summarize_shingle_sets(rule: Similarity, batches: Batches) -> Batches:
    def summarize(doc_id: int, hashes: np.ndarray) -> dict:
        bands = parity_sketch.compute_block_keys(hashes, rule)
        digest = xxhash.xxh3_128_digest(hashes)
        return {
            "doc_id": doc_id,
            "n_shingles": len(hashes),
            "digest": digest,
            "bands": [
                (band, len(keys), min_shared) for band, keys, min_shared in bands
            ],
            "sampled_keys": (
                []
                if int.from_bytes(digest) % _SETS_PER_SAMPLE
                else [band.keys for band in bands]
            ),
        }

    for chunk in iter_chunks(batches):
        rows = map(
            summarize, chunk["doc_id"].to_pylist(), _hash_shingle_sets(chunk, rule)
        )
        yield pa.RecordBatch.from_pylist(list(rows), _SHINGLE_SET_SCHEMA)


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return (doc_id, representative) for documents with the same shingle set as a document with a smaller id."""
    non_empty = sets.where("n_shingles > 0").select("doc_id", "digest")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("size")
    )
    duplicates = join_per_group(non_empty, groups.where("size > 1"), ["digest"]).where(
        "doc_id != representative"
    )
    return duplicates.select("doc_id", "representative")


def _find_shared_keys(texts: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """Return (key, doc_id) for keys that occur in multiple documents.

    Most keys occur only once, so they are packed into arrays for the shuffle. Hot keys are already known to be shared,
    so they don't need to be co-located and are salted by document id to spread them across shards.
    """
    hot = texts.sparkSession.sparkContext.broadcast(_find_hot_keys(sets))

    def filter_shared_keys(shard: pa.Table) -> pa.Table:
        keys, doc_ids = (
            flatten_binary_column(shard[name].combine_chunks(), np.int64)[0]
            for name in ("keys", "doc_ids")
        )
        order = np.argsort(keys)
        counts = np.diff(run_offsets(keys[order]))
        shared_indices = order[
            np.repeat(counts > 1, counts) | _isin_sorted(keys[order], hot.value)
        ]
        return pa.table(
            {"key": keys[shared_indices], "doc_id": doc_ids[shared_indices]}
        )

    total_keys = sets.select(F.inline("bands")).agg(F.sum("keys")).first()[0] or 0
    shard_count = total_keys // _KEYS_PER_SHARD + 1
    packed = texts.mapInArrow(
        partial(_partition_keys, rule, shard_count, hot),
        "shard int, keys binary, doc_ids binary",
    )
    by_shard = packed.repartitionById(
        min(shard_count, shuffle_partitions(texts.sparkSession)), "shard"
    ).groupBy("shard")
    return materialize(
        by_shard.applyInArrow(filter_shared_keys, "key long, doc_id long"),
        "shared-keys",
    )


def _find_hot_keys(sets: DataFrame) -> np.ndarray:
    sampled = sets.select(
        "digest", F.explode(F.flatten("sampled_keys")).alias("key")
    ).distinct()
    hot = sampled.groupBy("key").count().where(F.col("count") >= _HOT_KEY_MIN_COUNT)
    return np.sort(
        hot.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).toArrow()["key"].to_numpy()
    )


def _isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, keys, "left") < np.searchsorted(
        sorted_values, keys, "right"
    )


def _partition_keys(
    rule: Similarity, shard_count: int, hot: Broadcast, batches: Batches
) -> Batches:
    for chunk in iter_chunks(batches):
        band_keys = [
            (doc_id, band.keys)
            for doc_id, hashes in zip(
                chunk["doc_id"].to_pylist(), _hash_shingle_sets(chunk, rule)
            )
            for band in parity_sketch.compute_block_keys(hashes, rule)
        ]
        if not band_keys:
            continue
        band_doc_ids, key_lists = zip(*band_keys)
        keys = np.concatenate(key_lists)
        doc_ids = np.repeat(band_doc_ids, list(map(len, key_lists)))
        shards = (
            np.where(
                _isin_sorted(keys, hot.value), keys + doc_ids, keys // (BAND_MASK + 1)
            )
            % shard_count
        )
        order = np.argsort(
            shards.astype(np.min_scalar_type(shard_count)), kind="stable"
        )
        offsets = run_offsets(shards[order])
        yield pa.record_batch(
            {
                "shard": shards[order[offsets[:-1]]].astype(np.int32),
                "keys": to_binary_column(keys[order], offsets),
                "doc_ids": to_binary_column(doc_ids[order], offsets),
            }
        )


def _band_from_key() -> Column:
    return F.col("key").bitwiseAND(BAND_MASK)


def _keep_rarest_keys(shared_keys: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop each set's most frequent keys and return (key, doc_id, typicality).

    The rarest key shared by a similar pair is always kept.
    """
    key_counts = shared_keys.groupBy("key").agg(F.count("*").alias("holders"))
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "key"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        join_per_group(shared_keys, key_counts, ["key"])
        .withColumn("band", _band_from_key())
        .join(sets.select("doc_id", F.inline("bands")), ["doc_id", "band"])
        .withColumns(
            {
                "place": F.row_number().over(frequency_window),
                "typicality": F.sum(F.log("holders")).over(unbounded_window)
                / F.col("keys"),
            }
        )
    )
    return materialize(
        ranked.where("place >= needed").select("key", "doc_id", "typicality"),
        "rarest-keys",
    )


def _build_buckets(keys: DataFrame) -> DataFrame:
    """Return (key, doc_id, pivot) for keys shared by multiple sets.

    Near duplicates share many keys, so buckets with identical members are deduplicated.
    """
    member_digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")) for seed in range(2))
    )
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("size"),
        member_digest.alias("members"),
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("key").alias("key"), F.min_by("pivot", "key").alias("pivot"))
    )
    return keys.join(distinct_buckets, "key").select("key", "doc_id", "pivot")


def _add_sketches(rule: Similarity, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        sets = _hash_shingle_sets(chunk, rule)
        sketches = pa.array(
            [parity_sketch.build_folded_sketch(hashes).tobytes() for hashes in sets]
        )
        yield chunk.append_column("size", pa.array(map(len, sets))).append_column(
            "sketch", sketches
        )


def _verified(pairs: DataFrame, suspects: DataFrame, rule: Similarity) -> DataFrame:
    """Return (node, neighbour, jaccard) for candidate pairs whose exact Jaccard similarity meets the threshold."""

    def verify_pair(left: dict, right: dict) -> float | None:
        sketches = parity_sketch.align_sketches([left["sketch"], right["sketch"]])
        if not parity_sketch.may_be_similar(
            sketches, np.array([left["size"], right["size"]]), 0, slice(1, 2), rule
        ):
            return None
        left_shingles, right_shingles = (
            parity_sketch.shingles(doc["text"], rule.words) for doc in (left, right)
        )
        intersection_size = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - intersection_size
        return (
            intersection_size / union_size
            if intersection_size * rule.of >= union_size * rule.shared
            else None
        )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = [
                verify_pair(left.as_py(), right.as_py())
                for left, right in zip(batch["first"], batch["second"])
            ]
            yield batch.select(["node", "neighbour"]).append_column(
                "jaccard", pa.array(scores, "double")
            ).drop_null()

    pairs = materialize(pairs.toDF("node", "neighbour").distinct(), "candidates")
    docs = suspects.select("doc_id", F.struct("size", "sketch", "text"))
    left_docs, _ = split_by_bloom_filter(
        docs.toDF("node", "first"), pairs.select("node")
    )
    right_docs, _ = split_by_bloom_filter(
        docs.toDF("neighbour", "second"), pairs.select("neighbour")
    )
    pairs_with_texts = pairs.join(left_docs, "node").join(right_docs, "neighbour")
    return pairs_with_texts.mapInArrow(
        verify_batches, "node long, neighbour long, jaccard double"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components and return (doc_id, component_id) for each linked document."""
    nodes = connected_components(edges)
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    labels = join_per_group(nodes, component_ids, ["component"]).select(
        F.col("node").alias("doc_id"), "component_id"
    )
    return materialize(labels, "groups")


def _find_cross_group_pairs(
    members: DataFrame, suspects: DataFrame, rule: Similarity
) -> DataFrame:
    """Find pairs within each bucket that have different `group` values and similar sketches.

    Members outside a bucket's largest group are outliers ("strays" in column names) and occupy its first slices. Every
    tile has an outlier slice on at least one side, so the largest group is never compared with itself.
    """
    members = members.select("key", "doc_id", "group")
    slice_size = F.least(
        F.lit(_SLICE_MEMBERS), F.ceil(_SLICE_BYTES / F.pow(2, _band_from_key()))
    )
    mixed_buckets = (
        members.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("group", F.struct("count", "group")).alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / slice_size).alias(
                "stray_slices"
            ),
            F.ceil(F.max("count") / slice_size).alias("main_slices"),
        )
        .where("stray_slices > 0")
    )
    is_outlier = F.col("group") != F.col("largest")
    id_hash = F.xxhash64("doc_id")
    n_outlier = F.col("stray_slices")
    n_main = F.col("main_slices")
    tiles = (
        join_per_group(members, mixed_buckets, ["key"])
        .join(suspects.drop("text"), "doc_id")
        .withColumn(
            "slice",
            F.when(is_outlier, F.pmod(id_hash, n_outlier)).otherwise(
                n_outlier + F.pmod(id_hash, n_main)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_outlier, n_outlier + n_main).otherwise(n_outlier) - 1,
                )
            ),
        )
        .groupBy(
            "key",
            F.least("slice", "other").alias("low"),
            F.greatest("slice", "other").alias("high"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slice", "doc_id", "group", "size", "sketch"))
            ).alias("members")
        )
    )
    return tiles.mapInArrow(partial(_compare_tiles, rule), "node long, neighbour long")


def _compare_tiles(rule: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        members, offsets = batch["members"].values, batch["members"].offsets.to_pylist()
        columns = [
            members.field(name).to_numpy()
            for name in ("slice", "doc_id", "group", "size")
        ]
        for (start, stop), low, high in zip(
            pairwise(offsets), batch["low"].to_pylist(), batch["high"].to_pylist()
        ):
            slices, doc_ids, groups, sizes = (column[start:stop] for column in columns)
            sketches = parity_sketch.align_sketches(
                members.field("sketch")[start:stop].to_pylist()
            )
            high_start = np.searchsorted(slices, high)
            pairs = []
            for row in np.flatnonzero(slices == low):
                other_rows = slice(max(row + 1, high_start), None)
                is_candidate = parity_sketch.may_be_similar(
                    sketches, sizes, row, other_rows, rule
                )
                candidate_ids = doc_ids[other_rows][
                    is_candidate & (groups[other_rows] != groups[row])
                ]
                pairs += [
                    sorted((doc_ids[row], candidate_id))
                    for candidate_id in candidate_ids
                ]
            if pairs:
                yield pa.record_batch(list(np.array(pairs).T), ["node", "neighbour"])
