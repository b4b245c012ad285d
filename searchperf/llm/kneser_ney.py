"""Sharded training and scoring of a word-level interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The most frequent words are listed in a vocabulary index, and their ids come from their positions in it. Unlisted
words use a negative hash as their id, so the vocabulary is unbounded. An n-gram is stored as a record of ids in
reverse order (last word first), padded with 0.

N-grams are sharded by their last two words, or by the last word alone if it is unlisted. This co-locates each n-gram
with its backoff n-grams, so one shuffle yields both counts and continuation counts. A second shuffle aggregates each
context across shards. Only listed-word statistics and counts of counts are collected to the driver.

An n-gram's weight is the log ratio of its last word's probability to the backoff probability, and a context's weight
is the log of its backoff factor. A text's log probability is then the sum of the weights of all its n-grams, computed
by joining its highest-order n-grams with the shards. Weights are integer multiples of `NATS_PER_UNIT`, so sums don't
depend on row order. To handle skew, hot shards are replicated and each replica is joined with a slice of the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.llm import blocks
from searchperf.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    indices_within_segments,
    configure_arrow_batch_size,
)
from searchperf.llm.words import hash_words, words_per_text
from searchperf.session import (
    discarding_intermediates,
    materialize,
    scratch_path,
    temporary_setting,
)

Batches = Iterator[pa.RecordBatch]

NATS_PER_UNIT = 1e-6

_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Block tags within a shard: n-gram counts, tallies of those n-grams' contexts, tallies of the contexts that the shard
# owns, and tallies needed by every shard (those of single listed words and of the start of a text).
_COUNTS, _REPLIES, _CONTEXTS, _SHARED_CONTEXTS = range(4)

_LISTED_WORDS = 1 << 18
_WEIGHTS_PER_SHARD = 1 << 18
_WORDS_PER_JOIN_TASK = 1 << 24

# A large corpus is joined with the shards in this many passes, so that only part of the join is on disk at a time.
_PASSES = 4
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Vocabulary(NamedTuple):
    """Hashes of the listed words in id order, and whether all other words map to the unknown token."""

    listed: pd.Index
    is_closed: bool


class _SharedModelStats(NamedTuple):
    """Training tokens per shard, discounts per order, the empty context's tally, and listed-word statistics by id."""

    loads: np.ndarray
    discounts: list[tuple[float, float, float]]
    uniform: float
    tally: np.ndarray
    word_counts: np.ndarray
    word_weights: np.ndarray


class KneserNeyModel(NamedTuple):
    """A trained model. Tasks compute weights from `shared` and the blocks of counts and tallies in `shards`."""

    order: int
    words: Broadcast
    shared: Broadcast
    shards: DataFrame


def train(
    texts: DataFrame, order: int = 3, max_vocab_size: int | None = None
) -> KneserNeyModel:
    """Train a model on the `text` column, splitting on ASCII whitespace and treating each text as one sentence.

    The vocabulary contains every word, or the `max_vocab_size` most frequent ones if set. Excluded and unseen words
    share the probability of a single unknown token. Empty input yields a uniform distribution.
    """
    if not 2 <= order <= 5:
        raise ValueError(f"the order must be from 2 to 5, not {order}")
    spark = texts.sparkSession
    configure_arrow_batch_size(spark)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        with discarding_intermediates(spark):
            texts = materialize(
                texts.select(F.coalesce("text", F.lit("")).alias("text")),
                "training-texts",
            )
            vocabulary, num_distinct_words, total_words = _build_vocabulary(
                texts, max_vocab_size
            )
            words = spark.sparkContext.broadcast(vocabulary)
            shards = total_words // _WEIGHTS_PER_SHARD + _PASSES
            partial_counts = texts.mapInArrow(
                partial(_count_ngrams, order, words, shards), blocks.SCHEMA
            )
            counts = _materialize_model_blocks(
                partial_counts.groupBy("shard").applyInArrow(
                    _merge_counts, blocks.SCHEMA
                ),
                "model-counts",
            )
        partial_tallies = counts.mapInArrow(
            partial(_tally_contexts, shards), blocks.SCHEMA
        )
        tallies = _materialize_model_blocks(
            partial_tallies.groupBy("shard").applyInArrow(
                _merge_tallies, blocks.SCHEMA
            ),
            "model-contexts",
        )
        stats = (
            counts.mapInArrow(_compute_shard_stats, "kind string, key long, value long")
            .groupBy("kind", "key")
            .sum("value")
        )
        stats = stats.toDF("kind", "key", "value").toArrow()
    shared = _build_shared_stats(
        stats, tallies, vocabulary, num_distinct_words, order, shards
    )
    return KneserNeyModel(
        order, words, spark.sparkContext.broadcast(shared), counts.union(tallies)
    )


def compute_log_probabilities(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score each text, replacing the `text` column with `n_tokens` and `log_probability`.

    Rows must have a unique doc_id and a non-null text. The end of a text counts as a token.
    """
    spark = texts.sparkSession
    metadata_df = texts.drop("text")
    configure_arrow_batch_size(spark)

    def count_tokens(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(words_per_text(chunk["text"]) + 1)
            )

    schema = metadata_df.withColumn("n_tokens", F.lit(None).cast("long")).schema
    token_counts = materialize(texts.mapInArrow(count_tokens, schema), "token-counts")
    total_tokens = token_counts.agg(F.sum("n_tokens")).first()[0] or 0
    loads = model.shared.value.loads
    estimated_lookups = (
        np.maximum(loads / max(loads.sum(), 1), 1 / len(loads)) * total_tokens
    )
    slices = estimated_lookups.astype(np.int64) // _WORDS_PER_JOIN_TASK + 1
    num_passes = _PASSES if total_tokens > _WORDS_PER_JOIN_TASK else 1
    pass_by_shard = np.arange(len(slices)) % num_passes
    buckets = total_tokens // _WORDS_PER_JOIN_TASK + 1
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        joins = (
            _join_shard_weights(texts, model, slices * (pass_by_shard == i), buckets)
            for i in range(num_passes)
        )
        partial_weights = [materialize(join, "text-weights") for join in joins]
    log_probability = (F.sum("weight") * NATS_PER_UNIT).alias("log_probability")
    scored = token_counts.join(
        reduce(DataFrame.union, partial_weights).groupBy("doc_id").agg(log_probability),
        "doc_id",
        "left",
    )
    return scored.select(*metadata_df.columns, "n_tokens", "log_probability")


def discounts(count_of_counts: dict[int, int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to fixed values if there is too little data."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    estimates = tuple(
        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _materialize_model_blocks(rows: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but for blocks that must persist for the lifetime of the model."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**blocks.PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _build_vocabulary(
    texts: DataFrame, max_vocab_size: int | None
) -> tuple[_Vocabulary, int, int]:
    """Return the vocabulary, the distinct word count and the total word count."""

    def count_words(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words, counts = (
                pc.ascii_split_whitespace(chunk["text"])
                .flatten()
                .value_counts()
                .flatten()
            )
            yield pa.record_batch({"word": words, "count": counts}).filter(
                pc.not_equal(words, "")
            )

    counts = (
        texts.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize(counts, "words")
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    frequencies, sizes = np.array(histogram, np.int64).reshape(-1, 2).T
    is_closed = max_vocab_size is not None
    limit = max_vocab_size if is_closed else _LISTED_WORDS
    # Not all words with this frequency fit within the limit. Only a closed vocabulary needs to break the tie.
    cutoff = int(frequencies[np.cumsum(sizes) > limit].max(initial=0))
    frequent_words = counts.where(
        F.col("count") >= (cutoff if is_closed else cutoff + 1)
    )
    top_words = (
        frequent_words.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()["word"]
        .combine_chunks()
    )
    return (
        _Vocabulary(pd.Index(hash_words(top_words)[0]).unique(), is_closed),
        int(sizes.sum()),
        int(frequencies @ sizes),
    )


def _encode_texts(
    texts: pa.Array, vocabulary: _Vocabulary, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and text offsets. Each text gets `order - 1` start tokens and one end token."""
    hashes, sizes = hash_words(texts)
    word_ids = vocabulary.listed.get_indexer(hashes) + _FIRST_WORD
    unlisted = np.flatnonzero(word_ids < _FIRST_WORD)
    word_ids[unlisted] = (
        _UNKNOWN
        if vocabulary.is_closed
        else hashes[unlisted].view(np.int64) | -(1 << 63)
    )
    offsets = sizes_to_offsets(sizes + order)
    ids = np.zeros(offsets[-1], np.int64)
    ids[offsets[:-1, None] + np.arange(order - 1)] = _START
    ids[offsets[1:] - 1] = _END
    ids[ids == 0] = word_ids
    return ids, offsets


def _extract_ngrams(ids: np.ndarray, end_indices: np.ndarray, order: int) -> np.ndarray:
    """Return the n-grams ending at the given indices. N-grams that span two texts never appear in a model."""
    return ids[end_indices - np.arange(order)[:, None]]


def _extend_hashes(hashes: np.ndarray | int, ids: np.ndarray) -> np.ndarray:
    """Extend each 64-bit n-gram hash with one more word id."""
    mixed = (hashes ^ ids.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> 32


def _assign_shards(ngrams: np.ndarray, shards: int) -> np.ndarray:
    previous_ids = (
        ngrams[1] * (ngrams[0] > 0) if len(ngrams) > 1 else np.zeros_like(ngrams[0])
    )
    return (
        (_extend_hashes(_extend_hashes(0, ngrams[0]), previous_ids) >> 32) * shards
        >> 32
    ).view(np.int64)


def _count_ngrams(
    order: int, words: Broadcast, shards: int, batches: Batches
) -> Batches:
    """Yield blocks of partial counts of the highest-order n-grams, partitioned by shard."""
    encoded = (
        _encode_texts(chunk["text"], words.value, order)[0]
        for chunk in iter_chunks(batches)
    )
    for ngrams in blocks.coalesce_tables(
        _extract_ngrams(ids, np.flatnonzero(ids != _START), order) for ids in encoded
    ):
        counts, _ = blocks.sum_by_key(
            np.vstack([ngrams, np.ones_like(ngrams[0])]), order
        )
        yield blocks.partition_by_shard(
            counts, _assign_shards(counts[:-1], shards), np.full(shards, _COUNTS)
        )


def _merge_counts(seen: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [blocks.block(blocks.added(seen), seen["shard"][0].as_py(), _COUNTS)]
    )


def _ngram_counts_by_order(counts: np.ndarray) -> list[np.ndarray]:
    """Return a shard's n-gram counts by order, unigrams first. All but the highest order use continuation counts."""
    levels = [counts]
    while len(suffixes := levels[0][:-2]):
        starts = blocks.run_starts(suffixes)
        levels.insert(
            0,
            np.vstack(
                [
                    suffixes.take(starts, axis=1),
                    np.diff(starts, append=suffixes.shape[1]),
                ]
            ),
        )
    return levels


def _counts_to_tallies(counts: np.ndarray) -> list[np.ndarray]:
    """Return each count's contribution to its context's tally: indicators for 1, 2 and 3+, and the excess over 3."""
    return [counts == 1, counts == 2, counts > 2, np.maximum(counts - 3, 0)]


def _index_contexts(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts of a shard's n-grams of order 2 and above, and each n-gram's context index."""
    padded = [
        np.pad(level[1:-1], ((0, len(levels[-1]) - len(level)), (0, 0)))
        for level in levels[1:]
    ]
    return blocks.sum_by_key(np.hstack(padded), len(levels) - 1)


def _tally_contexts(shards: int, batches: Batches) -> Batches:
    """Yield partial context tallies, partitioned by the owning shard and tagged with the source shard."""
    for batch in batches:
        for shard, levels in zip(
            batch["shard"].to_pylist(),
            map(_ngram_counts_by_order, blocks.tables(batch)),
        ):
            contexts, context_indices = _index_contexts(levels)
            counts = np.concatenate([level[-1] for level in levels[1:]])
            table = np.vstack(
                [
                    contexts,
                    *(
                        np.bincount(context_indices, component).astype(np.int64)
                        for component in _counts_to_tallies(counts)
                    ),
                ]
            )
            yield blocks.partition_by_shard(
                table, _assign_shards(contexts, shards), np.full(shards, shard)
            )


def _merge_tallies(asked: pa.Table) -> pa.Table:
    """Sum a shard's partial context tallies, emitting totals for itself and, in request order, each source shard."""
    shard = asked["shard"][0].as_py()
    partial_tallies = np.hstack(list(blocks.tables(asked)))
    contexts, context_indices = blocks.sum_by_key(
        partial_tallies, len(partial_tallies) - 4
    )
    last_ids = contexts[0]
    tallies = contexts[-4:]
    lengths = np.count_nonzero(contexts[:-4], axis=0)
    rows = []
    for source_shard, indices in zip(
        asked["tag"].to_pylist(),
        np.split(context_indices, np.cumsum(asked["records"].to_numpy())),
    ):
        rows.append(
            blocks.block(
                np.vstack([np.full(len(indices), shard), tallies[:, indices]]),
                source_shard,
                _REPLIES,
            )
        )
    is_shared = (last_ids == _START) | (last_ids > 0) & (lengths == 1)
    rows.append(
        blocks.block(
            np.vstack([last_ids, lengths, tallies])[:, is_shared],
            shard,
            _SHARED_CONTEXTS,
        )
    )
    # The remaining contexts align with the shard's lower-order n-grams that don't end a text, so they need no word ids.
    local_indices = np.flatnonzero(~is_shared)[
        np.argsort(lengths[~is_shared], kind="stable")
    ]
    rows.append(
        blocks.block(
            np.vstack([lengths, tallies]).take(local_indices, axis=1), shard, _CONTEXTS
        )
    )
    return pa.Table.from_pylist(rows)


def _compute_shard_stats(batches: Batches) -> Batches:
    """Yield each shard's load and its partial listed-word counts, unlisted-word tally and counts of counts."""
    for batch in batches:
        for shard, levels in zip(
            batch["shard"].to_pylist(),
            map(_ngram_counts_by_order, blocks.tables(batch)),
        ):
            ids, counts = levels[0]
            stats = {
                "load": ([shard], [levels[-1][-1].sum()]),
                "word": (ids[ids > 0], counts[ids > 0]),
                "tally": (
                    np.arange(4),
                    np.sum(_counts_to_tallies(counts[ids < 0]), axis=1),
                ),
            }
            for length, level_counts in enumerate(
                [counts[ids < 0], *(level[-1] for level in levels[1:])], 1
            ):
                stats[f"length {length}"] = (
                    np.arange(5),
                    _count_of_counts(level_counts),
                )
            for kind, (keys, values) in stats.items():
                yield pa.record_batch(
                    {"kind": pa.repeat(kind, len(keys)), "key": keys, "value": values}
                )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts <= 4], minlength=5)


def _stat_values_by_key(stats: pa.Table, kind: str, size: int) -> np.ndarray:
    matching_stats = stats.filter(pc.equal(stats["kind"], kind))
    values = np.zeros(size, np.int64)
    values[matching_stats["key"].to_numpy()] = matching_stats["value"].to_numpy()
    return values


def _build_shared_stats(
    stats: pa.Table,
    tallies: DataFrame,
    words: _Vocabulary,
    num_distinct_words: int,
    order: int,
    shards: int,
) -> _SharedModelStats:
    word_counts = _stat_values_by_key(stats, "word", len(words.listed) + _FIRST_WORD)
    tally = _stat_values_by_key(stats, "tally", 4) + np.sum(
        _counts_to_tallies(word_counts), axis=1
    )
    histograms = [
        _stat_values_by_key(stats, f"length {length}", 5)
        for length in range(1, order + 1)
    ]
    histograms[0] += _count_of_counts(word_counts)
    discounts_by_order = [
        discounts(dict(enumerate(histogram.tolist()))) for histogram in histograms
    ]
    num_oov_words = num_distinct_words - len(words.listed) if words.is_closed else 0
    uniform_prob = 1 / (num_distinct_words - num_oov_words + 2)

    def compute_batch_weights(batches: Batches) -> Batches:
        for table in blocks.coalesce_tables(
            table for batch in batches for table in blocks.tables(batch)
        ):
            yield pa.record_batch(
                {
                    "id": table[0],
                    "weight": _compute_context_weights(table[1:], discounts_by_order),
                }
            )

    # Id 0 represents the unlisted words. The empty context's weights apply to every predicted word.
    weights = np.full(len(word_counts), _to_log_weight(uniform_prob))
    if tally.any():
        weights += (
            _to_log_weight(_backoff(tally, discounts_by_order[0]))
            + _interpolate(word_counts, tally, discounts_by_order[0], uniform_prob)[1]
        )
    weights[_START] = 0
    weights[_UNKNOWN] += _to_log_weight(1 / (num_oov_words + 1))
    contexts = tallies.where(F.col("tag") == _SHARED_CONTEXTS)
    contexts = contexts.mapInArrow(
        compute_batch_weights, "id long, weight long"
    ).toArrow()
    np.add.at(weights, contexts["id"].to_numpy(), contexts["weight"].to_numpy())
    return _SharedModelStats(
        _stat_values_by_key(stats, "load", shards),
        discounts_by_order,
        uniform_prob,
        tally,
        word_counts,
        weights,
    )


def _to_log_weight(factor: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(factor) / NATS_PER_UNIT).astype(np.int64)


def _total_count(tallies: np.ndarray) -> np.ndarray:
    return tallies[0] + 2 * tallies[1] + 3 * tallies[2] + tallies[3]


def _backoff(tallies: np.ndarray, discount_values: tuple) -> np.ndarray:
    """Return each context's backoff factor, the probability mass removed by discounting."""
    return sum(
        discount * count for discount, count in zip(discount_values, tallies)
    ) / _total_count(tallies)


def _compute_context_weights(
    contexts: np.ndarray, discounts_by_order: list[tuple]
) -> np.ndarray:
    """Compute log backoff weights for contexts given as (length, tally) records."""
    return _to_log_weight(
        _backoff(
            contexts[1:],
            tuple(np.transpose(discounts_by_order).take(contexts[0], axis=1)),
        )
    )


def _interpolate(
    counts: np.ndarray,
    tallies: np.ndarray,
    discount_values: tuple,
    lower_order_probs: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute n-gram probabilities and weights from context tallies and the next lower order's probabilities."""
    backoff_probs = _backoff(tallies, discount_values) * lower_order_probs
    probs = (
        counts - np.array([0, *discount_values])[np.minimum(counts, 3)]
    ) / _total_count(tallies) + backoff_probs
    return probs, _to_log_weight(probs / backoff_probs)


def _compute_shard_weights(
    shard: pa.Table, shared: _SharedModelStats
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's n-grams and combined n-gram and context weights by ascending order, excluding listed unigrams."""
    tables_by_tag = [
        list(blocks.tables(shard.filter(pc.equal(shard["tag"], tag))))
        for tag in range(_SHARED_CONTEXTS)
    ]
    if not tables_by_tag[_COUNTS]:
        return
    levels = _ngram_counts_by_order(tables_by_tag[_COUNTS][0])
    contexts, context_indices = _index_contexts(levels)
    replies = np.hstack(sorted(tables_by_tag[_REPLIES], key=lambda reply: reply[0, 0]))[
        1:
    ]
    reply_indices = np.empty(replies.shape[1], np.int64)
    reply_indices[
        blocks.argsort_by_shard(_assign_shards(contexts, len(shared.loads)))
    ] = np.arange(len(reply_indices))
    local_contexts = np.hstack([np.empty((5, 0), np.int64), *tables_by_tag[_CONTEXTS]])
    backoff_weights = _compute_context_weights(local_contexts, shared.discounts)

    for length, (level, discount_values) in enumerate(zip(levels, shared.discounts), 1):
        last_ids, counts = level[0], level[-1]
        if length == 1:
            counts = np.where(
                last_ids < 0, counts, shared.word_counts[np.maximum(last_ids, 0)]
            )
            lower_order_probs, weights = _interpolate(
                counts, shared.tally, discount_values, shared.uniform
            )
        else:
            tallies = replies.take(
                reply_indices[context_indices[: len(last_ids)]], axis=1
            )
            context_indices = context_indices[len(last_ids) :]
            lower_order_probs, weights = _interpolate(
                counts,
                tallies,
                discount_values,
                lower_order_probs.repeat(levels[length - 2][-1]),
            )
        is_local = (last_ids < 0) | (length > 1)
        if length < len(levels):
            weights[is_local & (last_ids != _END)] += backoff_weights[
                local_contexts[0] == length
            ]
        yield level[:-1].compress(is_local, axis=1), weights[is_local]


def _join_shard_weights(
    texts: DataFrame, model: KneserNeyModel, slices: np.ndarray, buckets: int
) -> DataFrame:
    """Return (doc_id, weight) summed over the shards. `slices` is each shard's replica count; 0 skips the shard."""
    replicas = pa.table(
        {
            "shard": np.arange(len(slices)).repeat(slices),
            "slice": indices_within_segments(slices),
        }
    )
    shards = model.shards.join(
        F.broadcast(texts.sparkSession.createDataFrame(replicas)), "shard"
    )
    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            partial(_build_lookup_requests, model.order, model.words, slices),
            blocks.SCHEMA,
        )
        .groupBy("shard", "tag")
        .cogroup(shards.groupBy("shard", "slice"))
        .applyInArrow(partial(_lookup_weights, model.shared, buckets), blocks.SCHEMA)
        .groupBy("shard")
        .applyInArrow(_sum_document_weights, "doc_id long, weight long")
    )


def _build_lookup_requests(
    order: int, words: Broadcast, slices: np.ndarray, batches: Batches
) -> Batches:
    """Yield blocks of (doc_id, n-gram) lookup requests, tagged with their slice."""

    def build_chunk_requests(chunk: pa.RecordBatch) -> np.ndarray:
        ids, offsets = _encode_texts(chunk["text"], words.value, order)
        shard_ids = _assign_shards(np.vstack([ids, np.roll(ids, 1)]), len(slices))
        # Only the last start token ends a context that is used to predict a word.
        end_indices = np.flatnonzero(
            ((ids != _START) | (np.roll(ids, -1) != _START)) & (slices > 0)[shard_ids]
        )
        doc_ids = chunk["doc_id"].to_numpy().repeat(np.diff(offsets))
        return np.vstack(
            [
                shard_ids[end_indices],
                doc_ids[end_indices],
                _extract_ngrams(ids, end_indices, order),
            ]
        )

    # A retried task may receive its rows in a different order, but must still route each row to the same slice.
    slice_ids = TaskContext.get().partitionId() % np.maximum(slices, 1)
    for table in blocks.coalesce_tables(
        map(build_chunk_requests, iter_chunks(batches))
    ):
        yield blocks.partition_by_shard(table[1:], table[0], slice_ids)


def _lookup_weights(
    shared: Broadcast, buckets: int, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return blocks of per-document weight sums from one shard, bucketed by doc_id."""
    lookups = []
    for ngrams, weights in _compute_shard_weights(shard, shared.value):
        codes, hash_index = pd.Index(reduce(_extend_hashes, ngrams, 0)).factorize()
        # N-grams missing from the shard get index -1, which selects the appended zero.
        lookups.append(
            (hash_index, np.append(np.bincount(codes, weights), 0).astype(np.int64))
        )
    sums = np.empty((2, 0), np.int64)
    for table in blocks.coalesce_tables(blocks.tables(requests)):
        token_weights = shared.value.word_weights[np.maximum(table[1], 0)]
        hashes = 0
        for ids, (hash_index, weights) in zip(table[1:], lookups):
            hashes = _extend_hashes(hashes, ids)
            token_weights += weights[hash_index.get_indexer(hashes)]
        starts = blocks.run_starts(table[:1])
        sums, _ = blocks.sum_by_key(
            np.hstack(
                [sums, [table[0, starts], np.add.reduceat(token_weights, starts)]]
            ),
            1,
        )
    return pa.Table.from_batches(
        [
            blocks.partition_by_shard(
                sums, _assign_shards(sums[:1], buckets), np.zeros(buckets, np.int64)
            )
        ]
    )


def _sum_document_weights(answers: pa.Table) -> pa.Table:
    return pa.table(list(blocks.added(answers)), names=["doc_id", "weight"])
