"""Two-pass exact deduplication with a Bloom filter, using only built-in Spark functions.

The first pass adds each text's hash to a counting Bloom filter and keeps the cells with a count of at least two. The
second probes those cells with each hash. A row that maps to a cell with a count of one is definitely unique and skips
the shuffle; only the remaining candidates are shuffled and compared by SHA-256.

The filter consists of blocks with four lanes of fifteen 4-bit counters. A hash increments one cell in each lane of a
single block, so tasks merge their partial filters by summing longs, and a probe reads a single word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.llm.documents import lower_ascii, get_document_texts, exclude_documents
from searchperf.operators.groups import join_per_group
from searchperf.operators.membership import bit_mask
from searchperf.session import materialize

MAX_FILTER_WORDS = 1 << 22

_LANES = _COUNTER_BITS = 4
_CELLS_PER_LANE = 15
_ROWS_PER_BLOCK = 4
_COUNTER_LSB_MASK = int("1" * _CELLS_PER_LANE, 16)


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Group exact duplicates and return (doc_id, keep_id, group_size, kept, digest) for each document.

    Texts are compared after lowercasing A-Z, and `digest` is the SHA-256 of the lowercased text. The document with the
    largest id in each group is kept. Null and empty texts are equal. Rows with a null id are dropped and the rest are
    deduplicated by id. Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    digest = F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")
    digests = materialize(get_document_texts(docs).select("doc_id", digest), "digests")
    candidates, unique = split_duplicate_candidates(digests, max_filter_words)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        join_per_group(candidates, groups, ["digest"])
        .unionByName(
            unique.withColumns(
                {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
            )
        )
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, preserving all columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def split_duplicate_candidates(
    df: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows by `digest` into (possible duplicates, definitely unique rows).

    The counters scale with the row count and stay distributed. The broadcast filter is folded into at most
    `max_filter_words` words, which may add false positives but never causes false negatives.
    """
    block = F.pmod(F.xxhash64("digest"), F.lit(df.count() // _ROWS_PER_BLOCK + 1))
    offsets = [
        F.pmod(F.xxhash64("digest", F.lit(lane)), _CELLS_PER_LANE) * _COUNTER_BITS
        for lane in range(_LANES)
    ]
    mask = _interleave_lanes([bit_mask(offset) for offset in offsets])
    counters = df.groupBy(block.alias("block")).agg(
        F.array([F.try_sum(bit_mask(offset)) for offset in offsets]).alias("lanes"),
        F.count("*").alias("hits"),
        F.bit_or(mask).alias("seen"),
    )
    lane_masks = [
        _repeated_counter_mask(F.col("lanes")[lane]) for lane in range(_LANES)
    ]
    may_overflow = F.col("hits") >= 1 << _COUNTER_BITS
    repeated_bits = F.when(may_overflow, F.col("seen")).when(
        F.least(*lane_masks) > 0, _interleave_lanes(lane_masks)
    )
    bloom = (
        counters.filter(repeated_bits.isNotNull())
        .groupBy((F.col("block") % max_filter_words).alias("word"))
        .agg(F.bit_or(repeated_bits).alias("bits"))
    )
    bloom = F.broadcast(materialize(bloom, "repeat-filter"))
    join_condition = (block % max_filter_words == F.col("word")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, join_condition, "left_semi"), df.join(
        bloom, join_condition, "left_anti"
    )


def _repeated_counter_mask(lane: Column) -> Column:
    """Return a mask with the lowest bit set for each counter in the lane that is at least 2."""
    return _bitwise_or_all(
        [F.shiftright(lane, bit) for bit in range(1, _COUNTER_BITS)]
    ).bitwiseAND(_COUNTER_LSB_MASK)


def _interleave_lanes(lanes: list[Column]) -> Column:
    """Interleave the lanes into a single word. Each lane must use only the lowest bit of each counter."""
    return _bitwise_or_all([F.shiftleft(bits, lane) for lane, bits in enumerate(lanes)])


def _bitwise_or_all(words: list[Column]) -> Column:
    return reduce(lambda acc, word: acc.bitwiseOR(word), words)
