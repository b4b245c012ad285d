"""Selective joins on wide rows that shuffle only the rows that may match.

A Bloom filter on the join keys splits the rows at scan time. Its size is capped, so it can always be broadcast.
Above about ten million keys, more and more false positives reach the exact join, but results are unaffected.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at `position` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches on all columns of `keys_df`."""
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    word_index = F.shiftrightunsigned(key_hash, 32) % MAX_FILTER_WORDS
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (bit_mask(F.shiftright(key_hash, 6 * n)) for n in range(_BITS_PER_KEY)),
    )
    bloom = keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    might_match = (word_index == bloom["word"]) & (
        bloom["bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom), might_match, "left_semi"), df.join(
        F.broadcast(bloom), might_match, "left_anti"
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run an inner, left, left_semi or left_anti join, prefiltering `df` with a Bloom filter. Reads `lookup_df` twice."""
    candidates, unmatched = split_by_bloom_filter(df, lookup_df.select(keys))
    joined = candidates.join(lookup_df, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
