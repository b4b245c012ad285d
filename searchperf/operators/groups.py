"""Data skew helpers: a size check before collecting a group in one task, and a join that can split hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.session import materialize

# Roughly matches the 64 MB of shuffle data that Spark assigns to one task.
ROWS_PER_TASK = 1_000_000


def split_by_group_size(
    rows: DataFrame, keys: list[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into those in groups of at most `limit` rows and those in larger groups (None if there are none)."""
    large_group_keys = (
        rows.groupBy(keys).count().filter(F.col("count") > limit).select(keys)
    )
    if large_group_keys.isEmpty():
        return rows, None
    large_group_keys = materialize(large_group_keys, "large-groups")
    return rows.join(large_group_keys, keys, "left_anti"), rows.join(
        large_group_keys, keys, "left_semi"
    )


def join_per_group(
    rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `per_group`, which has one row per key, so that Spark can split skewed partitions.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle, which is not
    true of an aggregate on the join key. Also joining on the key's hash forces a separate shuffle on that side.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    return (
        rows.withColumns(key_hash)
        .join(per_group.withColumns(key_hash), [*key_hash, *keys], how)
        .drop(*key_hash)
    )
