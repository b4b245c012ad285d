"""Size-bounded step arrays for traversing a site-day's pagination offsets.

A step links `start_row` to `next_row`, or ends the traversal if `closes` is true. A site-day with few steps is
traversed within a single row. Larger ones are split into blocks by offset range, and each block is traversed from
every possible entry offset: one per page size in use. The resulting paths become the steps of a smaller problem,
which is solved recursively with wider blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.schemas import SITE_DAY

# Limits a row's step array to about 0.5 MB.
MAX_STEPS_PER_ROW = 10_000

# Blocks are 2**10 times as wide as those of the level below.
_BITS_PER_LEVEL = 10

_WALK_KEY = [*SITE_DAY, "first_row"]


def _collect_sorted_steps(steps: DataFrame) -> Column:
    fields = steps.drop(*_WALK_KEY, "start_row").columns
    return F.sort_array(F.collect_list(F.struct("start_row", *fields))).alias("steps")


def _block_id(offset_col: str, level: int) -> Column:
    return F.shiftright(offset_col, min(level * _BITS_PER_LEVEL, 63))


def leaves_block(level: int) -> Column:
    """Return whether a step continues the traversal in a different block."""
    return ~F.col("closes") & (
        _block_id("next_row", level) != _block_id("start_row", level)
    )


def group_steps_by_day(steps: DataFrame) -> DataFrame:
    """Collect each site-day's sorted `steps` and starting `entry` offset. Callers must check the step count first."""
    return (
        steps.groupBy(_WALK_KEY)
        .agg(_collect_sorted_steps(steps))
        .withColumn("entry", F.col("first_row"))
    )


def build_block_entries(steps: DataFrame, level: int) -> DataFrame:
    """Return one row per possible `entry` offset into a block, with that block's sorted `steps`."""
    blocks = steps.groupBy(
        *_WALK_KEY, _block_id("start_row", level).alias("block")
    ).agg(_collect_sorted_steps(steps))
    entry = F.explode(
        F.array_compact(
            F.array("first_row", F.when(leaves_block(level), F.col("next_row")))
        )
    )
    entries = (
        steps.select(*SITE_DAY, entry.alias("entry"))
        .distinct()
        .withColumn("block", _block_id("entry", level))
    )
    return blocks.join(entries, [*SITE_DAY, "block"]).drop("block")
