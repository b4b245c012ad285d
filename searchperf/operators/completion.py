"""Find the earliest time at which each site-day had a complete set of pages, using any fetch of each offset.

Each page is an edge from its start offset to the next offset. A complete set is a path from offset 0 through a
closing page, and is ready once all its pages have landed. Finding the earliest is a bottleneck shortest path problem.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.operators.blocks import (
    MAX_STEPS_PER_ROW,
    build_block_entries,
    leaves_block,
    group_steps_by_day,
)
from searchperf.operators.groups import split_by_group_size
from searchperf.operators.pages import is_closing, next_row
from searchperf.schemas import OFFSET_KEY, SITE_DAY
from searchperf.session import materialize

_SPAN_ENDS_TYPE = "array<struct<next_row: long, landed_at: timestamp, closes: boolean>>"


def get_page_spans(headers: DataFrame) -> DataFrame:
    """Return the distinct offset ranges (spans) covered by pages, each with its earliest landing time."""
    return _deduplicate_spans(
        headers.withColumns({"next_row": next_row(), "closes": is_closing()})
    )


def find_first_completions(
    spans: DataFrame, max_steps_per_row: int = MAX_STEPS_PER_ROW
) -> DataFrame:
    """Return each complete site-day's earliest completion time and record count, breaking ties by fewest records."""
    completion = F.struct(
        F.col("landed_at").alias("completed_at"), F.col("next_row").alias("records")
    )
    earliest = (
        _find_complete_spans(spans, max_steps_per_row, level=1)
        .groupBy(SITE_DAY)
        .agg(F.min(completion).alias("first"))
    )
    return earliest.select(*SITE_DAY, "first.*")


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*OFFSET_KEY, "next_row", "closes").agg(
        F.min("landed_at").alias("landed_at")
    )


def _find_complete_spans(
    spans: DataFrame, max_steps_per_row: int, level: int
) -> DataFrame:
    """Recursively merge adjacent spans and return those that run from offset 0 through a closing page."""
    small_groups, large_groups = split_by_group_size(
        spans.withColumn("first_row", F.lit(0).cast("long")),
        SITE_DAY,
        max_steps_per_row,
    )
    complete_spans = _merge_adjacent_spans(group_steps_by_day(small_groups)).filter(
        "closes"
    )
    if large_groups is None:
        return complete_spans
    block_spans = _merge_adjacent_spans(
        build_block_entries(large_groups, level)
    ).filter(F.col("closes") | leaves_block(level))
    block_spans = materialize(_deduplicate_spans(block_spans), "spliced-spans")
    is_complete = (F.col("start_row") == 0) & F.col("closes")
    next_level_spans = _find_complete_spans(
        block_spans.filter(~is_complete), max_steps_per_row, level + 1
    )
    return complete_spans.unionByName(block_spans.filter(is_complete)).unionByName(
        next_level_spans
    )


def _merge_adjacent_spans(entries: DataFrame) -> DataFrame:
    """Merge each row's contiguous `steps` into spans from its `entry` offset, until they close or cannot be extended."""

    def build_span_end(offset: Column, landed_at: Column, closes: Column) -> Column:
        return F.struct(
            offset.alias("next_row"),
            landed_at.alias("landed_at"),
            closes.alias("closes"),
        )

    def build_state(open_ends: Column, closed_ends: Column) -> Column:
        return F.struct(open_ends.alias("open_ends"), closed_ends.alias("closed_ends"))

    def apply_step(acc: Column, step: Column) -> Column:
        remaining_ends = F.filter(
            acc.open_ends, lambda span_end: span_end.next_row >= step.start_row
        )
        nearest_end = F.array_min(remaining_ends)
        extended_end = build_span_end(
            step.next_row,
            F.greatest(nearest_end.landed_at, step.landed_at),
            step.closes,
        )
        return (
            F.when(~nearest_end.next_row.eqNullSafe(step.start_row), acc)
            .when(
                step.closes,
                build_state(
                    remaining_ends, F.array_append(acc.closed_ends, extended_end)
                ),
            )
            .otherwise(
                build_state(
                    F.array_append(remaining_ends, extended_end), acc.closed_ends
                )
            )
        )

    initial_state = build_state(
        F.array(build_span_end(F.col("entry"), F.lit(None), F.lit(False))).cast(
            _SPAN_ENDS_TYPE
        ),
        F.array().cast(_SPAN_ENDS_TYPE),
    )
    span_ends = F.aggregate(
        "steps",
        initial_state,
        apply_step,
        lambda acc: F.concat(acc.open_ends, acc.closed_ends),
    )
    return entries.select(
        *SITE_DAY, F.col("entry").alias("start_row"), F.inline(span_ends)
    )
