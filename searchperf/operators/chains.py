"""Pagination chains: the sequence of pages a loader reads when following a site-day's offsets.

A chain starts with the latest fetch at its first offset, advances by that page's record count, and ends at a
closing page or at an offset that was never ingested. Page sizes can differ between fetches, so ingested pages
may overlap and only some of them belong to the chain.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import is_true, zero_if_null, fill_nulls_with_zero
from searchperf.operators.blocks import (
    MAX_STEPS_PER_ROW,
    build_block_entries,
    group_steps_by_day,
)
from searchperf.operators.groups import join_per_group, split_by_group_size
from searchperf.operators.pages import is_closing, get_latest_fetches, next_row
from searchperf.schemas import OFFSET_KEY, SITE_DAY
from searchperf.session import materialize

_HEADER_FIELDS = ["page_id", "row_limit", "record_count"]


def follow_chains(
    headers: DataFrame,
    start_offsets: DataFrame | None = None,
    max_steps_per_row: int = MAX_STEPS_PER_ROW,
) -> DataFrame:
    """Return the headers in each site-day's chain, with a zero-based `page_index`.

    If given, `start_offsets` selects the site-days to process and provides the `first_row` of each. Otherwise,
    every site-day is traversed from offset 0.
    """

    def build_steps(
        page_headers: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        steps = get_latest_fetches(page_headers).select(
            *OFFSET_KEY,
            next_row().alias("next_row"),
            is_closing().alias("closes"),
            F.lit(1).alias("pages"),
            *_HEADER_FIELDS,
        )
        if start_offsets is None:
            return steps.withColumn("first_row", F.lit(0).cast("long"))
        return join_fn(steps, start_offsets.select(*SITE_DAY, "first_row"), SITE_DAY)

    small_groups, large_groups = split_by_group_size(
        headers, SITE_DAY, max_steps_per_row
    )
    # These site-days are known to be small, so all subsequent operations can reuse one shuffle by site-day.
    chains = _walk_whole_days(
        build_steps(small_groups.repartition(*SITE_DAY), DataFrame.join)
    )
    if large_groups is not None:
        steps = materialize(build_steps(large_groups, join_per_group), "long-chains")
        chains = chains.unionByName(_walk_by_blocks(steps, max_steps_per_row, level=1))
    return chains.select(*OFFSET_KEY, *_HEADER_FIELDS, "page_index")


def _walk_whole_days(steps: DataFrame) -> DataFrame:
    traversed = group_steps_by_day(steps).select(
        *SITE_DAY, F.inline(_traversed_steps())
    )
    return traversed.withColumn("page_index", _pages_before(SITE_DAY))


def _walk_by_blocks(steps: DataFrame, max_steps_per_row: int, level: int) -> DataFrame:
    """Traverse each block from every entry offset, select the subpaths on the chain, and explode them into steps."""
    subpaths = build_block_entries(steps, level).select(
        *SITE_DAY, "first_row", "entry", _traversed_steps().alias("path")
    )
    subpaths = materialize(subpaths, "chain-legs").filter(F.array_size("path") > 0)
    last_step = F.try_element_at("path", F.lit(-1))
    block_steps = subpaths.select(
        *SITE_DAY,
        "first_row",
        F.col("entry").alias("start_row"),
        last_step.next_row.alias("next_row"),
        last_step.closes.alias("closes"),
        F.aggregate(
            "path.pages", F.lit(0).cast("long"), lambda acc, pages: acc + pages
        ).alias("pages"),
    )
    small_groups, large_groups = split_by_group_size(
        block_steps, SITE_DAY, max_steps_per_row
    )
    chain_subpaths = _walk_whole_days(small_groups)
    if large_groups is not None:
        chain_subpaths = chain_subpaths.unionByName(
            _walk_by_blocks(large_groups, max_steps_per_row, level + 1)
        )

    subpath_key = [*SITE_DAY, "entry"]
    traversed = subpaths.join(
        chain_subpaths.withColumnRenamed("start_row", "entry"), subpath_key
    )
    traversed = traversed.select(*subpath_key, "page_index", F.inline("path"))
    return traversed.withColumn(
        "page_index", F.col("page_index") + _pages_before(subpath_key)
    ).drop("entry")


def _traversed_steps() -> Column:
    """Return the `steps` reachable from `entry`: all steps up to the final offset, excluding skipped ones."""

    def make_state(offset: Column, skipped_offsets: Column) -> Column:
        return F.struct(offset.alias("offset"), skipped_offsets.alias("jumped"))

    def advance(state: Column, step: Column) -> Column:
        return (
            F.when(
                (step.start_row == state.offset) & ~step.closes,
                make_state(step.next_row, state.jumped),
            )
            .when(
                step.start_row < state.offset,
                make_state(state.offset, F.array_append(state.jumped, step.start_row)),
            )
            .otherwise(state)
        )

    def filter_traversed(state: Column) -> Column:
        return F.filter(
            "steps",
            lambda step: (step.start_row <= state.offset)
            & ~F.array_contains(state.jumped, step.start_row),
        )

    return F.aggregate(
        "steps",
        make_state(F.col("entry"), F.array().cast("array<long>")),
        advance,
        filter_traversed,
    )


def _pages_before(path_key: list[str]) -> Column:
    return F.sum("pages").over(
        Window.partitionBy(path_key).orderBy("start_row")
    ) - F.col("pages")


def find_closed_days(chains: DataFrame) -> DataFrame:
    """Return the site-days whose chain reaches a closing page."""
    return chains.filter(is_closing()).select(SITE_DAY)


def summarise_chains(headers: DataFrame) -> DataFrame:
    """Return each site-day's chain size, completeness, missing offset and unused page count."""
    page_counts = headers.groupBy(SITE_DAY).agg(
        F.count_distinct("page_id").alias("landed_pages")
    )
    chain_stats = (
        follow_chains(headers)
        .groupBy(SITE_DAY)
        .agg(
            F.count("*").alias("chain_pages"),
            F.sum("record_count").alias("records"),
            F.bool_or(is_closing()).alias("closed"),
        )
    )
    return page_counts.join(chain_stats, SITE_DAY, "left").select(
        *SITE_DAY,
        *fill_nulls_with_zero("chain_pages", "records"),
        is_true("closed").alias("is_complete"),
        F.when(~is_true("closed"), zero_if_null("records")).alias("missing_row"),
        (F.col("landed_pages") - zero_if_null("chain_pages")).alias("unused_pages"),
    )
