"""Null-aware aggregations and ratios for search metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions from this one onward share a bucket because their clicks are too sparse to distinguish them.
MAX_RANK_SLOT = 20


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Apply `total` to each column, preserving its name."""
    return [total(name).alias(name) for name in names]


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Replace nulls with 0 in each column, preserving its name."""
    return [zero_if_null(name).alias(name) for name in names]


def click_rate() -> Column:
    """Return the click-through rate (clicks / impressions), or null if there are no impressions."""
    return F.try_divide("clicks", "impressions")


def is_ranked() -> Column:
    """Check that a fact row has a valid position. Averages below 1 come from missing positions counted as 0."""
    return F.col("avg_position") >= 1


def is_plausible() -> Column:
    """Check that a fact row is ranked, has impressions, and has no more clicks than impressions."""
    return (
        is_ranked()
        & (F.col("impressions") > 0)
        & (F.col("clicks") <= F.col("impressions"))
    )


def weighted_position(condition: Column | None = None) -> Column:
    """Compute the impression-weighted average position of ranked rows, or null if they have no impressions."""
    weight = F.when(
        is_ranked() if condition is None else is_ranked() & condition,
        F.col("impressions"),
    )
    return F.try_divide(F.sum(weight * F.col("avg_position")), F.sum(weight))


def rank_slot() -> Column:
    """Bucket a fact row's average position into an integer rank from 1 to `MAX_RANK_SLOT`."""
    return F.floor(F.least("avg_position", F.lit(MAX_RANK_SLOT))).cast("int")
