"""Rules for pruning the progress log. Each returns the retained rows and only removes rows older than the cutoff."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import civil
from searchperf.functions.measures import is_true
from searchperf.operators.progress import current_state
from searchperf.schemas import SITE_DAY

# Rows within the retention period may belong to a run that is still in progress.
RETENTION = timedelta(minutes=90)

# Placeholder positions written by a legacy loader, and the date range covered by the purge.
PLACEHOLDER_POSITIONS = (0, 25_000)
PURGED_DATES = (date(1900, 1, 1), date(9999, 12, 31))


def is_expired(cutoff: datetime) -> Column:
    """Check whether the row was written before the cutoff; false if `updated_at` is null."""
    return F.col("updated_at").isNotNull() & (F.col("updated_at") < civil(cutoff))


def without_zero_rows(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop expired rows at position 0, completed or not."""
    return log.filter(~(is_expired(cutoff) & F.col("record_position").eqNullSafe(0)))


def without_superseded_rows(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Among expired rows, keep the latest per site-day, including ties, and drop those with a null date."""
    expired = log.filter(is_expired(cutoff))
    latest = expired.groupBy(SITE_DAY).agg(F.max("updated_at").alias("updated_at"))
    return log.filter(~is_expired(cutoff)).unionByName(
        expired.join(latest, latest.columns, "left_semi")
    )


def keep_latest(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Run the routine cleanup: drop expired rows at position 0, then superseded expired rows.

    This ignores the completed flag, so unlike `keep_state` it can reopen a date.
    """
    return without_superseded_rows(without_zero_rows(log, cutoff), cutoff)


def keep_state(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Among expired rows, keep only the one that determines each site-day's state."""
    return log.filter(~is_expired(cutoff)).unionByName(
        current_state(log.filter(is_expired(cutoff)))
    )


def is_placeholder(positions: Sequence[int] = PLACEHOLDER_POSITIONS) -> Column:
    """Check whether a dated row has a placeholder position. Never returns null."""
    return is_true(
        F.col("record_position").isin(*positions)
        & F.col("data_date").between(*PURGED_DATES)
    )


def without_placeholders(
    log: DataFrame, cutoff: datetime, positions: Sequence[int] = PLACEHOLDER_POSITIONS
) -> DataFrame:
    """Drop expired rows that have a date and a placeholder position."""
    return log.filter(~(is_expired(cutoff) & is_placeholder(positions)))


# Takes the log and the retention cutoff; returns the retained rows.
PruningRule = Callable[[DataFrame, datetime], DataFrame]

RULES: dict[str, PruningRule] = {
    "keep_latest": keep_latest,
    "keep_state": keep_state,
    "zero_rows": without_zero_rows,
    "superseded_rows": without_superseded_rows,
    "placeholders": without_placeholders,
}
