"""Derive site-day states and resume positions from the append-only progress log.

Rows are selected by taking the `max` of a struct. Structs compare field by field with nulls lowest. Unlike a
ranking window, this allows partial aggregation before the shuffle, so a skewed site-day adds no extra cost.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import is_true, zero_if_null
from searchperf.operators.groups import join_per_group
from searchperf.schemas import SITE_DAY

STATE_COLUMNS = ["record_position", "is_date_completed", "updated_at"]


def is_completed() -> Column:
    """Check whether the row was written for a closing page."""
    return F.col("is_date_completed")


def has_records() -> Column:
    """Check whether the row indicates that records were fetched."""
    return F.col("record_position") > 0


def shows_progress() -> Column:
    """Check whether the loader counts the row as progress. An empty closing page completes a date at position 0."""
    return has_records() | is_completed()


def state_sort_key() -> Column:
    """Build the sort key for rows within a site-day. Completed rows rank above open rows regardless of timestamp."""
    return F.struct("is_date_completed", "updated_at", "record_position")


def _recency_sort_key() -> Column:
    return F.struct("updated_at", "data_date", "record_position", "is_date_completed")


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `data_date`."""
    return df.filter(F.col("data_date").isNotNull())


def _get_top_row_per_day(log: DataFrame, sort_key: Column) -> DataFrame:
    top_rows = (
        filter_dated_rows(log).groupBy(SITE_DAY).agg(F.max(sort_key).alias("best"))
    )
    return top_rows.select(*SITE_DAY, *(f"best.{name}" for name in STATE_COLUMNS))


def get_day_states(log: DataFrame) -> DataFrame:
    """Return each site-day's state for audits: its highest-ranked row at any position."""
    return _get_top_row_per_day(log, state_sort_key())


def current_state(log: DataFrame) -> DataFrame:
    """Return each site-day's state for the loader, using only rows that show progress."""
    return get_day_states(log.filter(shows_progress()))


def migrated_state(log: DataFrame) -> DataFrame:
    """Return each site-day's state for migrations, ignoring all rows at position 0."""
    return get_day_states(log.filter(has_records()))


def last_written(log: DataFrame) -> DataFrame:
    """Return each site-day's most recently written row, completed or not."""
    return _get_top_row_per_day(log, _recency_sort_key())


def completed_days(log: DataFrame) -> DataFrame:
    """Return completed site-days with their completed row count and earliest completion time."""
    return (
        filter_dated_rows(log)
        .filter(is_completed())
        .groupBy(SITE_DAY)
        .agg(
            F.count("*").alias("completed_rows"),
            F.min("updated_at").alias("completed_at"),
        )
    )


def open_days(log: DataFrame) -> DataFrame:
    """Return site-days that were started but never completed, with the last saved offset and its timestamp."""
    checkpoint = F.when(has_records(), F.struct("updated_at", "record_position"))
    days = (
        filter_dated_rows(log)
        .groupBy(SITE_DAY)
        .agg(F.bool_or(is_completed()).alias("done"), F.max(checkpoint).alias("saved"))
    )
    return days.filter(~is_true("done")).select(
        *SITE_DAY,
        zero_if_null("saved.record_position").alias("first_row"),
        F.col("saved.updated_at").alias("saved_at"),
    )


def get_last_positions(log: DataFrame) -> DataFrame:
    """Return each site's last written row with records (basis 'time') and its latest row by data date ('date')."""
    date_sort_key = F.struct(
        "data_date", "updated_at", "record_position", "is_date_completed"
    )
    latest_per_site = log.groupBy("site_id").agg(
        F.max(F.when(has_records(), _recency_sort_key())).alias("time"),
        F.max(date_sort_key).alias("date"),
    )

    def build_position(basis: str) -> Column:
        fields = [f"{basis}.{name}" for name in ("data_date", *STATE_COLUMNS)]
        return F.when(
            F.col(basis).isNotNull(), F.struct(F.lit(basis).alias("basis"), *fields)
        )

    return latest_per_site.select(
        "site_id",
        F.inline(
            F.array_compact(F.array(build_position("time"), build_position("date")))
        ),
    )


def get_resume_positions(sites: DataFrame, log: DataFrame, today: date) -> DataFrame:
    """Return two resume positions per site: from the latest date with an open row, and the latest date still open.

    They differ when a date was completed after an open row had been written for it.
    """
    days = (
        filter_dated_rows(log)
        .groupBy(SITE_DAY)
        .agg(
            F.max(F.when(~is_completed(), zero_if_null("record_position"))).alias(
                "open_row"
            ),
            F.max(F.when(shows_progress(), state_sort_key())).alias("state"),
        )
    )

    def get_latest_open_position(is_open: Column, offset_column: str) -> Column:
        return F.max(
            F.when(is_open, F.struct("data_date", F.col(offset_column).alias("row")))
        )

    positions = days.groupBy("site_id").agg(
        get_latest_open_position(F.col("open_row").isNotNull(), "open_row").alias(
            "by_row"
        ),
        get_latest_open_position(
            ~F.col("state.is_date_completed"), "state.record_position"
        ).alias("by_state"),
    )
    return sites.join(positions, "site_id", "left").select(
        "site_id",
        F.coalesce("by_row.data_date", F.lit(today)).alias("next_date"),
        zero_if_null("by_row.row").alias("next_row"),
        F.coalesce("by_state.data_date", F.lit(today)).alias("state_date"),
        zero_if_null("by_state.row").alias("state_row"),
    )


def get_recent_rows(log: DataFrame, limit: int = 50) -> DataFrame:
    """Return each site's `limit` most recently written rows. Each input partition keeps only that many per site."""
    recency_window = Window.partitionBy("site_id").orderBy(
        F.desc("updated_at"),
        F.desc("data_date"),
        F.desc("record_position"),
        F.desc("is_date_completed"),
    )
    ranked = log.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= limit
    )
    return ranked.select("site_id", "recency", "data_date", *STATE_COLUMNS)


def upsert_by_date(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per site-day, like MERGE: update all matching target rows and insert unmatched updates."""
    changes = updates.select(*SITE_DAY, F.struct(*STATE_COLUMNS).alias("new"))
    action = F.when(F.col("new").isNull(), "kept").otherwise("updated")
    updated_target = (
        join_per_group(target, changes, SITE_DAY, "left")
        .withColumn("state", F.coalesce("new", F.struct(*STATE_COLUMNS)))
        .select(*SITE_DAY, "state.*", action.alias("action"))
    )
    inserted = updates.join(target.select(SITE_DAY).distinct(), SITE_DAY, "left_anti")
    return updated_target.unionByName(inserted.withColumn("action", F.lit("inserted")))
