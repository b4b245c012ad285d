"""Compute each run's date window and the dates in it that still need loading."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.clock import (
    SOURCE_LAG_DAYS,
    latest_available_date,
    tokyo_date,
    tokyo_time,
    typed_date,
)
from searchperf.functions.measures import is_true, zero_if_null
from searchperf.operators.groups import join_per_group
from searchperf.operators.progress import completed_days, is_completed
from searchperf.operators.pruning import RETENTION
from searchperf.schemas import SITE_DAY, SITE_DEFAULTS


def days_per_run() -> Column:
    """Return the number of days in a run's window, based on its mode (initial or daily)."""
    initial_days = F.coalesce(
        "initial_fetch_days", F.lit(SITE_DEFAULTS["initial_fetch_days"])
    )
    daily_days = F.coalesce(
        "daily_fetch_days", F.lit(SITE_DEFAULTS["daily_fetch_days"])
    )
    return F.when(F.col("initial_run"), initial_days).otherwise(daily_days)


def is_pending() -> Column:
    """Check whether a date in the work list still needs loading."""
    return F.col("completed_rows") == 0


def explode_window_dates(
    sites: DataFrame, run_time: datetime, window_days: Column
) -> DataFrame:
    """Explode each site's settings into one row for each of the latest `window_days` available dates."""
    day_offsets = sites.withColumn(
        "age", F.explode(F.sequence(F.lit(0), window_days - 1))
    )
    return day_offsets.withColumn(
        "data_date", F.date_sub(F.lit(latest_available_date(run_time)), "age")
    ).drop("age")


def work_list(sites: DataFrame, log: DataFrame, run_time: datetime) -> DataFrame:
    """Return every date in each site's window, with the site's settings and the date's completed row count."""
    days = explode_window_dates(sites, run_time, days_per_run())
    joined = days.join(completed_days(log), SITE_DAY, "left")
    return joined.select(
        *days.columns, zero_if_null("completed_rows").alias("completed_rows")
    )


def with_first_row(days: DataFrame) -> DataFrame:
    """Add a `first_row` start offset of 0 unless the column already exists."""
    return (
        days
        if "first_row" in days.columns
        else days.withColumn("first_row", F.lit(0).cast("long"))
    )


def with_fetch_order(work_items: DataFrame) -> DataFrame:
    """Return the status of each site-day in the work list, numbering each site's pending dates newest first."""
    recency_window = Window.partitionBy("site_id").orderBy(F.desc("data_date"))
    return work_items.select(
        *SITE_DAY,
        "completed_rows",
        F.when(is_pending(), "pending").otherwise("completed").alias("status"),
        F.when(is_pending(), F.count_if(is_pending()).over(recency_window)).alias(
            "fetch_order"
        ),
    )


def _due_date_at_request() -> Column:
    return F.date_sub(tokyo_date(F.col("requested_at")), SOURCE_LAG_DAYS)


def resolve_run_ranges(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each run's start in Tokyo time, its cleanup cutoff and the date range for its requested mode."""
    started_at = tokyo_time(F.col("requested_at"))
    return requests.join(sites.drop("initial_run"), "site_id", "left").select(
        "run_id",
        "site_id",
        started_at.alias("started_japan"),
        started_at.cast("string").alias("started_text"),
        (started_at - F.lit(RETENTION)).alias("cleanup_before"),
        F.date_sub(_due_date_at_request(), days_per_run() - 1).alias("range_start"),
        _due_date_at_request().alias("range_end"),
    )


def resolve_requested_ranges(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Parse user-entered date ranges, apply defaults and count the pending dates in each.

    A range can span thousands of years, so it is never exploded. Instead, the site's completed dates within
    the range are counted from an array whose size is bounded by one entry per calendar day.
    """

    def parse_date_or_default(column_name: str, default: Column) -> Column:
        return F.when(
            F.col(column_name) != "", typed_date(F.col(column_name))
        ).otherwise(default)

    start = F.col("range_start")
    end = F.col("range_end")
    ranges = requests.withColumn(
        "range_start", parse_date_or_default("start_date", _due_date_at_request())
    ).withColumn("range_end", parse_date_or_default("end_date", start))
    completed_by_site = (
        completed_days(log)
        .groupBy("site_id")
        .agg(F.collect_list("data_date").alias("completed"))
    )
    is_valid = start.isNotNull() & end.isNotNull()
    day_count = F.greatest(F.datediff(end, start) + 1, F.lit(0)).cast("long")
    completed_count = zero_if_null(
        F.array_size(F.filter("completed", lambda day: day.between(start, end)))
    )
    output_columns = {
        "range_start": start,
        "range_end": end,
        "day_count": day_count,
        "pending_days": day_count - completed_count,
    }
    return join_per_group(ranges, completed_by_site, ["site_id"], "left").select(
        "run_id",
        "site_id",
        is_valid.alias("is_valid"),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def find_incomplete_ranges(
    sites: DataFrame, log: DataFrame, run_time: datetime
) -> DataFrame:
    """Find the date ranges in each site's backfill window that were never completed.

    Gaps lie between completed dates, so only logged dates need to be examined. The day after the window
    is added as a completed sentinel row to close the last gap.
    """
    window_end = F.lit(latest_available_date(run_time))
    backfill_windows = sites.select(
        "site_id", F.date_sub(window_end, "initial_fetch_days").alias("before_window")
    )
    logged_days = (
        log.groupBy(SITE_DAY)
        .agg(is_true(F.bool_or(is_completed())).alias("done"))
        .join(backfill_windows, "site_id")
        .filter(
            (F.col("data_date") > F.col("before_window"))
            & (F.col("data_date") <= window_end)
        )
    )
    days = logged_days.unionByName(
        backfill_windows.withColumns(
            {"data_date": F.date_add(window_end, 1), "done": F.lit(True)}
        )
    )
    preceding_rows = (
        Window.partitionBy("site_id")
        .orderBy("data_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_completed_date = F.coalesce(
        F.max(F.when(F.col("done"), F.col("data_date"))).over(preceding_rows),
        "before_window",
    )
    return (
        days.withColumn("gap_start", F.date_add(last_completed_date, 1))
        .groupBy("site_id", "gap_start")
        .agg(
            F.date_sub(F.max("data_date"), 1).alias("gap_end"),
            F.datediff(F.max("data_date"), "gap_start").cast("long").alias("gap_days"),
            F.count_if(~F.col("done")).alias("started_days"),
        )
        .filter(F.col("gap_days") > 0)
    )
