"""Read-only queries that build run plans from a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchperf.operators.pages import extract_page_headers
from searchperf.plans import dates, quota
from searchperf.sources.snapshot import SNAPSHOT_TIME, read_tables


def plan_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the dates in each site's window, showing which a run skips and the fetch order of the rest."""
    sites, log = read_tables(spark, data_dir, "sites", "progress_log")
    return dates.with_fetch_order(dates.work_list(sites, log, run_time))


def quota_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the pages that a run reads within each site's API call quota."""
    sites, log, pages = read_tables(
        spark, data_dir, "sites", "progress_log", "landed_pages"
    )
    return quota.select_pages_within_quota(
        extract_page_headers(pages), dates.work_list(sites, log, run_time)
    ).drop("row_limit")


def run_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run's start in Tokyo time, its cleanup cutoff and the date range for its mode."""
    return dates.resolve_run_ranges(
        *read_tables(spark, data_dir, "run_requests", "sites")
    )


def requested_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered date ranges, apply defaults and count the pending dates in each."""
    return dates.resolve_requested_ranges(
        *read_tables(spark, data_dir, "run_requests", "progress_log")
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the date ranges that each site needs to backfill."""
    return dates.find_incomplete_ranges(
        *read_tables(spark, data_dir, "sites", "progress_log"), run_time
    )
