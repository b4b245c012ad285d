"""Named queries that run the audits against a snapshot."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from searchperf.audits import calls, facts, progress
from searchperf.functions.measures import total
from searchperf.operators.facts import reconcile_tables
from searchperf.operators.pruning import RETENTION
from searchperf.sources.snapshot import (
    SNAPSHOT_TIME,
    read_table,
    read_tables,
    create_shallow_clone,
)

logger = logging.getLogger(__name__)

# Default dates for the detailed audit: a high-volume date, a finalized date and the latest date due.
AUDITED_DATES = (date(2024, 1, 15), date(2024, 2, 4), date(2024, 2, 8))


def inspect_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize progress log row counts and state per site-day, writing the newest dates first."""
    summary = progress.summarize_progress_log(
        read_table(spark, data_dir, "progress_log")
    ).orderBy("site_id", F.desc("data_date"))
    observed_summary = summary.observe(
        observation := Observation(), total("row_count").alias("rows")
    )
    stored_summary = create_shallow_clone(spark, data_dir).replace(
        "progress_summary", observed_summary
    )
    logger.info("the progress log holds %d rows", observation.get["rows"])
    return stored_summary


def reconcile_progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's row count in the migrated progress table with its number of logged dates."""
    return progress.reconcile_counts(
        *read_tables(spark, data_dir, "progress_log", "progress_v2")
    )


def progress_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days whose state would be changed or lost by rebuilding the progress table."""
    return progress.find_migration_state_changes(
        read_table(spark, data_dir, "progress_log")
    )


def cleanup_preview(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Dry-run every pruning rule, counting the rows it would delete and the dates it would reopen."""
    return progress.compute_pruning_impact(
        read_table(spark, data_dir, "progress_log"), run_time - RETENTION
    )


def cleanup_reopened_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the completed site-days that routine cleanup would reopen, with the number of affected fact rows."""
    log, stored_facts = read_tables(spark, data_dir, "progress_log", "search_fact")
    return progress.find_dates_reopened_by_cleanup(
        log, stored_facts, run_time - RETENTION
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load latency relative to the daily schedule, per site and month."""
    return progress.compute_completion_delays(
        read_table(spark, data_dir, "progress_log")
    )


def restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days whose load restarted, with the number of fetched records abandoned."""
    return progress.restarts(read_table(spark, data_dir, "progress_log"))


def date_health(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Return the fact row count and progress state of each site-day, optionally filtered to `dates`."""
    tables = read_tables(
        spark, data_dir, "sites", "search_fact", "progress_log", dates=dates
    )
    status = facts.get_site_day_status(*tables, run_time)
    return status if dates is None else status.filter(F.col("data_date").isin(*dates))


def fetch_vs_saved(
    spark: SparkSession, data_dir: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Reconcile fetched and saved counts and report potential duplicates, optionally filtered to `dates`."""
    return facts.reconcile_fetched_and_saved(
        *read_tables(spark, data_dir, "search_fact", "progress_log", dates=dates)
    )


def audit_chosen_dates(
    spark: SparkSession, data_dir: str, dates: date | Collection[date] = AUDITED_DATES
) -> DataFrame:
    """Reconcile landed and stored row counts, accounting for rejected and merged records.

    `dates` is a single date, a list, or a range from `dates_between`. Only those dates are read.
    """
    dates = [dates] if isinstance(dates, date) else dates
    tables = read_tables(
        spark,
        data_dir,
        "sites",
        "search_fact",
        "progress_log",
        "landed_pages",
        dates=dates,
    )
    return facts.reconcile_landed_records(*tables, dates)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site-day's duplicate rows by cause."""
    return facts.count_duplicates_by_cause(read_table(spark, data_dir, "search_fact"))


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cheap duplicate check on the whole fact table using approximate distinct key counts per date."""
    return facts.estimate_duplicates(read_table(spark, data_dir, "search_fact"))


def fact_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the migrated fact table with its source row by row."""
    return reconcile_tables(
        *read_tables(spark, data_dir, "search_fact", "search_fact_v2")
    )


def fact_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing fact rows per site and data quality rule."""
    return facts.count_quality_violations(read_table(spark, data_dir, "search_fact"))


def source_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source's revisions to site-days that are already stored."""
    return facts.find_source_revisions(
        *read_tables(spark, data_dir, "landed_pages", "search_fact")
    )


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days with unusually low or high fact row counts."""
    return facts.find_volume_anomalies(read_table(spark, data_dir, "search_fact"))


def url_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized URLs that the source reports under multiple raw variants."""
    return facts.find_url_variants(read_table(spark, data_dir, "search_raw"))


def api_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group API calls into retry sequences per request and report whether each succeeded within the retry limit."""
    return calls.sessionize_retries(read_table(spark, data_dir, "api_calls"))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and peak per-minute API call counts with the source's quotas."""
    return calls.compute_quota_usage(read_table(spark, data_dir, "api_calls"))


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each error that references a date, report whether and when that date was later completed."""
    return calls.find_error_recoveries(
        *read_tables(spark, data_dir, "error_log", "progress_log")
    )
