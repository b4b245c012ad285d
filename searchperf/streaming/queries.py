"""Streaming entry points. Each processes all available data in a snapshot or warehouse and returns the stored result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from searchperf.operators.pages import extract_page_headers
from searchperf.operators.progress import completed_days
from searchperf.session import materialize
from searchperf.sources.snapshot import read_table, stream_table, create_shallow_clone
from searchperf.sources.warehouse import Warehouse
from searchperf.streaming import alerts, calls, pages, progress, records
from searchperf.streaming.runner import run_available_now


def stream_page_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load pages as they land, keeping the facts from the latest fetch of each offset."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "page_load",
        stream_table(spark, data_dir, "landed_pages"),
        pages.load_pages,
    )
    return pages.loaded_pages(warehouse)


def stream_page_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate pages by offset so that replays and restarts create no duplicates downstream."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "page_dedup",
        stream_table(spark, data_dir, "landed_pages"),
        pages.pass_new_offsets,
    )
    headers = extract_page_headers(warehouse.read(pages.PASSED_PAGES))
    return headers.select(
        "site_id", "data_date", "start_row", "page_id", "landed_at", "record_count"
    )


def stream_closed_date_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine and count pages for dates that were already completed or not yet due."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    completed = materialize(
        completed_days(read_table(spark, data_dir, "progress_log")), "completed-days"
    )
    merge_fn = partial(pages.gate_pages, completed=completed)
    run_available_now(
        warehouse, "date_gate", stream_table(spark, data_dir, "landed_pages"), merge_fn
    )
    return pages.count_accepted_and_dropped(warehouse)


def stream_date_completion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record when all pages for a date have landed, regardless of arrival order."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    headers = extract_page_headers(stream_table(spark, data_dir, "landed_pages"))
    run_available_now(warehouse, "date_completion", headers, pages.track_completion)
    return warehouse.read(pages.COMPLETED_DATES_TABLE)


def stream_daily_aggregate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update the daily aggregate as records arrive."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "daily_aggregate",
        stream_table(spark, data_dir, "search_raw"),
        records.add_to_daily_sums,
    )
    return records.daily_aggregate(warehouse)


def stream_latest_progress(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a table with the current progress state of each site-day."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "progress_state",
        stream_table(spark, data_dir, "progress_log"),
        progress.update_state,
    )
    return progress.read_progress_state(warehouse)


def stream_progress_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally compact the progress log, retaining all rows from its latest 90 minutes."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "compaction",
        stream_table(spark, data_dir, "progress_log"),
        progress.append_and_compact,
    )
    return progress.compacted_log(warehouse)


def stream_run_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize each site's progress rows into runs and flag those that exceed the time limit."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "runs",
        stream_table(spark, data_dir, "progress_log"),
        progress.update_runs,
    )
    return progress.read_runs(warehouse)


def stream_call_rate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor API calls per minute across all sites against the source's rate limit."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "call_rate",
        stream_table(spark, data_dir, "api_calls"),
        calls.update_call_minutes,
    )
    return warehouse.read(calls.CALL_MINUTES).drop("day")


def stream_error_causes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match each error to the failed calls in its lookback window."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    events = calls.union_errors_and_failures(
        *(stream_table(spark, data_dir, name) for name in ("error_log", "api_calls"))
    )
    run_available_now(warehouse, "error_causes", events, calls.update_error_causes)
    error_causes = warehouse.read(calls.ERROR_CAUSES)
    return error_causes.select(
        "error_id", "site_id", "failed_calls", "last_call_id", "last_status"
    )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit one alert for each ten-minute window in which a site's failed calls exceed the retry limit."""
    warehouse = warehouse or create_shallow_clone(spark, data_dir)
    run_available_now(
        warehouse,
        "failure_alerts",
        stream_table(spark, data_dir, "api_calls"),
        alerts.post_alerts,
    )
    return alerts.get_alerted_periods(warehouse)
