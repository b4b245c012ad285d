"""Queries that run each job on a shallow clone of a snapshot and return what the job wrote."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchperf.functions.measures import is_true, fill_nulls_with_zero
from searchperf.jobs import (
    daily,
    ingest,
    load,
    maintenance,
    migration,
    recovery,
    reports,
)
from searchperf.jobs.replay import Replay
from searchperf.operators import pruning
from searchperf.operators.facts import profile_site_days, compute_daily_totals
from searchperf.operators.pages import is_closing, extract_page_headers
from searchperf.plans.dates import work_list
from searchperf.plans.quota import compute_day_outcomes, select_pages_within_quota
from searchperf.plans.stops import LAST_FETCH
from searchperf.schemas import OFFSET_KEY, SITE_DAY
from searchperf.sources.landing import read_pages
from searchperf.sources.remote import CALLS_PER_DAY, FetchPolicy
from searchperf.sources.snapshot import (
    SNAPSHOT_TIME,
    read_table,
    read_tables,
    create_shallow_clone,
)
from searchperf.sources.warehouse import Warehouse


def _read_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(warehouse.fact_table, full_scan=True)


def _with_stored_totals(warehouse: Warehouse, site_days: DataFrame) -> DataFrame:
    """Add fact totals and progress row counts for each site-day, reading only the matching fact partitions."""
    fact_totals = compute_daily_totals(
        warehouse.read_touched(warehouse.fact_table, site_days)
    )
    log_counts = (
        warehouse.read(warehouse.progress_table)
        .groupBy(SITE_DAY)
        .agg(F.count("*").alias("progress_rows"))
    )
    joined = site_days.join(fact_totals, SITE_DAY, "left").join(
        log_counts, SITE_DAY, "left"
    )
    return joined.select(
        *site_days.columns,
        *fill_nulls_with_zero("fact_rows", "progress_rows", "clicks", "impressions")
    )


def _build_replay_source(
    spark: SparkSession, data_dir: str, run_time: datetime, calls_per_day: int
) -> tuple[Replay, FetchPolicy]:
    """Return a source that replays the snapshot's recorded responses, and a policy that retries every failed call."""
    source = Replay(read_table(spark, data_dir, "source_replies"), run_time)
    return source, FetchPolicy(calls_per_day=calls_per_day, retry_refusals=True)


def fetch_source_pages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Fetch and land every site's pending dates, and return each date's progress and stop cause."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "api_calls"
    )
    source, policy = _build_replay_source(spark, data_dir, run_time, calls_per_day)
    fetch_results = ingest.fetch_pending_dates(warehouse, source, run_time, policy)
    return fetch_results.select(
        *SITE_DAY, "calls", "pages_landed", "records", "is_complete", "cause"
    )


def fetch_and_load_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Run the daily fetch and load, and return each date's outcome and stored totals."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "api_calls", "search_fact"
    )
    source, policy = _build_replay_source(spark, data_dir, run_time, calls_per_day)
    totals = _with_stored_totals(
        warehouse, daily.fetch_and_load(warehouse, source, run_time, policy)
    )
    return totals.join(
        warehouse.read(LAST_FETCH).select(*SITE_DAY, "calls"), SITE_DAY, "left"
    ).select(
        *SITE_DAY,
        "status",
        *fill_nulls_with_zero("calls"),
        "pages_read",
        "records",
        "fact_rows",
        "progress_rows",
        "impressions"
    )


def fetch_stop_causes(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Return the stop cause of each date the daily job leaves incomplete. Failures are also logged and reported."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "api_calls"
    )
    source, policy = _build_replay_source(spark, data_dir, run_time, calls_per_day)
    maintenance.prune_progress(warehouse, run_time)
    incomplete = ingest.fetch_pending_dates(warehouse, source, run_time, policy).filter(
        "NOT is_complete"
    )
    reports.record_fetch_failures(warehouse, incomplete, run_time)
    return incomplete.select(
        *SITE_DAY,
        "start_record",
        "attempts",
        "processed_count",
        "cause",
        "last_status",
        "detail"
    )


def parse_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid JSON responses as page files, quarantine the rest, and summarize both."""
    warehouse = create_shallow_clone(spark, data_dir)
    ingest.land_calls(warehouse, read_table(spark, data_dir, "api_calls"))
    landed_pages = read_pages(spark, warehouse.landing_folder)
    return ingest.summarize_landing(
        landed_pages, warehouse.read(ingest.QUARANTINED_CALLS)
    )


def land_flat_export(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Convert the flat export to page files for the load jobs, and return the header of each landed page."""
    warehouse = create_shallow_clone(spark, data_dir, "sites")
    ingest.land_export(warehouse, read_table(spark, data_dir, "search_raw"), run_time)
    headers = extract_page_headers(read_pages(spark, warehouse.landing_folder))
    return headers.select(
        *OFFSET_KEY, "row_limit", "record_count", is_closing().alias("is_closing")
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed records as accepted or rejected, and list the validation rules they violate."""
    return ingest.validate_pages(
        create_shallow_clone(spark, data_dir),
        read_table(spark, data_dir, "landed_pages"),
    )


def page_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a progress row to the log for each landed page, and return it with the page's next offset."""
    warehouse = create_shallow_clone(spark, data_dir, "progress_log")
    return ingest.record_page_progress(
        warehouse, read_table(spark, data_dir, "landed_pages")
    )


def scheduled_run(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the full scheduled load, and return each date's outcome with its fact and progress row counts."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    outcomes = load.run_scheduled(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )
    totals = _with_stored_totals(warehouse, outcomes)
    return totals.select(
        *SITE_DAY, "status", "pages_read", "records", "fact_rows", "progress_rows"
    )


def daily_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load recent incomplete dates for sites in daily mode, and return the fact rows written."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    outcomes = load.load_recent_dates(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )
    loaded_days = outcomes.filter(F.col("pages_read") > 0)
    return warehouse.read_touched(warehouse.fact_table, loaded_days).join(
        loaded_days, SITE_DAY, "left_semi"
    )


def initial_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill new sites, and return each date's progress and stored totals."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    outcomes = load.backfill_new_sites(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )
    return _with_stored_totals(
        warehouse, outcomes.filter(F.col("pages_read") > 0)
    ).select(
        *SITE_DAY,
        "pages_read",
        "record_position",
        "is_date_completed",
        "fact_rows",
        "clicks",
        "impressions"
    )


def resume_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Resume incomplete dates from their saved offsets, and return the fact rows added."""
    warehouse = create_shallow_clone(spark, data_dir, "progress_log", "search_fact")
    return load.resume_open_dates(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )


def single_page_load(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the first page of each site's configured date, and return the fact rows added."""
    warehouse = create_shallow_clone(spark, data_dir, "sites", "search_fact")
    return load.load_first_pages(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )


def append_page_aggregates(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Aggregate each landed page separately into an empty fact table, and return the rows added."""
    return load.append_pages(
        create_shallow_clone(spark, data_dir),
        read_table(spark, data_dir, "landed_pages"),
        run_time,
    )


def idempotent_reload(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Overwrite every fully landed date, and return the resulting totals for each site-day in the table."""
    warehouse = create_shallow_clone(spark, data_dir, "search_fact")
    reloaded_days = load.reload_complete_dates(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )
    totals = compute_daily_totals(_read_facts(warehouse)).withColumnRenamed(
        "fact_rows", "row_count"
    )
    return totals.join(
        reloaded_days.withColumn("reloaded", F.lit(True)), SITE_DAY, "left"
    ).select(
        *SITE_DAY,
        is_true("reloaded").alias("reloaded"),
        "row_count",
        "clicks",
        "impressions"
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert landed metrics into the fact table, and return the rows of the affected site-days."""
    warehouse = create_shallow_clone(spark, data_dir, "search_fact")
    return load.upsert_facts(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )


def recover_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Reload or queue lost, overfilled and abandoned dates, and return their row counts before and after."""
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    problems = recovery.recover(
        warehouse, read_table(spark, data_dir, "landed_pages"), run_time
    )
    totals = _with_stored_totals(warehouse, problems)
    return totals.withColumnsRenamed(
        {"fact_rows": "rows_after", "impressions": "impressions_after"}
    ).select(
        *SITE_DAY,
        "problem",
        "action",
        "rows_before",
        "rows_after",
        "progress_rows",
        "impressions_after"
    )


def run_report(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write each site's success report to the outbox and return it. Only the page headers are needed."""
    sites, progress_log, pages = read_tables(
        spark, data_dir, "sites", "progress_log", "landed_pages"
    )
    work_items = work_list(sites, progress_log, run_time)
    outcomes = compute_day_outcomes(
        work_items, select_pages_within_quota(extract_page_headers(pages), work_items)
    )
    return reports.enqueue_run_reports(
        create_shallow_clone(spark, data_dir), outcomes, run_time
    )


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged error's notification to the outbox and return it."""
    return reports.enqueue_error_reports(
        create_shallow_clone(spark, data_dir), read_table(spark, data_dir, "error_log")
    )


def cleanup_progress(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the progress log after the pruning that precedes every run."""
    return maintenance.prune_progress(
        create_shallow_clone(spark, data_dir, "progress_log"), run_time
    )


def cleanup_progress_values(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the progress log after the one-off purge of old placeholder positions."""
    warehouse = create_shallow_clone(spark, data_dir, "progress_log")
    return maintenance.prune_progress(warehouse, run_time, pruning.without_placeholders)


def compact_progress_keep_state(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Prune the progress log without reopening any completed date, and return the result."""
    return maintenance.prune_progress(
        create_shallow_clone(spark, data_dir, "progress_log"),
        run_time,
        pruning.keep_state,
    )


def progress_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each date's latest log row into the migrated progress table, and return the table."""
    return maintenance.upsert_progress(
        create_shallow_clone(spark, data_dir, "progress_log", "progress_v2")
    )


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after removing duplicates caused by retries and restarts."""
    return maintenance.deduplicate_facts(
        create_shallow_clone(spark, data_dir, "search_fact")
    )


def fact_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table consolidated to one row per site-day, URL and query."""
    return maintenance.consolidate_facts(
        create_shallow_clone(spark, data_dir, "search_fact")
    )


def migrate_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact migration, and profile each site-day of the new table."""
    warehouse = create_shallow_clone(spark, data_dir, "search_fact")
    migration.migrate_facts(warehouse)
    return profile_site_days(_read_facts(warehouse))


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental fact migration, which adds the rows after each site's latest migrated date."""
    warehouse = create_shallow_clone(spark, data_dir, "search_fact", "search_fact_v2")
    source, target_before = read_tables(
        spark, data_dir, "search_fact", "search_fact_v2"
    )
    migration.migrate_facts(warehouse)
    return migration.summarize_backfill(source, target_before, _read_facts(warehouse))


def fact_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 5),
    end: date = date(2024, 2, 8),
) -> DataFrame:
    """Read a date range from the partitioned fact table, which requires a partition filter.

    A warehouse is read in place. A snapshot is unpartitioned, so the range is first written to a partitioned table.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.tables:
        facts_in_range = create_shallow_clone(
            spark, data_dir, "search_fact"
        ).read_range("search_fact", start, end)
        warehouse = create_shallow_clone(spark, data_dir)
        warehouse.append(
            warehouse.fact_table, facts_in_range, migration.MIGRATED_LAYOUT
        )
    return warehouse.read_range(warehouse.fact_table, start, end)


def repair_fact_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recopy the dates that are missing, partial, duplicated or stale in the migrated fact table."""
    return migration.repair_facts(
        create_shallow_clone(spark, data_dir, "search_fact", "search_fact_v2")
    )


def migrate_progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the migrated progress table after inserting each date's top-ranked row. `added` flags the new rows."""
    warehouse = create_shallow_clone(spark, data_dir, "progress_log", "progress_v2")
    existing_rows = warehouse.read("progress_v2").withColumn("added", F.lit(False))
    return existing_rows.unionByName(
        migration.migrate_progress(warehouse).withColumn("added", F.lit(True))
    )


def rebuild_progress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the progress table with one row per date, verify it and cut over to it."""
    return migration.rebuild_progress(
        create_shallow_clone(spark, data_dir, "progress_log")
    )


def swap_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Swap in both migrated tables, and summarize the main tables and their backups."""
    warehouse = create_shallow_clone(
        spark, data_dir, "search_fact", "search_fact_v2", "progress_log", "progress_v2"
    )
    migration.swap_in_migrated(warehouse, run_time)
    return reduce(
        DataFrame.unionByName,
        (migration.summarize_table(warehouse, name) for name in warehouse.tables),
    )
