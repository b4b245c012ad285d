"""Page ingestion from the remote source: fetch, land, validate and record in the ledger."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import as_utc, now_in_tokyo, tokyo_time
from searchperf.functions.measures import zero_if_null
from searchperf.jobs.migration import PROGRESS_LOG
from searchperf.jobs.replay import Replay
from searchperf.operators.pages import (
    deduplicate_pages,
    has_required_keys,
    next_row,
    build_landed_pages,
    extract_page_headers,
    page_records,
    paginate,
    record_count,
    with_progress,
)
from searchperf.operators.progress import open_days
from searchperf.operators.validation import explode_violations, with_rule_violations
from searchperf.plans.dates import is_pending, with_first_row, work_list
from searchperf.plans.stops import LAST_FETCH, compute_fetch_outcomes
from searchperf.schemas import OFFSET_KEY, PAGE_KEY
from searchperf.session import materialize
from searchperf.sources import files, landing
from searchperf.sources.remote import FetchPolicy, Transport, fetch_calls
from searchperf.sources.snapshot import LAYOUTS, create_table, log_rows
from searchperf.sources.warehouse import BY_MONTH, Warehouse
from searchperf.streaming.runner import run_available_now

CALL_LOG = "api_calls"
LANDED_PAGES = "landed_pages"
QUARANTINED_CALLS = "quarantined_calls"
ACCEPTED_RECORDS = "accepted_records"
REJECTED_RECORDS = "rejected_records"
PAGE_LEDGER = "page_ledger"

Source = Transport | Replay


def fetch_pending_dates(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch the dates that are pending for the next load."""
    plan = work_list(
        warehouse.read("sites"), warehouse.read(warehouse.progress_table), run_time
    )
    return fetch_days(warehouse, plan.filter(is_pending()), source, policy)


def fetch_open_dates(
    warehouse: Warehouse, source: Source, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch the remaining pages of each incomplete site-day from its saved offset, for a resumed load to append.

    This completes dates that have more pages than a single run's limit allows.
    """
    days = open_days(warehouse.read(warehouse.progress_table)).join(
        warehouse.read("sites"), "site_id"
    )
    return fetch_days(warehouse, days, source, policy)


def fetch_date_range(
    warehouse: Warehouse,
    source: Source,
    start: date,
    end: date,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch a date range for every site, including completed dates, e.g. to reload revised metrics."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start on {start}")
    days = warehouse.read("sites").withColumn(
        "data_date", F.explode(F.sequence(F.lit(start), F.lit(end)))
    )
    return fetch_days(warehouse, days, source, policy)


def fetch_first_pages(
    warehouse: Warehouse, source: Source, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch only the first page of each site's configured date."""
    sites = warehouse.read("sites").filter(F.col("start_date").isNotNull())
    days = sites.withColumns(
        {"data_date": F.col("start_date"), "daily_api_limit": F.lit(1)}
    )
    return fetch_days(warehouse, days, source, policy)


def fetch_days(
    warehouse: Warehouse, site_days: DataFrame, source: Source, policy: FetchPolicy
) -> DataFrame:
    """Fetch `site_days`, which must include site settings. Returns the progress and stop reason for each."""
    fetch_pages(warehouse, site_days, source, policy)
    return warehouse.read(LAST_FETCH)


def fetch_pages(
    warehouse: Warehouse, site_days: DataFrame, source: Source, policy: FetchPolicy
) -> DataFrame:
    """Fetch site-days within the remaining daily quota, log the API calls, then land and return the pages."""
    is_replay = isinstance(source, Replay)
    today = (source.clock if is_replay else now_in_tokyo()).date()
    site_days = materialize(
        _with_remaining_quota(warehouse, with_first_row(site_days), today, policy),
        "wanted-days",
    )
    calls = (
        source.calls(site_days, policy)
        if is_replay
        else materialize(fetch_calls(site_days, source, policy), "calls")
    )
    # Commit the calls separately so that a failed landing can be retried without consuming quota.
    parsed_calls = land_calls(warehouse, log_rows(warehouse, CALL_LOG, calls))
    warehouse.replace(
        LAST_FETCH, compute_fetch_outcomes(site_days, parsed_calls, policy)
    )
    return landing.calls_to_pages(parsed_calls)


def _with_remaining_quota(
    warehouse: Warehouse, site_days: DataFrame, today: date, policy: FetchPolicy
) -> DataFrame:
    create_table(warehouse, CALL_LOG)
    usage = (
        warehouse.read_dates(CALL_LOG, [today])
        .groupBy("site_id")
        .agg(F.count_distinct("call_id").alias("used"))
    )
    remaining_calls = F.greatest(policy.calls_per_day - zero_if_null("used"), F.lit(0))
    return (
        site_days.join(usage, "site_id", "left")
        .withColumn("calls_left", remaining_calls)
        .drop("used")
    )


def land_calls(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Write valid responses to the landing folder and quarantine the rest. Returns the parsed calls."""
    parsed_calls = materialize(landing.parse_calls(calls), "parsed-calls")
    landing.write_pages(landing.calls_to_pages(parsed_calls), warehouse.landing_folder)
    failed_calls = parsed_calls.filter(F.col("outcome") != "ok").drop("response")
    warehouse.append_new(
        QUARANTINED_CALLS, failed_calls, ["site_id", "call_id"], LAYOUTS[CALL_LOG]
    )
    return parsed_calls


def land_export(warehouse: Warehouse, records: DataFrame, run_time: datetime) -> None:
    """Paginate a flat export as the source would and land the pages, so that any load job can read them."""
    pages = build_landed_pages(
        paginate(records, warehouse.read("sites")), as_utc(run_time)
    )
    landing.write_pages(pages, warehouse.landing_folder)


def ingest_landed_pages(warehouse: Warehouse) -> DataFrame:
    """Append new files from the landing folder to the landed pages table, and return that table.

    Each JSON file is parsed only once. Loads then use Parquet, where headers can be read without scanning records.
    """
    spark = warehouse.spark
    folder = warehouse.landing_folder
    if files.list_names(spark, folder):
        page_stream = landing.stream_pages(spark, folder)
        run_available_now(
            warehouse,
            "landing",
            page_stream,
            lambda store, batch: store.append(LANDED_PAGES, batch),
        )
    return warehouse.read(LANDED_PAGES)


def summarize_landing(pages: DataFrame, quarantined_calls: DataFrame) -> DataFrame:
    """Return one row per API call, with its page's record count and metric totals, or its failure reason."""

    def sum_page_metric(metric: str) -> Column:
        zero = F.lit(0).cast("long")
        return zero_if_null(
            F.aggregate(
                f"response.rows.{metric}", zero, lambda acc, x: acc + zero_if_null(x)
            )
        )

    call_columns = [
        "call_id",
        "site_id",
        "outcome",
        "data_date",
        "start_row",
        "row_limit",
    ]
    landed_calls = pages.withColumns(
        {"call_id": F.col("page_id"), "outcome": F.lit("ok")}
    ).select(
        *call_columns,
        record_count().alias("record_count"),
        sum_page_metric("clicks").alias("clicks"),
        sum_page_metric("impressions").alias("impressions"),
    )
    return landed_calls.distinct().unionByName(
        quarantined_calls.select(call_columns), allowMissingColumns=True
    )


def validate_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Split all records into accepted and rejected tables. Returns their rule violations."""
    valid_records = page_records(deduplicate_pages(pages)).filter(has_required_keys())
    invalid_records = page_records(pages).filter(~has_required_keys()).distinct()
    with warehouse.transaction():
        accepted = warehouse.replace(
            ACCEPTED_RECORDS, with_rule_violations(valid_records)
        )
        rejected = warehouse.replace(
            REJECTED_RECORDS, with_rule_violations(invalid_records)
        )
    return explode_violations(accepted.unionByName(rejected))


def record_page_progress(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Log progress for each page not yet in the ledger, using its landing timestamp. Returns the new entries."""
    entries = with_progress(
        extract_page_headers(pages).distinct(), tokyo_time(F.col("landed_at"))
    ).select(
        "page_id",
        *OFFSET_KEY,
        "record_count",
        next_row().alias("next_row"),
        "record_position",
        "is_date_completed",
        "updated_at",
    )
    with warehouse.transaction():
        new_entries = warehouse.append_new(PAGE_LEDGER, entries, PAGE_KEY, BY_MONTH)
        log_rows(warehouse, PROGRESS_LOG, new_entries)
    return new_entries
