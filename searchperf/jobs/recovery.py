"""Recovery of inconsistent or incomplete dates that no scheduled run will reprocess."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import civil, latest_available_date
from searchperf.functions.measures import is_true, zero_if_null
from searchperf.jobs.ingest import Source, fetch_days
from searchperf.jobs.load import loading
from searchperf.jobs.migration import PROGRESS_LOG
from searchperf.operators.chains import find_closed_days, follow_chains
from searchperf.operators.pages import (
    prune_to_dates,
    extract_page_headers,
    with_progress,
)
from searchperf.operators.progress import get_day_states, filter_dated_rows
from searchperf.plans.dates import days_per_run, with_first_row
from searchperf.schemas import SITE_DAY
from searchperf.session import materialize
from searchperf.sources.remote import FetchPolicy
from searchperf.sources.snapshot import log_rows
from searchperf.sources.warehouse import Warehouse

REFETCH_QUEUE = "refetch_queue"


def problem_days(
    sites: DataFrame, facts: DataFrame, progress_log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the site-days that need recovery, with their `problem` and stored row count.

    A completed date is 'lost' if none of its fetched records is stored, and 'overfilled' if it has more stored rows
    than fetched records. An incomplete date is 'abandoned' once it falls outside its site's lookback window.
    """
    row_counts = (
        filter_dated_rows(facts).groupBy(SITE_DAY).agg(F.count("*").alias("saved"))
    )
    site_days = row_counts.join(get_day_states(progress_log), SITE_DAY, "full").join(
        sites, "site_id"
    )
    saved = zero_if_null("saved")
    fetched = zero_if_null("record_position")
    is_completed = is_true("is_date_completed")
    is_before_window = F.col("data_date") <= F.date_sub(
        F.lit(latest_available_date(run_time)), days_per_run()
    )
    problem = (
        F.when(is_completed & (fetched > 0) & (saved == 0), "lost")
        .when(is_completed & (fetched > 0) & (saved > fetched), "overfilled")
        .when(~is_completed & is_before_window, "abandoned")
    )
    return site_days.select(
        *SITE_DAY, problem.alias("problem"), saved.alias("rows_before")
    ).filter("problem IS NOT NULL")


def recover(warehouse: Warehouse, pages: DataFrame, run_time: datetime) -> DataFrame:
    """Reload the problem dates whose pages have all landed, and queue the rest for refetching.

    Returns the problems and the `action` taken for each.
    """
    facts = warehouse.read(warehouse.fact_table, full_scan=True)
    log = warehouse.read(warehouse.progress_table)
    problems = materialize(
        problem_days(warehouse.read("sites"), facts, log, run_time), "problem-days"
    )
    pages = prune_to_dates(pages, problems)
    chains = materialize(
        follow_chains(extract_page_headers(pages), with_first_row(problems)), "chains"
    )
    closed_days = find_closed_days(chains)
    pages_to_load = chains.join(closed_days, SITE_DAY, "left_semi")
    with loading(warehouse, pages, pages_to_load, civil(run_time)) as reloaded_facts:
        warehouse.replace_rows(warehouse.fact_table, closed_days, reloaded_facts)
        log_rows(warehouse, PROGRESS_LOG, with_progress(pages_to_load, civil(run_time)))
        warehouse.replace(
            REFETCH_QUEUE,
            problems.join(closed_days, SITE_DAY, "left_anti").drop("rows_before"),
        )
    return problems.join(
        closed_days.withColumn("action", F.lit("reloaded")), SITE_DAY, "left"
    ).fillna({"action": "queued"})


def fetch_queued_dates(
    warehouse: Warehouse, source: Source, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch the dates queued by the last recovery run, so that the next one can reload them."""
    return fetch_days(
        warehouse,
        warehouse.read(REFETCH_QUEUE).join(warehouse.read("sites"), "site_id"),
        source,
        policy,
    )
