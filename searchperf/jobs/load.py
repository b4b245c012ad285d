"""Jobs that load landed pages into the fact table.

Every load first materializes the headers of its input pages, then writes their facts, and only then their
progress rows. The writes commit atomically, so a restart never sees a partial load.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import civil
from searchperf.functions.measures import zero_if_null
from searchperf.jobs import reports
from searchperf.jobs.maintenance import prune_progress
from searchperf.jobs.migration import LAST_LOADED_SETTING, PROGRESS_LOG
from searchperf.operators.aggregate import PAGE_FACT_KEY, aggregate_with_rejects
from searchperf.operators.chains import find_closed_days, follow_chains
from searchperf.operators.facts import upsert_by_key
from searchperf.operators.groups import ROWS_PER_TASK
from searchperf.operators.pages import (
    deduplicate_pages,
    is_closing,
    get_latest_fetches,
    next_row,
    prune_to_dates,
    extract_page_headers,
    page_records,
    with_progress,
)
from searchperf.operators.progress import completed_days, open_days
from searchperf.operators.pruning import PruningRule, keep_latest
from searchperf.plans.dates import is_pending, work_list
from searchperf.plans.quota import compute_day_outcomes, select_pages_within_quota
from searchperf.plans.stops import LAST_FETCH, with_stop_causes
from searchperf.schemas import FACT, FACT_KEY, OFFSET_KEY, PAGE_KEY, SITE_DAY
from searchperf.session import materialize, meanwhile
from searchperf.sources.snapshot import log_rows
from searchperf.sources.warehouse import BY_DATE, BY_MONTH, BY_RUN, Warehouse

logger = logging.getLogger(__name__)

RUN_OUTCOMES = "run_outcomes"
QUARANTINED_RECORDS = "quarantined_records"
APPENDED_PAGES = "appended_pages"


def run_scheduled(
    warehouse: Warehouse,
    pages: DataFrame,
    run_time: datetime,
    pruning_rule: PruningRule = keep_latest,
) -> DataFrame:
    """Run the main job: prune the progress log, load each site in its own mode, record failures and write reports.

    Returns the outcome of each date in each site's window.
    """
    return run_planned(warehouse, lambda pending: pages, run_time, pruning_rule)


def run_planned(
    warehouse: Warehouse,
    get_pages: Callable[[DataFrame], DataFrame],
    run_time: datetime,
    pruning_rule: PruningRule,
) -> DataFrame:
    """Run the same job as `run_scheduled`, calling `get_pages` to get the pages for the plan's pending site-days."""

    def finalize_run(outcomes: DataFrame) -> None:
        reports.record_failures(warehouse, outcomes, run_time)
        _end_backfill(warehouse, outcomes)
        reports.enqueue_run_reports(warehouse, outcomes, run_time)

    try:
        prune_progress(warehouse, run_time, pruning_rule)
    except Exception:
        logger.exception(
            "the progress log could not be pruned; the load goes on with all of it"
        )
    with reports.recording_crash(warehouse, run_time):
        if (
            previous_outcomes := _get_finished_run_outcomes(
                warehouse, "scheduled", run_time
            )
        ) is not None:
            return previous_outcomes
        plan = _plan_run(warehouse, run_time, F.lit(True))
        return _load_windows(
            warehouse,
            get_pages(plan.filter(is_pending())),
            plan,
            "scheduled",
            run_time,
            finalize_run,
        )


def load_recent_dates(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Load incomplete dates in the daily lookback window for sites that have finished their backfill."""
    if (
        previous_outcomes := _get_finished_run_outcomes(warehouse, "daily", run_time)
    ) is not None:
        return previous_outcomes
    return _load_windows(
        warehouse,
        pages,
        _plan_run(warehouse, run_time, ~F.col("initial_run")),
        "daily",
        run_time,
    )


def backfill_new_sites(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Load the backfill window for sites awaiting their initial run, then switch them to daily runs."""
    if (
        previous_outcomes := _get_finished_run_outcomes(warehouse, "backfill", run_time)
    ) is not None:
        return previous_outcomes
    plan = _plan_run(warehouse, run_time, F.col("initial_run"))
    return _load_windows(
        warehouse, pages, plan, "backfill", run_time, partial(_end_backfill, warehouse)
    )


def _get_finished_run_outcomes(
    warehouse: Warehouse, job: str, run_time: datetime
) -> DataFrame | None:
    """Return a finished run's outcomes so that callers can skip rerunning it, or None if it has not finished."""
    if RUN_OUTCOMES not in warehouse.tables:
        return None
    run_date_outcomes = warehouse.read_dates(RUN_OUTCOMES, [run_time.date()])
    previous_outcomes = run_date_outcomes.filter(
        (F.col("job") == job) & (F.col("run_time") == civil(run_time))
    )
    if previous_outcomes.isEmpty():
        return None
    logger.info("the %s run of %s has already finished", job, run_time)
    return previous_outcomes


def _plan_run(
    warehouse: Warehouse, run_time: datetime, site_filter: Column
) -> DataFrame:
    sites = warehouse.read("sites").filter(site_filter).drop("start_date")
    return materialize(
        work_list(sites, warehouse.read(warehouse.progress_table), run_time),
        "work-list",
    )


def _load_windows(
    warehouse: Warehouse,
    pages: DataFrame,
    plan: DataFrame,
    job: str,
    run_time: datetime,
    finalize_run: Callable[[DataFrame], None] = lambda outcomes: None,
) -> DataFrame:
    """Overwrite the facts of each site-day the run reads pages for, and call `finalize_run` in the same transaction.

    Outcomes are derived from the headers, so their small writes run concurrently with the large fact write.
    """
    pages = prune_to_dates(pages, plan.filter(is_pending()))
    read = materialize(
        select_pages_within_quota(extract_page_headers(pages), plan), "pages-read"
    )

    def write_outcomes() -> DataFrame:
        last_fetch = (
            warehouse.read(LAST_FETCH) if LAST_FETCH in warehouse.tables else None
        )
        outcomes = with_stop_causes(compute_day_outcomes(plan, read), last_fetch)
        run_outcomes = outcomes.withColumns(
            {"job": F.lit(job), "run_time": civil(run_time)}
        )
        finalize_run(
            stored_outcomes := warehouse.append(RUN_OUTCOMES, run_outcomes, BY_RUN)
        )
        return stored_outcomes

    with warehouse.transaction(), meanwhile(
        warehouse.spark, write_outcomes
    ) as outcomes_future:
        with loading(warehouse, pages, read, civil(run_time)) as facts:
            warehouse.replace_rows(
                warehouse.fact_table,
                read.filter(F.col("start_row") == 0).select(SITE_DAY),
                facts,
            )
            log_rows(warehouse, PROGRESS_LOG, with_progress(read, civil(run_time)))
    return outcomes_future.result()


def _end_backfill(warehouse: Warehouse, outcomes: DataFrame) -> None:
    backfilled_sites = (
        outcomes.filter("initial_run")
        .select("site_id", F.lit(True).alias("ran"))
        .distinct()
    )
    sites = warehouse.read("sites").join(backfilled_sites, "site_id", "left")
    warehouse.replace(
        "sites",
        sites.withColumn("initial_run", F.col("initial_run") & F.col("ran").isNull()),
    )


@contextmanager
def loading(
    warehouse: Warehouse,
    pages: DataFrame,
    read: DataFrame,
    insert_time: Column,
    keys: Sequence[str] = FACT_KEY,
) -> Iterator[DataFrame]:
    """Open a load transaction for the pages whose headers are in `read`. Yields their facts for the caller to write.

    Rejected records are quarantined concurrently, along with their page and offset.
    """
    timestamped = deduplicate_pages(pages, read).withColumn(
        "insert_time_japan", insert_time
    )
    facts, rejected = aggregate_with_rejects(
        page_records(timestamped, "insert_time_japan"), [*keys, "insert_time_japan"]
    )
    quarantine = partial(
        warehouse.append_new,
        QUARANTINED_RECORDS,
        rejected,
        [*PAGE_KEY, "source_row"],
        BY_MONTH,
    )
    with warehouse.transaction(), meanwhile(warehouse.spark, quarantine):
        yield facts.select(
            *keys, "impressions", "clicks", "avg_position", "insert_time_japan"
        )
        warehouse.configure(LAST_LOADED_SETTING, warehouse.fact_table)


def resume_open_dates(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Resume each incomplete site-day from its saved offset. Returns the appended facts, aggregated per page."""
    start_offsets = materialize(
        open_days(warehouse.read(warehouse.progress_table)), "open-days"
    )
    pages = prune_to_dates(pages, start_offsets)
    read = materialize(
        follow_chains(extract_page_headers(pages), start_offsets), "pages-read"
    )
    with loading(warehouse, pages, read, civil(run_time), PAGE_FACT_KEY) as facts:
        warehouse.append(warehouse.fact_table, facts)
        _log_page_progress(warehouse, read.join(start_offsets, SITE_DAY), run_time)
    return facts.drop("page_id")


def _log_page_progress(
    warehouse: Warehouse, headers: DataFrame, run_time: datetime
) -> None:
    # New rows must not predate the saved row, or the next resume would start from the old offset again.
    log_rows(
        warehouse,
        PROGRESS_LOG,
        with_progress(headers, F.greatest(civil(run_time), "saved_at")),
    )


def _sync_progress_log(
    warehouse: Warehouse, read: DataFrame, run_time: datetime
) -> None:
    """Log pages that advance a site-day past its recorded progress, so that a resume does not append them again."""
    if warehouse.progress_table in warehouse.tables:
        log = warehouse.read(warehouse.progress_table)
        incomplete = read.join(completed_days(log), SITE_DAY, "left_anti").join(
            open_days(log), SITE_DAY, "left"
        )
        _log_page_progress(
            warehouse,
            incomplete.filter(is_closing() | (next_row() > zero_if_null("first_row"))),
            run_time,
        )


def load_first_pages(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Append the first page of each site's configured date without logging progress. Returns the appended facts.

    Not idempotent: rows are appended even if the site-day has already been loaded, including by an earlier call.
    """
    sites = warehouse.read("sites")
    days = sites.select("site_id", F.col("start_date").alias("data_date")).dropna()
    first_pages = prune_to_dates(pages, days).filter(F.col("start_row") == 0)
    read = materialize(
        get_latest_fetches(extract_page_headers(first_pages)).join(
            days, SITE_DAY, "left_semi"
        ),
        "pages-read",
    )
    return _append_page_facts(warehouse, first_pages, read, run_time).select(FACT.names)


def append_pages(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Append pages at offsets not yet appended, aggregating each page separately. Returns the appended facts."""
    with warehouse.transaction():
        new_headers = warehouse.append_new(
            APPENDED_PAGES,
            get_latest_fetches(extract_page_headers(pages)),
            OFFSET_KEY,
            BY_MONTH,
        )
        return _append_page_facts(warehouse, pages, new_headers, run_time)


def _append_page_facts(
    warehouse: Warehouse, pages: DataFrame, read: DataFrame, run_time: datetime
) -> DataFrame:
    with loading(warehouse, pages, read, civil(run_time), PAGE_FACT_KEY) as facts:
        warehouse.append(warehouse.fact_table, facts.select(FACT.names), BY_DATE)
    return facts.drop("page_id")


def reload_complete_dates(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite every site-day whose pages have all landed, regardless of logged progress. Returns those site-days."""
    chains = materialize(follow_chains(extract_page_headers(pages)), "chains")
    days = find_closed_days(chains)
    read = chains.join(days, SITE_DAY, "left_semi")
    with loading(warehouse, pages, read, civil(run_time)) as facts:
        warehouse.replace_rows(warehouse.fact_table, days, facts)
        _sync_progress_log(warehouse, read, run_time)
    return days


def upsert_facts(
    warehouse: Warehouse, pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert landed metrics by site-day, URL and query, retaining rows that the source no longer returns.

    Returns all rows of the updated site-days, each with its merge action.
    """
    chains = materialize(follow_chains(extract_page_headers(pages)), "chains")
    with loading(warehouse, pages, chains, civil(run_time)) as updates:
        days = materialize(updates.select(SITE_DAY).distinct(), "updated-days")
        # Scanning two small columns identifies the partitions to merge and gives an upper bound on rows per key.
        row_counts = (
            warehouse.read_touched(warehouse.fact_table, days).groupBy(SITE_DAY).count()
        )
        existing_days = materialize(
            row_counts.join(days, SITE_DAY, "left_semi"), "stored-days"
        )
        has_small_groups = existing_days.filter(
            F.col("count") > ROWS_PER_TASK
        ).isEmpty()
        existing = warehouse.read_touched(warehouse.fact_table, existing_days).join(
            existing_days, SITE_DAY, "left_semi"
        )
        merged = materialize(
            upsert_by_key(existing, updates, has_small_groups), "merged-facts"
        )
        warehouse.replace_rows(
            warehouse.fact_table,
            existing_days.select(SITE_DAY),
            merged,
            are_keys_stored=True,
        )
        _sync_progress_log(warehouse, chains, run_time)
    return merged
