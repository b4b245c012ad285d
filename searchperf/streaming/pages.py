"""Merge functions for the landed pages stream: loading, deduplication, and filtering of early and late pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import SOURCE_LAG_DAYS, tokyo_date, tokyo_time
from searchperf.functions.measures import total, sum_columns, fill_nulls_with_zero
from searchperf.jobs.load import loading
from searchperf.jobs.migration import PROGRESS_LOG
from searchperf.operators.aggregate import PAGE_FACT_KEY
from searchperf.operators.completion import find_first_completions, get_page_spans
from searchperf.operators.groups import join_per_group
from searchperf.operators.pages import (
    deduplicate_pages,
    get_first_fetches,
    is_closing,
    get_latest_fetches,
    extract_page_headers,
    saved_position,
    with_progress,
)
from searchperf.schemas import OFFSET_KEY, PAGE, PAGE_KEY, SITE_DAY
from searchperf.session import materialize
from searchperf.sources.snapshot import log_rows
from searchperf.sources.warehouse import BY_DATE, Warehouse

LOADED_PAGES = "loaded_pages"
PASSED_PAGES = "passed_pages"
ACCEPTED_PAGES = "accepted_pages"
DROPPED_PAGES_TABLE = "dropped_pages"
LANDED_SPANS_TABLE = "landed_spans"
COMPLETED_DATES_TABLE = "completed_dates"


def load_pages(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert facts, then log progress, for each page that is the latest fetch of its offset so far.

    Facts include their page's offset and ID so that a later fetch can replace an earlier one.
    They are timestamped with the page's landing time, which is independent of processing time.
    """
    incoming = materialize(
        get_latest_fetches(extract_page_headers(batch)), "arrived-pages"
    )
    warehouse.create(LOADED_PAGES, incoming.schema, BY_DATE)
    existing = warehouse.read_touched(LOADED_PAGES, incoming)
    pages_to_load = get_latest_fetches(existing.unionByName(incoming)).join(
        existing, PAGE_KEY, "left_anti"
    )
    pages_to_load = warehouse.append(LOADED_PAGES, pages_to_load)

    landing_time = tokyo_time(F.col("landed_at"))
    with loading(warehouse, batch, pages_to_load, landing_time, PAGE_FACT_KEY) as facts:
        warehouse.create(warehouse.fact_table, facts.schema, BY_DATE)
        if "start_row" not in warehouse.schema(warehouse.fact_table).names:
            raise ValueError(
                "these facts belong to the batch loads; the streaming load needs a warehouse of its own"
            )
        refetched_offsets = pages_to_load.join(
            existing, OFFSET_KEY, "left_semi"
        ).select(OFFSET_KEY)
        warehouse.replace_rows(warehouse.fact_table, refetched_offsets, facts)
        log_rows(warehouse, PROGRESS_LOG, with_progress(pages_to_load, landing_time))


def loaded_pages(warehouse: Warehouse) -> DataFrame:
    """Return the latest page loaded by `load_pages` for each offset, with its progress and fact totals."""
    facts_by_offset = warehouse.read(warehouse.fact_table).groupBy(OFFSET_KEY)
    fact_totals = facts_by_offset.agg(
        F.count("*").alias("fact_rows"), *sum_columns("clicks", "impressions")
    )
    return (
        get_latest_fetches(warehouse.read(LOADED_PAGES))
        .join(fact_totals, OFFSET_KEY, "left")
        .select(
            *OFFSET_KEY,
            "page_id",
            saved_position().alias("record_position"),
            is_closing().alias("is_date_completed"),
            *fill_nulls_with_zero("fact_rows", "clicks", "impressions"),
        )
    )


def pass_new_offsets(warehouse: Warehouse, batch: DataFrame) -> None:
    """Deduplicate pages by offset, appending the first arrival in full and dropping later ones."""
    warehouse.create(PASSED_PAGES, PAGE, BY_DATE)
    existing = warehouse.read_touched(PASSED_PAGES, batch)
    new_headers = get_first_fetches(extract_page_headers(batch)).join(
        existing, OFFSET_KEY, "left_anti"
    )
    warehouse.append(PASSED_PAGES, deduplicate_pages(batch, new_headers))


def gate_pages(warehouse: Warehouse, batch: DataFrame, completed: DataFrame) -> None:
    """Accept pages, or quarantine them as 'early' (date not yet due) or 'late' (date already completed).

    `completed` holds the first completion time of each site-day.
    """
    landed_at = F.col("landed_at")
    is_early = F.col("data_date") > F.date_sub(tokyo_date(landed_at), SOURCE_LAG_DAYS)
    drop_reason = F.when(is_early, "early").when(
        F.col("completed_at") <= tokyo_time(landed_at), "late"
    )
    warehouse.create(ACCEPTED_PAGES, PAGE, BY_DATE)
    warehouse.create(
        DROPPED_PAGES_TABLE, batch.withColumn("reason", F.lit("")).schema, BY_DATE
    )

    new_pages = deduplicate_pages(batch)
    for table_name in (ACCEPTED_PAGES, DROPPED_PAGES_TABLE):
        new_pages = new_pages.join(
            warehouse.read_touched(table_name, batch), PAGE_KEY, "left_anti"
        )
    classified_pages = new_pages.join(completed, SITE_DAY, "left").select(
        *PAGE.names, drop_reason.alias("reason")
    )
    classified_pages = materialize(classified_pages, "judged-pages")
    warehouse.append(ACCEPTED_PAGES, classified_pages.filter(F.col("reason").isNull()))
    warehouse.append(
        DROPPED_PAGES_TABLE, classified_pages.filter(F.col("reason").isNotNull())
    )


def count_accepted_and_dropped(warehouse: Warehouse) -> DataFrame:
    """Count the pages and records that `gate_pages` accepted and dropped for each site-day."""
    accepted = extract_page_headers(warehouse.read(ACCEPTED_PAGES)).withColumn(
        "reason", F.lit("accepted")
    )
    status = F.col("reason")
    record_count = F.col("record_count")
    return (
        accepted.unionByName(extract_page_headers(warehouse.read(DROPPED_PAGES_TABLE)))
        .groupBy(SITE_DAY)
        .agg(
            *(
                F.count_if(status == label).alias(f"{label}_pages")
                for label in ("accepted", "late", "early")
            ),
            total(F.when(status == "accepted", record_count)).alias("accepted_records"),
            total(F.when(status != "accepted", record_count)).alias("dropped_records"),
        )
    )


def track_completion(warehouse: Warehouse, headers: DataFrame) -> None:
    """Store the offset ranges of incoming page headers and recompute completion for the affected site-days."""
    new_spans = warehouse.append(LANDED_SPANS_TABLE, get_page_spans(headers), BY_DATE)
    affected_days = new_spans.select(SITE_DAY).distinct()
    spans = join_per_group(
        warehouse.read_touched(LANDED_SPANS_TABLE, affected_days),
        affected_days,
        SITE_DAY,
        "left_semi",
    )
    completions = find_first_completions(spans)
    warehouse.create(COMPLETED_DATES_TABLE, completions.schema, BY_DATE)
    warehouse.replace_rows(COMPLETED_DATES_TABLE, affected_days, completions)
