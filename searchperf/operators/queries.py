"""Queries that run the core operators on a snapshot."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from searchperf.functions.measures import fill_nulls_with_zero
from searchperf.functions.urls import has_broken_host, normalized_url
from searchperf.operators import aggregate, chains, pages, progress
from searchperf.schemas import SITE_DAY
from searchperf.sources.snapshot import SNAPSHOT_TIME, read_table, read_tables


def normalize_url(
    spark: SparkSession, data_dir: str, observation: Observation | None = None
) -> DataFrame:
    """Strip the query string and fragment from every exported URL.

    URLs with malformed hosts are flagged and counted in the same pass. The count is reported to `observation` and
    to Spark's query listeners as the `bad_urls` metric.
    """
    urls = read_table(spark, data_dir, "search_raw").select(
        "row_no",
        normalized_url(F.col("url")).alias("normalized_url"),
        has_broken_host(F.col("url")).alias("bad_url"),
    )
    return urls.observe(
        observation or f"urls-{uuid.uuid4().hex}",
        F.count_if("bad_url").alias("bad_urls"),
    )


def aggregate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, impressions and mean position by site-day, normalised URL and query."""
    return aggregate.aggregate_daily_metrics(read_table(spark, data_dir, "search_raw"))


def aggregate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics by query, by page and by date alone."""
    return aggregate.figures_by_dimension(read_table(spark, data_dir, "search_raw"))


def explode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode deduplicated landed pages into one row per record, filling null measures with 0."""
    records = pages.page_records(
        pages.deduplicate_pages(read_table(spark, data_dir, "landed_pages"))
    )
    return records.select(
        "page_id",
        "source_row",
        *SITE_DAY,
        "query",
        "url",
        *fill_nulls_with_zero("clicks", "impressions", "position"),
    )


def assign_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each exported record an offset and a page, so that offset/limit pagination is deterministic."""
    records = read_table(spark, data_dir, "search_raw").select("row_no", *SITE_DAY)
    return pages.paginate(records, read_table(spark, data_dir, "sites")).drop(
        "day_records"
    )


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site-day's page chain from offset 0, including the offset of the first missing page."""
    return chains.summarise_chains(
        pages.extract_page_headers(read_table(spark, data_dir, "landed_pages"))
    )


def latest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every site-day in the append-only progress log."""
    return progress.current_state(read_table(spark, data_dir, "progress_log"))


def completed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed site-days, which later runs skip, with their completion count and earliest completion time."""
    return progress.completed_days(read_table(spark, data_dir, "progress_log"))


def last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's last load position, by write time and by data date."""
    return progress.get_last_positions(read_table(spark, data_dir, "progress_log"))


def next_position(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the date and offset at which each site would resume loading."""
    sites, log = read_tables(spark, data_dir, "sites", "progress_log")
    return progress.get_resume_positions(sites, log, run_time.date())


def recent_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently written progress rows for each site."""
    return progress.get_recent_rows(read_table(spark, data_dir, "progress_log"))
