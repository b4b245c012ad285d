"""Entry points that run the performance reports against a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchperf.analytics import overlap, pages, search_terms, sites, sketches
from searchperf.functions.clock import latest_available_date
from searchperf.sources.snapshot import SNAPSHOT_TIME, read_table, create_shallow_clone


def site_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily clicks, impressions, CTR and position, with a rolling seven-day click total."""
    return sites.compute_daily_trend(read_table(spark, data_dir, "search_fact"))


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by site, month and section, with subtotals and a grand total."""
    return sites.build_section_rollup(read_table(spark, data_dir, "search_fact"))


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's CTR by position with the CTR across all sites."""
    return sites.compute_ctr_by_slot(read_table(spark, data_dir, "search_fact"))


def top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top 20 queries by clicks, with their click share and top page."""
    return search_terms.get_top_queries_by_clicks(
        read_table(spark, data_dir, "search_fact")
    )


def period_comparison(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare query performance in the latest 28 days with the previous 28 days."""
    return search_terms.compare_periods(
        read_table(spark, data_dir, "search_fact"), latest_available_date(run_time)
    )


def query_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned queries per site and week."""
    return search_terms.compute_weekly_turnover(
        read_table(spark, data_dir, "search_fact")
    )


def query_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and impressions per query term, normalizing case, character width and whitespace."""
    return search_terms.aggregate_by_term(read_table(spark, data_dir, "search_fact"))


def query_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's impression share and rank for queries shared by multiple sites."""
    return search_terms.compute_impression_share(
        read_table(spark, data_dir, "search_fact")
    )


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics per page and flag the top pages that account for 80% of their site's clicks."""
    return pages.compute_click_concentration(read_table(spark, data_dir, "search_fact"))


def competing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries for which pages of the same site compete, and count changes in the top page."""
    return pages.find_competing_pages(read_table(spark, data_dir, "search_fact"))


def overlapping_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with similar query sets, as candidates for merging."""
    return overlap.find_similar_pages(read_table(spark, data_dir, "search_fact"))


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site's pages into topics by the clicked queries they share."""
    return pages.cluster_pages_by_topic(read_table(spark, data_dir, "search_fact"))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct queries and pages per site-month, per site and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_sketches(read_table(spark, data_dir, "search_fact"))
    return sketches.estimate_distinct_reach(
        create_shallow_clone(spark, data_dir).replace("daily_sketches", daily_sketches)
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position quantiles per site and month."""
    return sketches.estimate_position_quantiles(
        read_table(spark, data_dir, "search_fact")
    )


def approx_frequent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter queries with at least 0.1% of all impressions, without a full aggregation by query."""
    return sketches.find_frequent_queries(read_table(spark, data_dir, "search_fact"))
