"""Site-level reports: daily trend, rollup by month and section, and click-through rate (CTR) by position."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import (
    all_not_null,
    click_rate,
    is_ranked,
    rank_slot,
    sum_columns,
    weighted_position,
    fill_nulls_with_zero,
)
from searchperf.functions.urls import site_section
from searchperf.operators.ordered import fill_missing_periods
from searchperf.operators.progress import filter_dated_rows
from searchperf.schemas import SITE_DAY


def month_start() -> Column:
    """Truncate `data_date` to the first day of the month."""
    return F.trunc("data_date", "month").alias("month_start")


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily metrics per site, with a seven-day rolling sum and seven-day lag of clicks."""
    daily = (
        filter_dated_rows(facts)
        .groupBy(SITE_DAY)
        .agg(
            *sum_columns("clicks", "impressions"), weighted_position().alias("position")
        )
    )
    gap_filled = fill_missing_periods(daily, "data_date").select(
        *SITE_DAY, *fill_nulls_with_zero("clicks", "impressions"), "position"
    )
    date_window = Window.partitionBy("site_id").orderBy("data_date")
    return gap_filled.select(
        *SITE_DAY,
        "clicks",
        "impressions",
        click_rate().alias("ctr"),
        "position",
        F.sum("clicks").over(date_window.rowsBetween(-6, 0)).alias("clicks_7d"),
        F.lag("clicks", 7).over(date_window).alias("clicks_week_before"),
    )


def build_section_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate metrics by site, month and section (level 3), with subtotals up to the grand total (level 0)."""
    dimensions = ["site_id", "month_start", "section"]
    # Distinct counts are not additive, so each level recomputes them from these pre-aggregated rows.
    query_totals = (
        facts.filter(all_not_null("data_date", "url"))
        .groupBy(
            "site_id",
            month_start(),
            site_section(F.col("url")).alias("section"),
            "query",
        )
        .agg(*sum_columns("clicks", "impressions"))
    )
    metrics = [
        *sum_columns("clicks", "impressions"),
        F.count_distinct("query").alias("queries"),
    ]
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("level")
    subtotals = query_totals.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(level, *metrics)
    grand_total = query_totals.agg(F.lit(0).alias("level"), *metrics)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        *dimensions,
        "clicks",
        "impressions",
        click_rate().alias("ctr"),
        "queries",
    )


def is_ctr_eligible() -> Column:
    """Return a predicate for fact rows with a valid position, positive impressions and non-null clicks."""
    return is_ranked() & (F.col("impressions") > 0) & F.col("clicks").isNotNull()


def with_overall_ctr(df: DataFrame, slot_metrics: DataFrame) -> DataFrame:
    """Join each `slot`'s `overall_ctr` onto `df`, computed from all clicks and impressions in `slot_metrics`."""
    overall_ctr = slot_metrics.groupBy("slot").agg(
        (F.sum("clicks") / F.sum("impressions")).alias("overall_ctr")
    )
    # Safe to broadcast: there are only 20 slots, regardless of table size.
    return df.join(F.broadcast(overall_ctr), "slot")


def compute_ctr_by_slot(facts: DataFrame) -> DataFrame:
    """Compute each site's CTR per position slot, and its expected clicks based on the CTR across all sites."""
    slot_metrics = (
        facts.filter(is_ctr_eligible())
        .groupBy("site_id", rank_slot().alias("slot"))
        .agg(*sum_columns("clicks", "impressions"))
    )
    return with_overall_ctr(slot_metrics, slot_metrics).select(
        *slot_metrics.columns,
        click_rate().alias("ctr"),
        "overall_ctr",
        (F.col("impressions") * F.col("overall_ctr")).alias("expected_clicks"),
    )
