"""Search query reports: top queries, period comparison, turnover, term metrics and impression share."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import (
    all_not_null,
    zero_if_null,
    total,
    sum_columns,
    weighted_position,
    fill_nulls_with_zero,
)
from searchperf.functions.text import distinct_terms
from searchperf.operators.ordered import fill_missing_periods
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import SITE_QUERY


def get_top_queries_by_clicks(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each site's `top_n` queries by clicks, with their share of site clicks and their top page."""
    valid_facts = facts.filter(has_required_keys())
    page_totals = valid_facts.groupBy(*SITE_QUERY, "url").agg(
        *sum_columns("clicks", "impressions")
    )
    top_url = F.min(F.struct(-F.col("clicks"), -F.col("impressions"), "url"))["url"]
    query_totals = page_totals.groupBy(SITE_QUERY).agg(
        *sum_columns("clicks", "impressions"), top_url.alias("top_url")
    )
    # Each partition keeps only its local top N rows per site before this window's shuffle.
    rank_window = Window.partitionBy("site_id").orderBy(
        F.desc("clicks"), F.desc("impressions"), "query"
    )
    top_queries = query_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    site_totals = valid_facts.groupBy("site_id").agg(
        total("clicks").alias("site_clicks")
    )
    share = F.try_divide("clicks", "site_clicks").alias("click_share")
    return top_queries.join(site_totals, "site_id").select(
        "site_id", "place", "query", "clicks", "impressions", share, "top_url"
    )


def compare_periods(
    facts: DataFrame, end_date: date, period_days: int = 28
) -> DataFrame:
    """Compare each query's clicks and position in the `period_days` ending on `end_date` with the previous period."""
    is_current = F.col("data_date") > end_date - timedelta(period_days)
    in_date_range = F.col("data_date").between(
        end_date - timedelta(2 * period_days - 1), end_date
    )
    query_metrics = (
        facts.filter(in_date_range & F.col("query").isNotNull())
        .groupBy(SITE_QUERY)
        .agg(
            total(F.when(is_current, F.col("clicks"))).alias("clicks"),
            total(F.when(~is_current, F.col("clicks"))).alias("previous_clicks"),
            weighted_position(is_current).alias("position"),
            weighted_position(~is_current).alias("previous_position"),
            F.bool_and(is_current).alias("is_new"),
            F.bool_and(~is_current).alias("is_lost"),
        )
    )
    click_change = F.col("clicks") - F.col("previous_clicks")
    trend = F.when(F.col("is_new"), "new").when(F.col("is_lost"), "lost")
    return query_metrics.select(
        *SITE_QUERY,
        "clicks",
        "previous_clicks",
        click_change.alias("click_change"),
        "position",
        "previous_position",
        trend.when(click_change > 0, "up")
        .when(click_change < 0, "down")
        .otherwise("flat")
        .alias("trend"),
    )


def compute_weekly_turnover(facts: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned queries per site and week."""
    week_start = F.trunc("data_date", "week").alias("week_start")
    active_queries = (
        facts.filter(all_not_null("data_date", "query"))
        .select(*SITE_QUERY, week_start)
        .distinct()
    )
    last_active_week = F.lag("week_start").over(
        Window.partitionBy(SITE_QUERY).orderBy("week_start")
    )
    gap_days = F.col("pause_days")
    count_exprs = {
        "active": F.count("*"),
        "new_queries": F.count_if(gap_days.isNull()),
        "kept": F.count_if(gap_days == 7),
        "returned": F.count_if(gap_days > 7),
    }
    weekly = (
        active_queries.withColumn(
            "pause_days", F.datediff("week_start", last_active_week)
        )
        .groupBy("site_id", "week_start")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    weekly = fill_missing_periods(weekly, "week_start", step_days=7).select(
        "site_id", "week_start", *fill_nulls_with_zero(*count_exprs)
    )
    previous_active_count = zero_if_null(
        F.lag("active").over(Window.partitionBy("site_id").orderBy("week_start"))
    )
    return weekly.withColumn("lost", previous_active_count - F.col("kept"))


def aggregate_by_term(facts: DataFrame, min_queries: int = 2) -> DataFrame:
    """Aggregate metrics for terms in at least `min_queries` of a site's queries, tokenizing each query only once."""
    query_totals = (
        facts.filter(all_not_null("query"))
        .groupBy(SITE_QUERY)
        .agg(*sum_columns("clicks", "impressions"))
    )
    return (
        query_totals.withColumn("term", F.explode(distinct_terms(F.col("query"))))
        .groupBy("site_id", "term")
        .agg(F.count("*").alias("queries"), *sum_columns("clicks", "impressions"))
        .filter(F.col("queries") >= min_queries)
    )


def compute_impression_share(facts: DataFrame) -> DataFrame:
    """Compute each site's impression share and rank for queries shared by multiple sites.

    Ranks are computed over distinct impression counts to bound the window size. A query with n impressions has
    fewer than sqrt(2n) distinct counts, regardless of the number of sites.
    """
    site_totals = (
        facts.filter(F.col("query").isNotNull() & (F.col("impressions") > 0))
        .groupBy("query", "site_id")
        .agg(*sum_columns("clicks", "impressions"))
    )
    query_window = Window.partitionBy("query")
    impression_ranks = (
        site_totals.groupBy("query", "impressions")
        .agg(F.count("*").alias("tied"))
        .withColumns(
            {
                "site_count": F.sum("tied").over(query_window),
                "query_impressions": F.sum(F.col("tied") * F.col("impressions")).over(
                    query_window
                ),
                "place": F.sum("tied").over(query_window.orderBy(F.desc("impressions")))
                - F.col("tied")
                + 1,
            }
        )
        .filter(F.col("site_count") > 1)
    )
    share = (F.col("impressions") / F.col("query_impressions")).alias(
        "impression_share"
    )
    return site_totals.join(impression_ranks, ["query", "impressions"]).select(
        "query", "site_id", "site_count", "clicks", "impressions", share, "place"
    )
