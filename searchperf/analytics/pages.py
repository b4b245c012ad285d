"""Page-level reports: click concentration, keyword cannibalization and topic clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import all_not_null, sum_columns, weighted_position
from searchperf.operators.components import connected_components
from searchperf.operators.groups import join_per_group
from searchperf.operators.ordered import with_preceding, with_range_bucket
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import SITE_PAGE, SITE_QUERY
from searchperf.session import materialize


def compute_click_concentration(facts: DataFrame, core_percent: int = 80) -> DataFrame:
    """Aggregate metrics per page and flag the top pages that account for `core_percent` of their site's clicks."""
    page_totals = (
        facts.filter(all_not_null("url"))
        .groupBy(SITE_PAGE)
        .agg(
            *sum_columns("clicks", "impressions"),
            F.count_distinct("query").alias("queries"),
            weighted_position().alias("position"),
        )
    )
    order = [F.desc("clicks"), "url"]
    clicks = F.col("clicks")
    ranked_pages = with_preceding(
        with_range_bucket(page_totals, ["site_id", *order], "range"),
        ["site_id"],
        bucket=F.col("range"),
        order=order,
        sums={"clicks_before": clicks},
        totals={"site_clicks": clicks},
    )
    return ranked_pages.select(
        *page_totals.columns,
        F.try_divide(F.col("clicks_before") + clicks, "site_clicks").alias(
            "cumulative_share"
        ),
        (F.col("clicks_before") * 100 < F.col("site_clicks") * core_percent).alias(
            "is_core"
        ),
    )


def _top_page_by_impressions() -> Column:
    return F.min(F.struct((-F.col("impressions")).alias("rank"), "url", "impressions"))


def find_competing_pages(facts: DataFrame, min_share_percent: int = 10) -> DataFrame:
    """Find queries whose impressions are split across a site's pages, and count changes in the daily top page."""
    valid_facts = facts.filter(
        has_required_keys()
        & F.col("data_date").isNotNull()
        & (F.col("impressions") > 0)
    )
    page_totals = valid_facts.groupBy(*SITE_QUERY, "url").agg(
        *sum_columns("impressions")
    )
    multi_page_queries = (
        page_totals.groupBy(SITE_QUERY)
        .agg(
            F.sum("impressions").alias("query_impressions"), F.count("*").alias("pages")
        )
        .filter(F.col("pages") > 1)
    )
    contested_queries = (
        join_per_group(page_totals, multi_page_queries, SITE_QUERY)
        .filter(
            F.col("impressions") * 100 >= F.col("query_impressions") * min_share_percent
        )
        .groupBy(*SITE_QUERY, "query_impressions")
        .agg(F.count("*").alias("rivals"), _top_page_by_impressions().alias("leader"))
        .filter(F.col("rivals") > 1)
    )
    # Few queries have competing pages, and only those need the daily aggregation.
    contested_queries = materialize(contested_queries, "contested-queries")
    previous_top_url = F.lag("url").over(
        Window.partitionBy(SITE_QUERY).orderBy("data_date")
    )
    switch_counts = (
        valid_facts.join(contested_queries, SITE_QUERY, "left_semi")
        .groupBy(*SITE_QUERY, "data_date", "url")
        .agg(*sum_columns("impressions"))
        .groupBy(*SITE_QUERY, "data_date")
        .agg(_top_page_by_impressions()["url"].alias("url"))
        .withColumn("switched", F.col("url") != previous_top_url)
        .groupBy(SITE_QUERY)
        .agg(F.count_if("switched").alias("switches"))
    )
    return contested_queries.join(switch_counts, SITE_QUERY).select(
        *SITE_QUERY,
        "rivals",
        F.col("query_impressions").alias("impressions"),
        F.col("leader.url").alias("leading_url"),
        (F.col("leader.impressions") / F.col("query_impressions")).alias(
            "leading_share"
        ),
        "switches",
    )


def cluster_pages_by_topic(facts: DataFrame) -> DataFrame:
    """Cluster each site's pages into topics: the connected components of pages that share clicked queries.

    Each query links its pages to a hub, the page with the minimum URL. This star graph yields the same
    components as linking every pair, with only one edge per page.
    """
    links = (
        facts.filter(has_required_keys() & (F.col("clicks") > 0))
        .select(*SITE_QUERY, "url")
        .distinct()
    )
    hubs = links.groupBy(SITE_QUERY).agg(F.min("url").alias("hub"))
    hub_links = (
        join_per_group(links, hubs, SITE_QUERY)
        .groupBy(*SITE_PAGE, "hub")
        .agg(F.count("*").alias("queries"))
    )
    hub_links = materialize(hub_links, "page-ties")
    is_hub = F.col("url") == F.col("hub")
    edges = hub_links.filter(~is_hub).select(
        "site_id", F.col("url").alias("node"), F.col("hub").alias("neighbour")
    )
    components = connected_components(edges, ["site_id"]).withColumnRenamed(
        "node", "url"
    )
    # Count each query only at its hub page to avoid double counting.
    pages = hub_links.groupBy(SITE_PAGE).agg(
        F.sum(F.when(is_hub, F.col("queries"))).alias("queries")
    )
    pages = pages.join(components, SITE_PAGE, "left").withColumn(
        "component", F.coalesce("component", "url")
    )
    pages = materialize(pages, "page-topics")
    topic_stats = pages.groupBy("site_id", "component").agg(
        F.min("url").alias("topic_url"),
        F.count("*").alias("topic_urls"),
        F.sum("queries").alias("topic_queries"),
    )
    pages_with_stats = join_per_group(pages, topic_stats, ["site_id", "component"])
    return pages_with_stats.select(
        *SITE_PAGE, "topic_url", "topic_urls", "topic_queries"
    )
