"""Data quality audits of the fact table, and reconciliation against the progress log and the source."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.clock import SOURCE_LAG_DAYS
from searchperf.functions.measures import (
    is_true,
    zero_if_null,
    total,
    fill_nulls_with_zero,
)
from searchperf.functions.urls import normalized_url
from searchperf.operators.aggregate import PAGE_FACT_KEY, sum_records
from searchperf.operators.chains import find_closed_days, follow_chains
from searchperf.operators.facts import CONTENT_COLUMNS, compute_daily_totals
from searchperf.operators.ordered import fill_missing_periods
from searchperf.operators.pages import (
    deduplicate_pages,
    has_required_keys,
    extract_page_headers,
    page_records,
)
from searchperf.operators.progress import (
    STATE_COLUMNS,
    get_day_states,
    filter_dated_rows,
)
from searchperf.plans.dates import explode_window_dates
from searchperf.schemas import FACT_KEY, SITE_DAY
from searchperf.session import materialize

# The baseline is the median row count of the preceding days. Dates with too small a baseline are not checked.
BASELINE_DAYS = 28
MIN_BASELINE_ROWS = 5

# 2**16 registers: 32 KB per date, with a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def _query_url_key() -> Column:
    return F.concat("query", F.lit("|"), "url")


def get_site_day_status(
    sites: DataFrame, facts: DataFrame, log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the fact row count and progress state of every site-day that is stored, logged or currently due."""
    due_days = explode_window_dates(sites, run_time, F.col("daily_fetch_days")).select(
        SITE_DAY
    )
    progress = get_day_states(log).withColumn("has_progress", F.lit(True))
    days = (
        compute_daily_totals(filter_dated_rows(facts))
        .join(progress, SITE_DAY, "full")
        .join(due_days, SITE_DAY, "full")
    )
    return days.select(
        *SITE_DAY,
        zero_if_null("fact_rows").alias("record_count"),
        F.when(F.col("fact_rows") > 0, "OK").otherwise("NG").alias("status"),
        is_true("has_progress").alias("has_progress"),
        *STATE_COLUMNS,
    )


def reconcile_fetched_and_saved(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Compare fetched and saved counts per site-day, count potential duplicates and classify the result."""
    fact_counts = (
        filter_dated_rows(facts)
        .groupBy(SITE_DAY)
        .agg(
            F.count("*").alias("saved"),
            F.count_distinct(_query_url_key()).alias("unique_combinations"),
        )
    )
    progress = get_day_states(log).withColumnRenamed("record_position", "fetched")
    days = fact_counts.join(progress, SITE_DAY, "full").select(
        *SITE_DAY, *fill_nulls_with_zero("fetched", "saved", "unique_combinations")
    )
    fetched, saved = F.col("fetched"), F.col("saved")
    difference = F.when((fetched > 0) & (saved > 0), fetched - saved)
    conclusion = (
        F.when(saved == 0, "not_saved")
        .when(fetched == 0, "no_progress")
        .when(fetched > saved, "merged")
    )
    return days.select(
        *SITE_DAY,
        fetched,
        saved,
        difference.alias("difference"),
        (100.0 * difference / fetched).alias("reduction_pct"),
        "unique_combinations",
        (saved - F.col("unique_combinations")).alias("potential_duplicates"),
        conclusion.otherwise("saved").alias("conclusion"),
    )


def reconcile_landed_records(
    sites: DataFrame,
    facts: DataFrame,
    log: DataFrame,
    pages: DataFrame,
    dates: Collection[date],
) -> DataFrame:
    """Reconcile landed records with stored rows for each site and date, reporting any unexplained difference.

    A record is rejected if it lacks a query or URL, and merged if an earlier record on its page has the same query
    and URL. These counts are null unless all of the site-day's pages have landed.
    """
    chains = materialize(follow_chains(extract_page_headers(pages)), "chains")
    closed_chains = chains.join(find_closed_days(chains), SITE_DAY, "left_semi")
    landed_counts = closed_chains.groupBy(SITE_DAY).agg(
        F.sum("record_count").alias("landed_records")
    )
    loadable_counts = (
        sum_records(
            page_records(deduplicate_pages(pages, closed_chains)), PAGE_FACT_KEY
        )
        .groupBy(SITE_DAY)
        .agg(F.sum("records").alias("usable"), F.count("*").alias("expected"))
    )
    days = sites.select(
        "site_id",
        F.explode(F.lit(sorted(set(dates))).cast("array<date>")).alias("data_date"),
    )
    for metrics in (
        reconcile_fetched_and_saved(facts, log),
        get_day_states(log),
        landed_counts,
        loadable_counts,
    ):
        days = days.join(metrics, SITE_DAY, "left")
    usable = zero_if_null("usable")
    expected = zero_if_null("expected")
    has_landed = F.col("landed_records").isNotNull()
    return days.select(
        *SITE_DAY,
        is_true("is_date_completed").alias("is_completed"),
        *fill_nulls_with_zero("fetched", "saved", "potential_duplicates"),
        F.coalesce("conclusion", F.lit("not_saved")).alias("conclusion"),
        "landed_records",
        (F.col("landed_records") - usable).alias("rejected_records"),
        F.when(has_landed, usable - expected).alias("merged_records"),
        F.when(has_landed, zero_if_null("saved") - expected).alias("unexplained_rows"),
    )


def count_duplicates_by_cause(facts: DataFrame) -> DataFrame:
    """Count exact duplicates, rows split across pages and `query|url` key collisions per site-day."""
    variants = (
        filter_dated_rows(facts)
        .groupBy(CONTENT_COLUMNS)
        .agg(F.count("*").alias("rows"))
    )
    key_counts = variants.groupBy(FACT_KEY).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("variants")
    )
    # Two query/URL pairs can only collide if both contain the "|" delimiter, so spare the rest a third shuffle.
    ambiguous_key = F.when(
        F.col("query").contains("|") | F.col("url").contains("|"), _query_url_key()
    )
    return key_counts.groupBy(SITE_DAY).agg(
        F.sum("rows").alias("total_rows"),
        total(F.when(~has_required_keys(), F.col("rows"))).alias("null_key_rows"),
        F.count_if(has_required_keys()).alias("pairs"),
        total(F.when(has_required_keys(), F.col("rows") - F.col("variants"))).alias(
            "copied_rows"
        ),
        total(F.when(has_required_keys(), F.col("variants") - 1)).alias("split_rows"),
        (F.count(ambiguous_key) - F.count_distinct(ambiguous_key)).alias("collisions"),
    )


def estimate_duplicates(facts: DataFrame) -> DataFrame:
    """Estimate distinct keys and duplicates per date with HyperLogLog. Only sketches are shuffled, never rows."""
    sketch = F.hll_sketch_agg("key_hash", _HLL_LG_CONFIG_K)
    daily_counts = (
        filter_dated_rows(facts)
        .filter(has_required_keys())
        .select("data_date", F.xxhash64("site_id", "query", "url").alias("key_hash"))
        .groupBy("data_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.least(F.hll_sketch_estimate(sketch), F.count("*")).alias("distinct_keys"),
        )
    )
    return daily_counts.withColumn(
        "duplicate_rows", F.col("total_rows") - F.col("distinct_keys")
    )


def count_quality_violations(facts: DataFrame) -> DataFrame:
    """Count the failing rows per site and data quality rule. All rules are evaluated in a single scan."""
    rules = {
        "null_key": F.isnull("data_date") | ~has_required_keys(),
        "null_measure": F.isnull("impressions")
        | F.isnull("clicks")
        | F.isnull("avg_position"),
        "null_insert_time": F.isnull("insert_time_japan"),
        "empty_query": F.col("query") == "",
        "raw_url": F.col("url").contains("?") | F.col("url").contains("#"),
        "clicks_over_impressions": F.col("clicks") > F.col("impressions"),
        "position_below_one": F.col("avg_position") < 1,
        "loaded_early": F.datediff(F.col("insert_time_japan").cast("date"), "data_date")
        < SOURCE_LAG_DAYS,
    }
    site_counts = facts.groupBy("site_id").agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    rule_counts = site_counts.unpivot(
        ["site_id", "total_rows"], list(rules), "rule", "failing_rows"
    )
    return rule_counts.select("site_id", "rule", "failing_rows", "total_rows")


def find_source_revisions(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Diff source records against stored facts for each stored site-day that has landed again in full."""
    chains = materialize(follow_chains(extract_page_headers(pages)), "chains")
    stored_days = facts.select(SITE_DAY).distinct()
    days = materialize(
        find_closed_days(chains).join(stored_days, SITE_DAY, "left_semi"),
        "revisited-days",
    )
    records = page_records(
        deduplicate_pages(pages, chains.join(days, SITE_DAY, "left_semi"))
    ).filter(has_required_keys())
    incoming = records.withColumn("url", normalized_url(F.col("url")))
    stored = (
        facts.filter(has_required_keys())
        .join(days, SITE_DAY, "left_semi")
        .select(CONTENT_COLUMNS)
        .distinct()
    )

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*FACT_KEY, "clicks", "impressions", F.lit(sign).alias("sign"))

    key_deltas = (
        with_sign(incoming, 1)
        .unionByName(with_sign(stored, -1))
        .groupBy(FACT_KEY)
        .agg(
            (F.min("sign") > 0).alias("is_new"),
            (F.max("sign") < 0).alias("is_gone"),
            total(F.col("sign") * F.col("clicks")).alias("clicks"),
            total(F.col("sign") * F.col("impressions")).alias("impressions"),
        )
    )
    is_matched = ~F.col("is_new") & ~F.col("is_gone")
    is_unchanged = (F.col("clicks") == 0) & (F.col("impressions") == 0)
    metrics = {
        "new_pairs": F.count_if("is_new"),
        "gone_pairs": F.count_if("is_gone"),
        "changed_pairs": F.count_if(is_matched & ~is_unchanged),
        "same_pairs": F.count_if(is_matched & is_unchanged),
        "clicks_change": F.sum("clicks"),
        "impressions_change": F.sum("impressions"),
    }
    changes = key_deltas.groupBy(SITE_DAY).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return days.join(changes, SITE_DAY, "left").select(
        *SITE_DAY, *fill_nulls_with_zero(*metrics)
    )


def find_volume_anomalies(facts: DataFrame) -> DataFrame:
    """Return the site-days with less than half or more than twice the median row count of the previous four weeks."""
    counts = (
        filter_dated_rows(facts).groupBy(SITE_DAY).agg(F.count("*").alias("row_count"))
    )
    days = fill_missing_periods(counts, "data_date").select(
        *SITE_DAY, *fill_nulls_with_zero("row_count")
    )
    baseline_window = (
        Window.partitionBy("site_id")
        .orderBy("data_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    history = F.sort_array(F.collect_list("row_count").over(baseline_window))
    middle_sum = F.get("history", (BASELINE_DAYS - 1) // 2) + F.get(
        "history", BASELINE_DAYS // 2
    )
    days_with_history = days.withColumn("history", history).filter(
        F.array_size("history") == BASELINE_DAYS
    )
    rows = F.col("row_count")
    baseline = F.col("baseline")
    anomaly_type = (
        F.when(rows == 0, "missing")
        .when(rows < baseline / 2, "low")
        .when(rows > baseline * 2, "high")
    )
    return (
        days_with_history.select(*SITE_DAY, rows, (middle_sum / 2).alias("baseline"))
        .withColumn("kind", anomaly_type)
        .filter((baseline >= MIN_BASELINE_ROWS) & F.col("kind").isNotNull())
    )


def find_url_variants(records: DataFrame) -> DataFrame:
    """Return the normalized URLs that have multiple raw variants, with their combined clicks."""
    variants = (
        records.filter(F.col("url").isNotNull())
        .groupBy("site_id", F.col("url").alias("spelling"))
        .agg(F.count("*").alias("records"), total("clicks").alias("clicks"))
    )
    url_totals = variants.groupBy(
        "site_id", normalized_url(F.col("spelling")).alias("url")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("records").alias("records"),
        F.sum("clicks").alias("clicks"),
        F.min(F.struct((-F.col("clicks")).alias("rank"), "spelling", "clicks")).alias(
            "top"
        ),
    )
    variant_columns = {
        "top_spelling": F.col("top.spelling"),
        "other_clicks": F.col("clicks") - F.col("top.clicks"),
    }
    return (
        url_totals.filter(F.col("spellings") > 1)
        .withColumns(variant_columns)
        .drop("top")
    )
