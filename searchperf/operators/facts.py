"""Fact table operators: aggregation, deduplication, upserts and reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import all_not_null, zero_if_null, sum_columns
from searchperf.operators.progress import filter_dated_rows
from searchperf.schemas import FACT, FACT_KEY, SITE_DAY

# Rows that match on these columns are duplicates, regardless of insert time.
CONTENT_COLUMNS = [*FACT_KEY, "impressions", "clicks", "avg_position"]


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Return the row count, total clicks and total impressions per site-day."""
    return facts.groupBy(SITE_DAY).agg(
        F.count("*").alias("fact_rows"), *sum_columns("clicks", "impressions")
    )


def profile_site_days(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct URL and query counts, totals and latest insert time per site-day."""
    return facts.groupBy(SITE_DAY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("url").alias("urls"),
        F.count_distinct("query").alias("queries"),
        *sum_columns("clicks", "impressions"),
        F.max("insert_time_japan").alias("last_insert"),
    )


def without_copies(facts: DataFrame, *derived_columns: str) -> DataFrame:
    """Deduplicate facts, keeping the earliest insert time and counting occurrences in `copies`.

    `derived_columns` are also retained and must be identical across duplicates.
    """
    return facts.groupBy(*CONTENT_COLUMNS, *derived_columns).agg(
        F.min("insert_time_japan").alias("insert_time_japan"),
        F.count("*").alias("copies"),
    )


def consolidated(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, then aggregate partial rows from different pages to one row per site-day, URL and query."""
    latest_insert = F.max("insert_time_japan").alias("insert_time_japan")
    deduplicated = facts.groupBy(CONTENT_COLUMNS).agg(latest_insert)
    return deduplicated.groupBy(FACT_KEY).agg(
        *sum_columns("impressions", "clicks"),
        F.avg(zero_if_null("avg_position")).alias("avg_position"),
        latest_insert,
        F.count("*").alias("parts"),
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, has_small_groups: bool = False
) -> DataFrame:
    """Upsert `updates`, replacing all target rows with the same key and recording each row's outcome in `action`.

    Set `has_small_groups` if the rows for every key fit in one task, so both inputs are read and shuffled once.
    Otherwise they are read twice, using joins that can split a hot key. Keys containing nulls never match.
    """
    if has_small_groups:
        combined = target.withColumn("is_update", F.lit(False)).unionByName(
            updates.withColumn("is_update", F.lit(True))
        )
        is_update = F.col("is_update")
        key_window = Window.partitionBy(FACT_KEY)
        is_matched = (
            all_not_null(*FACT_KEY)
            & F.bool_or(is_update).over(key_window)
            & F.bool_or(~is_update).over(key_window)
        )
        action = (
            F.when(is_update & is_matched, "updated")
            .when(is_update, "inserted")
            .when(~is_matched, "kept")
        )
        return (
            combined.withColumn("action", action)
            .filter(all_not_null("action"))
            .drop("is_update")
        )
    existing_keys = (
        target.select(FACT_KEY).distinct().withColumn("action", F.lit("updated"))
    )
    upserted = updates.join(existing_keys, FACT_KEY, "left").fillna(
        {"action": "inserted"}
    )
    unchanged = target.join(updates, FACT_KEY, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged.unionByName(upserted)


def watermarks(facts: DataFrame) -> DataFrame:
    """Return the latest data date for each site."""
    return facts.groupBy("site_id").agg(F.max("data_date").alias("watermark"))


def reconcile_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the missing and extra rows in `target` per site-day. The comparison is null-safe and counts duplicates."""
    combined = source.withColumn("in_source", F.lit(True)).unionByName(
        target.withColumn("in_source", F.lit(False))
    )
    row_counts = (
        filter_dated_rows(combined)
        .groupBy(FACT.names)
        .agg(
            F.count_if("in_source").alias("source_rows"),
            F.count_if(~F.col("in_source")).alias("copy_rows"),
        )
    )
    matched_count = F.least("source_rows", "copy_rows")
    daily_counts = row_counts.groupBy(SITE_DAY).agg(
        *sum_columns("source_rows", "copy_rows"),
        F.sum(F.col("source_rows") - matched_count).alias("missing_rows"),
        F.sum(F.col("copy_rows") - matched_count).alias("extra_rows"),
    )
    return daily_counts.withColumn(
        "is_equal", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
    )
