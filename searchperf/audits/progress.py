"""Audits of the progress log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import SOURCE_LAG_DAYS, seconds_between
from searchperf.functions.measures import (
    is_true,
    zero_if_null,
    total,
    fill_nulls_with_zero,
)
from searchperf.operators.facts import compute_daily_totals
from searchperf.operators.ordered import with_preceding
from searchperf.operators.progress import (
    completed_days,
    filter_dated_rows,
    has_records,
    is_completed,
    shows_progress,
    state_sort_key,
)
from searchperf.operators.pruning import RULES, is_expired, is_placeholder, keep_latest
from searchperf.schemas import SITE_DAY

# The daily run starts at 08:45 Tokyo time and is allowed up to three hours.
SCHEDULED_START = timedelta(hours=8, minutes=45)
RUN_TIME_LIMIT = timedelta(hours=3)


def summarize_progress_log(log: DataFrame) -> DataFrame:
    """Return log row counts by type and the current state per site-day. Null dates form their own group."""
    days = log.groupBy(SITE_DAY).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("record_position") == 0).alias("zero_rows"),
        F.count_if(is_completed()).alias("true_rows"),
        F.count_if(~is_completed()).alias("false_rows"),
        F.max(state_sort_key()).alias("best"),
    )
    latest_columns = {
        "latest_completed": is_true("best.is_date_completed"),
        "latest_position": F.col("best.record_position"),
        "latest_updated_at": F.col("best.updated_at"),
    }
    return days.withColumns(latest_columns).drop("best")


def reconcile_counts(log: DataFrame, migrated: DataFrame) -> DataFrame:
    """Compare each site's migrated row count with its number of logged dates that have records."""
    old = log.groupBy("site_id").agg(
        F.count_distinct(F.when(has_records(), F.col("data_date"))).alias("old_dates")
    )
    new = migrated.groupBy("site_id").agg(F.count("*").alias("new_rows"))
    counts = old.join(new, "site_id", "full").select(
        "site_id", *fill_nulls_with_zero("old_dates", "new_rows")
    )
    return counts.withColumn("is_match", F.col("old_dates") == F.col("new_rows"))


def find_migration_state_changes(log: DataFrame) -> DataFrame:
    """Return the site-days whose state a migration would change or lose because it ignores rows at position 0."""
    states = (
        filter_dated_rows(log)
        .filter(shows_progress())
        .groupBy(SITE_DAY)
        .agg(
            F.max(state_sort_key()).alias("loader"),
            F.max(F.when(has_records(), state_sort_key())).alias("migration"),
        )
    )
    fields = {
        "position": "record_position",
        "completed": "is_date_completed",
        "updated_at": "updated_at",
    }
    return states.filter(~F.col("loader").eqNullSafe(F.col("migration"))).select(
        *SITE_DAY,
        *(
            F.col(f"{state_column}.{field}").alias(f"{state_column}_{suffix}")
            for state_column in ("loader", "migration")
            for suffix, field in fields.items()
        ),
    )


def compute_pruning_impact(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Count the rows each pruning rule would delete and the completed dates it would reopen, per site.

    The log is scanned once. Rows are pre-aggregated by site-day and timestamp, with a site-day's unexpired rows in
    a single group. The rows retained by each rule are then derived from those counts.
    """

    def count_rows(condition: Column) -> Column:
        return F.struct(
            F.count_if(condition).alias("rows"),
            F.count_if(condition & is_completed()).alias("completed"),
        )

    def sum_counts(name: str, condition: Column) -> Column:
        return F.struct(
            *(
                total(F.when(condition, F.col(name)[field])).alias(field)
                for field in ("rows", "completed")
            )
        )

    expired = F.col("old_time").isNotNull()
    has_date = F.col("data_date").isNotNull()

    def get_latest_counts(name: str) -> Column:
        return F.max_by(
            name, F.when(has_date & (F.col(name)["rows"] > 0), F.col("old_time"))
        )

    counts_by_time = log.groupBy(
        *SITE_DAY, F.when(is_expired(cutoff), F.col("updated_at")).alias("old_time")
    ).agg(
        count_rows(F.lit(True)).alias("all"),
        count_rows(~F.col("record_position").eqNullSafe(0)).alias("not_zero"),
        count_rows(~is_placeholder()).alias("real"),
        count_rows(shows_progress()).alias("heeded"),
    )
    progress_counts = sum_counts("heeded", expired & has_date)
    retained_counts = {
        "keep_latest": get_latest_counts("not_zero"),
        "keep_state": F.struct(
            F.least(progress_counts["rows"], F.lit(1)).alias("rows"),
            progress_counts["completed"].alias("completed"),
        ),
        "zero_rows": sum_counts("not_zero", expired),
        "superseded_rows": get_latest_counts("all"),
        "placeholders": sum_counts("real", expired),
    }
    days = counts_by_time.groupBy(SITE_DAY).agg(
        sum_counts("all", expired).alias("old"),
        sum_counts("all", ~expired).alias("young"),
        F.map_from_arrays(
            F.lit(list(RULES)), F.array([retained_counts[rule] for rule in RULES])
        ).alias("by_rule"),
    )
    is_reopened = (F.col("old.completed") > 0) & (
        F.col("young.completed") + zero_if_null("kept.completed") == 0
    )
    return (
        days.select("*", F.explode("by_rule").alias("rule", "kept"))
        .groupBy("site_id", "rule")
        .agg(
            F.sum(F.col("old.rows") + F.col("young.rows")).alias("log_rows"),
            F.sum(F.col("old.rows") - zero_if_null("kept.rows")).alias("deleted_rows"),
            F.count_if(has_date & is_reopened).alias("reopened_dates"),
        )
    )


def find_dates_reopened_by_cleanup(
    log: DataFrame, facts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the completed site-days that routine cleanup would leave without a completed row, with the reason."""
    all_at_position_zero = F.bool_and(F.col("record_position").eqNullSafe(0))
    completed = (
        filter_dated_rows(log)
        .filter(is_completed())
        .groupBy(SITE_DAY)
        .agg(
            F.when(all_at_position_zero, "zero_position")
            .otherwise("newer_open_row")
            .alias("reason")
        )
    )
    retained = (
        keep_latest(log, cutoff)
        .groupBy(SITE_DAY)
        .agg(
            F.count("*").alias("rows_left"),
            F.bool_or(is_completed()).alias("still_completed"),
        )
    )
    reopened = completed.join(retained, SITE_DAY, "left").filter(
        ~is_true("still_completed")
    )
    return reopened.join(compute_daily_totals(facts), SITE_DAY, "left").select(
        *SITE_DAY, "reason", *fill_nulls_with_zero("rows_left", "fact_rows")
    )


def compute_completion_delays(log: DataFrame) -> DataFrame:
    """Summarize the delay from each date's scheduled run to its first completion, per site and month."""
    scheduled_at = F.col("data_date").cast("timestamp_ntz") + F.lit(
        timedelta(days=SOURCE_LAG_DAYS) + SCHEDULED_START
    )
    delay = seconds_between(scheduled_at, F.col("completed_at"))
    # A month has at most 31 delays, so exact percentiles can be computed by indexing a sorted array.
    monthly_stats = (
        completed_days(log.filter(F.col("updated_at").isNotNull()))
        .groupBy("site_id", F.trunc("data_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("completed_days"),
            F.count_if(delay > RUN_TIME_LIMIT.total_seconds()).alias("late_days"),
            F.sort_array(F.collect_list(delay)).alias("delays"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.element_at(
            "delays", F.ceil(F.col("completed_days") * percent / 100).cast("int")
        )

    percentiles = {
        "median_seconds": percentile(50),
        "p95_seconds": percentile(95),
        "max_seconds": percentile(100),
    }
    return monthly_stats.withColumns(percentiles).drop("delays")


def restarts(log: DataFrame) -> DataFrame:
    """Return the site-days whose record position was reset, with the number of fetched records abandoned.

    Rows logged in the same second are treated as ascending by position, so only the lowest can be a restart.
    """
    position_ranges = (
        filter_dated_rows(log)
        .filter(has_records() & F.col("updated_at").isNotNull())
        .groupBy(*SITE_DAY, "updated_at")
        .agg(
            F.min("record_position").alias("lowest"),
            F.max("record_position").alias("highest"),
        )
    )
    transitions = with_preceding(
        position_ranges,
        SITE_DAY,
        bucket=F.col("updated_at").cast("date"),
        order=["updated_at"],
        maxima={"previous": F.struct("updated_at", "highest")},
    )
    return (
        transitions.filter(F.col("lowest") <= zero_if_null("previous.highest"))
        .groupBy(SITE_DAY)
        .agg(
            F.count("*").alias("restarts"),
            F.sum("previous.highest").alias("abandoned_records"),
            F.min("updated_at").alias("first_restart_at"),
        )
    )
