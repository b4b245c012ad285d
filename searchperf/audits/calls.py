"""Audits of source API calls and pipeline run errors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import (
    civil,
    floor_to,
    iso_date,
    seconds_between,
    tokyo_date,
    tokyo_time,
)
from searchperf.functions.measures import all_not_null, is_true, sum_columns
from searchperf.operators.ordered import with_preceding
from searchperf.operators.progress import filter_dated_rows, is_completed
from searchperf.schemas import SITE_DAY
from searchperf.session import materialize
from searchperf.sources.remote import CALLS_PER_DAY, CALLS_PER_MINUTE, RETRIES

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Failed calls within this window before an error are treated as its causes.
ERROR_LOOKBACK_WINDOW = timedelta(seconds=120)


def has_failed() -> Column:
    """Return a predicate for calls that timed out or returned a non-200 status."""
    return ~F.col("http_status").eqNullSafe(200)


def was_throttled() -> Column:
    """Return a predicate for calls that were rate limited (HTTP 429)."""
    return F.col("http_status") == 429


def deduplicate_calls(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct calls with their metadata and any `extra_cols`, omitting the body."""
    return calls.select(
        "call_id", "site_id", "called_at", "http_status", *extra_cols
    ).distinct()


def sessionize_retries(calls: DataFrame) -> DataFrame:
    """Group each request's attempts into retry sessions. A success or a gap of over a minute ends a session."""
    keys = ["site_id", "request"]
    order = ["called_at", "call_id"]
    hour_bucket = floor_to("called_at", HOUR)
    call = F.struct(*order, "http_status")
    attempts = with_preceding(
        deduplicate_calls(calls, "request"),
        keys,
        hour_bucket,
        order,
        maxima={"previous": call},
    )
    is_retry = ~F.col("previous.http_status").eqNullSafe(200) & (
        F.unix_micros("called_at") - F.unix_micros("previous.called_at")
        <= _to_micros(MINUTE)
    )
    attempts = attempts.withColumn("opening", F.when(~is_true(is_retry), call)).drop(
        "previous"
    )
    attempts = materialize(attempts, "attempts")
    attempts = with_preceding(
        attempts, keys, hour_bucket, order, maxima={"earlier_opening": F.col("opening")}
    )
    first_call_id = F.coalesce("opening", "earlier_opening")["call_id"]
    sessions = attempts.groupBy(first_call_id.alias("first_call_id"), "site_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(was_throttled()).alias("throttled"),
        F.max(call)["http_status"].alias("last_status"),
    )
    return sessions.withColumns(
        {
            "succeeded": F.col("last_status").eqNullSafe(200),
            "over_retry_limit": F.col("attempts") > 1 + RETRIES,
        }
    )


def compute_quota_usage(calls: DataFrame) -> DataFrame:
    """Compute total and peak 60-second call counts per Tokyo date, for each site and overall (null `site_id`).

    Each call emits a +1 event at call time and a -1 event a minute later, so the trailing one-minute count is a
    running sum. Unlike a sliding window or self-join, this stays linear regardless of call density.
    """
    call_micros = F.unix_micros("called_at")

    def make_event(micros: Column, delta: int) -> Column:
        return F.struct(micros.alias("micros"), F.lit(delta).alias("change"))

    events = (
        deduplicate_calls(calls)
        .select(
            "*",
            F.inline(
                F.array(
                    make_event(call_micros, 1),
                    make_event(call_micros + _to_micros(MINUTE), -1),
                )
            ),
        )
        .withColumn("all_sites", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "site_id", F.when(F.col("all_sites"), 0).otherwise(F.col("site_id"))
        )
    )
    keys = ["all_sites", "site_id"]
    is_call = F.col("change") > 0
    deltas = events.groupBy(*keys, "micros").agg(
        F.sum("change").alias("change"),
        F.count_if(is_call).alias("calls"),
        F.count_if(is_call & has_failed()).alias("failed"),
    )
    running_totals = with_preceding(
        deltas,
        keys,
        _floor_to_minute("micros"),
        ["micros"],
        sums={"before": F.col("change")},
    )
    daily_usage = (
        running_totals.filter(F.col("calls") > 0)
        .groupBy(
            F.when(~F.col("all_sites"), F.col("site_id")).alias("site_id"),
            tokyo_date(F.timestamp_micros("micros")).alias("call_date"),
        )
        .agg(
            *sum_columns("calls", "failed"),
            F.max(F.col("before") + F.col("change")).alias("peak_minute"),
        )
    )
    is_over_quota = (F.col("calls") > CALLS_PER_DAY) | (
        F.col("peak_minute") > CALLS_PER_MINUTE
    )
    return daily_usage.withColumn("over_quota", is_over_quota)


def with_preceding_failures(errors: DataFrame, failed_calls: DataFrame) -> DataFrame:
    """Enrich each error with its site's failed call count and latest failed call in the lookback window.

    Both inputs must be unique by ID. To avoid a range join between errors and calls, the count is computed as
    the difference between the running counts at the window's end and start.
    """
    window_end = F.unix_micros("occurred_at")
    window_start = window_end - _to_micros(ERROR_LOOKBACK_WINDOW)

    def make_bound(micros: Column, sign: int) -> Column:
        return F.struct(micros.alias("micros"), F.lit(sign).alias("sign"))

    # On timestamp ties, `sign` sorts the window start before calls and the end after, so both bounds are inclusive.
    bounds = errors.select(
        "site_id",
        "error_id",
        F.inline(F.array(make_bound(window_start, -1), make_bound(window_end, 1))),
    )
    call_events = failed_calls.select(
        "site_id",
        F.unix_micros("called_at").alias("micros"),
        F.lit(0).alias("sign"),
        F.struct("called_at", "call_id", "http_status").alias("call"),
    )
    timeline = with_preceding(
        bounds.unionByName(call_events, allowMissingColumns=True),
        ["site_id"],
        bucket=_floor_to_minute("micros"),
        order=["micros", "sign"],
        sums={"calls_before": (F.col("sign") == 0).cast("long")},
        maxima={"last_call": F.col("call")},
    )
    failure_stats = (
        timeline.filter(F.col("sign") != 0)
        .groupBy("error_id", "site_id")
        .agg(
            F.sum(F.col("sign") * F.col("calls_before")).alias("failed_calls"),
            F.max("last_call").alias("last"),
        )
    )
    last_call = F.when(F.col("failed_calls") > 0, F.col("last"))
    return errors.join(failure_stats, ["error_id", "site_id"]).select(
        *errors.columns,
        "failed_calls",
        last_call.call_id.alias("last_call_id"),
        last_call.http_status.alias("last_status"),
    )


def find_error_recoveries(errors: DataFrame, log: DataFrame) -> DataFrame:
    """For each error with a date in its context, find that site-day's first completion at or after the error.

    This as-of join scans the distinct timestamps (in seconds) of both inputs in descending order, which avoids
    a Cartesian product of each site-day's errors and log rows.
    """
    context_date = F.get(F.filter("context", lambda entry: entry["name"] == "date"), 0)[
        "value"
    ]
    failures = errors.select(
        "error_id",
        "site_id",
        iso_date(context_date).alias("data_date"),
        "error_type",
        tokyo_time(F.col("occurred_at")).alias("moment"),
    )
    failures = filter_dated_rows(failures.distinct())
    completions = log.filter(is_completed() & all_not_null("data_date", "updated_at"))
    completions = completions.select(*SITE_DAY, F.col("updated_at").alias("moment"))
    negated_epoch_seconds = seconds_between(
        F.col("moment"), civil(datetime(1970, 1, 1))
    )
    timeline = (
        completions.withColumn(
            "completion", F.struct(negated_epoch_seconds.alias("age"), "moment")
        )
        .unionByName(failures.select(*SITE_DAY, "moment"), allowMissingColumns=True)
        .groupBy(*SITE_DAY, "moment")
        .agg(F.max("completion").alias("completion"))
    )
    timeline = with_preceding(
        timeline,
        SITE_DAY,
        bucket=-F.unix_date(F.col("moment").cast("date")),
        order=[F.desc("moment")],
        maxima={"later_completion": F.col("completion")},
    )
    recovered_at = F.coalesce("completion", "later_completion")["moment"]
    return failures.join(timeline, [*SITE_DAY, "moment"]).select(
        "error_id",
        *SITE_DAY,
        "error_type",
        F.col("moment").alias("occurred_japan"),
        recovered_at.alias("recovered_at"),
        seconds_between(F.col("moment"), recovered_at).alias("recovery_seconds"),
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_to_minute(micros_col: str) -> Column:
    return F.col(micros_col) - F.pmod(micros_col, F.lit(_to_micros(MINUTE)))
