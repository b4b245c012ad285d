"""Merge functions for the API call and error streams: track the call rate and correlate errors with failed calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.audits.calls import (
    ERROR_LOOKBACK_WINDOW,
    MINUTE,
    deduplicate_calls,
    has_failed,
    was_throttled,
    with_preceding_failures,
)
from searchperf.functions.clock import floor_to, tokyo_date
from searchperf.functions.measures import all_not_null
from searchperf.operators.groups import join_per_group
from searchperf.session import materialize
from searchperf.sources.remote import CALLS_PER_MINUTE
from searchperf.sources.warehouse import Layout, Warehouse

SEEN_CALLS = "seen_calls"
CALL_MINUTES = "call_minutes"
FAILED_CALLS = "failed_calls"
SEEN_ERRORS = "seen_errors"
ERROR_CAUSES = "error_causes"

_BY_DAY = Layout("day")
_SLOT_SECONDS = int(ERROR_LOOKBACK_WINDOW.total_seconds())


def _with_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("day", tokyo_date(F.col(timestamp_column)))


def update_call_minutes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Store new calls and fully recompute the affected minutes, since distinct site counts are not additive."""
    calls = _with_day(deduplicate_calls(batch), "called_at").withColumn(
        "minute_start", floor_to("called_at", MINUTE)
    )
    # Each minute is aggregated across all sites, so rename site_id to keep the table from being bucketed by site.
    new_calls = warehouse.append_new(
        SEEN_CALLS, calls.withColumnRenamed("site_id", "caller"), ["call_id"], _BY_DAY
    )
    affected_minutes = new_calls.select("day", "minute_start").distinct()
    minute_counts = (
        join_per_group(
            warehouse.read_touched(SEEN_CALLS, affected_minutes),
            affected_minutes,
            affected_minutes.columns,
            "left_semi",
        )
        .groupBy(affected_minutes.columns)
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("caller").alias("sites"),
            F.count_if(was_throttled()).alias("throttled"),
            F.count_if(has_failed()).alias("failed"),
            (F.count("*") > CALLS_PER_MINUTE).alias("over_limit"),
        )
    )
    warehouse.create(CALL_MINUTES, minute_counts.schema, _BY_DAY)
    warehouse.replace_rows(CALL_MINUTES, affected_minutes, minute_counts)


def union_errors_and_failures(errors: DataFrame, calls: DataFrame) -> DataFrame:
    """Union the error and failed-call streams so that one checkpoint tracks the offsets of both."""
    failed_calls = calls.filter(has_failed()).select(
        "call_id", "site_id", "called_at", "http_status"
    )
    return errors.select("error_id", "site_id", "occurred_at").unionByName(
        failed_calls, allowMissingColumns=True
    )


def update_error_causes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Match new errors to preceding failed calls, and rematch earlier errors that late-arriving calls may affect.

    Each time slot is as long as the lookback window, so a call can only match errors in its own slot or the next.
    """
    errors = (
        batch.filter(all_not_null("error_id"))
        .select("error_id", "site_id", "occurred_at")
        .distinct()
    )
    calls = deduplicate_calls(batch.filter(all_not_null("call_id")))
    new_errors = warehouse.append_new(
        SEEN_ERRORS, _with_time_slot(errors, "occurred_at"), ["error_id"], _BY_DAY
    )
    new_calls = warehouse.append_new(
        FAILED_CALLS, _with_time_slot(calls, "called_at"), ["call_id"], _BY_DAY
    )

    def read_slots(table_name: str, slots: DataFrame) -> DataFrame:
        return join_per_group(
            warehouse.read_touched(table_name, slots),
            slots,
            ["site_id", "slot"],
            "left_semi",
        )

    affected_errors = read_slots(
        SEEN_ERRORS,
        _get_neighbouring_slots(new_errors, 0).unionByName(
            _get_neighbouring_slots(new_calls, 0, 1)
        ),
    )
    affected_errors = materialize(affected_errors, "errors-to-match")
    error_causes = with_preceding_failures(
        affected_errors,
        read_slots(FAILED_CALLS, _get_neighbouring_slots(affected_errors, -1, 0)),
    ).drop("slot")
    warehouse.create(ERROR_CAUSES, error_causes.schema, _BY_DAY)
    warehouse.replace_rows(
        ERROR_CAUSES, affected_errors.select("day", "site_id", "error_id"), error_causes
    )


def _with_time_slot(df: DataFrame, timestamp_column: str) -> DataFrame:
    return _with_day(
        df.withColumn("slot", floor_to(timestamp_column, ERROR_LOOKBACK_WINDOW)), "slot"
    )


def _get_neighbouring_slots(df: DataFrame, *offsets: int) -> DataFrame:
    """Return each site's distinct time slots at the given slot offsets from those in `df`."""
    slot_starts = [
        F.timestamp_seconds(F.unix_seconds("slot") + offset * _SLOT_SECONDS)
        for offset in offsets
    ]
    return _with_day(
        df.select("site_id", F.explode(F.array(*slot_starts)).alias("slot")).distinct(),
        "slot",
    )
