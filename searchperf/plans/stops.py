"""Fetch progress and stop causes for each site-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchperf.functions.measures import (
    is_true,
    zero_if_null,
    total,
    fill_nulls_with_zero,
)
from searchperf.functions.strict_json import parse_object
from searchperf.operators.pages import is_closing, record_count
from searchperf.schemas import OFFSET_KEY, SITE_DAY
from searchperf.sources.remote import FetchPolicy

# The table that stores the result of `compute_fetch_outcomes` for a warehouse's latest fetch.
LAST_FETCH = "last_fetch"

# Stop causes that only defer a date to a later run.
LIMIT_CAUSES = ("page_limit", "daily_quota")

# Failure cause by HTTP status. A null status maps to 'timeout', and any unlisted status to 'server_error'.
_CAUSE_BY_STATUS = {
    200: "bad_body",
    400: "bad_request",
    401: "unauthorized",
    403: "forbidden",
    429: "throttled",
}


def compute_fetch_outcomes(
    requested_days: DataFrame, parsed_calls: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Summarize the data landed for each requested site-day, with the stop offset and cause if it is incomplete.

    If a page was abandoned, `cause` comes from its last attempt. Otherwise the site exhausted its 'page_limit' or
    its 'daily_quota'. `processed_count` is the running total of the site's non-empty pages, newest date first.
    """
    is_landed = F.col("outcome") == "ok"
    response = F.struct(
        "called_at",
        "http_status",
        _extract_error_message(F.col("body")).alias("detail"),
    )
    offset_stats = (
        parsed_calls.withColumn("record_count", record_count())
        .groupBy(OFFSET_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(is_landed).alias("landed"),
            total("record_count").alias("records"),
            F.bool_or(is_landed & is_closing()).alias("closed"),
            F.max(response).alias("last"),
        )
    )
    daily_stats = offset_stats.groupBy(SITE_DAY).agg(
        F.sum("attempts").alias("calls"),
        F.count_if("landed").alias("pages_landed"),
        F.count_if(F.col("records") > 0).alias("filled_pages"),
        F.sum("records").alias("records"),
        F.bool_or("closed").alias("closed"),
        F.max(
            F.when(
                ~F.col("landed"),
                F.struct("attempts", "last.http_status", "last.detail"),
            )
        ).alias("stuck"),
    )
    processed = zero_if_null(
        F.sum("filled_pages").over(
            Window.partitionBy("site_id").orderBy(F.desc("data_date"))
        )
    )
    status = F.col("stuck.http_status")
    is_abandoned = (F.col("stuck.attempts") > policy.retries) | policy.gives_up_at(
        status
    )
    cause = F.when(is_abandoned, _status_to_cause(status)).when(
        processed >= F.col("daily_api_limit"), "page_limit"
    )
    return requested_days.join(daily_stats, SITE_DAY, "left").select(
        *SITE_DAY,
        *fill_nulls_with_zero("calls", "pages_landed", "records"),
        is_true("closed").alias("is_complete"),
        (F.col("first_row") + zero_if_null("records")).alias("start_record"),
        zero_if_null("stuck.attempts").alias("attempts"),
        processed.alias("processed_count"),
        F.when(~is_true("closed"), cause.otherwise("daily_quota")).alias("cause"),
        status.alias("last_status"),
        "stuck.detail",
    )


def with_stop_causes(
    outcomes: DataFrame, fetch_outcomes: DataFrame | None
) -> DataFrame:
    """Enrich load outcomes with the `cause` and `detail` of a fetch that stopped at the same offset.

    A failed date is reclassified as deferred if the fetch stopped because it reached a limit.
    """
    if fetch_outcomes is None:
        return outcomes.withColumns(
            dict.fromkeys(["cause", "detail"], F.lit(None).cast("string"))
        )
    stops = fetch_outcomes.select(
        *SITE_DAY, F.col("start_record").alias("records"), "cause", "detail"
    )
    is_deferred = (F.col("status") == "failed") & F.col("cause").isin(*LIMIT_CAUSES)
    enriched = outcomes.join(stops, [*SITE_DAY, "records"], "left").select(
        *outcomes.columns, "cause", "detail"
    )
    return enriched.withColumn(
        "status", F.when(is_deferred, "deferred").otherwise(F.col("status"))
    )


def _status_to_cause(status: Column) -> Column:
    cause = F.when(status.isNull(), "timeout")
    for code, name in _CAUSE_BY_STATUS.items():
        cause = cause.when(status == code, name)
    return cause.otherwise("server_error")


def _extract_error_message(body: Column) -> Column:
    """Return the string at error.message if the body is a complete JSON object that has one, otherwise null."""
    message = F.try_variant_get(F.try_parse_json(body), "$.error.message", "variant")
    is_valid_object = parse_object(
        body, StructType().add("error", "string")
    ).isNotNull()
    return F.when(
        is_valid_object & (F.schema_of_variant(message) == "STRING"),
        message.cast("string"),
    )
