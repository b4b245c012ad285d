"""Replay recorded responses in place of the remote source, for dry runs or reruns that use no API quota.

All responses are known in advance, so calls need not be made sequentially. They are derived from the same pagination
chains and limits that a load applies to landed pages. Only response metadata is carried until the final join.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.clock import as_utc
from searchperf.functions.strict_json import parse_object
from searchperf.operators.membership import bloom_filter_join, split_by_bloom_filter
from searchperf.operators.pages import record_count
from searchperf.plans.quota import compute_day_outcomes, select_pages_within_quota
from searchperf.schemas import OFFSET_KEY, RESPONSE, SITE_DAY
from searchperf.session import materialize
from searchperf.sources.remote import REQUEST_FORMAT, FetchPolicy, to_call_log


@dataclass(frozen=True)
class Replay:
    """A source backed by a `source_replies` table, with a simulated clock in Tokyo time.

    If an attempt has several responses, the one with the highest ID is used. An attempt with no response times out.
    """

    replies: DataFrame
    clock: datetime

    def calls(self, site_days: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return the calls that `fetch_calls` would make for `site_days`, given the recorded responses."""
        responses = materialize(self._answers(site_days, policy), "answers")
        call_window = Window.partitionBy("site_id").orderBy(
            F.desc("data_date"), "start_row", "attempt"
        )
        daily_call_number = (
            policy.calls_per_day
            - F.col("calls_left")
            + F.row_number().over(call_window)
        )
        replayed_calls = (
            _plan_requests(site_days, responses, policy)
            .join(site_days.select(*SITE_DAY, "batch_size", "calls_left"), SITE_DAY)
            .withColumn("attempt", F.explode(F.sequence(F.lit(1), "attempts")))
            .withColumn("number", daily_call_number)
            .filter(F.col("number") <= policy.calls_per_day)
            .join(
                responses.drop("record_count", "is_final"),
                [*OFFSET_KEY, "attempt"],
                "left",
            )
        )
        replayed_calls = materialize(replayed_calls, "replayed-calls")
        bodies = bloom_filter_join(
            self.replies, replayed_calls.select("reply_id"), ["reply_id"], "left_semi"
        )
        date_str = F.col("data_date").cast("string")
        return to_call_log(
            replayed_calls.join(
                bodies, [*OFFSET_KEY, "attempt", "reply_id"], "left"
            ).withColumns(
                {
                    "called_at": F.timestamp_millis(
                        F.unix_millis(F.lit(as_utc(self.clock))) + F.col("number")
                    ),
                    "request": F.format_string(
                        REQUEST_FORMAT, date_str, date_str, "batch_size", "start_row"
                    ),
                }
            )
        )

    def _answers(self, site_days: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return one response per attempt, with its record count if valid and whether it ends the retries."""
        within_retries = self.replies.filter(
            F.col("attempt").between(1, 1 + policy.retries)
        )
        candidates, _ = split_by_bloom_filter(
            within_retries, site_days.select(SITE_DAY)
        )
        response = F.when(
            F.col("http_status") == 200, parse_object(F.col("body"), RESPONSE)
        )
        is_valid = F.col("response").isNotNull()
        is_final = is_valid | policy.gives_up_at(F.col("http_status"))
        reply = F.struct(
            "reply_id",
            F.when(is_valid, record_count()).alias("record_count"),
            is_final.alias("is_final"),
        )
        return (
            candidates.withColumn("response", response)
            .groupBy(*OFFSET_KEY, "attempt")
            .agg(F.max(reply).alias("reply"))
            .select(*OFFSET_KEY, "attempt", "reply.*")
            .join(site_days, SITE_DAY, "left_semi")
        )


def _plan_requests(
    site_days: DataFrame, responses: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return the offsets to request and the `attempts` each takes, before the daily quota is applied."""
    first_reply = F.min(
        F.struct(
            F.col("attempt").alias("attempts"),
            F.col("reply_id").alias("page_id"),
            "record_count",
        )
    )
    final_responses = (
        responses.filter("is_final")
        .groupBy(OFFSET_KEY)
        .agg(first_reply.alias("reply"))
        .select(*OFFSET_KEY, "reply.*")
    )
    page_sizes = site_days.select(
        *SITE_DAY, F.col("batch_size").alias("row_limit"), F.lit(0).alias("landed_at")
    )
    work_items = site_days.withColumn("completed_rows", F.lit(0))
    pages_read = select_pages_within_quota(
        final_responses.filter("record_count IS NOT NULL").join(page_sizes, SITE_DAY),
        work_items,
    )
    pages_read = materialize(pages_read, "pages-read")
    failed_days = (
        compute_day_outcomes(work_items, pages_read)
        .filter("status = 'failed'")
        .join(site_days.select(*SITE_DAY, "first_row"), SITE_DAY)
    )
    offsets = pages_read.select(OFFSET_KEY).union(
        failed_days.select(*SITE_DAY, F.col("first_row") + F.col("records"))
    )
    attempts = F.coalesce("attempts", F.lit(1 + policy.retries))
    return offsets.join(final_responses, OFFSET_KEY, "left").select(
        *OFFSET_KEY, attempts.alias("attempts")
    )
