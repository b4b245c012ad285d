"""Select the pages a run reads within each site's API quota and compute the load status of each date."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchperf.functions.measures import is_true, zero_if_null, fill_nulls_with_zero
from searchperf.operators.chains import follow_chains
from searchperf.operators.pages import is_closing, saved_position
from searchperf.plans.dates import is_pending, with_first_row
from searchperf.schemas import OFFSET_KEY, SITE_DAY
from searchperf.session import materialize


def _newest_first_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy(F.desc("data_date"))


def select_pages_within_quota(headers: DataFrame, work_list: DataFrame) -> DataFrame:
    """Select the page headers that fit the quota, prioritizing the newest dates, with cumulative call counts.

    Only non-empty pages count toward the quota. Since only the last page of a chain can be empty, the number of calls
    before a page is the total for newer dates plus its index in the chain. This sorts a site's dates, never its pages.
    """
    pending = with_first_row(work_list.filter(is_pending())).select(
        *SITE_DAY, "first_row", "daily_api_limit"
    )
    chains = follow_chains(headers, pending)
    limit = F.col("daily_api_limit")
    call_cost = (F.col("record_count") > 0).cast("long")
    candidates = materialize(
        chains.join(pending, SITE_DAY).filter(F.col("page_index") < limit),
        "pages-in-line",
    )
    daily_calls = (
        candidates.groupBy(SITE_DAY)
        .agg(F.sum(call_cost).alias("calls"))
        .withColumn(
            "newer_calls", F.sum("calls").over(_newest_first_window()) - F.col("calls")
        )
    )
    calls_before = F.col("newer_calls") + F.col("page_index")
    return (
        candidates.join(daily_calls, SITE_DAY)
        .filter(calls_before < limit)
        .select(
            *OFFSET_KEY,
            "page_id",
            "row_limit",
            "record_count",
            (calls_before + call_cost).alias("calls_used"),
        )
    )


def compute_day_outcomes(work_list: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Compute the outcome of each date in the work list after reading `selected_pages`.

    A date is 'skipped' if it was already complete, 'fetched' if its final page was read, 'deferred' if the
    quota was exhausted first, and 'failed' if its next page never landed.
    """
    daily_stats = selected_pages.groupBy(SITE_DAY).agg(
        F.count("*").alias("pages_read"),
        F.sum("record_count").alias("records"),
        F.max_by(saved_position(), "start_row").alias("record_position"),
        F.bool_or(is_closing()).alias("closed"),
        F.max("calls_used").alias("calls_used"),
    )
    calls_used = zero_if_null(F.max("calls_used").over(_newest_first_window()))
    status = (
        F.when(~is_pending(), "skipped")
        .when(F.col("closed"), "fetched")
        .when(calls_used >= F.col("daily_api_limit"), "deferred")
        .otherwise("failed")
    )
    return work_list.join(daily_stats, SITE_DAY, "left").select(
        *SITE_DAY,
        "initial_run",
        status.alias("status"),
        *fill_nulls_with_zero("pages_read", "records", "record_position"),
        is_true("closed").alias("is_date_completed"),
        calls_used.alias("calls_used"),
    )
