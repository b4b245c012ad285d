"""Notifications for completed runs and errors, written to outbox tables for a separate sender to deliver."""

import logging
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import as_utc, civil, tokyo_time
from searchperf.functions.ids import deterministic_id
from searchperf.functions.measures import total
from searchperf.plans.stops import LIMIT_CAUSES
from searchperf.sources.snapshot import log_rows
from searchperf.sources.warehouse import BY_RUN, Warehouse

logger = logging.getLogger(__name__)

ERROR_LOG = "error_log"
RUN_OUTBOX = "run_report_outbox"
ERROR_OUTBOX = "error_report_outbox"

# Error types logged by a run.
DATE_FAILED = "Data Processing Error"
RUN_FAILED = "Main Process Error"

# Run report templates.
RESULTS_HEADING = "**日ごとの処理結果:**\n"
FETCHED_LINE = "- %s: %s件\n"
SKIPPED_LINE = "- %s: スキップ\n"
TOTAL_LINE = "\n**合計:** %s件"

# Error report templates and the maximum traceback length.
UNKNOWN_ERROR = "Unknown Error"
MESSAGE_SECTION = "**エラーメッセージ:**\n%s"
TYPE_SECTION = "\n\n**エラータイプ:** %s"
TIME_SECTION = "\n\n**発生時刻:** %s"
CONTEXT_SECTION = "\n\n**コンテキスト情報:**\n%s"
CONTEXT_LINE = "- %s: %s\n"
TRACEBACK_SECTION = "\n\n**トレースバック（末尾）:**\n```\n%s\n```"
TRACEBACK_CHARACTERS = 500


def build_run_reports(outcomes: DataFrame) -> DataFrame:
    """Build each site's run report. Incomplete dates and dates skipped during a backfill are omitted."""
    is_fetched = F.col("status") == "fetched"
    is_skipped = (F.col("status") == "skipped") & ~F.col("initial_run")
    date_str = F.col("data_date").cast("string")

    def concat_lines(condition: Column, line: Column) -> Column:
        # The site's lookback window bounds the list size. Each line starts with its date, so lines sort by date.
        return F.array_join(F.sort_array(F.collect_list(F.when(condition, line))), "")

    site_summaries = outcomes.groupBy("site_id").agg(
        F.count_if(is_fetched).alias("fetched_dates"),
        F.count_if(is_skipped).alias("skipped_dates"),
        total(F.when(is_fetched, F.col("record_position"))).alias("total_records"),
        F.max("calls_used").alias("calls_used"),
        F.concat(
            concat_lines(
                is_fetched,
                F.format_string(
                    FETCHED_LINE, date_str, F.format_number("record_position", 0)
                ),
            ),
            concat_lines(is_skipped, F.format_string(SKIPPED_LINE, date_str)),
        ).alias("lines"),
    )
    report = F.concat_ws(
        "",
        F.when(F.col("lines") != "", RESULTS_HEADING),
        "lines",
        F.when(
            F.col("total_records") > 0,
            F.format_string(TOTAL_LINE, F.format_number("total_records", 0)),
        ),
    )
    return site_summaries.withColumn("report", report).drop("lines")


def build_error_reports(errors: DataFrame) -> DataFrame:
    """Build a notification for each error, omitting empty sections."""

    def format_context_line(entry: Column) -> Column:
        return F.format_string(
            CONTEXT_LINE,
            *(F.coalesce(entry[field], F.lit("None")) for field in ("name", "value"))
        )

    has_type = F.col("error_type") != ""
    context = F.array_join(
        F.transform(F.array_compact("context"), format_context_line), ""
    )
    traceback_tail = F.right("traceback", F.lit(TRACEBACK_CHARACTERS))
    message = F.concat_ws(
        "",
        F.format_string(MESSAGE_SECTION, "error_message"),
        F.when(has_type, F.format_string(TYPE_SECTION, "error_type")),
        F.format_string(TIME_SECTION, tokyo_time(F.col("occurred_at")).cast("string")),
        F.when(F.array_size("context") > 0, F.format_string(CONTEXT_SECTION, context)),
        F.when(
            F.col("traceback") != "", F.format_string(TRACEBACK_SECTION, traceback_tail)
        ),
    )
    subtitle = F.when(has_type, F.col("error_type")).otherwise(UNKNOWN_ERROR)
    return errors.select(
        "error_id", "site_id", subtitle.alias("subtitle"), message.alias("message")
    ).distinct()


def enqueue_run_reports(
    warehouse: Warehouse, outcomes: DataFrame, run_time: datetime
) -> DataFrame:
    """Idempotently append a run's reports to the outbox, and return the rows added."""
    reports = build_run_reports(outcomes).withColumn("run_time", civil(run_time))
    return warehouse.append_new(
        RUN_OUTBOX, reports, ["site_id", "run_time"], BY_RUN
    ).drop("run_time")


def enqueue_error_reports(warehouse: Warehouse, errors: DataFrame) -> DataFrame:
    """Idempotently append error reports to the outbox, and return the rows added."""
    return warehouse.append_new(
        ERROR_OUTBOX, build_error_reports(errors), ["error_id", "site_id"]
    )


def record_failures(
    warehouse: Warehouse, outcomes: DataFrame, run_time: datetime
) -> None:
    """Log and report an error for each date in a load whose next page never landed, including the cause if known."""
    failed_days = outcomes.filter(F.col("status") == "failed")
    renamed = failed_days.withColumnsRenamed(
        {"records": "start_record", "calls_used": "processed_count"}
    )
    _log_errors(warehouse, _build_date_errors(renamed), run_time)


def record_fetch_failures(
    warehouse: Warehouse, fetch_results: DataFrame, run_time: datetime
) -> None:
    """Log and report failures like `record_failures`, for a fetch-only run. Reaching a limit is not an error."""
    _log_errors(
        warehouse,
        _build_date_errors(fetch_results.filter(~F.col("cause").isin(*LIMIT_CAUSES))),
        run_time,
    )


def _build_date_errors(failed_days: DataFrame) -> DataFrame:
    message = F.concat_ws(
        ": ",
        F.format_string("no page has landed at offset %s", "start_record"),
        "cause",
        "detail",
    )
    details = {
        name: F.col(name) for name in ("start_record", "processed_count", "cause")
    }
    return failed_days.select(
        "site_id",
        F.lit(DATE_FAILED).alias("error_type"),
        message.alias("error_message"),
        F.lit(None).cast("string").alias("traceback"),
        _build_error_context(date=F.col("data_date"), **details),
    )


@contextmanager
def recording_crash(warehouse: Warehouse, run_time: datetime) -> Iterator[None]:
    """If the block raises, log and report the exception for every site, since none was loaded, then re-raise it."""
    try:
        yield
    except Exception as exc:
        error_columns = [
            F.lit(RUN_FAILED).alias("error_type"),
            F.lit(str(exc).partition("\n")[0]).alias("error_message"),
            F.lit(traceback.format_exc()).alias("traceback"),
            _build_error_context(
                application=F.lit(warehouse.spark.sparkContext.applicationId)
            ),
        ]
        try:
            _log_errors(
                warehouse,
                warehouse.read("sites").select("site_id", *error_columns),
                run_time,
            )
        except Exception:
            logger.exception("the failure of the run could not be recorded")
        raise


def _build_error_context(**details: Column) -> Column:
    """Build the `context` array of name/value structs, omitting null values."""
    entries = [
        F.when(
            value.isNotNull(),
            F.struct(F.lit(name).alias("name"), value.cast("string").alias("value")),
        )
        for name, value in details.items()
    ]
    return F.array_compact(F.array(*entries)).alias("context")


def _log_errors(warehouse: Warehouse, errors: DataFrame, run_time: datetime) -> None:
    errors = errors.withColumn("occurred_at", F.lit(as_utc(run_time)))
    errors = errors.withColumn("error_id", deterministic_id(*errors.columns))
    with warehouse.transaction():
        warehouse.append(
            ERROR_OUTBOX,
            build_error_reports(
                log_rows(warehouse, ERROR_LOG, errors, ["error_id", "site_id"])
            ),
        )
