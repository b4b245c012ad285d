"""Merge functions for the progress stream: current state, log compaction, and sessionization into runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.audits.progress import RUN_TIME_LIMIT
from searchperf.functions.clock import civil, seconds_between
from searchperf.functions.measures import all_not_null, is_true
from searchperf.operators.progress import current_state, is_completed
from searchperf.operators.pruning import RETENTION, keep_latest
from searchperf.schemas import PROGRESS
from searchperf.session import materialize
from searchperf.sources.warehouse import BY_DATE, Layout, Warehouse

PROGRESS_STATE_TABLE = "progress_state"
COMPACTED_LOG_TABLE = "compacted_log"
RECENT_LOG_TABLE = "recent_log"
RUNS_TABLE = "runs"

# A gap longer than this between a site's consecutive rows starts a new run.
RUN_SESSION_GAP = timedelta(minutes=90)

_CLOCK_SETTING = "compaction_clock"
_LONGEST_RUN_SETTING = "longest_run_days"


def update_state(warehouse: Warehouse, batch: DataFrame) -> None:
    """Reduce the batch to one state row per site-day and append it to the state table."""
    warehouse.append(
        PROGRESS_STATE_TABLE, current_state(batch), BY_DATE, fold=current_state
    )


def read_progress_state(warehouse: Warehouse) -> DataFrame:
    """Return the current state of each site-day across all batches."""
    return current_state(warehouse.read(PROGRESS_STATE_TABLE))


def append_and_compact(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch to the log and compact it relative to the maximum event time seen so far.

    Rows are buffered in a small table until they pass the retention cutoff, then compacted with their partition.
    The cutoff never moves backwards, so incremental compaction gives the same result as compacting once at the end.
    """
    warehouse.create(COMPACTED_LOG_TABLE, PROGRESS, BY_DATE)
    warehouse.create(RECENT_LOG_TABLE, PROGRESS)
    previous_max = datetime.fromisoformat(
        warehouse.setting(_CLOCK_SETTING, (datetime.min + RETENTION).isoformat())
    )
    batch_max = batch.agg(F.max("updated_at").cast("string")).first()[0]
    max_event_time = (
        max(previous_max, datetime.fromisoformat(batch_max))
        if batch_max
        else previous_max
    )
    cutoff = max_event_time - RETENTION
    buffered = warehouse.read(RECENT_LOG_TABLE).unionByName(batch)
    is_recent = is_true(F.col("updated_at") >= civil(cutoff))
    to_compact = buffered.filter(~is_recent)
    warehouse.rewrite(
        COMPACTED_LOG_TABLE,
        to_compact,
        lambda existing: keep_latest(existing.unionByName(to_compact), cutoff),
    )
    warehouse.replace(RECENT_LOG_TABLE, buffered.filter(is_recent))
    warehouse.configure(_CLOCK_SETTING, max_event_time.isoformat())


def compacted_log(warehouse: Warehouse) -> DataFrame:
    """Return the compacted and recent log rows written by `append_and_compact`."""
    return warehouse.read(COMPACTED_LOG_TABLE).unionByName(
        warehouse.read(RECENT_LOG_TABLE)
    )


def update_runs(warehouse: Warehouse, batch: DataFrame) -> None:
    """Sessionize incoming rows by starting, extending or merging each site's runs.

    Runs are partitioned by start date. The longest run so far bounds the lookback for runs that a row may belong to.
    """
    partial_sessions = materialize(_build_partial_sessions(batch), "run-pieces")
    warehouse.create(RUNS_TABLE, partial_sessions.schema, Layout("date(run_start)"))
    max_run_days = warehouse.setting(_LONGEST_RUN_SETTING, 0)
    first_date = F.date_sub(
        (F.col("run_start") - F.lit(RUN_SESSION_GAP)).cast("date"), max_run_days
    )
    last_date = (F.col("run_end") + F.lit(RUN_SESSION_GAP)).cast("date")
    candidate_starts = partial_sessions.select(
        "site_id", F.explode(F.sequence(first_date, last_date)).alias("run_start")
    )
    affected_runs = warehouse.read_touched(RUNS_TABLE, candidate_starts).join(
        partial_sessions, "site_id", "left_semi"
    )
    runs = materialize(
        _merge_sessions(affected_runs.unionByName(partial_sessions)), "runs"
    )
    warehouse.replace_rows(
        RUNS_TABLE, affected_runs.select("site_id", "run_start"), runs
    )
    run_days = F.datediff(
        F.col("run_end").cast("date"), F.col("run_start").cast("date")
    )
    warehouse.configure(
        _LONGEST_RUN_SETTING,
        max(max_run_days, runs.agg(F.max(run_days)).first()[0] or 0),
    )


def read_runs(warehouse: Warehouse) -> DataFrame:
    """Return all runs detected so far, including each site's latest run, which may still be open."""
    return warehouse.read(RUNS_TABLE).select(
        "site_id",
        "run_start",
        "run_end",
        "log_rows",
        F.array_size("dates").cast("long").alias("completed_dates"),
        (F.col("run_end") > F.col("run_start") + F.lit(RUN_TIME_LIMIT)).alias(
            "over_time_limit"
        ),
    )


def _build_partial_sessions(df: DataFrame) -> DataFrame:
    """Pre-aggregate into at most 16 partial sessions per site and day. Rows in one gap-sized window share a run."""
    window_index = F.floor(
        seconds_between(civil(datetime(1970, 1, 1)), F.col("updated_at"))
        / RUN_SESSION_GAP.total_seconds()
    )
    return (
        df.filter(all_not_null("updated_at"))
        .groupBy("site_id", window_index.alias("period"))
        .agg(
            F.min("updated_at").alias("run_start"),
            F.max("updated_at").alias("run_end"),
            F.count("*").alias("log_rows"),
            F.collect_set(F.when(is_completed(), F.col("data_date"))).alias("dates"),
        )
        .drop("period")
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each site's sessions that overlap or are within the session gap of each other."""
    site_window = Window.partitionBy("site_id").orderBy("run_start")
    previous_end = F.max("run_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", F.col("run_start") > previous_end + F.lit(RUN_SESSION_GAP)
        )
        .withColumn("run", F.count_if("opens").over(site_window))
        .groupBy("site_id", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("log_rows").alias("log_rows"),
            F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
        )
    )
