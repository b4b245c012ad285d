"""Alerts for sites with repeated API call failures.

A period's failure count never decreases, so its alert fires as soon as the threshold is exceeded, even by late data.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.audits.calls import deduplicate_calls, has_failed, was_throttled
from searchperf.functions.clock import floor_to, tokyo_date_sql
from searchperf.functions.measures import sum_columns
from searchperf.sources.remote import RETRIES
from searchperf.sources.warehouse import Layout, Warehouse

COUNTED_CALLS = "counted_calls"
PERIOD_COUNTS = "call_period_counts"
ALERT_OUTBOX = "failure_alert_outbox"

PERIOD = timedelta(minutes=10)

_SITE_PERIOD = ["site_id", "period_start"]
_BY_PERIOD = Layout(tokyo_date_sql("period_start"))


def post_alerts(warehouse: Warehouse, batch: DataFrame) -> None:
    """Count new calls and emit one alert for each site and period whose failures exceed the retry limit."""
    calls = deduplicate_calls(batch).withColumn(
        "period_start", floor_to("called_at", PERIOD)
    )
    counts = (
        warehouse.append_new(COUNTED_CALLS, calls, ["call_id"], _BY_PERIOD)
        .groupBy(_SITE_PERIOD)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(has_failed()).alias("failed"),
            F.count_if(was_throttled()).alias("throttled"),
        )
    )
    new_counts = warehouse.append(
        PERIOD_COUNTS, counts, _BY_PERIOD, fold=_sum_period_counts
    )
    alerts = _sum_period_counts(
        warehouse.read_touched(PERIOD_COUNTS, new_counts.filter("failed > 0"))
    ).filter(F.col("failed") > RETRIES)
    warehouse.append_new(ALERT_OUTBOX, alerts, _SITE_PERIOD, _BY_PERIOD)


def get_alerted_periods(warehouse: Warehouse) -> DataFrame:
    """Return call counts for each alerted period, including calls that arrived after the alert."""
    return _sum_period_counts(
        warehouse.read(PERIOD_COUNTS).join(
            warehouse.read(ALERT_OUTBOX), _SITE_PERIOD, "left_semi"
        )
    )


def _sum_period_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_SITE_PERIOD).agg(
        *sum_columns("calls", "failed", "throttled")
    )
