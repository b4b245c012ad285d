"""Incremental daily aggregation of the flattened record stream."""

from pyspark.sql import DataFrame

from searchperf.operators.aggregate import merge_sums, sum_records, with_mean_position
from searchperf.schemas import FACT_KEY
from searchperf.sources.warehouse import BY_DATE, Warehouse

DAILY_SUMS_TABLE = "daily_sums"


def add_to_daily_sums(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch's partial sums. Averages are not stored because they cannot be merged across batches."""
    warehouse.append(DAILY_SUMS_TABLE, sum_records(batch), BY_DATE, fold=merge_sums)


def daily_aggregate(warehouse: Warehouse) -> DataFrame:
    """Merge the stored partial sums into daily metrics."""
    daily_metrics = with_mean_position(merge_sums(warehouse.read(DAILY_SUMS_TABLE)))
    return daily_metrics.select(
        *FACT_KEY, "impressions", "clicks", "avg_position", "records"
    )
