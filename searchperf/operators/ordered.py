"""Running aggregates over ordered groups that may be too large for one task, and date gap filling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.measures import zero_if_null
from searchperf.session import materialize

_BUCKET = "_bucket"


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    look_up: Callable[[DataFrame], DataFrame] = lambda summaries: summaries,
) -> DataFrame:
    """Add `sums` and `maxima` over the preceding rows in each group, and `totals` over the whole group.

    A plain window would sort each group in one task. Instead, groups are split by `bucket`, which must be
    non-decreasing in the sort order. Each bucket is sorted by `order` independently, and one summary row per
    bucket carries the aggregates across buckets. Keys and bucket must not be null.

    `look_up` can join additional columns on the keys. It runs on the summaries to avoid another shuffle of `rows`.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    rows = rows.withColumn(_BUCKET, bucket)
    bucket_key = [*keys, _BUCKET]
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_summaries = rows.groupBy(bucket_key).agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    cross_bucket_aggs = bucket_summaries.select(
        *bucket_key,
        *(
            zero_if_null(F.sum(name).over(preceding_buckets)).alias(name)
            for name in sums
        ),
        *(F.max(name).over(preceding_buckets).alias(name) for name in maxima),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    running_aggs = {
        name: F.col(name) + zero_if_null(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    running_aggs |= {
        name: F.greatest(name, F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    return (
        rows.join(look_up(cross_bucket_aggs), bucket_key)
        .withColumns(running_aggs)
        .drop(_BUCKET)
    )


def with_range_bucket(
    rows: DataFrame, order: Sequence[Column | str], bucket_column: str
) -> DataFrame:
    """Add a bucket column for `with_preceding` by range partitioning, for sort orders with no natural bucket.

    Range boundaries are estimated, so the result is materialized to keep them consistent for all downstream steps.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            bucket_column, F.spark_partition_id()
        ),
        "ranges",
    )


def fill_missing_periods(
    periods: DataFrame, date_column: str, step_days: int = 1
) -> DataFrame:
    """Add a row of nulls for each missing period between a site's first and last.

    `periods` has one row per site and period, so the date range bounds the size of each window partition.
    """
    period_start = F.col(date_column)
    next_start = F.lead(period_start).over(
        Window.partitionBy("site_id").orderBy(period_start)
    )
    last_step = zero_if_null(F.datediff(next_start, period_start) - step_days)
    exploded = periods.withColumn("_last_step", last_step).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), "_last_step", F.lit(step_days)))
    )
    value_columns = [
        name for name in periods.columns if name not in ("site_id", date_column)
    ]
    return exploded.select(
        "site_id",
        F.date_add(period_start, "_step").alias(date_column),
        *(
            F.when(F.col("_step") == 0, F.col(name)).alias(name)
            for name in value_columns
        ),
    )
