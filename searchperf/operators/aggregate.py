"""The core transformation: aggregate records into clicks, impressions and mean position per query and page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.functions.measures import total, sum_columns
from searchperf.functions.urls import normalized_url
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import FACT_KEY, OFFSET_KEY, SITE_DAY
from searchperf.session import materialize

# The grain of facts that are aggregated per fetched page.
PAGE_FACT_KEY = [*OFFSET_KEY, "page_id", "url", "query"]

_SUM_COLUMNS = ["impressions", "clicks", "position_sum", "records"]
_RECORD_COLUMNS = [
    "page_id",
    "source_row",
    *OFFSET_KEY,
    "query",
    "url",
    "clicks",
    "impressions",
    "position",
]


def sum_records(records: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Sum valid records per key after normalising URLs. Unlike means, these partial aggregates can be merged."""
    return _sum_by_key(records.filter(has_required_keys()), keys)


def _sum_by_key(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    normalised = records.withColumn("url", normalized_url(F.col("url")))
    return normalised.groupBy(*keys).agg(
        *sum_columns("impressions", "clicks"),
        total("position").alias("position_sum"),
        F.count("*").alias("records"),
    )


def merge_sums(sums: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Merge `sum_records` results across batches, or roll them up to a coarser key."""
    return sums.groupBy(*keys).agg(*sum_columns(*_SUM_COLUMNS))


def with_mean_position(sums: DataFrame) -> DataFrame:
    """Replace `position_sum` with the unweighted mean position, counting null positions as 0."""
    return sums.withColumn(
        "avg_position", F.col("position_sum") / F.col("records")
    ).drop("position_sum")


def aggregate_daily_metrics(
    records: DataFrame, keys: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Aggregate impressions, clicks and mean position per key."""
    return with_mean_position(sum_records(records, keys)).drop("records")


def figures_by_dimension(records: DataFrame) -> DataFrame:
    """Aggregate each site-day's metrics by query, by page and overall, in one scan and one shuffle."""
    dimensions = {
        "query": F.col("query"),
        "page": normalized_url(F.col("url")),
        "date": F.lit(""),
    }
    stack_args = [
        column for name, value in dimensions.items() for column in (F.lit(name), value)
    ]
    keys = [*SITE_DAY, "dimension", "dimension_value"]
    stacked = records.filter(has_required_keys()).select(
        *SITE_DAY,
        F.stack(F.lit(len(dimensions)), *stack_args).alias(
            "dimension", "dimension_value"
        ),
        "impressions",
        "clicks",
        F.col("position").alias("position_sum"),
        F.lit(1).alias("records"),
    )
    metrics = with_mean_position(merge_sums(stacked, keys))
    return metrics.select(*keys, "records", "clicks", "impressions", "avg_position")


def aggregate_with_rejects(
    records: DataFrame, keys: Sequence[str] = FACT_KEY
) -> tuple[DataFrame, DataFrame]:
    """Return the `aggregate_daily_metrics` result and the records rejected for a missing query or URL, in one pass."""
    flagged = records.withColumn(
        "rejected", F.when(~has_required_keys(), F.struct(_RECORD_COLUMNS))
    )
    aggregated = materialize(
        with_mean_position(_sum_by_key(flagged, [*keys, "rejected"])).drop("records"),
        "figures",
    )
    return aggregated.filter(has_required_keys()).drop("rejected"), aggregated.filter(
        "rejected IS NOT NULL"
    ).select("rejected.*")
