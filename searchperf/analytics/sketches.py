"""Approximate aggregations using bounded-size sketches, for metrics too expensive to compute exactly every day."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.analytics.sites import month_start
from searchperf.functions.measures import is_ranked, total
from searchperf.operators.progress import filter_dated_rows
from searchperf.schemas import SITE_DAY
from searchperf.session import materialize

# 2**13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000


def daily_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog (HLL) sketches of queries and URLs per site-day."""
    text_cols = {"queries": F.col("query"), "urls": F.col("url")}
    # Hash the values first, because HLL sketches ignore empty strings.
    hashed = filter_dated_rows(facts).select(
        *SITE_DAY,
        *(
            F.when(col.isNotNull(), F.xxhash64(col)).alias(name)
            for name, col in text_cols.items()
        ),
    )
    return hashed.groupBy(SITE_DAY).agg(
        F.count("*").alias("row_count"),
        *(F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name) for name in text_cols),
    )


def estimate_distinct_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct queries and URLs per site-month, per site and overall."""
    merge_exprs = [
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in ("queries", "urls")),
    ]
    monthly_sketches = sketches.groupBy("site_id", month_start()).agg(*merge_exprs)
    site_sketches = monthly_sketches.groupBy("site_id").agg(*merge_exprs)
    rollup = monthly_sketches.unionByName(site_sketches, True).unionByName(
        site_sketches.agg(*merge_exprs), True
    )
    return rollup.withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("queries", "urls")}
    )


def estimate_position_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of `avg_position` per site and month."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "avg_position", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_dated_rows(facts)
        .filter(is_ranked())
        .groupBy("site_id", month_start())
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_queries(facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every query with at least `min_share` of all impressions, and none below 90% of that threshold.

    Each task builds a Misra-Gries summary with a fixed number of counters, and only those are shuffled. The
    summaries are mergeable (Agarwal et al., "Mergeable summaries", 2012), so counts are never overestimated and
    are underestimated by at most 10% of the threshold.
    """
    max_counters = int(10 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            summary = _prune_counters(
                table if summary is None else pa.concat_tables([summary, table]),
                max_counters,
            )
        if summary is not None:
            yield from summary.to_batches()

    valid_facts = facts.filter(
        F.col("query").isNotNull() & (F.col("impressions") > 0)
    ).select("query", "impressions")
    summaries = valid_facts.mapInArrow(summarize_partition, valid_facts.schema)
    estimates = materialize(
        summaries.groupBy("query").agg(F.sum("impressions").alias("impressions")),
        "counters",
    )
    total_impressions = estimates.agg(total("impressions")).first()[0]
    is_frequent = F.col("impressions") >= total_impressions * (
        min_share - 1 / max_counters
    )
    frequent_queries = estimates.filter(F.col("query").isNotNull() & is_frequent)
    return frequent_queries.withColumn(
        "total_impressions", F.lit(total_impressions).cast("long")
    )


def _prune_counters(table: pa.Table, max_counters: int) -> pa.Table:
    """Decrement all per-query sums until at most `max_counters` remain. A null-query row holds the removed weight."""
    query_totals = (
        table.drop_null()
        .group_by("query", use_threads=False)
        .aggregate([("impressions", "sum")])
    )
    weights = query_totals["impressions_sum"].to_numpy()
    if len(weights) > max_counters:
        weights = weights - np.partition(weights, -max_counters - 1)[-max_counters - 1]
    keep_mask = weights > 0
    removed_weight = table["impressions"].to_numpy().sum() - weights[keep_mask].sum()
    retained = pa.table(
        [query_totals["query"].filter(keep_mask), weights[keep_mask]],
        schema=table.schema,
    )
    return pa.concat_tables(
        [retained, pa.table([[None], [removed_weight]], schema=table.schema)]
    )
