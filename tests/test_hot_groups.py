"""Test that a hot key with a third of all rows is split across tasks, using scaled-down Spark size thresholds."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.audits import calls
from searchperf.operators.groups import join_per_group, split_by_group_size
from searchperf.operators.membership import bloom_filter_join, split_by_bloom_filter
from searchperf.session import smaller_tasks
from searchperf.sources.warehouse import BY_DATE, CLUSTERED, Warehouse
from tests.helpers import count_rows
from tests.made_up import DUE_DATE

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500 + 1)
    return session.range(0, ROW_COUNT, 1, 8).select(
        key.cast("int").alias("key"), F.xxhash64("id").alias("value")
    )


def test_hot_key_is_split_when_joined_with_its_own_aggregate(skewed):
    def get_max_partition_size(joined_df: DataFrame) -> int:
        arrow_table = joined_df.select(
            F.spark_partition_id().alias("task"), "value", "count"
        ).toArrow()
        assert arrow_table.num_rows == ROW_COUNT
        return max(Counter(arrow_table["task"].to_pylist()).values())

    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_size(skewed.join(counts_df, "key")) >= ROW_COUNT / 3
    assert (
        get_max_partition_size(join_per_group(skewed, counts_df, ["key"]))
        < ROW_COUNT / 8
    )


def test_large_partition_writes_multiple_files_and_small_partition_writes_one(
    skewed, tmp_path
):
    df = skewed.withColumn(
        "data_date", F.date_sub(F.lit(DUE_DATE), F.ceil(F.col("key") / 5).cast("int"))
    )
    written_df = Warehouse(df.sparkSession, str(tmp_path)).append("rows", df, BY_DATE)
    file_counts = Counter(Path(path).parent.name for path in written_df.inputFiles())
    assert file_counts[f"data_date={DUE_DATE}"] >= 4 and min(file_counts.values()) == 1


def test_smaller_tasks_applies_only_within_context(skewed):
    def count_partitions() -> int:
        return skewed.repartition("value").rdd.getNumPartitions()

    skewed.sparkSession.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    skewed.sparkSession.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k"
    )
    baseline = count_partitions()
    with smaller_tasks(skewed.sparkSession, 4):
        assert count_partitions() > 2 * baseline
    assert count_partitions() == baseline


def test_split_by_group_size_isolates_only_groups_above_threshold(skewed):
    small_df, large_df = split_by_group_size(skewed, ["key"], ROW_COUNT // 3 - 1)
    assert (small_df.count(), large_df.count()) == (ROW_COUNT * 2 // 3, ROW_COUNT // 3)
    assert split_by_group_size(skewed, ["key"], ROW_COUNT // 3)[1] is None


def test_clustered_files_in_large_partition_have_disjoint_url_ranges(skewed, tmp_path):
    df = skewed.select(
        F.lit(DUE_DATE).alias("data_date"),
        F.hex("value").alias("url"),
        F.hex("key").alias("query"),
    )
    written_df = Warehouse(df.sparkSession, str(tmp_path)).append("rows", df, CLUSTERED)
    bounds_df = (
        written_df.withColumn("file", F.input_file_name())
        .groupBy("file")
        .agg(F.min("url"), F.max("url"))
    )
    url_ranges = sorted(row[1:] for row in bounds_df.collect())
    assert len(url_ranges) >= 4 and all(
        previous[1] < current[0] for previous, current in pairwise(url_ranges)
    )


def test_sessionize_retries_bounds_bucket_count_for_hot_request(skewed):
    calls_df = skewed.sparkSession.range(ROW_COUNT).selectExpr(
        "id call_id",
        "1L site_id",
        "timestamp_seconds(5 * id) called_at",
        "'{}' request",
        "429 http_status",
    )
    with mock.patch.object(
        calls, "with_preceding", side_effect=calls.with_preceding
    ) as with_preceding_spy:
        assert count_rows(
            calls.sessionize_retries(calls_df), "first_call_id", "attempts"
        ) == {(0, ROW_COUNT): 1}
    df, _, bucket, _ = with_preceding_spy.call_args.args
    assert 50 < df.select(bucket).distinct().count() < ROW_COUNT / 500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join_and_shuffles_few_rows(spark, how):
    large_df = spark.range(20_000).selectExpr(
        "int(nullif(id % 10000, 3)) AS key", "id AS word"
    )
    small_df = spark.range(0, 12_000, 100).selectExpr(
        "id - id % 200 AS key", "id AS bits"
    )
    assert count_rows(
        bloom_filter_join(large_df, small_df, ["key"], how)
    ) == count_rows(large_df.join(small_df, "key", how))
    assert (
        100 <= split_by_bloom_filter(large_df, small_df.select("key"))[0].count() < 110
    )
