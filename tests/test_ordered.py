"""Test running aggregates over bucketed groups and time series gap filling."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from searchperf.operators.ordered import (
    fill_missing_periods,
    with_preceding,
    with_range_bucket,
)
from searchperf.session import temporary_setting
from tests.helpers import count_rows


@pytest.mark.parametrize("slicing", ["one slice", "fixed width", "estimated ranges"])
def test_running_aggregates_are_independent_of_bucketing(spark, slicing):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), index, rng.choice([None, -4, 0, 3, 50 + index]))
        for index in range(400)
    ]
    df = spark.createDataFrame(rows, "key int, place int, value long")
    bucket = {"one slice": F.lit(0), "fixed width": F.floor(F.col("place") / 7)}.get(
        slicing, F.col("range")
    )
    if slicing == "estimated ranges":
        with temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            df = with_range_bucket(df, ["key", "place"], "range")
        assert df.filter("key = 1").select("range").distinct().count() > 2

    value = F.col("value")
    result_df = with_preceding(
        df, ["key"], bucket, ["place"], {"sum": value}, {"max": value}, {"total": value}
    )

    def build_expected(key: int, index: int) -> tuple:
        group = [
            (row_index, value)
            for row_key, row_index, value in rows
            if row_key == key and value is not None
        ]
        preceding = [value for row_index, value in group if row_index < index]
        return (
            index,
            sum(preceding),
            max(preceding, default=None),
            sum(value for _, value in group),
        )

    assert count_rows(result_df, "place", "sum", "max", "total") == {
        build_expected(key, index): 1 for key, index, _ in rows
    }


def test_missing_periods_are_filled_within_each_site(spark):
    weeks = [
        (1, date(2024, 1, 1), 5),
        (1, date(2024, 1, 22), 7),
        (2, date(2024, 1, 8), 1),
    ]
    filled_df = fill_missing_periods(
        spark.createDataFrame(weeks, "site_id long, week date, n int"),
        "week",
        step_days=7,
    )
    assert count_rows(filled_df) == dict.fromkeys(
        [*weeks, (1, date(2024, 1, 8), None), (1, date(2024, 1, 15), None)], 1
    )
