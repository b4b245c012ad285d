"""Compare reports that have no SQL equivalent with brute-force results: term totals and error-bounded estimates."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from searchperf.analytics import queries, sketches
from searchperf.audits.facts import estimate_duplicates
from searchperf.audits.queries import approx_duplicate_audit
from searchperf.sources.snapshot import read_table
from tests.helpers import count_rows
from tests.made_up import DUE_DATE

# Python treats the separators U+001C to U+001F as whitespace, but Unicode doesn't.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


@pytest.fixture
def facts(spark, data_dir):
    return read_table(spark, data_dir, "search_fact").collect()


def is_within_tolerance(
    estimate: int, expected: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_term_report(spark, data_dir, facts):
    rows_by_term = defaultdict(list)
    for row in facts:
        for term in set(
            WHITE_SPACE.split(unicodedata.normalize("NFKC", row.query or "").lower())
        ) - {""}:
            rows_by_term[row.site_id, term].append(row)
    expected = [
        (
            *key,
            len({r.query for r in rows}),
            sum(r.clicks or 0 for r in rows),
            sum(r.impressions or 0 for r in rows),
        )
        for key, rows in rows_by_term.items()
    ]
    assert count_rows(queries.query_term_report(spark, data_dir)) == {
        row: 1 for row in expected if row[2] >= 2
    }


def test_estimated_duplicates(spark, data_dir, facts):
    keys_by_date = defaultdict(list)
    for row in facts:
        if None not in (row.data_date, row.query, row.url):
            keys_by_date[row.data_date].append((row.site_id, row.query, row.url))
    result = approx_duplicate_audit(spark, data_dir).collect()
    assert {row.data_date: row.total_rows for row in result} == {
        day: len(keys) for day, keys in keys_by_date.items()
    }
    for row in result:
        assert is_within_tolerance(
            row.distinct_keys, len(set(keys_by_date[row.data_date])), 0.03, 3
        )
        assert 0 <= row.duplicate_rows == row.total_rows - row.distinct_keys


def test_distinct_reach(spark, data_dir, facts):
    groups = defaultdict(list, {(None, None): []})
    for row in facts:
        if row.data_date:
            for key in [
                (row.site_id, row.data_date.replace(day=1)),
                (row.site_id, None),
                (None, None),
            ]:
                groups[key].append(row)
    result = queries.approx_distinct_reach(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == {
        (*key, len(rows)): 1 for key, rows in groups.items()
    }
    for row in result:
        assert is_within_tolerance(
            row.queries, len({fact.query for fact in groups[row[:2]]} - {None}), 0.05, 0
        )
        assert is_within_tolerance(
            row.urls, len({fact.url for fact in groups[row[:2]]} - {None}), 0.05, 0
        )


def test_sketches_stay_small_and_accurate_for_high_cardinality_site_day(spark):
    string_columns = [
        (F.col("id") % cardinality).cast("string").alias(name)
        for name, cardinality in [("query", 400_000), ("url", 50_000)]
    ]
    facts_df = spark.range(800_000).select(
        F.lit(1).alias("site_id"), F.lit(DUE_DATE).alias("data_date"), *string_columns
    )
    sketches_df = sketches.daily_sketches(facts_df)
    assert len(sketches_df.first().queries) < 10_000
    for row in sketches.estimate_distinct_reach(sketches_df).collect():
        assert is_within_tolerance(
            row.queries, 400_000, 0.05, 0
        ) and is_within_tolerance(row.urls, 50_000, 0.05, 0)
    assert is_within_tolerance(
        estimate_duplicates(facts_df).first().distinct_keys, 400_000, 0.03, 0
    )


def test_position_quantiles(spark, data_dir, facts):
    groups = defaultdict(list)
    for row in facts:
        if row.data_date and (row.avg_position or 0) >= 1:
            groups[row.site_id, row.data_date.replace(day=1)].append(row.avg_position)
    result = queries.approx_position_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == {
        (*key, len(values)): 1 for key, values in groups.items()
    }
    for row in result:
        values = groups[row[:2]]
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert estimate in values
            assert sum(value < estimate for value in values) <= math.ceil(
                (quantile + 0.01) * len(values)
            )
            assert sum(value <= estimate for value in values) >= math.floor(
                (quantile - 0.01) * len(values)
            )


def assert_heavy_hitters(result: list, impressions_by_query: Counter) -> None:
    total_impressions = impressions_by_query.total()
    result_by_query = {row.query: row for row in result}
    assert len(result_by_query) == len(result)
    assert {
        query
        for query, impressions in impressions_by_query.items()
        if impressions * 1_000 >= total_impressions
    } <= set(result_by_query)
    for query, row in result_by_query.items():
        assert row.total_impressions == total_impressions
        assert impressions_by_query[query] >= 0.0009 * total_impressions
        assert (
            0
            <= impressions_by_query[query] - row.impressions
            <= 0.0001 * total_impressions
        )


def test_frequent_queries(spark, data_dir, facts):
    impressions_by_query = Counter()
    for row in facts:
        if row.query is not None and row.impressions:
            impressions_by_query[row.query] += row.impressions
    assert_heavy_hitters(
        queries.approx_frequent_queries(spark, data_dir).collect(), impressions_by_query
    )


def test_finds_evenly_distributed_heavy_hitters_when_rare_queries_exceed_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    query = (
        F.when(row_id % 1_000 < 5, row_id % 1_000)
        .when(row_id % 1_200 == 7, 7)
        .otherwise(row_id + 10)
    )
    facts_df = spark.range(0, 600_000, 1, 4).select(
        query.cast("string"), F.lit(3).cast("long")
    )
    result = sketches.find_frequent_queries(
        facts_df.toDF("query", "impressions")
    ).collect()
    assert sorted(row.query for row in result) == list("01234")
    assert all(
        1_800 - 180 <= row.impressions < 1_800 and row.total_impressions == 1_800_000
        for row in result
    )
