"""Tests for record aggregation, pagination and page unnesting."""

from pyspark.sql import functions as F

from searchperf.operators import aggregate, pages
from searchperf.operators.chains import summarise_chains
from searchperf.schemas import RAW_RECORD, SITES
from searchperf.sources.snapshot import read_tables
from tests.helpers import count_rows
from tests.made_up import DUE_DATE, TOKYO_MIDNIGHT, site


def test_aggregates_url_variants_with_unweighted_mean_position(frame):
    records = [
        (
            1,
            1,
            DUE_DATE,
            "query1",
            "https://s.example/entry/843?param=value1",
            10,
            100,
            1.5,
        ),
        (
            2,
            1,
            DUE_DATE,
            "query1",
            "https://s.example/entry/843?param=value2",
            20,
            200,
            2.0,
        ),
        (3, 1, DUE_DATE, "query2", "https://s.example/entry/844", 5, 50, 3.0),
    ]
    assert count_rows(
        aggregate.aggregate_daily_metrics(frame(records, RAW_RECORD))
    ) == {
        (1, DUE_DATE, "https://s.example/entry/843", "query1", 300, 30, 1.75): 1,
        (1, DUE_DATE, "https://s.example/entry/844", "query2", 50, 5, 3.0): 1,
    }


def test_treats_null_metrics_as_zero_and_drops_null_keys(frame):
    records = [
        (1, 1, DUE_DATE, "", "u", None, None, None),
        (2, 1, DUE_DATE, "", "u#x", 1, 4, 3.0),
        (3, 1, DUE_DATE, None, "u", 9, 9, 9.0),
    ]
    assert count_rows(
        aggregate.aggregate_daily_metrics(frame(records, RAW_RECORD))
    ) == {(1, DUE_DATE, "u", "", 4, 1, 1.5): 1}


def test_offset_and_limit_select_deterministic_slice(frame):
    row_numbers = [n * 40_000 for n in range(10)]
    rows = [(n, 1, DUE_DATE, "q", "u", 0, 0, 1.0) for n in reversed(row_numbers)] + [
        (5, 2, DUE_DATE, "q", "u", 0, 0, 1.0)
    ]
    records_df = frame(rows, RAW_RECORD)
    sites_df = frame([site()], SITES)
    for offset, limit in [(0, 3), (3, 4), (8, 5), (10, 1), (2, 0)]:
        slice_df = pages.slice_records(records_df, sites_df, 1, DUE_DATE, offset, limit)
        assert (
            sorted(row.row_no for row in slice_df.collect())
            == row_numbers[offset : offset + limit]
        )


def test_page_round_trip_preserves_records_and_builds_complete_chains(
    spark, awkward_dir
):
    paginated_df = pages.paginate(
        *read_tables(spark, awkward_dir, "search_raw", "sites")
    )
    pages_df = pages.build_landed_pages(paginated_df, TOKYO_MIDNIGHT)
    columns = ["source_row", *RAW_RECORD.names[1:]]
    assert count_rows(pages.page_records(pages_df), *columns) == count_rows(
        paginated_df, *columns
    )
    is_invalid_chain = ~F.col("is_complete") | (F.col("unused_pages") > 0)
    assert (
        summarise_chains(pages.extract_page_headers(pages_df))
        .filter(is_invalid_chain)
        .isEmpty()
    )
