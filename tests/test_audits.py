"""Tests for audit results, logs and observed metrics, using small cases that can be verified by hand."""

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import Observation

from searchperf.audits import calls, facts, progress
from searchperf.audits.queries import inspect_progress
from searchperf.operators.facts import reconcile_tables
from searchperf.operators.progress import get_resume_positions
from searchperf.operators.queries import normalize_url
from searchperf.schemas import API_CALL, FACT, PROGRESS, SITES
from tests.helpers import count_rows
from tests.made_up import (
    CUTOFF,
    DUE_DATE,
    RUN_TIME,
    call,
    make_fact,
    site,
    write_snapshot,
)

EARLY = CUTOFF - timedelta(hours=2)
LATE = CUTOFF - timedelta(hours=1)

# Site 1 was completed by an empty page. Site 2 was completed, and then a restart wrote an open row.
PROGRESS_LOG_ROWS = [
    (1, DUE_DATE, 4, False, EARLY),
    (1, DUE_DATE, 0, True, LATE),
    (2, DUE_DATE, 5, True, EARLY),
    (2, DUE_DATE, 2, False, LATE),
]


def test_cleanup_reopens_dates_with_zero_position_or_newer_open_row(frame):
    reopened_df = progress.find_dates_reopened_by_cleanup(
        frame(PROGRESS_LOG_ROWS, PROGRESS),
        frame([make_fact(), make_fact()], FACT),
        CUTOFF,
    )
    assert set(count_rows(reopened_df)) == {
        (1, DUE_DATE, "zero_position", 1, 2),
        (2, DUE_DATE, "newer_open_row", 1, 0),
    }


def test_migration_loses_only_completion_at_position_zero(frame):
    changes_df = progress.find_migration_state_changes(
        frame(PROGRESS_LOG_ROWS, PROGRESS)
    )
    assert count_rows(changes_df) == {(1, DUE_DATE, 0, True, LATE, 4, False, EARLY): 1}


def test_restart_requires_decrease_to_nonzero_position(frame):
    assert count_rows(progress.restarts(frame(PROGRESS_LOG_ROWS * 2, PROGRESS))) == {
        (2, DUE_DATE, 1, 5, LATE): 1
    }


def test_open_row_of_completed_date_affects_only_row_based_resume_position(frame):
    positions_df = get_resume_positions(
        frame([site()], SITES), frame(PROGRESS_LOG_ROWS, PROGRESS), RUN_TIME.date()
    )
    assert count_rows(positions_df) == {(1, DUE_DATE, 4, RUN_TIME.date(), 0): 1}


def test_duplicates_are_classified_by_cause(frame):
    rows = [
        make_fact(),
        make_fact(),
        make_fact(clicks=2),
        make_fact("a|b", "c"),
        make_fact("a", "b|c"),
        make_fact(None),
    ]
    (counts,) = facts.count_duplicates_by_cause(frame(rows, FACT)).collect()
    assert (
        counts.null_key_rows,
        counts.pairs,
        counts.copied_rows,
        counts.split_rows,
        counts.collisions,
    ) == (1, 3, 1, 1, 1)


def test_reconciliation_detects_mismatch_despite_equal_row_counts(frame):
    source_rows = [make_fact(None)] * 3 + [make_fact()]
    target_rows = [make_fact(None)] + [make_fact()] * 3
    assert count_rows(
        reconcile_tables(frame(source_rows, FACT), frame(target_rows, FACT))
    ) == {(1, DUE_DATE, 4, 4, 2, 2, False): 1}


def test_peak_minute_window_spans_midnight(frame):
    seconds = [-30] * 100 + [-29] * 300 + [30] * 301
    usage_df = calls.compute_quota_usage(
        frame([call(n, second=second) for n, second in enumerate(seconds)], API_CALL)
    )
    assert count_rows(usage_df, "calls", "peak_minute", "over_quota") == {
        (400, 400, False): 2,
        (301, 601, True): 2,
    }


def test_inspect_progress_writes_newest_first_and_logs_row_count(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "searchperf")
    site_days = [
        (site_id, DUE_DATE - timedelta(days_ago))
        for site_id in (1, 2)
        for days_ago in range(20)
    ]
    data_dir = write_snapshot(
        tmp_path,
        progress_log=[(*site_day, 1, True, LATE) for site_day in reversed(site_days)],
    )
    files = [
        path.removeprefix("file://")
        for path in sorted(inspect_progress(spark, data_dir).inputFiles())
    ]
    assert [
        (row["site_id"], row["data_date"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ] == site_days
    assert "holds 40 rows" in caplog.text


def test_normalize_url_reports_malformed_host_count(spark, tmp_path):
    records = [
        (n, 1, DUE_DATE, "q", url, 0, 0, 1.0)
        for n, url in enumerate(["http://[a", "http://b]", "http://c", None])
    ]
    normalize_url(
        spark,
        write_snapshot(tmp_path, search_raw=records),
        observation := Observation(),
    ).collect()
    assert observation.get == {"bad_urls": 2}
