"""Tests for fetching from a fake source: pagination, limits, retries and landing the responses."""

import io
import json
import math
import urllib.error
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest

from searchperf.jobs import daily, ingest, load, queries, reports
from searchperf.jobs.replay import Replay
from searchperf.plans.stops import LAST_FETCH
from searchperf.schemas import PROGRESS, SITES
from searchperf.sources import landing
from searchperf.sources.remote import FetchPolicy, HttpTransport
from searchperf.sources.snapshot import create_table, read_table, create_shallow_clone
from tests.helpers import (
    count_rows,
    get_input_folder_names,
    reopen_warehouse,
    stopping_before_write_to,
)
from tests.made_up import (
    CUTOFF,
    DUE_DATE,
    RUN_TIME,
    make_edge_case_tables,
    site,
    write_snapshot,
)

DAYS = [DUE_DATE - timedelta(days_ago) for days_ago in range(5)]


def make_fake_source(
    record_counts: list[int], error_responses: dict[int, list[tuple]] | None = None
):
    """Return a fake transport that serves `record_counts[days_ago]` records per date.

    Any responses queued in `error_responses[days_ago]` are returned first.
    """
    days_ago_by_date = {day.isoformat(): days_ago for days_ago, day in enumerate(DAYS)}

    def handle_request(site_url: str, request: str) -> tuple:
        payload = json.loads(request)
        days_ago = days_ago_by_date[payload["startDate"]]
        if queued_errors := (error_responses or {}).get(days_ago):
            return queued_errors.pop(0)
        offsets = range(record_counts[days_ago])[payload["startRow"] :][
            : payload["rowLimit"]
        ]
        rows = [
            {"keys": [f"query {offset}", site_url], "clicks": 1} for offset in offsets
        ]
        return 200, json.dumps({"rows": rows} if rows else {})

    return handle_request


@pytest.fixture
def fetch(warehouse, frame):
    """Return a function that runs the fetch job.

    Its result maps (site ID, days before DUE_DATE) to (calls, pages landed, records, complete).
    """

    def run_fetch(transport, sites=(), progress_rows=(), **policy) -> dict:
        warehouse.append("sites", frame(sites, SITES))
        warehouse.append("progress_log", frame(progress_rows, PROGRESS))
        policy = FetchPolicy(
            **{
                "tasks": 2,
                "calls_per_minute": math.inf,
                "retry_delay_seconds": 0,
                **policy,
            }
        )
        outcomes_df = ingest.fetch_pending_dates(warehouse, transport, RUN_TIME, policy)
        return {
            (row.site_id, DAYS.index(row.data_date)): tuple(row[2:6])
            for row in outcomes_df.collect()
        }

    return run_fetch


def test_paginates_pending_dates_newest_first_until_limit(spark, warehouse, fetch):
    sites = [site(1, limit=5, days=5), site(2, batch_size=100, days=2)]
    assert fetch(
        make_fake_source([3, 0, 4, 9, 1]),
        sites,
        progress_rows=[(2, DUE_DATE, 3, True, CUTOFF)],
    ) == {
        (1, 0): (2, 2, 3, True),
        (1, 1): (1, 1, 0, True),
        (1, 2): (3, 3, 4, True),
        (1, 3): (1, 1, 2, False),
        (1, 4): (0, 0, 0, False),
        (2, 1): (1, 1, 0, True),
    }
    assert (
        landing.read_pages(spark, warehouse.landing_folder).count()
        == warehouse.read(ingest.CALL_LOG).count()
        == 8
    )


def test_retries_transient_errors_and_continues_after_failed_date(warehouse, fetch):
    error_responses = {
        0: [(429, "{}"), (None, None), (200, "<html>")],
        1: [(500, "{}")] * 4,
        2: [(403, "{}")],
    }
    assert fetch(make_fake_source([1, 1, 1, 1], error_responses), [site(days=4)]) == {
        (1, 0): (4, 1, 1, True),
        (1, 1): (4, 0, 0, False),
        (1, 2): (1, 0, 0, False),
        (1, 3): (1, 1, 1, True),
    }
    assert count_rows(warehouse.read(ingest.QUARANTINED_CALLS), "outcome") == {
        ("http_error",): 7,
        ("bad_body",): 1,
    }


def test_failed_and_empty_calls_count_against_daily_quota(fetch):
    outcomes = fetch(
        make_fake_source([0] * 5, {0: [(500, "")]}), [site(days=5)], calls_per_day=3
    )
    assert [outcomes[1, days_ago][0] for days_ago in range(5)] == [2, 1, 0, 0, 0]


def test_same_day_fetches_share_quota_and_report_exhaustion(warehouse, fetch):
    fetch(make_fake_source([0] * 3), [site()], calls_per_day=4)
    assert count_rows(warehouse.read(LAST_FETCH), "cause") == {(None,): 3}
    fetch(make_fake_source([0] * 3), calls_per_day=4)
    assert count_rows(warehouse.read(LAST_FETCH), "cause") == {
        (None,): 1,
        ("daily_quota",): 2,
    }
    assert warehouse.read(ingest.CALL_LOG).count() == 4


@pytest.mark.parametrize("calls_per_day, retry_refusals", [(2_000, True), (9, False)])
def test_replay_makes_same_calls_as_live_fetch(
    spark, tmp_path, calls_per_day, retry_refusals
):
    tables = make_edge_case_tables(seed=3)
    data_dir = write_snapshot(
        tmp_path, sites=tables["sites"], source_replies=tables["source_replies"]
    )
    replies_df = read_table(spark, data_dir, "source_replies")
    responses = {
        (site(row.site_id)[1], str(row.data_date), *row[3:5]): row[5:]
        for row in sorted(replies_df.collect())
    }
    attempts = Counter()

    def get_recorded_response(site_url: str, request: str) -> tuple:
        request_key = (
            site_url,
            *map(json.loads(request).get, ("startDate", "startRow")),
        )
        attempts[request_key] += 1
        return responses.get((*request_key, attempts[request_key]), (None, None))

    def run_fetch(source) -> tuple:
        warehouse = create_shallow_clone(spark, data_dir, "sites", "progress_log")
        policy = FetchPolicy(
            2,
            math.inf,
            calls_per_day,
            retry_delay_seconds=0,
            retry_refusals=retry_refusals,
        )
        outcomes_df = ingest.fetch_pending_dates(warehouse, source, RUN_TIME, policy)
        return count_rows(outcomes_df), count_rows(
            warehouse.read(ingest.CALL_LOG), "site_id", "request", "http_status", "body"
        )

    outcomes, calls = run_fetch(get_recorded_response)
    assert calls.total() > 30 and run_fetch(Replay(replies_df, RUN_TIME)) == (
        outcomes,
        calls,
    )
    if retry_refusals:
        assert set(count_rows(queries.fetch_source_pages(spark, data_dir))) == {
            (*row[:6], row[9]) for row in outcomes
        }


def test_daily_job_reports_causes_and_counts_calls_from_interrupted_run(
    spark, tmp_path
):
    row_to_prune = (1, DUE_DATE, 0, True, CUTOFF - timedelta(1))
    data_dir = write_snapshot(
        tmp_path, sites=[site(initial_run=True)], progress_log=[row_to_prune]
    )
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    transport = make_fake_source(
        [1, 1, 1], {1: [(403, '{"error": {"message": "no access"}}')]}
    )
    policy = FetchPolicy(tasks=1, calls_per_minute=math.inf, calls_per_day=5)
    with stopping_before_write_to(reports.RUN_OUTBOX):
        daily.fetch_and_load(warehouse, transport, RUN_TIME, policy)

    for _ in range(2):
        outcomes_df = daily.fetch_and_load(
            warehouse := reopen_warehouse(warehouse), transport, RUN_TIME, policy
        )
        assert [
            tuple(row)
            for row in outcomes_df.orderBy("data_date")
            .select("status", "cause")
            .collect()
        ] == [
            ("deferred", "daily_quota"),
            ("failed", "forbidden"),
            ("fetched", None),
        ]
    assert count_rows(warehouse.read("search_fact"), "data_date") == {(DUE_DATE,): 1}
    assert (
        warehouse.read(ingest.CALL_LOG).count() == 5
        and not warehouse.read("sites").first().initial_run
    )
    (notification,) = warehouse.read(reports.ERROR_OUTBOX).collect()
    assert (
        "offset 0: forbidden: no access" in notification.message
        and "- cause: forbidden\n" in notification.message
    )


def test_calls_respect_rate_limit_and_retry_delay(warehouse, fetch):
    fetch(
        make_fake_source([0] * 3, {0: [(429, "")]}),
        [site()],
        calls_per_minute=1_200,
        retry_delay_seconds=0.4,
    )
    call_times = sorted(
        row.called_at for row in warehouse.read(ingest.CALL_LOG).collect()
    )
    retry_interval, *other_intervals = [
        (later - earlier).total_seconds()
        for earlier, later in zip(call_times, call_times[1:])
    ]
    assert (
        retry_interval > 0.39
        and len(other_intervals) == 2
        and min(other_intervals) > 0.09
    )


def test_date_range_and_first_page_fetches_ignore_progress_log(warehouse, frame):
    warehouse.append(
        "sites", frame([site(1, start_date=DAYS[4]), site(2, limit=1)], SITES)
    )
    transport = make_fake_source([0, 0, 1, 3, 9])
    policy = FetchPolicy(calls_per_minute=math.inf)
    columns = ["site_id", "data_date", "records"]
    assert count_rows(
        ingest.fetch_first_pages(warehouse, transport, policy), *columns
    ) == {(1, DAYS[4], 2): 1}
    outcomes_df = ingest.fetch_date_range(
        warehouse, transport, DAYS[3], DAYS[2], policy
    )
    assert set(count_rows(outcomes_df, *columns)) == {
        (1, DAYS[2], 1),
        (1, DAYS[3], 3),
        (2, DAYS[2], 1),
        (2, DAYS[3], 0),
    }
    with pytest.raises(ValueError, match="before its start"):
        ingest.fetch_date_range(warehouse, transport, DAYS[2], DAYS[3], policy)


def test_resume_completes_date_exceeding_limit_without_duplicate_calls(
    warehouse, frame
):
    for name in ("landed_pages", "progress_log", "search_fact"):
        create_table(warehouse, name)
    warehouse.append("sites", frame([site(limit=2, days=1)], SITES))
    transport = make_fake_source([9])
    policy = FetchPolicy(tasks=1, calls_per_minute=math.inf)

    ingest.fetch_pending_dates(warehouse, transport, RUN_TIME, policy)
    load.load_recent_dates(warehouse, ingest.ingest_landed_pages(warehouse), RUN_TIME)
    for days_later in (1, 2):
        ingest.fetch_open_dates(warehouse, transport, policy)
        load.resume_open_dates(
            warehouse,
            ingest.ingest_landed_pages(warehouse),
            RUN_TIME + timedelta(days_later),
        )

    assert count_rows(warehouse.read("search_fact"), "query", "clicks") == {
        (f"query {n}", 1): 1 for n in range(9)
    }
    assert ingest.fetch_open_dates(warehouse, transport, policy).isEmpty()
    assert warehouse.read(ingest.CALL_LOG).count() == 5


def test_http_transport_handles_success_http_error_and_timeout():
    # The endpoint and token are fake, and no connection is opened.
    transport = HttpTransport(
        "https://source.example/{site}/query",
        lambda: {"Authorization": "Bearer made-up"},
    )
    ok_response = mock.MagicMock(status=200, **{"read.return_value": "{é}".encode()})
    http_error = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down"))
    with mock.patch(
        "urllib.request.urlopen", side_effect=[ok_response, http_error, TimeoutError()]
    ) as urlopen:
        responses = [transport("https://s.example/", "{}") for _ in range(3)]
    assert responses == [(200, "{é}"), (429, "slow down"), (None, None)]
    request = urlopen.call_args.args[0]
    assert request.full_url == "https://source.example/https%3A%2F%2Fs.example%2F/query"
    assert (
        request.get_method(),
        request.data,
        request.get_header("Authorization"),
    ) == ("POST", b"{}", "Bearer made-up")


def test_pages_round_trip_through_landing_folder(spark, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "landed_pages")
    landing.write_pages(pages_df, str(tmp_path))
    landed_df = landing.read_pages(spark, str(tmp_path))
    assert (
        landed_df.orderBy("page_id").collect() == pages_df.orderBy("page_id").collect()
    )
    assert all(
        name.startswith("data_date=") for name in get_input_folder_names(landed_df)
    )
