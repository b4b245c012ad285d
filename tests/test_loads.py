"""Test the side outputs of load jobs, and that crashes and reruns never write duplicates."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from searchperf.jobs import ingest, load, migration, recovery, reports
from searchperf.operators.facts import upsert_by_key
from searchperf.operators.pages import deduplicate_pages, page_records
from searchperf.schemas import FACT, PAGE, PROGRESS
from searchperf.sources.snapshot import read_table, create_shallow_clone
from tests.helpers import (
    count_rows,
    get_input_folder_names,
    reopen_warehouse,
    stopping_before_write_to,
)
from tests.made_up import (
    DUE_DATE,
    RUN_TIME,
    make_fact,
    page,
    record,
    site,
    write_snapshot,
)

DAY_BEFORE = DUE_DATE - timedelta(1)
TWO_BEFORE = DUE_DATE - timedelta(2)
YESTERDAY = datetime(2024, 2, 9, 9, 0)
LATER = RUN_TIME + timedelta(minutes=5)


@pytest.fixture
def scene(spark, tmp_path):
    """Site 1 has one complete, one partial and one already loaded date. Site 2 exhausts its API call quota."""
    last_page = page(2, [record(None)], start_row=2)
    data_dir = write_snapshot(
        tmp_path,
        sites=[site(start_date=DUE_DATE), site(2, limit=1, initial_run=True, days=2)],
        landed_pages=[
            page(1, [record(), record(url="https://s.example/?x")]),
            last_page,
            last_page,
            page(3, [record("a"), record("b")], day=DAY_BEFORE),
            page(4, [record("c"), record("d")], day=DAY_BEFORE, start_row=2),
            page(5, [record("revised")], day=TWO_BEFORE),
            page(6, [record()], site_id=2),
            page(7, [record()], site_id=2, day=DAY_BEFORE),
        ],
        progress_log=[
            (1, DAY_BEFORE, 2, False, YESTERDAY),
            (1, TWO_BEFORE, 0, False, YESTERDAY),
            (1, TWO_BEFORE, 1, True, YESTERDAY),
        ],
        search_fact=[
            *(make_fact(query, day=DAY_BEFORE) for query in "ab"),
            make_fact("old", day=TWO_BEFORE),
            make_fact(site_id=3),
        ],
    )
    warehouse = create_shallow_clone(
        spark, data_dir, "sites", "progress_log", "search_fact"
    )
    return warehouse, read_table(spark, data_dir, "landed_pages")


def read_stored_clicks(warehouse) -> dict:
    return count_rows(
        reopen_warehouse(warehouse).read("search_fact"),
        "site_id",
        "data_date",
        "query",
        "clicks",
    )


EXPECTED_CLICKS_AFTER_RUN = dict.fromkeys(
    [
        (1, DUE_DATE, "tea", 2),
        *((1, DAY_BEFORE, query, 1) for query in "abcd"),
        (1, TWO_BEFORE, "old", 1),
        (2, DUE_DATE, "tea", 1),
        (3, DUE_DATE, "tea", 1),
    ],
    1,
)


def test_scheduled_run_recovers_from_crash_and_is_idempotent(scene):
    warehouse, pages_df = scene
    clicks_before = read_stored_clicks(warehouse)
    with stopping_before_write_to(reports.RUN_OUTBOX):
        load.run_scheduled(warehouse, pages_df, RUN_TIME)
    assert read_stored_clicks(warehouse) == clicks_before

    for _ in range(2):
        outcomes_df = load.run_scheduled(
            reopen_warehouse(warehouse), pages_df, RUN_TIME
        )
        assert set(count_rows(outcomes_df, "site_id", "data_date", "status")) == {
            (1, DUE_DATE, "fetched"),
            (1, DAY_BEFORE, "failed"),
            (1, TWO_BEFORE, "skipped"),
            (2, DUE_DATE, "fetched"),
            (2, DAY_BEFORE, "deferred"),
        }
    warehouse = reopen_warehouse(warehouse)
    assert read_stored_clicks(warehouse) == EXPECTED_CLICKS_AFTER_RUN
    assert {"data_date=2024-02-07", "data_date=2024-02-08"} <= get_input_folder_names(
        warehouse.read("search_fact")
    )
    assert count_rows(warehouse.read("progress_log"), "updated_at") == {
        (YESTERDAY,): 2,
        (RUN_TIME,): 5,
    }
    assert count_rows(
        warehouse.read(load.QUARANTINED_RECORDS), "page_id", "source_row"
    ) == {(2, 2): 1}
    assert count_rows(warehouse.read("sites"), "initial_run") == {(False,): 2}

    (error,) = warehouse.read(reports.ERROR_LOG).collect()
    assert dict(error.context) == {
        "date": "2024-02-07",
        "start_record": "4",
        "processed_count": "4",
    }
    (notification,) = warehouse.read(reports.ERROR_OUTBOX).collect()
    assert (
        "2024-02-10 20:00:00" in notification.message
        and "- start_record: 4\n" in notification.message
    )
    assert count_rows(warehouse.read(reports.RUN_OUTBOX), "site_id", "report") == {
        (
            1,
            "**日ごとの処理結果:**\n- 2024-02-08: 3件\n- 2024-02-06: スキップ\n\n**合計:** 3件",
        ): 1,
        (2, "**日ごとの処理結果:**\n- 2024-02-08: 1件\n\n**合計:** 1件"): 1,
    }


def test_pruning_failure_does_not_abort_load(scene):
    def failing_rule(log, cutoff):
        raise RuntimeError("made up for the test")

    warehouse, pages_df = scene
    load.run_scheduled(warehouse, pages_df, RUN_TIME, failing_rule)
    assert read_stored_clicks(warehouse) == EXPECTED_CLICKS_AFTER_RUN
    assert warehouse.read("progress_log").count() == 3 + 5


def test_failed_run_loads_nothing_and_is_reported_for_every_site(scene):
    warehouse, pages_df = scene
    clicks_before = read_stored_clicks(warehouse)
    with pytest.raises(AnalysisException):
        load.run_scheduled(warehouse, pages_df.drop("response"), RUN_TIME)
    assert read_stored_clicks(warehouse) == clicks_before
    outbox_df = reopen_warehouse(warehouse).read(reports.ERROR_OUTBOX)
    assert count_rows(outbox_df, "site_id", "subtitle") == {
        (1, reports.RUN_FAILED): 1,
        (2, reports.RUN_FAILED): 1,
    }


def test_next_daily_run_overwrites_incomplete_dates_and_includes_backfilled_sites(
    scene,
):
    warehouse, pages_df = scene
    load.load_recent_dates(warehouse, pages_df, RUN_TIME)
    assert count_rows(warehouse.read("sites"), "site_id", "initial_run") == {
        (1, False): 1,
        (2, True): 1,
    }
    load.backfill_new_sites(warehouse, pages_df, RUN_TIME)
    assert read_stored_clicks(warehouse) == EXPECTED_CLICKS_AFTER_RUN

    load.load_recent_dates(warehouse, pages_df, LATER)
    assert read_stored_clicks(warehouse) == EXPECTED_CLICKS_AFTER_RUN | {
        (2, DAY_BEFORE, "tea", 1): 1
    }
    assert warehouse.read(load.QUARANTINED_RECORDS).count() == 1


@pytest.mark.parametrize(
    "run_time",
    [RUN_TIME, YESTERDAY - timedelta(hours=1)],
    ids=["usual", "clock behind the log"],
)
def test_resume_appends_each_page_once(scene, run_time):
    warehouse, pages_df = scene
    clicks_before = read_stored_clicks(warehouse)
    with stopping_before_write_to("progress_log"):
        load.resume_open_dates(warehouse, pages_df, run_time)
    assert (
        load.resume_open_dates(reopen_warehouse(warehouse), pages_df, run_time).count()
        == 2
    )
    assert load.resume_open_dates(
        reopen_warehouse(warehouse), pages_df, run_time
    ).isEmpty()
    assert read_stored_clicks(warehouse) - clicks_before == {
        (1, DAY_BEFORE, "c", 1): 1,
        (1, DAY_BEFORE, "d", 1): 1,
    }


def test_load_first_pages_appends_on_every_call_without_logging_progress(scene):
    warehouse, pages_df = scene
    clicks_before = read_stored_clicks(warehouse)
    log_before = count_rows(warehouse.read("progress_log"))
    load.load_first_pages(warehouse, pages_df, RUN_TIME)
    assert read_stored_clicks(warehouse) - clicks_before == {(1, DUE_DATE, "tea", 2): 1}
    load.load_first_pages(warehouse, pages_df, LATER)
    assert read_stored_clicks(warehouse) - clicks_before == {(1, DUE_DATE, "tea", 2): 2}
    assert count_rows(warehouse.read("progress_log")) == log_before


@pytest.mark.parametrize(
    "job, rows",
    [
        (load.append_pages, 4 + 8),
        (load.reload_complete_dates, 3 + 4),
        (load.upsert_facts, 2 + 8),
    ],
)
def test_load_job_recovers_from_crash_and_is_idempotent(scene, job, rows):
    warehouse, pages_df = scene
    with stopping_before_write_to(load.QUARANTINED_RECORDS):
        job(warehouse, pages_df, RUN_TIME)
    job(reopen_warehouse(warehouse), pages_df, RUN_TIME)
    clicks_before_rerun = read_stored_clicks(warehouse)
    job(reopen_warehouse(warehouse), pages_df, LATER)
    assert read_stored_clicks(warehouse) == clicks_before_rerun
    assert clicks_before_rerun.total() == rows


@pytest.mark.parametrize("job", [load.reload_complete_dates, load.upsert_facts])
@pytest.mark.parametrize("is_closed", [False, True])
def test_resume_adds_no_duplicates_after_reload_or_upsert(scene, frame, job, is_closed):
    warehouse, pages_df = scene
    all_pages_df = pages_df.unionByName(
        frame([page(8, [record("e")], day=DAY_BEFORE, start_row=4)], PAGE)
    )
    job(warehouse, all_pages_df if is_closed else pages_df, RUN_TIME)
    load.resume_open_dates(warehouse, all_pages_df, LATER)
    stored_df = warehouse.read("search_fact").filter(
        f"site_id = 1 AND data_date = '{DAY_BEFORE}'"
    )
    assert count_rows(stored_df, "query") == {(query,): 1 for query in "abcde"}


@pytest.mark.parametrize("has_small_keys", [False, True])
def test_upsert_replaces_all_matches_keeps_unmatched_duplicates_and_never_matches_nulls(
    frame, has_small_keys
):
    null_key_rows = [
        make_fact(None),
        make_fact(url=None),
        make_fact(day=None),
        make_fact(site_id=None),
    ]
    replaced = [make_fact(), make_fact(), make_fact(clicks=None), make_fact("", "")]
    kept = [make_fact("Tea"), *null_key_rows] * 2
    updated = [make_fact(clicks=5), make_fact("", "")]
    inserted = [make_fact("new"), make_fact("new"), *null_key_rows]

    def run_upsert(existing: list[tuple], updates: list[tuple]) -> Counter:
        return count_rows(
            upsert_by_key(frame(existing, FACT), frame(updates, FACT), has_small_keys)
        )

    def build_expected(**rows_by_action: list[tuple]) -> Counter:
        return Counter(
            (*row, action) for action, rows in rows_by_action.items() for row in rows
        )

    assert run_upsert(replaced + kept, updated + inserted) == build_expected(
        kept=kept, updated=updated, inserted=inserted
    )
    assert run_upsert(kept, []) == build_expected(kept=kept)
    assert run_upsert([], inserted) == build_expected(inserted=inserted)


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_upsert_rewrites_only_partitions_with_existing_rows_to_merge(
    scene, frame, monkeypatch, rows_per_task
):
    monkeypatch.setattr(load, "ROWS_PER_TASK", rows_per_task)
    warehouse, pages_df = scene
    warehouse.append(
        "search_fact",
        frame([make_fact(site_id=4), make_fact(site_id=4, day=DAY_BEFORE)], FACT),
    )
    files_before = set(warehouse.read("search_fact").inputFiles())
    assert count_rows(load.upsert_facts(warehouse, pages_df, RUN_TIME), "action") == {
        ("kept",): 1,
        ("updated",): 2,
        ("inserted",): 6,
    }
    stored_df = reopen_warehouse(warehouse).read("search_fact")
    (rewritten_file,) = files_before - set(stored_df.inputFiles())
    assert f"data_date={DAY_BEFORE}" in rewritten_file
    unchanged_rows = [
        make_fact(site_id=3),
        make_fact(site_id=4),
        make_fact(site_id=4, day=DAY_BEFORE),
    ]
    assert (
        count_rows(stored_df.filter("site_id > 2")) == dict.fromkeys(unchanged_rows, 1)
        and stored_df.count() == 9 + 3
    )


def test_second_rebuild_cannot_discard_load_progress(scene):
    warehouse, pages_df = scene
    migration.rebuild_progress(warehouse)
    assert load.resume_open_dates(warehouse, pages_df, RUN_TIME).count() == 2
    with pytest.raises(RuntimeError, match="would undo"):
        migration.rebuild_progress(reopen_warehouse(warehouse))
    assert load.resume_open_dates(
        reopen_warehouse(warehouse), pages_df, LATER
    ).isEmpty()


def test_recovery_is_restartable_and_marks_reloaded_dates_complete(scene, frame):
    warehouse, pages_df = scene
    next_week = RUN_TIME + timedelta(7)
    warehouse.append(
        "progress_log",
        frame(
            [(1, DUE_DATE, 2, False, YESTERDAY), (2, DUE_DATE, 1, True, YESTERDAY)],
            PROGRESS,
        ),
    )
    clicks_before = read_stored_clicks(warehouse)
    with stopping_before_write_to(recovery.REFETCH_QUEUE):
        recovery.recover(warehouse, pages_df, next_week)
    assert set(
        count_rows(
            recovery.recover(warehouse, pages_df, next_week),
            "site_id",
            "data_date",
            "problem",
            "action",
        )
    ) == {
        (1, DUE_DATE, "abandoned", "reloaded"),
        (1, DAY_BEFORE, "abandoned", "queued"),
        (2, DUE_DATE, "lost", "reloaded"),
    }
    recovery.recover(warehouse, pages_df, next_week)
    assert read_stored_clicks(warehouse) - clicks_before == {
        (1, DUE_DATE, "tea", 2): 1,
        (2, DUE_DATE, "tea", 1): 1,
    }
    assert count_rows(warehouse.read(recovery.REFETCH_QUEUE)) == {
        (1, DAY_BEFORE, "abandoned"): 1
    }
    assert warehouse.read(load.QUARANTINED_RECORDS).count() == 1
    assert set(
        count_rows(load.resume_open_dates(warehouse, pages_df, next_week), "data_date")
    ) == {(DAY_BEFORE,)}


def test_record_page_progress_logs_each_page_once(scene):
    warehouse, pages_df = scene
    assert ingest.record_page_progress(warehouse, pages_df).count() == 7
    assert ingest.record_page_progress(warehouse, pages_df).isEmpty()
    assert warehouse.read("progress_log").count() == 3 + 7


def test_every_record_is_either_accepted_or_rejected(spark, warehouse, awkward_dir):
    pages_df = read_table(spark, awkward_dir, "landed_pages")
    ingest.validate_pages(warehouse, pages_df)
    records_df = page_records(deduplicate_pages(pages_df))
    accepted_df = warehouse.read(ingest.ACCEPTED_RECORDS)
    rejected_df = warehouse.read(ingest.REJECTED_RECORDS)
    assert count_rows(accepted_df, *records_df.columns) + count_rows(
        rejected_df, *records_df.columns
    ) == count_rows(records_df)
    assert {None in keys for keys in count_rows(rejected_df, "query", "url")} == {True}
    assert {None in keys for keys in count_rows(accepted_df, "query", "url")} == {False}


def test_each_error_is_reported_once(spark, warehouse, awkward_dir):
    errors_df = read_table(spark, awkward_dir, "error_log")
    assert (
        reports.enqueue_error_reports(warehouse, errors_df).count()
        == errors_df.select("error_id").distinct().count()
    )
    assert reports.enqueue_error_reports(warehouse, errors_df).isEmpty()


def test_report_counts_have_thousands_separators(spark):
    columns = [
        "site_id",
        "data_date",
        "initial_run",
        "status",
        "record_position",
        "calls_used",
    ]
    outcomes = [
        (1, DUE_DATE, False, "fetched", 1_234_567, 50),
        (1, DAY_BEFORE, False, "fetched", 0, 50),
    ]
    assert reports.build_run_reports(
        spark.createDataFrame(outcomes, columns)
    ).first().report == (
        "**日ごとの処理結果:**\n- 2024-02-07: 0件\n- 2024-02-08: 1,234,567件\n\n**合計:** 1,234,567件"
    )
