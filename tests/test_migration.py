"""Test that migrations verify their output before cutover and are safe to rerun."""

from datetime import timedelta
from unittest import mock

import pytest

from searchperf.jobs import migration
from searchperf.jobs.queries import fact_range_scan
from searchperf.schemas import FACT
from searchperf.sources.snapshot import create_shallow_clone
from searchperf.sources.warehouse import DateRangeRequired, Warehouse
from tests.helpers import (
    SimulatedCrash,
    count_rows,
    get_input_folder_names,
    reopen_warehouse,
    stopping_before_write_to,
)
from tests.made_up import (
    DUE_DATE,
    RUN_TIME,
    make_edge_case_tables,
    make_fact,
    write_snapshot,
)


@pytest.fixture
def unmigrated(spark, awkward_dir):
    return create_shallow_clone(spark, awkward_dir, "search_fact", "progress_log")


@pytest.fixture
def half_migrated(spark, awkward_dir):
    return create_shallow_clone(
        spark,
        awkward_dir,
        "search_fact",
        "search_fact_v2",
        "progress_log",
        "progress_v2",
    )


def test_fact_migration_cuts_over_only_to_complete_copy_with_required_date_filter(
    unmigrated,
):
    source_rows = count_rows(unmigrated.read("search_fact"))
    with stopping_before_write_to("search_fact_v2"):
        migration.migrate_facts(unmigrated)
    assert reopen_warehouse(unmigrated).fact_table == "search_fact"

    migrated_df = migration.migrate_facts(unmigrated)
    assert count_rows(migrated_df) == {
        row: count for row, count in source_rows.items() if row[1] is not None
    }
    assert get_input_folder_names(migrated_df) == {
        f"data_date={row[1]}" for row in source_rows if row[1] is not None
    }
    assert reopen_warehouse(unmigrated).fact_table == "search_fact_v2"
    assert count_rows(unmigrated.read("search_fact")) == source_rows
    with pytest.raises(DateRangeRequired):
        unmigrated.read(unmigrated.fact_table)
    assert migration.migrate_facts(unmigrated).isEmpty()


def test_backfill_and_repair_sync_target_with_source_and_are_idempotent(half_migrated):
    assert not migration.migrate_facts(half_migrated).isEmpty()
    assert not migration.repair_facts(half_migrated).isEmpty()
    expected_df = half_migrated.read("search_fact").dropna(subset="data_date")
    assert count_rows(
        half_migrated.read("search_fact_v2", full_scan=True)
    ) == count_rows(expected_df)
    assert migration.migrate_facts(half_migrated).isEmpty()
    assert migration.repair_facts(half_migrated).isEmpty()


def test_incremental_backfill_skips_old_partitions_and_keeps_required_date_filter(
    half_migrated, frame
):
    migration.migrate_facts(half_migrated)
    with pytest.raises(DateRangeRequired):
        half_migrated.read(half_migrated.fact_table)

    new_rows = [
        make_fact(day=DUE_DATE + timedelta(5)),
        make_fact(day=DUE_DATE + timedelta(5), site_id=77),
    ]
    half_migrated.append("search_fact", frame(new_rows, FACT))
    with mock.patch.object(
        Warehouse, "_read_folders", autospec=True, side_effect=Warehouse._read_folders
    ) as read_spy:
        assert count_rows(migration.migrate_facts(half_migrated)) == dict.fromkeys(
            new_rows, 1
        )
    assert {
        path.rpartition("=")[2]
        for call in read_spy.call_args_list
        for path in call.args[2]
    } == {"2024-02-13"}

    half_migrated.append(
        "search_fact", frame([make_fact(), make_fact(site_id=78)], FACT)
    )
    assert count_rows(migration.migrate_facts(half_migrated)) == {
        make_fact(site_id=78): 1
    }


def test_incremental_backfill_detects_rows_added_to_imported_files(spark, tmp_path):
    rows = [make_fact(day=DUE_DATE - timedelta(1)), make_fact("a later query")]
    warehouse = create_shallow_clone(
        spark, write_snapshot(tmp_path, search_fact=rows[:1]), "search_fact"
    )
    migration.migrate_facts(warehouse)
    write_snapshot(tmp_path, search_fact=rows)
    assert count_rows(migration.migrate_facts(warehouse)) == {rows[1]: 1}


def test_warehouse_range_scan_is_read_only(spark, unmigrated):
    migration.migrate_facts(unmigrated)
    with mock.patch.object(Warehouse, "_write", side_effect=AssertionError):
        assert get_input_folder_names(
            fact_range_scan(spark, unmigrated.root, DUE_DATE, DUE_DATE)
        ) == {f"data_date={DUE_DATE}"}


def test_repair_fails_verification_when_differences_remain(half_migrated):
    with mock.patch.object(Warehouse, "replace_rows"), pytest.raises(
        migration.VerificationError
    ):
        migration.repair_facts(half_migrated)


def test_progress_migration_creates_partitioned_table_and_logs_row_count(
    unmigrated, caplog
):
    caplog.set_level("INFO", "searchperf")
    migrated_df = migration.migrate_progress(unmigrated)
    assert all(
        name.startswith("data_date=") for name in get_input_folder_names(migrated_df)
    )
    assert f"progress_v2 now holds {migrated_df.count()} rows" in caplog.text


def test_rebuild_replaces_table_from_previous_attempt(unmigrated):
    unmigrated.create(migration.REBUILT_PROGRESS, FACT, migration.MIGRATED_LAYOUT)
    first_run_rows = count_rows(migration.rebuild_progress(unmigrated))
    migration.rebuild_progress(unmigrated)
    assert reopen_warehouse(unmigrated).progress_table == migration.REBUILT_PROGRESS
    assert unmigrated.layout(migration.REBUILT_PROGRESS).date_column is None
    assert count_rows(unmigrated.read(migration.REBUILT_PROGRESS)) == first_run_rows


def test_rebuild_aborts_cutover_on_row_count_mismatch(unmigrated, monkeypatch):
    monkeypatch.setattr(migration, "migrated_state", lambda log: log.limit(1))
    with pytest.raises(migration.VerificationError):
        migration.rebuild_progress(unmigrated)
    assert reopen_warehouse(unmigrated).progress_table == "progress_log"


def test_swap_preserves_all_tables_on_crash_or_rerun(half_migrated):
    tables_before = {
        name: count_rows(half_migrated.read(name, full_scan=True))
        for name in half_migrated.tables
    }
    half_migrated.configure("fact_table", "search_fact_v2")
    with mock.patch.object(
        Warehouse, "drop", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        migration.swap_in_migrated(half_migrated, RUN_TIME)
    assert reopen_warehouse(half_migrated).tables == sorted(tables_before)

    migration.swap_in_migrated(reopen_warehouse(half_migrated), RUN_TIME)
    migration.swap_in_migrated(
        reopen_warehouse(half_migrated), RUN_TIME + timedelta(minutes=1)
    )
    warehouse = reopen_warehouse(half_migrated)
    assert {
        name: count_rows(warehouse.read(name, full_scan=True))
        for name in warehouse.tables
    } == {
        "search_fact": tables_before["search_fact_v2"],
        "progress_log": tables_before["progress_v2"],
        "search_fact_backup_20240210110000": tables_before["search_fact"],
        "progress_log_backup_20240210110000": tables_before["progress_log"],
    }
    assert (warehouse.fact_table, warehouse.layout("progress_log").date_column) == (
        "search_fact",
        "data_date",
    )


def test_swapped_tables_and_backups_are_independent_of_source_files(spark, tmp_path):
    table_names = ["search_fact", "search_fact_v2", "progress_log", "progress_v2"]
    warehouse = create_shallow_clone(
        spark, write_snapshot(tmp_path, **make_edge_case_tables(seed=1)), *table_names
    )
    migration.swap_in_migrated(warehouse, RUN_TIME)
    expected = {
        name: count_rows(warehouse.read(name, full_scan=True))
        for name in warehouse.tables
    }
    write_snapshot(tmp_path)
    assert len(expected) == 4 and all(expected.values())
    assert {
        name: count_rows(reopen_warehouse(warehouse).read(name, full_scan=True))
        for name in expected
    } == expected


def test_swap_requires_both_migrated_tables(half_migrated):
    half_migrated.drop("progress_v2")
    with pytest.raises(LookupError, match="progress_v2"):
        migration.swap_in_migrated(half_migrated, RUN_TIME)
