"""Tests that warehouse writes are atomic and rewrite only the affected partitions."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from searchperf import session
from searchperf.jobs.maintenance import set_site_buckets
from searchperf.schemas import API_CALL, FACT, SITE_DAY
from searchperf.sources import files
from searchperf.sources.snapshot import log_rows, create_shallow_clone
from searchperf.sources.warehouse import (
    BY_DATE,
    BY_MONTH,
    CLUSTERED,
    UNPARTITIONED,
    DateRangeRequired,
    Layout,
)
from tests.helpers import (
    SimulatedCrash,
    count_rows,
    get_input_folder_names,
    reopen_warehouse,
)
from tests.made_up import call, make_fact, write_snapshot

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
ROWS = [
    make_fact(day=JAN_30),
    make_fact(day=JAN_31),
    make_fact(day=JAN_31, site_id=2),
    make_fact(day=FEB_1),
    make_fact(day=None),
]
parametrize_layouts = pytest.mark.parametrize(
    "layout", [UNPARTITIONED, BY_DATE, BY_MONTH], ids=["whole", "daily", "monthly"]
)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@parametrize_layouts
@pytest.mark.parametrize("from_origin", [False, True])
@pytest.mark.parametrize("buckets", [1, 8])
def test_replacing_site_day_preserves_other_rows(
    warehouse, frame, tmp_path, layout, from_origin, buckets
):
    set_site_buckets(warehouse, buckets)
    origin_path = (
        Path(write_snapshot(tmp_path, search_fact=ROWS)) / "search_fact.parquet"
    )
    original_bytes = origin_path.read_bytes()
    warehouse.create("facts", FACT, layout, str(origin_path) if from_origin else None)
    warehouse.append("facts", frame([] if from_origin else ROWS, FACT))

    new_df = frame([make_fact("new", day=JAN_31)], FACT)
    deleted_df = frame([make_fact(day=FEB_1)], FACT)
    warehouse.replace_rows("facts", new_df.union(deleted_df).select(SITE_DAY), new_df)

    assert count_rows(reopen_warehouse(warehouse).read("facts")) == dict.fromkeys(
        [*ROWS[::2], make_fact("new", day=JAN_31)], 1
    )
    assert origin_path.read_bytes() == original_bytes


def test_rewrites_only_partitions_with_stale_rows(warehouse, frame):
    files_before = set(
        warehouse.append("facts", frame(ROWS, FACT), BY_DATE).inputFiles()
    )
    new_df = frame(
        [make_fact("revised", day=JAN_30), make_fact(day=JAN_31, site_id=3)], FACT
    )
    warehouse.replace_rows("facts", new_df.select(SITE_DAY), new_df)
    replaced_files = files_before - set(warehouse.read("facts").inputFiles())
    assert {Path(path).parent.name for path in replaced_files} == {
        "data_date=2024-01-30"
    }
    assert warehouse.read("facts").count() == len(ROWS) + 1


def test_replacing_site_day_reads_and_rewrites_only_its_bucket(warehouse, frame):
    rows = [
        make_fact(day=day, site_id=site_id)
        for day in (JAN_30, JAN_31)
        for site_id in range(40)
    ]
    warehouse.append("facts", frame(rows, FACT), BY_DATE)
    set_site_buckets(warehouse, 4)
    files_before = set(warehouse.read("facts").inputFiles())
    new_df = frame([make_fact("revised", day=JAN_30, site_id=0)], FACT)
    files_read = set(warehouse.read_touched("facts", new_df).inputFiles())
    warehouse.replace_rows("facts", new_df.select(SITE_DAY), new_df)
    assert (len(files_before), len(files_read)) == (8, 1) and files_before - set(
        warehouse.read("facts").inputFiles()
    ) == files_read
    assert count_rows(
        reopen_warehouse(warehouse).read_range("facts", JAN_30, JAN_31)
    ) == dict.fromkeys([*count_rows(new_df), *rows[1:]], 1)


@parametrize_layouts
def test_read_range_is_inclusive_and_excludes_null_dates(warehouse, frame, layout):
    warehouse.append("facts", frame(ROWS, FACT), layout)
    assert count_rows(warehouse.read_range("facts", JAN_31, FEB_1)) == dict.fromkeys(
        ROWS[1:4], 1
    )
    assert warehouse.read_range("facts", FEB_1, JAN_30).isEmpty()


def test_api_calls_are_partitioned_and_filtered_by_tokyo_date(warehouse, frame):
    log_rows(warehouse, "api_calls", frame([call(1, second=-1), call(2)], API_CALL))
    after_midnight_df = warehouse.read_range(
        "api_calls", date(2024, 2, 10), date(2024, 2, 10)
    )
    assert (
        count_rows(after_midnight_df, "call_id"),
        get_input_folder_names(after_midnight_df),
    ) == ({(2,): 1}, {"partition_date=2024-02-10"})


def test_require_date_filter_rejects_unbounded_reads(warehouse, frame):
    warehouse.append(
        "facts", frame(ROWS, FACT), Layout("data_date", require_date_filter=True)
    )
    with pytest.raises(DateRangeRequired):
        reopen_warehouse(warehouse).read("facts")
    with pytest.raises(DateRangeRequired):
        warehouse.read_range("facts", JAN_30, None)
    assert get_input_folder_names(warehouse.read_range("facts", JAN_30, JAN_30)) == {
        "data_date=2024-01-30"
    }


def test_fact_files_are_sorted_by_url_and_query(warehouse, frame):
    rows = [make_fact(query, url) for query in "cab" for url in "zxy"]
    (path,) = warehouse.append("facts", frame(rows, FACT), CLUSTERED).inputFiles()
    stored_keys = [
        (row["url"], row["query"])
        for row in pq.ParquetFile(local(path)).read().to_pylist()
    ]
    assert stored_keys == sorted(row[2:4] for row in rows)


def test_crash_rolls_back_entire_transaction(warehouse, frame):
    warehouse.append("facts", frame(ROWS, FACT))
    with pytest.raises(SimulatedCrash), warehouse.transaction():
        warehouse.replace("facts", frame(ROWS[:1], FACT))
        warehouse.append("other", frame(ROWS, FACT))
        warehouse.configure("fact_table", "other")
        assert reopen_warehouse(warehouse).tables == ["facts"]
        raise SimulatedCrash
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert (
            instance.tables,
            instance.fact_table,
            instance.read("facts").count(),
        ) == (["facts"], "search_fact", len(ROWS))
    assert len(warehouse.unused_folders()) == 2


def test_conflicting_write_fails_without_losing_first_commit(warehouse, frame):
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.append("facts", frame(ROWS, FACT))
    with pytest.raises(FileExistsError):
        concurrent_writer.append("facts", frame(ROWS[:1], FACT))
    assert reopen_warehouse(warehouse).read("facts").count() == len(ROWS)


def test_existing_reader_and_copy_are_isolated_from_overwrite(warehouse, frame):
    warehouse.append("facts", frame(ROWS, FACT), BY_DATE)
    snapshot_df = warehouse.read("facts")
    warehouse.copy("facts", "backup")
    warehouse.replace("facts", frame([], FACT))
    assert (
        count_rows(snapshot_df)
        == count_rows(warehouse.read("backup"))
        == dict.fromkeys(ROWS, 1)
    )
    assert warehouse.read("facts").isEmpty()


def test_shallow_clone_shares_files_without_modifying_source(spark, warehouse, frame):
    source_files = set(
        warehouse.append("migrated", frame(ROWS, FACT), BY_DATE).inputFiles()
    )
    warehouse.configure("fact_table", "migrated")
    clone = create_shallow_clone(spark, warehouse.root, "search_fact")
    assert set(clone.read("search_fact").inputFiles()) == source_files

    new_df = frame([make_fact("new", day=JAN_30)], FACT)
    clone.replace_rows("search_fact", new_df.select(SITE_DAY), new_df)
    assert count_rows(clone.read("search_fact")) == dict.fromkeys(
        [make_fact("new", day=JAN_30), *ROWS[1:]], 1
    )
    assert count_rows(reopen_warehouse(warehouse).read("migrated")) == dict.fromkeys(
        ROWS, 1
    )


@parametrize_layouts
def test_compaction_merges_folders_and_preserves_rows(warehouse, frame, layout):
    for _ in range(3):
        warehouse.append("facts", frame(ROWS, FACT), layout)
    warehouse.compact("facts")
    assert count_rows(warehouse.read("facts")) == dict.fromkeys(ROWS, 3)
    assert len(warehouse.unused_folders()) == 3


@pytest.mark.parametrize("write", ["append", "replace_rows"])
def test_small_writes_trigger_auto_compaction(warehouse, frame, monkeypatch, write):
    monkeypatch.setattr("searchperf.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 2)
    warehouse.create("facts", FACT, BY_DATE)
    for site_id in range(5):
        new_df = frame([make_fact(site_id=site_id)], FACT)
        if write == "append":
            assert count_rows(warehouse.append("facts", new_df)) == count_rows(new_df)
        else:
            warehouse.replace_rows("facts", new_df.select(SITE_DAY), new_df)
        assert len(warehouse.read("facts").inputFiles()) <= 2
    assert count_rows(warehouse.read("facts")) == {
        make_fact(site_id=site_id): 1 for site_id in range(5)
    }


def test_appends_never_rewrite_imported_history(
    warehouse, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("searchperf.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 3)
    warehouse.create(
        "facts",
        FACT,
        origin=f"{write_snapshot(tmp_path, search_fact=ROWS)}/search_fact.parquet",
    )
    for i in range(6):
        if i == 3:
            files_after_first_compaction = set(warehouse.read("facts").inputFiles())
        warehouse.append(
            "facts", frame([make_fact()], FACT), fold=lambda df: df.distinct()
        )
    assert files_after_first_compaction < set(warehouse.read("facts").inputFiles())
    assert warehouse.read("facts").count() == len(ROWS) + 2


def test_latest_version_lookup_avoids_listing_and_tolerates_invalid_hint(warehouse):
    for number in range(5):
        warehouse.configure("number", number)
    files.write_text(warehouse.spark, f"{warehouse.root}/last_version", "2")
    with mock.patch.object(files, "list_names", side_effect=AssertionError):
        assert reopen_warehouse(warehouse).setting("number") == 4
    for version_hint in ("", "99"):
        local(f"{warehouse.root}/last_version").write_text(version_hint)
        assert reopen_warehouse(warehouse).setting("number") == 4


def test_feed_receives_committed_rows_exactly_once_after_crash(spark, warehouse, frame):
    with pytest.raises(SimulatedCrash), warehouse.transaction():
        warehouse.announce("facts", frame(ROWS[:1], FACT))
        raise SimulatedCrash
    with mock.patch.object(
        files, "move_files", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        warehouse.announce("facts", frame(ROWS[1:2], FACT))
    for row in ROWS[2:]:
        reopen_warehouse(warehouse).announce("facts", frame([row], FACT))
    assert count_rows(
        spark.read.parquet(warehouse.feed_folder("facts"))
    ) == dict.fromkeys(ROWS[1:], 1)


def test_append_rejects_mismatched_column_types(warehouse, frame):
    warehouse.create("facts", FACT)
    df = frame(ROWS, FACT)
    with pytest.raises(TypeError, match="clicks:double"):
        warehouse.append("facts", df.withColumn("clicks", df.clicks / 2))


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert session.scratch_path(cluster_session, "label").startswith(
        "hdfs:///shared/searchperf-"
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_path(cluster_session, "label")


def test_discards_only_intermediates_created_inside_context(spark):
    (outer_file,) = session.materialize(
        spark.range(1, numPartitions=1), "before"
    ).inputFiles()
    with session.discarding_intermediates(spark):
        (inner_file,) = session.materialize(
            spark.range(1, numPartitions=1), "within"
        ).inputFiles()
    assert local(outer_file).exists() and not local(inner_file).parent.exists()


def test_overlapping_temporary_settings_restore_original_value(spark):
    first, second = (
        session.temporary_setting(spark, "spark.sql.shuffle.partitions", value)
        for value in (3, 5)
    )
    first.__enter__(), second.__enter__(), first.__exit__(None, None, None)
    assert session.shuffle_partitions(spark) == 5
    second.__exit__(None, None, None)
    assert session.shuffle_partitions(spark) == 8
