"""Tests that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from searchperf.catalogue import get_named_queries
from searchperf.jobs.maintenance import set_site_buckets
from searchperf.plain_sql import get_plain_sql
from searchperf.schemas import PAGE, TABLES
from searchperf.sources import landing
from searchperf.sources.snapshot import create_table, read_table, stream_table
from searchperf.sources.warehouse import Warehouse
from searchperf.streaming import alerts, pages, queries, runner
from tests.comparison import assert_matches_sql
from tests.helpers import (
    count_rows,
    get_input_folder_names,
    reopen_warehouse,
    run_concurrently,
)
from tests.made_up import (
    CUTOFF,
    DUE_DATE,
    TOKYO_MIDNIGHT,
    to_arrow_table,
    make_edge_case_tables,
    call,
    page,
    record,
)

STREAMS = get_named_queries("streaming")
ORDER_DEPENDENT = ["stream_page_dedup"]


class CrashAfterCommitWarehouse(Warehouse):
    """Warehouse that fails after committing a micro-batch but before Spark checkpoints it, forcing a replay."""

    def _publish(self) -> None:
        super()._publish()
        raise RuntimeError("stop made up for the test")


def write_input_batch(input_dir: Path, batch_id: int, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, TABLES[name]),
            input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
        )


def run_with_restarts(
    spark: SparkSession, stream: Callable, input_dir: Path
) -> DataFrame:
    """Stream randomly ordered rows in three batches, restarting for each and simulating a crash in the second."""
    tables = {
        name: random.Random(8).sample(rows, len(rows))
        for name, rows in make_edge_case_tables(seed=2).items()
    }
    warehouse_root = str(input_dir / "warehouse")
    set_site_buckets(Warehouse(spark, warehouse_root), 2)
    if stream is queries.stream_closed_date_gate:
        # This query checks streamed pages against a static progress log, so write the whole log up front.
        write_input_batch(input_dir, 0, progress_log=tables.pop("progress_log"))
    for batch_id in range(3):
        write_input_batch(
            input_dir,
            batch_id,
            **{name: rows[batch_id::3] for name, rows in tables.items()},
        )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                stream(
                    spark,
                    str(input_dir),
                    CrashAfterCommitWarehouse(spark, warehouse_root),
                )
        result_df = stream(spark, str(input_dir), Warehouse(spark, warehouse_root))
    return result_df


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def compare_with_sql(name: str) -> int:
        input_dir = base_dir / name
        input_dir.mkdir()
        result_df = run_with_restarts(spark.newSession(), STREAMS[name], input_dir)
        return assert_matches_sql(
            result_df, get_plain_sql(STREAMS[name]), str(input_dir)
        )

    return run_concurrently(request, compare_with_sql)


def test_dedup_keeps_one_intact_page_per_offset_from_earliest_batch(spark, tmp_path):
    deduplicated_df = run_with_restarts(spark, queries.stream_page_dedup, tmp_path)
    landed_df = read_table(spark, str(tmp_path), "landed_pages").select(
        "*", "_metadata.file_name"
    )
    first_page_by_key = {
        row[1:4]: row
        for row in landed_df.orderBy("file_name", "landed_at", "page_id").collect()[
            ::-1
        ]
    }
    stored_df = Warehouse(spark, str(tmp_path / "warehouse")).read(pages.PASSED_PAGES)
    assert sorted(map(tuple, stored_df.collect())) == sorted(
        row[:-1] for row in first_page_by_key.values()
    )
    assert count_rows(deduplicated_df) == {
        (
            *dedup_key,
            row.page_id,
            row.landed_at,
            len(row.response and row.response.rows or []),
        ): 1
        for dedup_key, row in first_page_by_key.items()
    }


def test_failed_batch_is_rolled_back_and_replayed(spark, warehouse, tmp_path):
    def append_and_fail(sink: Warehouse, batch_df: DataFrame) -> None:
        sink.append("seen", batch_df)
        raise RuntimeError("stop made up for the test")

    write_input_batch(tmp_path, 0, landed_pages=[page(1, [])])
    stream_df = stream_table(spark, str(tmp_path), "landed_pages")
    with pytest.raises(StreamingQueryException):
        runner.run_available_now(warehouse, "test", stream_df, append_and_fail)
    assert reopen_warehouse(warehouse).tables == []
    runner.run_available_now(
        warehouse,
        "test",
        stream_df,
        lambda sink, batch_df: sink.append("seen", batch_df),
    )
    assert reopen_warehouse(warehouse).read("seen").count() == 1


def test_streaming_load_ingests_page_files_and_keeps_latest_fetch(
    spark, warehouse, frame, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    batches = [
        [page(1, [record("first"), record(None)], landed_second=10)],
        [page(2, [record("revised")], landed_second=20)],
        [
            page(3, [record("stale")], landed_second=0),
            page(2, [record("revised")], landed_second=20),
        ],
    ]
    query = runner.start(
        warehouse,
        "load",
        landing.stream_pages(spark, str(landing_dir)),
        pages.load_pages,
        "1 second",
    )
    try:
        for batch in batches:
            landing.write_pages(frame(batch, PAGE), str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    facts_df = warehouse.read("search_fact")
    assert count_rows(facts_df, "page_id", "query") == {(2, "revised"): 1}
    assert get_input_folder_names(facts_df) == {f"data_date={DUE_DATE}"}
    assert count_rows(
        warehouse.read("progress_log"), "record_position", "is_date_completed"
    ) == {(2, False): 1, (1, True): 1}
    assert count_rows(
        warehouse.read("quarantined_records"), "page_id", "source_row"
    ) == {(1, 1): 1}


def test_streaming_load_rejects_batch_warehouse(warehouse, frame):
    create_table(warehouse, "search_fact")
    with pytest.raises(ValueError, match="warehouse of its own"):
        pages.load_pages(warehouse, frame([page(1, [record()])], PAGE))


def test_alerts_fire_immediately_and_exactly_once_even_for_late_calls(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(batch_id: int, calls: list[tuple]) -> list:
        write_input_batch(tmp_path, batch_id, api_calls=calls)
        queries.stream_failure_alerts(spark, str(tmp_path), warehouse)
        return (
            warehouse.read(alerts.ALERT_OUTBOX)
            .orderBy("period_start")
            .toArrow()
            .to_pylist()
        )

    failed_calls = [call(call_id, status=429) for call_id in range(4)]
    expected_alert = {
        "site_id": 1,
        "period_start": TOKYO_MIDNIGHT,
        "calls": 4,
        "failed": 4,
        "throttled": 4,
    }
    late_calls = [
        call(call_id, status=429, second=-3 * 86_400) for call_id in range(10, 14)
    ]
    assert ingest_and_get_alerts(0, failed_calls[:3]) == []
    assert ingest_and_get_alerts(1, failed_calls[2:]) == [expected_alert]
    assert ingest_and_get_alerts(
        2, [*failed_calls, call(7, status=500), *late_calls]
    ) == [
        expected_alert | {"period_start": TOKYO_MIDNIGHT - timedelta(3)},
        expected_alert,
    ]


class PartitionTrackingWarehouse(Warehouse):
    """Warehouse that records the partition directories it writes, and those it reads before its first commit."""

    def __init__(self, *args):
        super().__init__(*args)
        self.touched, self._notes = set(), True

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        self.touched.update(folders * self._notes)
        return super()._read_folders(name, folders)

    def _write(self, *args) -> list[str]:
        self.touched.update(written_folders := super()._write(*args))
        return written_folders

    def _publish(self) -> None:
        self._notes = False
        super()._publish()


@pytest.fixture(scope="module")
def small_batches(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("batches")

    def make_input_tables(row_ids: range) -> dict[str, list[tuple]]:
        row_specs = [(n, n % 12, timedelta(2 * (n // 12 % 3))) for n in row_ids]
        noon = TOKYO_MIDNIGHT + timedelta(hours=12)
        return {
            "landed_pages": [
                page(n, [record()], day=DUE_DATE - age, site_id=site_id)
                for n, site_id, age in row_specs
            ],
            "search_raw": [
                (n, site_id, DUE_DATE - age, "tea", "/", 1, 1, 1.0)
                for n, site_id, age in row_specs
            ],
            "progress_log": [
                (site_id, DUE_DATE - age, n + 1, False, CUTOFF - age)
                for n, site_id, age in row_specs
            ],
            "api_calls": [
                (n, site_id, noon - age, "{}", 500, None)
                for n, site_id, age in row_specs
            ],
            "error_log": [
                (n, site_id, noon - age, None, "", None, None)
                for n, site_id, age in row_specs
            ],
        }

    def get_partitions_touched_by_single_row(name: str) -> set[str]:
        session = spark.newSession()
        input_dir = base_dir / name
        input_dir.mkdir()
        set_site_buckets(
            warehouse := Warehouse(session, str(input_dir / "warehouse")), 3
        )
        write_input_batch(input_dir, 0, **make_input_tables(range(36)))
        STREAMS[name](session, str(input_dir), warehouse)
        write_input_batch(input_dir, 1, **make_input_tables(range(48, 49)))
        STREAMS[name](
            session,
            str(input_dir),
            tracking_warehouse := PartitionTrackingWarehouse(session, warehouse.root),
        )
        return {path.partition("/")[2] for path in tracking_warehouse.touched} - {""}

    return run_concurrently(request, get_partitions_touched_by_single_row)


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_batch_touches_only_its_date_partition_and_bucket(
    request, small_batches, name
):
    partition_paths = small_batches[request.node.nodeid].result()
    partition_values = {
        tuple(segment.split("="))
        for path in partition_paths
        for segment in path.split("/")
    }
    assert partition_values and len(partition_values) == len(dict(partition_values))
