"""End-to-end CLI tests of the warehouse lifecycle: initialize, load, audit, migrate and reload."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from searchperf.catalogue import get_named_queries
from searchperf.cli import main
from searchperf.plain_sql import get_plain_sql
from searchperf.schemas import TABLES
from searchperf.sources.snapshot import read_table
from searchperf.sources.warehouse import DateRangeRequired, Warehouse
from tests.comparison import assert_matches_sql
from tests.helpers import count_rows, reopen_warehouse
from tests.made_up import DUE_DATE, make_fact, site, write_snapshot


def test_loads_export_and_migrates_warehouse(spark, warehouse, tmp_path, capsys):
    def run_job(name: str, *arguments: str) -> None:
        main([name, "--warehouse", warehouse.root, *arguments])

    next_day = DUE_DATE + timedelta(1)
    export_rows = [
        (
            n,
            7,
            DUE_DATE if n < 3 else next_day,
            "tea",
            f"https://s.example/?{n}",
            1,
            5,
            2.0,
        )
        for n in range(5)
    ]
    data_dir = write_snapshot(
        tmp_path, search_raw=export_rows, search_fact=[make_fact()]
    )
    config_path = tmp_path / "sites.json"
    config_path.write_text(
        json.dumps({"site_id": 7, "site_url": "https://s.example/", "batch_size": 2})
    )

    run_job(
        "init",
        *(
            f"--table={name}={data_dir}/{name}.parquet"
            for name in ("search_raw", "search_fact")
        ),
    )
    run_job("set-sites", str(config_path))
    run_job("land-export")
    run_job("run", "--run-time", "2024-02-10 08:45:00")
    run_job("migrate-facts")
    with pytest.raises(DateRangeRequired):
        run_job("read", "search_fact_v2")
    run_job("read", "search_fact_v2", f"--dates={DUE_DATE}", "--where", "site_id = 7")
    assert capsys.readouterr().out.count("tea") == 1
    run_job("rebuild-progress")
    run_job("run", "--run-time", "2024-02-11 08:45:00", "--rule", "keep_state")
    with pytest.raises(RuntimeError, match="would undo"):
        run_job("repair-facts")
    run_job(
        "swap", "--progress", "progress_rebuilt", "--run-time", "2024-02-11 10:00:00"
    )
    run_job("reload", f"--dates={DUE_DATE}..{next_day}")
    run_job("compact")
    run_job("status")
    assert "table search_fact_backup_20240211010000" in capsys.readouterr().out
    expected_facts = {(1, DUE_DATE, 1): 1, (7, DUE_DATE, 3): 1, (7, next_day, 2): 1}
    assert (
        count_rows(
            read_table(spark, warehouse.root, "search_fact"),
            "site_id",
            "data_date",
            "clicks",
        )
        == expected_facts
    )

    output_path = str(tmp_path / "audit")
    main(
        [
            "query",
            "fetch_vs_saved",
            "--data",
            warehouse.root,
            "--where",
            "fetched > 0",
            "--output",
            output_path,
        ]
    )
    assert count_rows(
        spark.read.parquet(output_path), "site_id", "fetched", "saved", "conclusion"
    ) == {(7, 3, 1, "merged"): 1}

    log_before = count_rows(reopen_warehouse(warehouse).read("progress_log"))
    main(["query", "cleanup_progress", "--data", warehouse.root])
    assert count_rows(reopen_warehouse(warehouse).read("progress_log")) == log_before

    main(
        [
            "stream",
            "stream_date_completion",
            "--data",
            warehouse.root,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert count_rows(
        reopen_warehouse(warehouse).read("completed_dates"), "data_date", "records"
    ) == {(DUE_DATE, 3): 1, (next_day, 2): 1}

    capsys.readouterr()
    main(
        [
            "slice",
            "--data",
            warehouse.root,
            "--site=7",
            f"--date={DUE_DATE}",
            "--offset=1",
            "--limit=1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "https://s.example/?1" in stdout and stdout.count("https://") == 1


def test_fetch_with_token_then_run_loads_facts(spark, warehouse, tmp_path, monkeypatch):
    # The transport and its tokens are fakes for this test.
    def make_fake_transport(endpoint: str, headers):
        def handle_request(site_url: str, request: str) -> tuple[int, str]:
            body = json.dumps({"rows": [{"keys": ["tea", site_url], "clicks": 4}]})
            return (
                (200, body)
                if headers() == {"Authorization": "Bearer right"}
                else (401, "{}")
            )

        return handle_request

    monkeypatch.setattr("searchperf.cli.HttpTransport", make_fake_transport)
    data_dir = write_snapshot(tmp_path, sites=[site(days=1)])
    token_path = tmp_path / "token"
    init_args = [
        "init",
        f"--warehouse={warehouse.root}",
        f"--table=sites={data_dir}/sites.parquet",
    ]
    common_args = [f"--warehouse={warehouse.root}", "--run-time=2024-02-10 08:45:00"]
    fetch_args = [
        "fetch",
        *common_args,
        "--endpoint=unused",
        f"--token-file={token_path}",
    ]
    main(init_args)
    with pytest.raises(ValueError, match="exist already: sites"):
        main(init_args)

    token_path.write_text("expired\n")
    with pytest.raises(RuntimeError, match="answered no call"):
        main(fetch_args)
    token_path.write_text("right\n")
    main(fetch_args)
    main(["run", *common_args])
    assert read_table(spark, warehouse.root, "landed_pages").count() == 1
    assert count_rows(
        read_table(spark, warehouse.root, "search_fact"), "data_date", "query", "clicks"
    ) == {(DUE_DATE, "tea", 4): 1}


def test_streaming_monitors_process_rows_written_by_jobs(
    spark, warehouse, awkward_dir, tmp_path
):
    def run_job(name: str, *arguments: str) -> None:
        main([name, "--warehouse", warehouse.root, *arguments])

    def run_monitor(name: str) -> DataFrame:
        session = spark.newSession()
        return monitors[name](
            session, warehouse.root, Warehouse(session, str(tmp_path / name))
        )

    monitors = {
        name: query
        for name, query in get_named_queries("streaming").items()
        if "gate" not in name
    }
    imported_tables = [name for name in TABLES if "v2" not in name]
    run_job(
        "init",
        *(f"--table={name}={awkward_dir}/{name}.parquet" for name in imported_tables),
    )
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(run_monitor, monitors))
        run_job("fetch", "--replay", "--run-time=2024-02-10 19:00:00")
        run_job("run", "--run-time=2024-02-10 19:00:30")
        run_job(
            "daily", "--replay", "--retry-refusals", "--run-time=2024-02-10 19:30:30"
        )
        results = dict(zip(monitors, pool.map(run_monitor, monitors)))

    history = {
        name: read_table(spark, warehouse.root, name) for name in imported_tables
    }
    # The runs pruned the progress log, but the streams have consumed every row ever written to it.
    new_progress_df = history["progress_log"].filter("second(updated_at) = 30")
    history["progress_log"] = read_table(spark, awkward_dir, "progress_log").union(
        new_progress_df
    )
    for name, df in history.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    for name in ("api_calls", "landed_pages", "progress_log", "error_log"):
        assert history[name].count() > read_table(spark, awkward_dir, name).count()
    for name, result_df in results.items():
        if sql := get_plain_sql(monitors[name]):
            assert_matches_sql(result_df, sql, str(tmp_path))


def test_query_logs_observed_metrics_and_filters_by_date(
    spark, awkward_dir, tmp_path, caplog
):
    main(["query", "normalize_url", "--data", awkward_dir, f"--output={tmp_path}/urls"])
    assert (
        f"'bad_urls': {spark.read.parquet(f'{tmp_path}/urls').filter('bad_url').count()}"
        in caplog.text
    )
    main(
        [
            "query",
            "date_health",
            "--data",
            awkward_dir,
            f"--dates={DUE_DATE}",
            f"--output={tmp_path}/health",
        ]
    )
    assert set(count_rows(spark.read.parquet(f"{tmp_path}/health"), "data_date")) == {
        (DUE_DATE,)
    }
    with pytest.raises(ValueError, match="cannot be limited"):
        main(["query", "top_queries", "--data", awkward_dir, f"--dates={DUE_DATE}"])


@pytest.mark.parametrize(
    "arguments",
    [
        ["run"],
        ["run", "--warehouse=w", "--run-time=2024-02-10T08:45:00+00:00"],
        ["init", "--warehouse=w", "--table=unknown=path"],
        ["query", "unknown", "--data=d"],
    ],
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
