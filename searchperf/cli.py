"""The command line: set up a warehouse, run jobs on it, and run named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession

from searchperf.catalogue import get_named_queries
from searchperf.functions.clock import dates_between, now_in_tokyo
from searchperf.jobs import (
    daily,
    ingest,
    load,
    maintenance,
    migration,
    recovery,
    reports,
)
from searchperf.jobs.replay import Replay
from searchperf.operators import pruning
from searchperf.operators.pages import slice_records
from searchperf.plans.stops import LAST_FETCH
from searchperf.schemas import TABLES
from searchperf.session import build_session, discarding_intermediates
from searchperf.sources.remote import FetchPolicy, HttpTransport
from searchperf.sources.snapshot import create_table, read_tables, estimate_site_buckets
from searchperf.sources.warehouse import SITE_BUCKETS_SETTING, Warehouse

logger = logging.getLogger(__name__)

# These tables exist only while a migration is in progress.
_MIGRATION_TABLES = (migration.MIGRATED_FACTS, migration.MIGRATED_PROGRESS)

_PLANNED_LOADS = {
    "load-recent": load.load_recent_dates,
    "backfill": load.backfill_new_sites,
    "recover": recovery.recover,
}
_PAGE_LOADS = {
    "resume": load.resume_open_dates,
    "load-first-pages": load.load_first_pages,
    "append-pages": load.append_pages,
    "reload": load.reload_complete_dates,
    "upsert": load.upsert_facts,
}
_PAGE_CHECKS = {
    "validate": ingest.validate_pages,
    "record-pages": ingest.record_page_progress,
}
_TABLE_JOBS = {
    "deduplicate": maintenance.deduplicate_facts,
    "consolidate": maintenance.consolidate_facts,
    "upsert-progress": maintenance.upsert_progress,
    "compact": maintenance.compact_tables,
    "migrate-facts": migration.migrate_facts,
    "repair-facts": migration.repair_facts,
    "migrate-progress": migration.migrate_progress,
    "rebuild-progress": migration.rebuild_progress,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("searchperf").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with discarding_intermediates(spark):
        options.command(spark, options)


def _init_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create any missing warehouse tables, either empty or from existing Parquet files."""
    source_paths = dict(options.table)
    if existing_tables := sorted(source_paths.keys() & warehouse.tables):
        raise ValueError(f"these tables exist already: {', '.join(existing_tables)}")
    with warehouse.transaction():
        if not warehouse.tables:
            warehouse.configure(
                SITE_BUCKETS_SETTING,
                estimate_site_buckets(warehouse.spark, source_paths.values()),
            )
        for name in TABLES:
            if name in source_paths or name not in _MIGRATION_TABLES:
                create_table(warehouse, name, source_paths.get(name))


def _set_sites(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert sites and their settings from a JSON Lines file."""
    maintenance.set_sites(
        warehouse,
        warehouse.spark.read.json(options.file, TABLES["sites"], mode="FAILFAST"),
    )


def _fetch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fetch every site's pending dates from the source into the landing folder."""
    source = _build_source(warehouse, options)
    policy = _policy(options)
    if options.first_pages:
        results = ingest.fetch_first_pages(warehouse, source, policy)
    elif options.resume:
        results = ingest.fetch_open_dates(warehouse, source, policy)
    elif options.queued:
        results = recovery.fetch_queued_dates(warehouse, source, policy)
    elif options.dates:
        results = ingest.fetch_date_range(warehouse, source, *options.dates, policy)
    else:
        results = ingest.fetch_pending_dates(
            warehouse, source, options.run_time, policy
        )
    ingest.ingest_landed_pages(warehouse)
    _check_fetch(results)


def _build_source(warehouse: Warehouse, options: argparse.Namespace) -> ingest.Source:
    token_file = options.token_file

    def get_auth_headers() -> dict[str, str]:
        return (
            {"Authorization": f"Bearer {Path(token_file).read_text().strip()}"}
            if token_file
            else {}
        )

    if options.replay:
        return Replay(warehouse.read("source_replies"), options.run_time)
    return HttpTransport(options.endpoint, get_auth_headers)


def _policy(options: argparse.Namespace) -> FetchPolicy:
    return FetchPolicy(
        options.tasks,
        calls_per_day=options.calls_per_day,
        retry_refusals=options.retry_refusals,
    )


def _check_fetch(results: DataFrame) -> None:
    for cause, count in results.groupBy("cause").count().collect():
        logger.info(
            "%d site-days %s",
            count,
            f"were stopped by: {cause}" if cause else "have landed in full",
        )
    call_count, page_count = results.selectExpr(
        "sum(calls)", "sum(pages_landed)"
    ).first()
    if call_count and not page_count:
        raise RuntimeError(
            f"the source answered no call properly; see the table {ingest.QUARANTINED_CALLS}"
        )


def _land_calls(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land the responses recorded in the call log, without calling the source."""
    ingest.land_calls(warehouse, warehouse.read(ingest.CALL_LOG))
    ingest.ingest_landed_pages(warehouse)


def _land_export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Paginate the flat export and write the pages to the landing folder."""
    ingest.land_export(warehouse, warehouse.read("search_raw"), options.run_time)
    ingest.ingest_landed_pages(warehouse)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the scheduled load: prune the log, load all sites, record failures and write the reports."""
    load.run_scheduled(
        warehouse, _pages(warehouse), options.run_time, pruning.RULES[options.rule]
    )


def _daily(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the full daily job: prune the log, fetch and load all sites, record failures and write the reports."""
    source = _build_source(warehouse, options)
    policy = _policy(options)
    daily.fetch_and_load(
        warehouse, source, options.run_time, policy, pruning.RULES[options.rule]
    )
    ingest.ingest_landed_pages(warehouse)
    _check_fetch(warehouse.read(LAST_FETCH))


def _set_buckets(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Set the number of site buckets per date in the partitioned tables."""
    maintenance.set_site_buckets(warehouse, options.buckets)


def _prune(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Prune the progress log."""
    maintenance.prune_progress(warehouse, options.run_time, pruning.RULES[options.rule])


def _report_errors(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Enqueue a notification in the outbox for each logged error that does not have one yet."""
    reports.enqueue_error_reports(warehouse, warehouse.read(reports.ERROR_LOG))


def _swap_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Back up the main tables and replace them with the migrated tables."""
    migration.swap_in_migrated(warehouse, options.run_time, progress=options.progress)


def _show_status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the tables and any folders that are no longer referenced by a table."""
    print(
        f"facts go to {warehouse.fact_table}, progress goes to {warehouse.progress_table}"
    )
    for name in warehouse.tables:
        print(f"table {name}: {warehouse.layout(name)}")
    for folder in warehouse.unused_folders():
        print(f"unused {folder}")


def _read_table(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Show or export a table, such as an outbox or quarantine table, optionally filtered to a date range."""
    df = (
        warehouse.read_range(options.table, *options.dates)
        if options.dates
        else warehouse.read(options.table)
    )
    _write_or_show(df, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a snapshot or warehouse without modifying it."""
    query = get_named_queries()[options.name]
    parameters, kwargs = inspect.signature(query).parameters, {
        "run_time": options.run_time
    }
    if options.dates:
        if not {"dates", "start"} & parameters.keys():
            raise ValueError(f"{options.name} cannot be limited to some dates")
        kwargs |= {
            "dates": dates_between(*options.dates),
            "start": options.dates[0],
            "end": options.dates[1],
        }
    if options.output and "observation" in parameters:
        kwargs["observation"] = Observation()
    _write_or_show(
        query(
            spark,
            options.data,
            **{name: kwargs[name] for name in kwargs.keys() & parameters},
        ),
        options,
    )
    if "observation" in kwargs:
        logger.info("%s counted %s", options.name, kwargs["observation"].get)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming query on the files that have arrived since its last run."""
    get_named_queries("streaming")[options.name](
        spark, options.data, Warehouse(spark, options.warehouse)
    )


def _slice_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or write the exported records of one site-day, starting at an offset."""
    records, sites = read_tables(spark, options.data, "search_raw", "sites")
    sliced_records = slice_records(
        records, sites, options.site, options.date, options.offset, options.limit
    )
    _write_or_show(sliced_records.orderBy("source_row"), options)


def _run_load_job(
    job: Callable, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    job(warehouse, _pages(warehouse, options.dates), options.run_time)


def _check_pages(
    job: Callable, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    job(warehouse, _pages(warehouse, options.dates))


def _run_table_job(
    job: Callable, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    job(warehouse)


def _pages(
    warehouse: Warehouse, date_range: tuple[date, date] | None = None
) -> DataFrame:
    pages = ingest.ingest_landed_pages(warehouse)
    return pages.filter(pages.data_date.between(*date_range)) if date_range else pages


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    result = result.filter(options.where)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with one of {', '.join(TABLES)} as NAME"
        )
    return name, path


def _parse_date_range(text: str) -> tuple[date, date]:
    start, _, end = text.partition("..")
    return date.fromisoformat(start), date.fromisoformat(end or start)


def _parse_run_time(text: str) -> datetime:
    run_time = datetime.fromisoformat(text)
    if run_time.tzinfo or run_time.microsecond:
        raise argparse.ArgumentTypeError(
            "expected Tokyo time in whole seconds, without an offset"
        )
    return run_time


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="searchperf", description=__doc__)
    parser.set_defaults(dates=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    (
        warehouse_args,
        time_args,
        date_args,
        prune_args,
        input_args,
        output_args,
        fetch_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    time_args.add_argument(
        "--run-time",
        type=_parse_run_time,
        default=now_in_tokyo(),
        help="Tokyo time; now by default",
    )
    date_args.add_argument(
        "--dates",
        type=_parse_date_range,
        metavar="FIRST[..LAST]",
        help="work on just these dates",
    )
    prune_args.add_argument(
        "--rule",
        choices=pruning.RULES,
        default="keep_latest",
        help="how to prune the log",
    )
    input_args.add_argument(
        "--data", required=True, help="folder of the snapshot or warehouse to read"
    )
    output_args.add_argument(
        "--where", default="true", help="SQL condition on the result"
    )
    output_args.add_argument(
        "--output",
        help="new folder to write the result to as Parquet, instead of showing it",
    )
    output_args.add_argument("--rows", type=int, default=50, help="rows to show")
    source_group = fetch_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--endpoint", help="url to post to; {site} stands for the site's url"
    )
    source_group.add_argument(
        "--replay",
        action="store_true",
        help="take the answers from the table source_replies",
    )
    fetch_args.add_argument(
        "--token-file",
        help="file on every executor that holds the current bearer token",
    )
    fetch_args.add_argument(
        "--tasks",
        type=int,
        default=FetchPolicy.tasks,
        help="sites fetched at the same time",
    )
    fetch_args.add_argument(
        "--calls-per-day",
        type=int,
        default=FetchPolicy.calls_per_day,
        help="quota of each site",
    )
    fetch_args.add_argument(
        "--retry-refusals",
        action="store_true",
        help="also repeat calls that got a status like 403",
    )

    def add_command(
        name: str,
        command: Callable,
        help_from: Callable,
        *parents: argparse.ArgumentParser,
    ):
        summary = inspect.getdoc(help_from).splitlines()[0].split(" Returns ")[0]
        subparser = subparsers.add_parser(
            name, parents=list(parents), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_job(
        name: str,
        job: Callable,
        *parents: argparse.ArgumentParser,
        help_from: Callable | None = None,
    ):
        def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
            job(Warehouse(spark, options.warehouse), options)

        return add_command(name, run_job, help_from or job, warehouse_args, *parents)

    init_parser = add_job("init", _init_tables)
    init_parser.add_argument(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=PATH",
    )
    add_job("set-sites", _set_sites).add_argument("file")
    fetch_parser = add_job("fetch", _fetch, time_args, fetch_args)
    mode_group = fetch_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--dates",
        type=_parse_date_range,
        metavar="FIRST[..LAST]",
        help="these dates, completed or not",
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="the rest of unfinished dates, from their saved offsets",
    )
    mode_group.add_argument(
        "--first-pages",
        action="store_true",
        help="just the first page of each site's start_date",
    )
    mode_group.add_argument(
        "--queued",
        action="store_true",
        help="the dates that the last recovery could not reload",
    )
    add_job("daily", _daily, time_args, prune_args, fetch_args)
    add_job("set-buckets", _set_buckets).add_argument("buckets", type=int)
    add_job("land-calls", _land_calls)
    add_job("land-export", _land_export, time_args)
    add_job("run", _run, time_args, prune_args)
    for name, job in _PLANNED_LOADS.items():
        add_job(name, partial(_run_load_job, job), time_args, help_from=job)
    for name, job in _PAGE_LOADS.items():
        add_job(name, partial(_run_load_job, job), time_args, date_args, help_from=job)
    for name, job in _PAGE_CHECKS.items():
        add_job(name, partial(_check_pages, job), date_args, help_from=job)
    add_job("report-errors", _report_errors)
    add_job("prune", _prune, time_args, prune_args)
    for name, job in _TABLE_JOBS.items():
        add_job(name, partial(_run_table_job, job), help_from=job)
    progress_tables = [migration.MIGRATED_PROGRESS, migration.REBUILT_PROGRESS]
    add_job("swap", _swap_tables, time_args).add_argument(
        "--progress", choices=progress_tables, required=True
    )
    add_job("status", _show_status)
    add_job("read", _read_table, date_args, output_args).add_argument("table")

    query_parser = add_command(
        "query", _run_query, _run_query, input_args, time_args, date_args, output_args
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    add_command(
        "stream", _run_stream, _run_stream, input_args, warehouse_args
    ).add_argument("name", choices=get_named_queries("streaming"))
    slice_parser = add_command(
        "slice", _slice_export, _slice_export, input_args, output_args
    )
    for option, arg_type in {
        "--site": int,
        "--date": date.fromisoformat,
        "--offset": int,
        "--limit": int,
    }.items():
        slice_parser.add_argument(option, type=arg_type, required=True)
    return parser
