"""Access query input tables by name in a data directory.

A data directory is either a snapshot, which stores each table as `<name>.parquet` (a file or a directory), or the
root of a warehouse.
"""

import math
from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from searchperf.functions.clock import is_in_dates, tokyo_date_sql
from searchperf.schemas import STREAMED_COLUMNS, TABLES
from searchperf.session import scratch_path
from searchperf.sources import files, landing
from searchperf.sources.warehouse import (
    BY_DATE,
    DATE_FILTER_REQUIRED,
    SITE_BUCKETS_SETTING,
    UNPARTITIONED,
    Layout,
    Warehouse,
)

# The default run time for queries, in Tokyo local time.
SNAPSHOT_TIME = datetime(2024, 2, 10, 20, 0, 0)

LAYOUTS = {
    "landed_pages": BY_DATE,
    "api_calls": Layout(tokyo_date_sql("called_at")),
    "search_fact": BY_DATE,
    "search_fact_v2": DATE_FILTER_REQUIRED,
    "progress_v2": BY_DATE,
    "error_log": Layout(tokyo_date_sql("occurred_at")),
}

# With about a year of data, a bucket of this size has partitions of roughly 10 MB.
_BYTES_PER_SITE_BUCKET = 4 << 30
_MAX_SITE_BUCKETS = 256


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    dates: Collection[date] | None = None,
) -> list[DataFrame]:
    """Read the named tables, in order, with their declared schemas. Warehouse tables come from a single version.

    If `dates` is given, tables with a `data_date` column are filtered to those dates.
    """
    warehouse = Warehouse(spark, data_dir)

    def read(name: str) -> DataFrame:
        filter_by_date = dates is not None and "data_date" in TABLES[name].names
        if not warehouse.tables:
            df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
            return (
                df.filter(is_in_dates("data_date", map(str, dates)))
                if filter_by_date
                else df
            )
        table = _resolve_table_name(warehouse, name)
        df = (
            warehouse.read_dates(table, dates)
            if filter_by_date
            else warehouse.read(table, full_scan=True)
        )
        return df.select(TABLES[name].names)

    return [read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def _resolve_table_name(warehouse: Warehouse, name: str) -> str:
    """Resolve a logical table name to its physical warehouse table, which migrations may have changed."""
    return {
        "search_fact": warehouse.fact_table,
        "progress_log": warehouse.progress_table,
    }.get(name, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. For a warehouse, this includes its initial files and everything appended since."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.tables:
        return _stream_files(spark, name, f"{data_dir}/{name}.parquet")
    is_landing = name == "landed_pages"
    path = warehouse.landing_folder if is_landing else warehouse.feed_folder(name)
    files.make_folder(spark, path)
    appended = (
        landing.stream_pages(spark, path)
        if is_landing
        else _stream_files(spark, name, path)
    )
    origin = warehouse.setting(f"origin.{name}")
    return (
        appended.unionByName(_stream_files(spark, name, origin)) if origin else appended
    )


def _stream_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    # Spark doesn't apply column pruning to file streams automatically.
    schema = StructType(
        [
            TABLES[name][column]
            for column in STREAMED_COLUMNS.get(name, TABLES[name].names)
        ]
    )
    # A file stream treats a plain path as a directory; a glob pattern also matches a single file.
    parent, _, leaf = path.rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**files.batch_limit_options(spark))
        .parquet(f"{parent}/{{{leaf}}}")
    )


def create_table(warehouse: Warehouse, name: str, origin: str | None = None) -> None:
    """Create an input table in a warehouse with its declared schema and default layout."""
    with warehouse.transaction():
        warehouse.create(name, TABLES[name], LAYOUTS.get(name, UNPARTITIONED), origin)
        if origin:
            warehouse.configure(
                f"origin.{name}", files.qualify_path(warehouse.spark, origin)
            )


def log_rows(
    warehouse: Warehouse, name: str, df: DataFrame, key: list[str] | None = None
) -> DataFrame:
    """Append rows to a log table, publish them to its streams and return them. With `key`, skip existing keys."""
    table = _resolve_table_name(warehouse, name)
    layout = LAYOUTS.get(name, UNPARTITIONED)
    df = df.select(TABLES[name].names)
    with warehouse.transaction():
        appended = (
            warehouse.append_new(table, df, key, layout)
            if key
            else warehouse.append(table, df, layout)
        )
        warehouse.announce(
            name, appended.select(STREAMED_COLUMNS.get(name, appended.columns))
        )
        warehouse.configure(last_written_setting(name), table)
    return appended


def last_written_setting(name: str) -> str:
    """Return the setting key that records which physical table `log_rows` last wrote to for this log."""
    return f"last_written.{name}"


def estimate_site_buckets(spark: SparkSession, paths: Iterable[str]) -> int:
    """Estimate a warehouse's site bucket count from the size of the largest table in `paths`."""
    max_bytes = max((files.get_size_bytes(spark, path) for path in paths), default=0)
    return min(_MAX_SITE_BUCKETS, max(1, math.ceil(max_bytes / _BYTES_PER_SITE_BUCKET)))


def create_shallow_clone(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Clone the named tables into a scratch warehouse that a job can modify without affecting the source.

    No data files are copied, so the clone costs nothing until it is modified.
    """
    source = Warehouse(spark, data_dir)
    clone = Warehouse(spark, scratch_path(spark, "warehouse"))
    large_table_paths = (
        f"{data_dir}/{name}.parquet"
        for name in ("search_fact", "landed_pages", "search_raw")
    )
    num_buckets = source.setting(SITE_BUCKETS_SETTING) or estimate_site_buckets(
        spark, large_table_paths
    )
    with clone.transaction():
        clone.configure(SITE_BUCKETS_SETTING, num_buckets)
        for name in names:
            if source.tables:
                clone.copy(_resolve_table_name(source, name), name, holder=source)
            else:
                create_table(clone, name, origin=f"{data_dir}/{name}.parquet")
    return clone
