"""Transactional Parquet tables: write new directories, then atomically commit a manifest.

Parquet has no DELETE or MERGE, and overwriting a directory that is also being read loses rows if the job
fails midway. Data files are therefore never overwritten or deleted. Spark writes every change to a new directory,
and a small versioned JSON manifest lists the directories that make up each table:

    <root>/data/write=search_fact-3f2a.../data_date=2024-02-08/site_bucket=5/part-....parquet
    <root>/versions/0000000012.json

Until the manifest is committed, readers see a consistent snapshot of the previous version. A warehouse supports
a single writer; a concurrent writer fails when its version number already exists.

Changes read and rewrite whole partitions, each covering one date and one site bucket. A small warehouse has
a single bucket and omits the bucket directory.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchperf.functions.clock import is_in_dates
from searchperf.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Every write adds a directory to a partition. Once a generation has this many, they are compacted into one directory
# of the next generation. This lets a stream run indefinitely while keeping write amplification low.
MAX_FOLDERS_PER_PARTITION = 32

SITE_BUCKETS_SETTING = "site_buckets"
_BUCKET_COLUMN = "site_bucket"
_UNSENT_PREFIX = "unsent/"

Transform = Callable[[DataFrame], DataFrame]


class DateRangeRequired(ValueError):
    """Raised when a read requires a date range and none is given."""


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering. Low-volume tables are partitioned by month to avoid small files.

    `date_column` may also be a SQL expression that returns a date. `site_buckets` is set by the warehouse.
    """

    date_column: str | None = None
    monthly: bool = False
    cluster_by: Sequence[str] = ()
    require_date_filter: bool = False
    site_buckets: int = 1

    @property
    def period_sql(self) -> str:
        return (
            f"trunc({self.date_column}, 'month')" if self.monthly else self.date_column
        )

    @property
    def folder_columns(self) -> dict[str, str]:
        """Partition column names mapped to their SQL expressions, outermost directory first."""
        period_column = (
            self.date_column if self.date_column.isidentifier() else "partition_date"
        )
        columns = {
            "partition_month" if self.monthly else period_column: self.period_sql
        }
        if self.site_buckets > 1:
            columns[_BUCKET_COLUMN] = (
                f"pmod(xxhash64(bigint(site_id)), {self.site_buckets})"
            )
        return columns

    @property
    def partition_sql(self) -> str:
        """SQL expression for a row's partition name: its partition values joined by slashes."""
        values = ", ".join(
            f"coalesce(string({expr}), '{_NULL_PARTITION}')"
            for expr in self.folder_columns.values()
        )
        return f"concat_ws('/', {values})"

    def holds(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions. It never evaluates to null."""
        periods = set(map(_parse_period, partitions))
        predicate = is_in_dates(self.period_sql, periods - {_NULL_PARTITION})
        if _NULL_PARTITION in periods:
            predicate |= F.expr(self.period_sql).isNull()
        if self.site_buckets > 1 and partitions:
            predicate &= F.expr(
                f"{self.partition_sql} IN ({', '.join(map(repr, partitions))})"
            )
        return predicate


UNPARTITIONED = Layout()
BY_DATE = Layout("data_date")
BY_MONTH = Layout("data_date", monthly=True)
BY_RUN = Layout("date(run_time)")
CLUSTERED = Layout("data_date", cluster_by=("url", "query"))
DATE_FILTER_REQUIRED = replace(CLUSTERED, require_date_filter=True)


class Warehouse:
    """A catalog of tables and settings under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._version = self._newest_version()
        self._state = {"tables": {}, "settings": {}}
        if self._version:
            self._state = json.loads(
                files.read_text(spark, self._version_path(self._version))
            )
        self._in_transaction = False

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back if it fails.

        Within the block, multiple threads may write as long as they modify different tables.
        """
        previous_state = {
            section: dict(entries) for section, entries in self._state.items()
        }
        is_nested, self._in_transaction = self._in_transaction, True
        try:
            yield
            if should_commit := not is_nested and self._state != previous_state:
                self._publish()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = is_nested
        if should_commit:
            self._spread_news()

    def setting(self, name: str, default: Any = None) -> Any:
        """Return a stored setting, such as a configured table name or a stream's last batch ID."""
        return self._state["settings"].get(name, default)

    def configure(self, name: str, value: Any) -> None:
        """Store a setting."""
        with self.transaction():
            self._state["settings"][name] = value

    @property
    def fact_table(self) -> str:
        """Name of the fact table that loads currently write to."""
        return self.setting("fact_table", "search_fact")

    @property
    def progress_table(self) -> str:
        """Name of the table that currently tracks load progress."""
        return self.setting("progress_table", "progress_log")

    @property
    def landing_folder(self) -> str:
        """Landing directory where fetched pages are staged for loading."""
        return f"{self.root}/landing"

    def feed_folder(self, name: str) -> str:
        """Return the directory from which streams read the named feed."""
        return f"{self.root}/feeds/{name}"

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def layout(self, name: str) -> Layout:
        return Layout(**self._table(name)["layout"])

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def unused_folders(self) -> list[str]:
        """List unreferenced directories, which a retention policy may expire once older than any running job."""
        referenced = {
            folder.split("/")[0]
            for name in self.tables
            for folder in self._table(name)["folders"]
        }
        all_folders = files.list_names(self.spark, f"{self.root}/data")
        return [
            self._full_path(folder)
            for folder in all_folders
            if folder.startswith("write=") and folder not in referenced
        ]

    def create(
        self,
        name: str,
        schema: StructType,
        layout: Layout = UNPARTITIONED,
        origin: str | None = None,
    ) -> None:
        """Create a table if it does not exist, either empty or backed by external Parquet files at `origin`.

        The origin is neither copied nor modified up front. Changed partitions go to new directories (copy-on-write).
        """
        if name not in self.tables:
            origin = origin and files.qualify_path(self.spark, origin)
            num_buckets = (
                self.setting(SITE_BUCKETS_SETTING, 1)
                if layout.date_column and "site_id" in schema.names
                else 1
            )
            layout = replace(layout, site_buckets=num_buckets)
            self._update(
                name,
                schema=schema.jsonValue(),
                layout=asdict(layout),
                origin=origin,
                moved=[],
                folders=[],
            )

    def has_origin(self, name: str) -> bool:
        """Return whether a table still depends on external files."""
        return bool(self._table(name)["origin"])

    def absorb_origin(self, name: str) -> None:
        """Copy the rows still read from a table's origin into the warehouse, removing the external dependency."""
        if self.has_origin(name):
            new_folders = self._write(name, self._read_origin(name))
            self._update(
                name,
                origin=None,
                moved=[],
                folders=[*self._table(name)["folders"], *new_folders],
            )

    def copy(self, source: str, target: str, holder: "Warehouse | None" = None) -> None:
        """Shallow-clone `source` from `holder` (default: this warehouse) to `target`, with its schema and layout.

        Both tables share the same immutable files, so this is a metadata-only operation.
        """
        table = (holder or self)._table(source)
        folders = (
            [holder._full_path(folder) for folder in table["folders"]]
            if holder
            else table["folders"]
        )
        self._update(target, **{**table, "folders": folders})

    def drop(self, name: str) -> None:
        """Remove a table from the manifest if it exists."""
        with self.transaction():
            self._state["tables"].pop(name, None)

    def read(self, name: str, full_scan: bool = False) -> DataFrame:
        """Read a whole table. Raises if the table requires a date filter and `full_scan` is not set."""
        if self.layout(name).require_date_filter and not full_scan:
            raise DateRangeRequired(f"{name} can only be read with a date range")
        return self._scan(name, lambda partition: True, F.lit(True))

    def read_range(self, name: str, start: date, end: date) -> DataFrame:
        """Read rows dated from `start` to `end` inclusive, pruning other partitions before file listing."""
        if start is None or end is None:
            raise DateRangeRequired(f"a range of {name} needs both a start and an end")
        layout = self.layout(name)
        first_period = start.replace(day=1) if layout.monthly else start
        date_filter = F.expr(layout.date_column or "data_date").between(start, end)
        return self._scan(
            name,
            lambda partition: str(first_period) <= _parse_period(partition) <= str(end),
            date_filter,
        )

    def read_dates(self, name: str, dates: Collection[date]) -> DataFrame:
        """Read rows for the given dates, pruning other partitions before file listing."""
        layout = self.layout(name)
        periods = {str(day.replace(day=1) if layout.monthly else day) for day in dates}
        date_filter = is_in_dates(layout.date_column or "data_date", map(str, dates))
        return self._scan(
            name, lambda partition: _parse_period(partition) in periods, date_filter
        )

    def read_touched(self, name: str, df: DataFrame) -> DataFrame:
        """Read the table partitions that the rows of `df` map to."""
        return self._read_partitions(name, self._touched_partitions(name, df))

    def writes(self, name: str) -> list[str]:
        """Return the write IDs of a table's directories, plus a fingerprint of its origin's current state."""
        return sorted(
            {
                *map(_parse_write_id, self._table(name)["folders"]),
                self._origin_state(name),
            }
        )

    def read_since(self, name: str, write_ids: Collection[str]) -> DataFrame:
        """Read the rows written or rewritten since the snapshot identified by `write_ids`."""
        seen_ids = set(write_ids)
        df = self._read_folders(
            name,
            [
                path
                for path in self._table(name)["folders"]
                if _parse_write_id(path) not in seen_ids
            ],
        )
        origin_changed = (
            self.has_origin(name) and self._origin_state(name) not in seen_ids
        )
        return df.unionByName(self._read_origin(name)) if origin_changed else df

    def append(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        fold: Transform | None = None,
        is_dealt: bool = False,
    ) -> DataFrame:
        """Append rows to a table, creating it with `layout` if needed. Return the appended rows as stored.

        For partial aggregates that are merged on read, pass `fold` to apply the same merge during compaction.
        Set `is_dealt` to skip the shuffle when the rows of each table partition are already co-located.
        """
        with self.transaction():
            self.create(name, df.schema, layout)
            new_folders = self._write(name, df, 0, is_dealt)
            self._update(name, folders=[*self._table(name)["folders"], *new_folders])
            self._merge_crowded(name, fold)
        return self._read_folders(name, new_folders)

    def append_new(
        self,
        name: str,
        df: DataFrame,
        key_columns: list[str],
        layout: Layout = UNPARTITIONED,
    ) -> DataFrame:
        """Idempotent `append`: insert only the rows whose key is not already in the table."""
        if name in self.tables:
            df = df.join(self.read_touched(name, df), key_columns, "left_anti")
        return self.append(name, df, layout)

    def announce(self, name: str, df: DataFrame) -> None:
        """Stage rows and publish them to an append-only feed once the current transaction commits."""
        folder = f"{_UNSENT_PREFIX}{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self.configure(folder, name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = UNPARTITIONED,
        is_dealt: bool = False,
    ) -> DataFrame:
        """Overwrite a table with `df`. An existing table keeps its schema and layout."""
        with self.transaction():
            if name in self.tables:
                schema, layout = self.schema(name), self.layout(name)
                self.drop(name)
                self.create(name, schema, layout)
            return self.append(name, df, layout, is_dealt=is_dealt)

    def rewrite(self, name: str, affected_df: DataFrame, transform: Transform) -> None:
        """Rewrite the partitions that `affected_df` maps to by applying `transform`. Other partitions are not read."""
        with self.transaction():
            self._rewrite_partitions(
                name, self._touched_partitions(name, affected_df), transform
            )
            self._merge_crowded(name)

    def replace_rows(
        self,
        name: str,
        keys: DataFrame,
        updates: DataFrame,
        are_keys_stored: bool = False,
    ) -> None:
        """Upsert by deleting the rows that match `keys` on all of its columns and inserting `updates`.

        Only partitions that contain a match are rewritten, so loading new keys is a plain append.
        If every key is known to exist, set `are_keys_stored` to skip the scan for matching partitions.
        """

        def upsert(existing: DataFrame) -> DataFrame:
            return existing.join(keys, keys.columns, "left_anti").unionByName(
                updates.select(existing.columns)
            )

        matched = (
            keys
            if are_keys_stored
            else self.read_touched(name, keys).join(keys, keys.columns, "left_semi")
        )
        self.rewrite(name, matched, upsert)

    def compact(self, name: str) -> None:
        """Compact each partition that spans multiple directories into one."""
        folder_counts = Counter(map(_parse_partition, self._table(name)["folders"]))
        if fragmented := {
            partition for partition, count in folder_counts.items() if count > 1
        }:
            self._rewrite_partitions(
                name,
                fragmented if self.layout(name).date_column else None,
                lambda df: df,
            )

    def _merge_crowded(
        self, name: str, fold: Transform | None = None, generation: int = 0
    ) -> None:
        folders = self._table(name)["folders"]
        candidates = [
            folder for folder in folders if _parse_generation(folder) == generation
        ]
        folder_counts = Counter(map(_parse_partition, candidates))
        if to_compact := {
            folder
            for folder in candidates
            if folder_counts[_parse_partition(folder)] >= MAX_FOLDERS_PER_PARTITION
        }:
            df = self._read_folders(name, list(to_compact))
            new_folders = self._write(name, fold(df) if fold else df, generation + 1)
            self._update(
                name,
                folders=[
                    *(folder for folder in folders if folder not in to_compact),
                    *new_folders,
                ],
            )
            self._merge_crowded(name, fold, generation + 1)

    def _rewrite_partitions(
        self, name: str, partitions: set[str] | None, transform: Transform
    ) -> None:
        transformed = transform(self._read_partitions(name, partitions))
        table = self._table(name)
        new_folders = self._write(name, transformed)
        if partitions is None:
            self._update(name, origin=None, moved=[], folders=new_folders)
        else:
            unchanged_folders = [
                folder
                for folder in table["folders"]
                if _parse_partition(folder) not in partitions
            ]
            moved_partitions = (
                sorted({*table["moved"], *partitions}) if table["origin"] else []
            )
            self._update(
                name, moved=moved_partitions, folders=[*unchanged_folders, *new_folders]
            )

    def _publish(self) -> None:
        files.write_text_atomically(
            self.spark, self._version_path(self._version + 1), json.dumps(self._state)
        )
        self._version += 1

    def _spread_news(self) -> None:
        """Update the version hint and publish staged feed files after a commit. If interrupted, the next commit retries."""
        files.write_text(self.spark, f"{self.root}/last_version", str(self._version))
        settings = self._state["settings"]
        for folder in [name for name in settings if name.startswith(_UNSENT_PREFIX)]:
            files.move_files(
                self.spark, f"{self.root}/{folder}", self.feed_folder(settings[folder])
            )
            del settings[folder]

    def _newest_version(self) -> int:
        """Find the latest version by probing forward from the version hint, or by listing if the hint is unusable."""
        version_hint = files.read_text(
            self.spark, f"{self.root}/last_version", default=""
        )
        if version_hint.isdigit() and files.exists(
            self.spark, self._version_path(version := int(version_hint))
        ):
            while files.exists(self.spark, self._version_path(version + 1)):
                version += 1
            return version
        file_names = files.list_names(self.spark, f"{self.root}/versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _table(self, name: str) -> dict:
        if name not in self._state["tables"]:
            raise LookupError(f"no table {name} in {self.root}")
        return self._state["tables"][name]

    def _update(self, name: str, **fields: Any) -> None:
        with self.transaction():
            self._state["tables"][name] = {
                **self._state["tables"].get(name, {}),
                **fields,
            }

    def _touched_partitions(self, name: str, df: DataFrame) -> set[str] | None:
        """Collect the partition names for `df`, at most one per date and bucket. None means the whole table."""
        table = self._table(name)
        layout = self.layout(name)
        if not layout.date_column or not (table["origin"] or table["folders"]):
            return None
        return {
            row[0] for row in df.selectExpr(layout.partition_sql).distinct().collect()
        }

    def _read_partitions(self, name: str, partitions: set[str] | None) -> DataFrame:
        if partitions is None:
            return self.read(name, full_scan=True)
        return self._scan(
            name,
            lambda partition: partition in partitions,
            self.layout(name).holds(partitions),
        )

    def _scan(
        self, name: str, partition_filter: Callable[[str], bool], row_filter: Column
    ) -> DataFrame:
        table = self._table(name)
        layout = self.layout(name)
        folders = [
            path
            for path in table["folders"]
            if not layout.date_column or partition_filter(_parse_partition(path))
        ]
        df = self._read_folders(name, folders)
        return (
            df.unionByName(self._read_origin(name)) if table["origin"] else df
        ).filter(row_filter)

    def _read_origin(self, name: str) -> DataFrame:
        table = self._table(name)
        origin = self.spark.read.schema(self.schema(name)).parquet(table["origin"])
        return origin.filter(~self.layout(name).holds(table["moved"]))

    def _origin_state(self, name: str) -> str:
        origin = self._table(name)["origin"]
        return f"origin of {files.get_size_bytes(self.spark, origin) if origin else 0} bytes"

    def _full_path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}" if folder.startswith("write=") else folder

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read directories with one scan per warehouse, since Spark treats `write` as another partition column."""
        schema = self.schema(name)
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        paths_by_base = groupby(
            sorted(map(self._full_path, folders)),
            lambda path: path.rpartition("/write=")[0],
        )
        with files.batched_listing(self.spark):
            scans = [
                self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
                for base, paths in paths_by_base
            ]
        return reduce(DataFrame.unionByName, scans).select(schema.names)

    def _write(
        self, name: str, df: DataFrame, generation: int = 0, is_dealt: bool = False
    ) -> list[str]:
        layout = self.layout(name)
        schema = self.schema(name)
        df = df.select(schema.names)
        if df.schema.simpleString() != schema.simpleString():
            raise TypeError(
                f"{name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        folder = f"write={name}-{uuid.uuid4().hex}{'.merged' * generation}"
        path = self._full_path(folder)
        if not layout.date_column:
            df.write.parquet(path)
            return [folder]
        partition_columns = {
            column: F.expr(expr) for column, expr in layout.folder_columns.items()
        }
        files.write_partitioned(
            df.withColumns(partition_columns),
            path,
            list(partition_columns),
            layout.cluster_by,
            is_dealt,
        )
        return [
            f"{folder}/{child}"
            for child in files.list_partition_folders(
                self.spark, path, len(partition_columns)
            )
        ]


def _parse_write_id(folder: str) -> str:
    return folder.rpartition("write=")[2].partition("/")[0]


def _parse_generation(folder: str) -> int:
    return _parse_write_id(folder).count(".merged")


def _parse_partition(folder: str) -> str:
    segments = folder.rpartition("write=")[2].split("/")[1:]
    return "/".join(segment.partition("=")[2] for segment in segments)


def _parse_period(partition: str) -> str:
    return partition.partition("/")[0]
