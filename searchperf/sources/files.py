"""Utilities for directories and small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchperf.session import resolve_hadoop_path, temporary_setting

_STREAM_BYTES_PER_CORE = 512 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_partition_folders(spark: SparkSession, path: str, depth: int) -> list[str]:
    """List the leaf partition directories, relative to `path`."""
    names = [name for name in list_names(spark, path) if "=" in name]
    if depth == 1:
        return names
    return [
        f"{name}/{child}"
        for name in names
        for child in list_partition_folders(spark, f"{path}/{name}", depth - 1)
    ]


def read_text(spark: SparkSession, path: str, default: str | None = None) -> str:
    """Read a small text file. If `default` is given, return it when the file is missing or unreadable."""
    file_system, source = resolve_hadoop_path(spark, path)
    if default is not None and not file_system.exists(source):
        return default
    try:
        stream = file_system.open(source)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
    except Py4JJavaError:
        if default is None:
            raise
        return default


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The write is not atomic, so readers may see partial content."""
    file_system, target = resolve_hadoop_path(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. The path must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    _rename(spark, temp_path, path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files of a Spark write to another directory. Safe to retry after an interruption."""
    make_folder(spark, target)
    for name in list_names(spark, source):
        if name.startswith("part-"):
            _rename(spark, f"{source}/{name}", f"{target}/{name}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str] = (),
    is_dealt: bool = False,
    **options: str,
) -> None:
    """Write rows partitioned by `partition_by`; a partition's files hold sorted, disjoint ranges of `cluster_by`.

    A small partition gets one file, and a large one is split across as many tasks as it needs. Set `is_dealt` to
    skip the shuffle when the rows are already distributed this way.
    """
    # Range-partition on the partition key's hash, or one task would open the files of many consecutive small dates.
    range_keys = [F.xxhash64(*partition_by), *cluster_by]
    repartitioned = (
        rows.repartitionByRange(*range_keys)
        if cluster_by
        else rows.hint("rebalance", *partition_by)
    )
    sorted_rows = (rows if is_dealt else repartitioned).sortWithinPartitions(
        *partition_by, *cluster_by
    )
    # Opening files dominates a small write over many dates, so it must not be coalesced into a single task.
    with temporary_setting(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1k",
    ):
        sorted_rows.write.partitionBy(*partition_by).save(
            path, **{"format": "parquet", **options}
        )


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return temporary_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def batch_limit_options(spark: SparkSession) -> dict[str, int]:
    """Return file stream options that split a backlog into micro-batches sized for the cluster."""
    return {
        "maxBytesPerTrigger": _STREAM_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }
