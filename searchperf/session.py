"""Spark session setup and the shared scratch directory for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run or micro-batch generates more classes than the default codegen cache holds, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)

_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)

# Maps (session id, setting name) to the original value, followed by the active overrides.
_setting_values: dict[tuple[int, str], list[str | None]] = {}
_setting_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("searchperf").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Override a SQL setting for the duration of the block. Overrides from multiple threads may overlap."""
    with _setting_lock:
        values = _setting_values.setdefault(
            (id(spark), name), [spark.conf.get(name, None)]
        )
        values.append(str(value))
        spark.conf.set(name, values[-1])
    try:
        yield
    finally:
        with _setting_lock:
            del values[values.index(str(value), 1)]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _setting_values[id(spark), name]


@contextmanager
def smaller_tasks(spark: SparkSession, divisor: int) -> Iterator[None]:
    """Temporarily divide partition sizes by `divisor`. With very narrow rows, tasks otherwise get too many rows."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for name in _TASK_SIZE_SETTINGS:
            stack.enter_context(
                temporary_setting(
                    spark, name, max(1, parse_bytes(spark.conf.get(name)) // divisor)
                )
            )
        yield


@contextmanager
def meanwhile(spark: SparkSession, work: Callable[[], object]) -> Iterator[Future]:
    """Run `work` in a background thread and wait for it on exit. Raises if either `work` or the block fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(work))
        try:
            yield future
        finally:
            future.result()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Only a local session may leave that directory unset: on a cluster, a node-local directory would be invisible
    to other nodes and lost with its node. A local session falls back to a temporary directory, deleted on Python exit.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="searchperf-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/searchperf-{context.applicationId}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `df` to the scratch directory with the given Parquet options and read it back.

    The result survives executor loss, is computed only once, and has accurate size statistics, which
    Spark uses to decide whether to broadcast it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    if (written_paths := _intermediates.get()) is not None:
        written_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created within the block."""
    written_paths: list[str] = []
    token = _intermediates.set(written_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in written_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
