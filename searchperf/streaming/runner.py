"""Apply a merge function to each micro-batch of a stream with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from searchperf.session import discarding_intermediates
from searchperf.sources.warehouse import Warehouse

MergeFunction = Callable[[Warehouse, DataFrame], object]


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges a batch every `trigger_interval` (e.g. "1 minute"), or uses `availableNow` if unset.

    The batch ID is committed in the same transaction as the table changes, so a batch that Spark replays
    after a restart is detected and skipped. The checkpoint is stored inside the warehouse because the two are
    only valid together.
    """
    last_batch_key = f"last_batch.{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.setting(last_batch_key, -1):
            with discarding_intermediates(warehouse.spark), warehouse.transaction():
                merge_fn(warehouse, batch)
                warehouse.configure(last_batch_key, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/streams/{name}")


def run_available_now(
    warehouse: Warehouse, name: str, stream: DataFrame, merge_fn: MergeFunction
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(warehouse, name, stream, merge_fn).awaitTermination()
