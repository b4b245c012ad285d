"""Read and write a corpus as a single rANS-compressed stream of token ids.

    <path>/frequencies   (id, frequency): corpus-wide frequency table shared by all blocks
    <path>/blocks        whole documents sorted by doc_id, stored as an index plus encoded segments (see `rans.py`)
    <path>/shards        (shard, shard_start): stream offset of each file of blocks; written last

Parquet is the container format, so the files work on any storage Spark supports, task retries produce no
duplicates, and any number of tasks can read them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchperf.llm.batches import (
    to_binary_column,
    iter_chunks,
    flatten_binary_column,
    sizes_to_offsets,
)
from searchperf.llm.rans import (
    SEGMENT_IDS,
    RansCoder,
    CorruptSegmentError,
    normalize_frequencies,
)
from searchperf.llm.tokens import narrowest_id_type, tokenize
from searchperf.session import discarding_intermediates, materialize

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "segments": pa.list_(pa.binary()),
    }
)

# Blocks are large and already compressed. Readers load a whole row group at a time, so check its size after every row.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, path: str
) -> None:
    """Write each document's token ids, followed by `end_id`, to `path`, which must not already contain token files.

    A null or empty text is stored as just `end_id`. Rows with a null id are dropped and duplicate ids are deduplicated.
    Empty input reads back as no rows. A very long document produces a larger block, and other columns are ignored.
    """
    spark = docs.sparkSession
    id_type = narrowest_id_type(tokenizer_path, end_id)
    with discarding_intermediates(spark):
        tokens = materialize(
            tokenize(docs, tokenizer_path, end_id, id_type),
            "tokens",
            compression="zstd",
        )
        frequencies = normalize_frequencies(
            _to_dense_array(_count_ids(tokens, id_type))
        )
        used_ids = np.flatnonzero(frequencies)
        frequency_table = spark.createDataFrame(
            pa.table({"id": used_ids, "frequency": frequencies[used_ids]})
        )
        frequency_table.coalesce(1).write.parquet(f"{path}/frequencies")
        _encode_blocks(tokens, id_type, frequencies).write.options(
            **_BLOCK_OPTIONS
        ).parquet(f"{path}/blocks")

    # One row per task that wrote blocks.
    shard_sizes = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, ids) for each document, where `start` is its stream offset. Corrupt ids raise an error."""
    frequencies = _to_dense_array(spark.read.parquet(f"{path}/frequencies"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for block in _iter_rows(batches):
            ids = np.concatenate(
                [coder.decode(segment) for segment in block["segments"]]
            )
            offsets = sizes_to_offsets(block["doc_lengths"])
            if offsets[-1] != len(ids):
                raise CorruptSegmentError("a block's index doesn't match its ids")
            starts = block["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"],
                    "start": starts,
                    "ids": to_binary_column(ids, offsets),
                }
            )

    return _read_blocks_with_offsets(spark, path).mapInArrow(
        decode, "doc_id long, start long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read stream positions [start, stop) as (start, ids) chunks, decoding from the nearest checkpoints."""
    frequencies = _to_dense_array(spark.read.parquet(f"{path}/frequencies"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for row in _iter_rows(batches):
            chunk_start = max(start, row["start"])
            ids = coder.decode(row["segment"])[
                chunk_start - row["start"] : stop - row["start"]
            ]
            yield pa.record_batch({"start": [chunk_start], "ids": [ids.tobytes()]})

    return (
        _read_blocks_with_offsets(spark, path)
        .where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
        .select("start", F.posexplode("segments").alias("number", "segment"))
        .select(
            (F.col("start") + F.col("number").cast("long") * SEGMENT_IDS).alias(
                "start"
            ),
            "segment",
        )
        .where((F.col("start") < stop) & (F.col("start") + SEGMENT_IDS > start))
        .mapInArrow(decode, "start long, ids binary")
    )


def _count_ids(tokens: DataFrame, id_type: np.dtype) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts = np.bincount(
                flatten_binary_column(chunk["ids"], id_type)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    return (
        tokens.select("ids")
        .mapInArrow(count, "id long, count long")
        .groupBy("id")
        .agg(F.sum("count"))
    )


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows, at most one per vocabulary id, into a dense array indexed by id."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _encode_blocks(
    tokens: DataFrame, id_type: np.dtype, frequencies: np.ndarray
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, tokens_written = RansCoder(frequencies), 0
        for chunk in iter_chunks(batches, "ids"):
            ids, offsets = flatten_binary_column(chunk["ids"], id_type)
            block = {
                "shard": chunk["shard"][0].as_py(),
                "offset": tokens_written,
                "n_tokens": len(ids),
                "doc_ids": chunk["doc_id"].to_numpy(),
                "doc_lengths": np.diff(offsets),
                "segments": coder.encode(ids),
            }
            yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
            tokens_written += len(ids)

    sorted_docs = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(f"{path}/blocks")


def _read_blocks_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    blocks = _read_blocks(spark, path).join(
        F.broadcast(spark.read.parquet(f"{path}/shards")), "shard"
    )
    return blocks.withColumn("start", F.col("shard_start") + F.col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
