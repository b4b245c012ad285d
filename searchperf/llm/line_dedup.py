"""Cross-document line deduplication using built-in Spark functions.

Line hashes are range-partitioned and sorted by document and position, so that a running window starts at each line's
first occurrence. The result is a run-length encoded bitmap of the lines to keep in each document. Building it
shuffles no text, and it can be stored and applied later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.llm.documents import (
    evaluate_once,
    lower_ascii,
    get_document_texts,
    with_edited_texts,
)
from searchperf.session import materialize, shuffle_partitions

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_BYTES = 16

# A line is a hot key if it alone would fill an eighth of a partition. It appears about 32 times in the detection sample.
_HOT_LINES_PER_PARTITION = 8
_HOT_LINE_SAMPLE_HITS = 32


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return (doc_id, n_lines, n_dropped, keep_runs) per document; `keep_runs` lists (start, length) runs to keep.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing ASCII letters. A
    line of at least `min_chars` characters is kept only in the lowest-id document that contains it, including any
    repeats within that document. A null or empty text counts as one empty line. Rows with a null id are dropped, and
    duplicate ids count once. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    lines = materialize(_hash_lines(docs, min_chars), "line-hashes")
    duplicates = _find_duplicate_lines(
        lines.filter("hash IS NOT NULL").select("hash", "doc_id", "position")
    )
    end_positions = lines.filter("position = 0").select(
        "doc_id", F.col("n_lines").alias("position")
    )
    run_boundaries = (
        duplicates.unionByName(end_positions)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("position")).alias("stops"))
    )

    def build_keep_run(stop: Column, index: Column) -> Column:
        start = F.coalesce(F.get("stops", index - 1) + 1, F.lit(0))
        return F.struct(start.alias("start"), (stop - start).alias("length"))

    bitmaps = run_boundaries.select(
        "doc_id",
        F.element_at("stops", -1).cast("long").alias("n_lines"),
        (F.size("stops") - 1).cast("long").alias("n_dropped"),
        F.filter(
            F.transform("stops", build_keep_run), lambda run: run["length"] > 0
        ).alias("keep_runs"),
    )
    return materialize(bitmaps, "keep-bitmaps")


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the lines that `bitmaps` marks as dropped, preserving all columns. Null texts stay null."""

    def rebuild_text(text: Column, runs: Column) -> Column:
        def select_lines(lines: Column) -> Column:
            return F.flatten(
                F.transform(
                    runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
                )
            )

        return F.array_join(evaluate_once(F.split(text, "\n"), select_lines), "\n")

    return with_edited_texts(
        docs,
        bitmaps.filter("n_dropped > 0").select("doc_id", "keep_runs"),
        rebuild_text,
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (doc_id, n_lines, position, hash) per line. The hash is null for lines too short to deduplicate."""
    digest = F.substring(
        F.unhex(F.sha2(lower_ascii(F.col("line")), 256)), 1, _HASH_BYTES
    )
    return (
        get_document_texts(docs)
        .select("doc_id", F.split("text", "\n").alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select(
            "doc_id", "n_lines", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
        .select(
            "doc_id",
            "n_lines",
            "position",
            F.when(F.length("line") >= min_chars, digest).alias("hash"),
        )
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return (doc_id, position) for lines that also occur in a document with a lower id.

    The first document of each hot line is precomputed, so its occurrences can be spread across range partitions.
    """
    annotated = lines.join(F.broadcast(_find_hot_lines(lines)), "hash", "left")
    annotated = annotated.withColumn(
        "part", F.when(F.col("first_id").isNotNull(), F.col("doc_id"))
    )
    sorted_lines = annotated.repartitionByRange("hash", "part").sortWithinPartitions(
        "hash", "part", "doc_id", "position"
    )
    running_window = (
        Window.partitionBy("hash", "part")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_first_id = sorted_lines.withColumn(
        "first_id", F.coalesce("first_id", F.first("doc_id").over(running_window))
    )
    return with_first_id.filter("doc_id > first_id").select("doc_id", "position")


def _find_hot_lines(lines: DataFrame) -> DataFrame:
    """Return (hash, first_id) for at most a few hot lines per partition, found by sampling. `first_id` is exact."""
    max_hot_lines = _HOT_LINES_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    sample = lines.sample(
        min(1.0, max_hot_lines * _HOT_LINE_SAMPLE_HITS / max(1, lines.count())), seed=0
    )
    hot_hashes = (
        sample.groupBy("hash")
        .count()
        .filter(F.col("count") >= _HOT_LINE_SAMPLE_HITS)
        .orderBy(F.desc("count"))
        .limit(max_hot_lines)
    )
    first_doc_ids = (
        lines.join(F.broadcast(hot_hashes), "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("doc_id").alias("first_id"))
    )
    return materialize(first_doc_ids, "hot-lines")
