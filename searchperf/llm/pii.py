"""Pseudonymization of PII with surrogate values, using built-in Spark functions.

Each entity maps to one surrogate across the corpus, so references to the same person, address or account stay
consistent. Surrogates are unique per entity and never equal a value found in the corpus. Known given names are the
exception to the latter: they are permuted among themselves.

Anyone with the key can test guesses of the original values, and the key appears in Spark query plans and event logs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.llm import surrogates
from searchperf.llm.documents import (
    evaluate_once,
    get_document_texts,
    with_edited_texts,
)
from searchperf.llm.entities import ALL_GIVEN_NAMES, find_mentions
from searchperf.operators.membership import split_by_bloom_filter
from searchperf.session import discarding_intermediates, materialize, scratch_path

_MAX_ATTEMPTS = 64


def find_replacements(docs: DataFrame, key: bytes) -> DataFrame:
    """Return (doc_id, spans) for documents containing PII. Intermediate data with original values is deleted.

    `spans` is a sorted array of (start, end, kind, surrogate) with UTF-8 byte offsets. Null and empty texts have no
    spans. Rows with a null id are dropped and duplicate ids are deduplicated. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(docs.sparkSession, "replacements")
    span = F.struct(
        "start",
        (F.col("start") + F.octet_length("mention")).alias("end"),
        "kind",
        surrogates.apply_mention_format(
            F.col("mention"), F.col("kind"), F.col("surrogate")
        ).alias("surrogate"),
    )
    with discarding_intermediates(spark):
        mentions = materialize(find_mentions(get_document_texts(docs)), "mentions")
        replacements = mentions.join(
            assign_surrogates(mentions, key), ["kind", "value"]
        )
        replacements.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        ).write.parquet(path)
    return spark.read.parquet(path)


def apply_replacements(docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace the spans from `find_replacements` in each document, preserving all columns. Null texts stay null."""

    def replace_spans(text: Column, spans: Column) -> Column:
        def splice_bytes(text_bytes: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
                return F.concat(
                    text_bytes.substr(start + 1, span["start"] - start).cast("string"),
                    span["surrogate"],
                )

            suffix = F.substr(text_bytes, F.element_at(spans, -1)["end"] + 1).cast(
                "string"
            )
            return F.concat_ws("", F.transform(spans, build_segment), suffix)

        return evaluate_once(text.cast("binary"), splice_bytes)

    return with_edited_texts(docs, replacements, replace_spans)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in each document with surrogates, preserving all columns."""
    return apply_replacements(docs, find_replacements(docs, key))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return (kind, value, surrogate) for each distinct (kind, value).

    Each attempt generates a candidate for every unassigned entity. A candidate is rejected if it collides with a
    corpus value or an accepted surrogate. When candidates collide, the entity with the smallest value takes priority.
    """
    pending = materialize(mentions.select("kind", "value").distinct(), "entities")
    used_values = pending.select(F.col("value").alias("surrogate"))
    accepted = []
    candidate = surrogates.generate_surrogate(
        F.col("kind"), F.col("value"), F.col("attempt"), key
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(F.asc_nulls_first("value"), "kind")
        )
        == 1
    )
    is_reserved = F.col("surrogate").isin([name.lower() for name in ALL_GIVEN_NAMES])
    is_free = (F.col("kind") == "given_name") | (is_first & ~is_reserved)
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt)).select(
            "kind", "value", candidate.alias("surrogate")
        )
        # Retries have few candidates, so a Bloom filter avoids reshuffling most of the used values.
        conflicts = (
            split_by_bloom_filter(used_values, candidates.select("surrogate"))[0]
            if attempt
            else used_values
        )
        flagged = candidates.unionByName(
            conflicts, allowMissingColumns=True
        ).withColumn("is_free", is_free)
        results = materialize(flagged.filter("kind IS NOT NULL"), "surrogates")
        accepted.append(results.filter("is_free").drop("is_free"))
        pending = results.filter("NOT is_free")
        used_values = used_values.union(accepted[-1].select("surrogate"))
        if pending.isEmpty():
            return reduce(DataFrame.union, accepted)
    raise ValueError(
        "the corpus holds so many values of one format that no different surrogates are left"
    )
