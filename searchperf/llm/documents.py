"""Shared conventions and helpers for document DataFrames.

A document is a row with a `doc_id` and a `text`. Operators that work across documents drop rows with a null id and
deduplicate by id, keeping the row with the greatest text. They select the columns they need up front, so other
columns cannot cause name collisions.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.operators.groups import join_per_group, split_by_group_size
from searchperf.operators.membership import bloom_filter_join, split_by_bloom_filter
from searchperf.session import materialize

UNDETERMINED_LANGUAGE = "und"


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_column` value for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    unique, duplicates = split_by_group_size(
        df.filter(F.col(id_column).isNotNull()), [id_column], 1
    )
    if duplicates is None:
        return unique
    deduplicated = duplicates.groupBy(id_column).agg(
        F.max_by(F.struct("*"), F.struct(order_column)).alias("row")
    )
    return unique.unionByName(deduplicated.select("row.*"))


def get_document_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one (doc_id, text) row per document, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), text, *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in `excluded`, preserving all columns. Few documents are shuffled."""
    excluded = materialize(excluded.select("doc_id"), "dropped-ids")
    return _select_columns(
        bloom_filter_join(deduplicate_by_id(docs), excluded, ["doc_id"], "left_anti"),
        docs.columns,
    )


def with_edited_texts(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace `text` with `edit_fn(text, edit)` for documents that have a (doc_id, edit) row in `edits`.

    All document columns are preserved. Extra columns in `edits` are appended, replacing any with the same name, and
    are null for unedited documents.
    """
    edit_col = "edit"
    while edit_col in map(str.lower, docs.columns):
        edit_col += "_"
    docs = docs.drop(*edits.columns[2:])
    candidates, unedited = split_by_bloom_filter(
        deduplicate_by_id(docs), edits.select("doc_id")
    )
    # Edits grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    edits = edits.toDF("doc_id", edit_col, *edits.columns[2:]).hint("shuffle_hash")
    joined = candidates.join(edits, "doc_id", "left").unionByName(
        unedited, allowMissingColumns=True
    )
    text = F.when(F.isnull(edit_col), F.col("text")).otherwise(
        edit_fn(F.make_valid_utf8("text"), F.col(edit_col))
    )
    return _select_columns(
        joined.withColumn("text", text), [*docs.columns, *edits.columns[2:]]
    )


def _select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(["`" + name.replace("`", "``") + "`" for name in columns])


def sample_per_language(
    docs: DataFrame, max_documents: int, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Sample up to `max_documents` distinct texts per non-null `lang` and return (lang, text).

    Only texts containing a letter are eligible. Those with the smallest hashes are selected, so the sample is
    independent of ids, duplicates and row order. If given, `doc_ids` restricts sampling to those documents. Only the
    sampled texts are shuffled.
    """
    valid = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    valid = valid.select(
        "doc_id",
        "lang",
        "text",
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"),
    )
    eligible = (
        valid
        if doc_ids is None
        else materialize(valid.drop("text"), "draws").join(
            doc_ids, "doc_id", "left_semi"
        )
    )
    hashes = materialize(eligible.select("lang", "draw").distinct(), "draws")
    # Hashes are uniformly distributed, so the smallest fall in a predictable range and only that range needs sorting.
    candidates = join_per_group(
        hashes, hashes.groupBy("lang").count(), ["lang"]
    ).filter(F.col("draw") / 2.0**63 * F.col("count") <= 2 * max_documents + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= max_documents)
        .select("lang", "draw")
    )
    texts = bloom_filter_join(
        valid, materialize(sampled, "sample"), ["lang", "draw"], "left_semi"
    )
    return texts.select("lang", F.make_valid_utf8("text").alias("text")).distinct()


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A-Z, with a fast path for all-ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, preventing Spark from re-evaluating `value` for each reference or array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
