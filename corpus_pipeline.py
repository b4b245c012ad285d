"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its output is checkpointed as Parquet
in the shared scratch directory, so losing an executor requires recomputing at most the current stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchperf.llm import exact_dedup, jaccard_join, language_id, packing, pii
from searchperf.llm.queries import (
    default_tokenizer,
    build_packing_layout,
    surrogate_key,
)
from searchperf.session import build_session, discarding_intermediates, scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' own labels and drop documents with no confident match."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the last one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and secrets, and recompute `n_chars` if the column is present."""
    pseudonymized = pii.pseudonymize(docs, surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in stages:
        path = scratch_path(spark, name)
        with discarding_intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def write_packed_sequences(spark: SparkSession, sf_dir: str, output_path: str) -> None:
    """Run the pipeline and write the token ID sequences instead of returning the packing layout as `run` does."""
    chunks = packing.split_into_pieces(
        run(spark, sf_dir, STAGES[:-1]), default_tokenizer(), end_id=0
    )
    with discarding_intermediates(spark):
        packing.assemble_sequences(packing.pack_pieces(chunks)).write.parquet(
            output_path
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    write_packed_sequences(build_session(), options.data, options.output)
