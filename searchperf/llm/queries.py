"""Named queries that run each operator with its default settings on the tables in a data directory.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and `embeddings` (vec_id,
embedding). Large outputs are reported as digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchperf.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    pii,
    quality,
    token_files,
)
from searchperf.llm.tokens import ID_TYPE
from searchperf.llm.vector_search import quantize, top_k
from searchperf.session import scratch_path

SURROGATE_KEY_SETTING = "spark.searchperf.surrogates.secret"

# Makes trial runs reproducible. This key is public, so use a secret key for any data shared externally.
_TRIAL_KEY = "searchperf trial key"


def default_tokenizer() -> str:
    """Return the path of the BPE vocabulary with end-of-word markers in TOKENIZER_DIR."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the HMAC key for surrogate generation from the session config, falling back to the trial key."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY).encode()


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.filter(~is_held_out))
    language = language_id.predict_language(F.col("text"), model)
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_layout(_read(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece with its token id checksum and sequence position, using 0 as the end token id."""
    pieces = packing.split_into_pieces(docs, default_tokenizer(), end_id=0)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    duplicates = exact_dedup.find_exact_duplicates(_read(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates, and the replacement count."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    replacements = pii.find_replacements(docs, surrogate_key(spark))
    replacements_with_counts = replacements.withColumn(
        "n_replaced", F.size("spans").cast("long")
    )
    return pii.apply_replacements(docs, replacements_with_counts).fillna(
        {"n_replaced": 0}
    )


def build_token_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files in the scratch directory, then read back an index of its documents."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(
        _read(spark, data_dir, "documents"), default_tokenizer(), end_id=1, path=path
    )
    stored_docs = token_files.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", _token_count(), F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return each document's line counts and remaining text digest."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    bitmaps = line_dedup.keep_bitmaps(docs)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    text_digests = line_dedup.apply_keep_bitmaps(docs, bitmaps).select("doc_id", digest)
    return bitmaps.select("doc_id", "n_lines", "n_dropped").join(text_digests, "doc_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digests of each document's token ids and decoded text."""
    encoded = bpe.encode_documents(
        _read(spark, data_dir, "documents"), default_tokenizer(), with_decoded=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", _token_count(), *digests)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard_join.find_near_duplicates(_read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors among all vectors for each vector whose id is a multiple of 100."""
    vectors = quantize(_read(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by perplexity under a model trained on documents labeled high-quality and not toxic."""
    docs = _read(spark, data_dir, "documents")
    trusted = _read(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return quality.classify_quality(docs, quality.train_quality_model(docs, trusted))


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _token_count() -> Column:
    return (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
