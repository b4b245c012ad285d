"""Apply one operator to the tables in a data directory and write its output: documents, IDs, sequences or scores."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from searchperf.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    pii,
    queries,
    token_files,
)
from searchperf.session import build_session, discarding_intermediates

Command = Callable[[DataFrame, argparse.Namespace], DataFrame]


def _pack(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    pieces = packing.split_into_pieces(
        docs, _resolve_tokenizer(options), options.end_id, options.sequence_tokens
    )
    return packing.assemble_sequences(
        packing.pack_pieces(pieces, options.sequence_tokens)
    )


def _resolve_tokenizer(options: argparse.Namespace) -> str:
    return options.tokenizer or queries.default_tokenizer()


_DOCUMENT_COMMANDS: dict[str, Command] = {
    "filter-languages": lambda docs, _: language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    ),
    "drop-copies": lambda docs, _: exact_dedup.drop_exact_duplicates(docs),
    "drop-near-copies": lambda docs, options: jaccard_join.drop_near_duplicates(
        docs, options.threshold
    ),
    "drop-repeated-lines": lambda docs, _: line_dedup.apply_keep_bitmaps(
        docs, line_dedup.keep_bitmaps(docs)
    ),
    "pseudonymize": lambda docs, _: pii.pseudonymize(
        docs, queries.surrogate_key(docs.sparkSession)
    ),
    "encode": lambda docs, options: bpe.encode_documents(
        docs, _resolve_tokenizer(options)
    ),
    "pack": _pack,
}
_DIRECTORY_COMMANDS = {
    "score-quality": queries.perplexity_quality,
    "search": queries.nearest_vectors,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a scheduler sees a non-zero exit status."""
    parser = argparse.ArgumentParser(prog="searchperf.llm", description=__doc__)
    parser.add_argument(
        "command", choices=[*_DOCUMENT_COMMANDS, "write-tokens", *_DIRECTORY_COMMANDS]
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet, and labels or embeddings",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--tokenizer",
        help="file of the tokenizers library; by default one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--end-id", type=int, default=0, help="the id that follows each document"
    )
    parser.add_argument("--sequence-tokens", type=int, default=packing.SEQUENCE_TOKENS)
    parser.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard index of near copies",
    )
    options = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    docs_path = f"{options.data}/documents.parquet"
    with discarding_intermediates(spark):
        if options.command in _DIRECTORY_COMMANDS:
            _DIRECTORY_COMMANDS[options.command](spark, options.data).write.parquet(
                options.output
            )
        elif options.command in _DOCUMENT_COMMANDS:
            _DOCUMENT_COMMANDS[options.command](
                spark.read.parquet(docs_path), options
            ).write.parquet(options.output)
        else:
            docs = spark.read.parquet(docs_path)
            token_files.write_token_files(
                docs, _resolve_tokenizer(options), options.end_id, options.output
            )


if __name__ == "__main__":
    main()
