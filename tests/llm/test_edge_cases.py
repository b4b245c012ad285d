"""Test every operator and stage on empty tables, nulls, duplicate rows, a very long text and column name collisions."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from searchperf.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    line_dedup,
    quality,
    token_files,
)
from searchperf.llm.queries import default_tokenizer
from searchperf.session import scratch_path
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

COLLIDING_COLUMN_NAMES = (
    "edit edit_ word bits row count digest hash key ids piece length group kind value spans draw bin a.b _key_hash "
    "keep_id component_id offset shard position line"
).split()


def stored_tokens(spark, docs, _):
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, default_tokenizer(), 1, path)
    return token_files.read_documents(spark, path)


STEPS = {
    **dict(STAGES),
    "exact_groups": lambda spark, docs, _: exact_dedup.find_exact_duplicates(docs),
    "near_groups": lambda spark, docs, _: jaccard_join.find_near_duplicates(docs),
    "line_dedup": lambda spark, docs, _: line_dedup.apply_keep_bitmaps(
        docs, line_dedup.keep_bitmaps(docs)
    ),
    "bpe": lambda spark, docs, _: bpe.encode_documents(
        docs, default_tokenizer(), with_decoded=True
    ),
    "token_files": stored_tokens,
    "quality": lambda spark, docs, _: quality.classify_quality(
        docs, quality.train_quality_model(docs)
    ),
}
STEPS_RETURNING_DOCUMENTS = {
    "language_id",
    "exact_dedup",
    "near_dedup",
    "pii",
    "line_dedup",
}


@pytest.mark.parametrize("name", STEPS)
def test_step_handles_edge_case_inputs(spark, documents, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "write to ann@mail.example",
        "same old text",
        "same old text",
        make_random_text(random.Random(1), 60_000),
    ]
    clean_rows = [
        (i - 3, text, None if i % 4 == 0 else "en") for i, text in enumerate(texts)
    ]
    dirty_df = documents(
        [
            *clean_rows,
            *clean_rows[::2],
            (None, "same old text", "en"),
            (clean_rows[-1][0], None, None),
        ]
    )
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("kept"))
    )
    input_dfs = [
        documents(clean_rows),
        dirty_df,
        documents([]),
        documents([(1, None, None), (None, None, None)]),
    ]
    # Deliberately corrupt these texts by appending invalid UTF-8 bytes.
    corrupt_df = documents(clean_rows[-4:-1]).withColumn(
        "text", F.concat("text", F.lit(b" \xff\xe2").cast("string"))
    )
    with ThreadPoolExecutor(len(input_dfs) + 1) as pool:
        corrupt_future = pool.submit(
            lambda: STEPS[name](spark, corrupt_df, "").collect()
        )
        clean_result, dirty_result, empty_result, null_result = pool.map(
            lambda docs: STEPS[name](spark, docs, "").toArrow(), input_dfs
        )

    assert corrupt_future.result()
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == clean_result.column_names
    )
    assert null_result["doc_id"].to_pylist() == ([] if name == "language_id" else [1])
    expected, actual = (
        sorted(map(repr, table.select(clean_result.column_names).to_pylist()))
        for table in (clean_result, dirty_result)
    )
    if name == "language_id":
        assert expected and set(actual) - set(expected) == {
            repr({"doc_id": None, "text": "same old text", "lang": "en"})
        }
    else:
        assert expected and actual == expected
    if name in STEPS_RETURNING_DOCUMENTS:
        assert dirty_result.column_names == dirty_df.columns
        assert {
            value
            for column in COLLIDING_COLUMN_NAMES
            for value in dirty_result[column].to_pylist()
        } == {"kept"}
