"""Test the named queries against their plain SQL equivalents, and the behavior of each pipeline stage."""

import random

import duckdb
import pytest

import corpus_pipeline
from searchperf.llm import queries
from searchperf.llm.__main__ import main
from searchperf.plain_sql import get_plain_sql
from tests.helpers import count_rows
from tests.llm.texts import make_random_text


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
    ],
)
def test_query_matches_plain_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_plain_sql(query))
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.deduplicated_lines, queries.pseudonymized_texts],
)
def test_query_runs_without_python_workers(spark, sample_dir, query, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    assert len(query(spark, sample_dir).collect()) == 1000


def test_pipeline_applies_every_stage(spark, documents, tmp_path):
    rng = random.Random(2)
    duplicate_text, near_duplicate_text, pii_text = (
        make_random_text(rng, 200) for _ in range(3)
    )
    texts = {
        1: "1234 !!",
        2: duplicate_text,
        3: duplicate_text.upper(),
        4: near_duplicate_text,
        5: near_duplicate_text + " more",
        6: f"{pii_text} jo@x.example",
    }
    documents(texts).selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs, doc_ids_per_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        assert (docs := spark.read.parquet(f"{tmp_path}/{name}")).columns == [
            "doc_id",
            "text",
            "lang",
            "n_chars",
        ]
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_per_stage == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 4, 6], [3, 4, 6]]
    assert {row.doc_id for row in docs.collect() if row.text != texts[row.doc_id]} == {
        6
    }
    assert count_rows(corpus_pipeline.run(spark, str(tmp_path))) == count_rows(
        queries.build_packing_layout(docs)
    )


def test_chained_cli_commands_match_pipeline_output(spark, documents, tmp_path):
    documents({1: "the same text", 2: "The same text", 3: "another one"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "drop-copies",
            f"--data={tmp_path}",
            f"--output={tmp_path}/kept/documents.parquet",
        ]
    )
    main(["pack", f"--data={tmp_path}/kept", f"--output={tmp_path}/by_commands"])
    corpus_pipeline.write_packed_sequences(
        spark, str(tmp_path), f"{tmp_path}/by_pipeline"
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/by_commands").collect()
    assert sequence.doc_ids == [2, 3] and spark.read.parquet(
        f"{tmp_path}/by_pipeline"
    ).collect() == [sequence]
