"""Fixtures for the corpus operator tests. All texts in these tests are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import settings

from searchperf.llm.queries import default_tokenizer

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def documents(spark):
    """A factory that creates a multi-partition DataFrame from {doc_id: text} or (doc_id, text[, lang]) rows."""

    def make_documents(rows):
        rows = [
            (*row, "en")[:3]
            for row in (rows.items() if isinstance(rows, dict) else rows)
        ]
        schema = pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return spark.createDataFrame(table).repartition(3)

    return make_documents


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer()
