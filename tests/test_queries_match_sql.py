"""Compare each query with its plain SQL equivalent, if any, on sample, edge-case, blank and empty tables."""

import pytest

from searchperf.catalogue import get_named_queries
from searchperf.plain_sql import get_plain_sql
from tests.comparison import assert_matches_sql
from tests.helpers import run_concurrently

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, blank_dir, empty_dir):
    input_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "blank": blank_dir,
        "empty": empty_dir,
    }

    def compare_with_sql(name: str, tables: str) -> int:
        query = QUERIES[name]
        return assert_matches_sql(
            query(spark.newSession(), input_dirs[tables]),
            get_plain_sql(query),
            input_dirs[tables],
        )

    return run_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("tables", ["sample", "awkward", "blank", "empty"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_plain_sql(query)]
)
def test_query_matches_plain_sql(request, comparisons, name, tables):
    row_count = comparisons[request.node.nodeid].result()
    assert row_count > 0 or tables in ("blank", "empty")
