"""Helpers for testing batch and streaming jobs."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from searchperf.sources.warehouse import Warehouse


class SimulatedCrash(BaseException):
    """Simulates the process being killed, so jobs must not catch it."""


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only `columns`."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new Warehouse on the same root to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.root)


def get_input_folder_names(df: DataFrame) -> set[str]:
    """Return the parent directory names of a DataFrame's input files."""
    return {Path(path).parent.name for path in df.inputFiles()}


@contextmanager
def stopping_before_write_to(table: str) -> Iterator[None]:
    """Inject a crash just before the block writes to `table`, and assert that it is raised."""
    original_write = Warehouse._write

    def write_or_crash(warehouse: Warehouse, name: str, *args) -> list[str]:
        if name == table:
            raise SimulatedCrash
        return original_write(warehouse, name, *args)

    with mock.patch.object(Warehouse, "_write", write_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run `check` in a thread pool with the parameters of each selected test that uses the requesting fixture.

    Planning dominates small queries, so this is much faster than running serially. Returns futures keyed by test ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
