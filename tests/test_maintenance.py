"""Test that maintenance jobs persist the rows they return and are idempotent."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from searchperf.jobs import maintenance
from searchperf.operators import pruning
from searchperf.operators.progress import current_state
from searchperf.schemas import FACT, PROGRESS, SITES
from searchperf.session import shuffle_partitions
from searchperf.sources.snapshot import create_table, create_shallow_clone
from searchperf.sources.warehouse import (
    BY_DATE,
    CLUSTERED,
    SITE_BUCKETS_SETTING,
    UNPARTITIONED,
)
from tests.helpers import count_rows, get_input_folder_names, reopen_warehouse
from tests.made_up import CUTOFF, DUE_DATE, RUN_TIME, make_fact, site


@pytest.fixture
def tables(spark, awkward_dir):
    return create_shallow_clone(
        spark, awkward_dir, "search_fact", "progress_log", "progress_v2"
    )


def test_keep_latest_handles_edge_cases(frame):
    old = CUTOFF - timedelta(seconds=1)
    older = CUTOFF - timedelta(hours=1)
    retained = [
        (1, DUE_DATE, 4, False, old),
        (1, DUE_DATE, None, None, old),
        (1, DUE_DATE, 0, False, CUTOFF),
        (1, None, 0, True, None),
        (2, DUE_DATE, 2, False, older),
    ]
    pruned = [
        (1, DUE_DATE, 3, True, older),
        (1, None, 9, True, old),
        (2, DUE_DATE, 0, True, old),
    ]
    assert count_rows(
        pruning.keep_latest(frame((retained + pruned) * 2, PROGRESS), CUTOFF)
    ) == dict.fromkeys(retained, 2)


@pytest.mark.parametrize("rule", pruning.RULES)
def test_prune_progress_is_idempotent(tables, rule):
    log_before = count_rows(tables.read("progress_log"))
    log_after = count_rows(
        maintenance.prune_progress(tables, RUN_TIME, pruning.RULES[rule])
    )
    maintenance.prune_progress(tables, RUN_TIME, pruning.RULES[rule])
    assert (
        count_rows(reopen_warehouse(tables).read("progress_log"))
        == log_after
        < log_before
    )


def test_keep_state_preserves_current_state(tables):
    state_before = count_rows(current_state(tables.read("progress_log")))
    assert (
        count_rows(
            current_state(
                maintenance.prune_progress(tables, RUN_TIME, pruning.keep_state)
            )
        )
        == state_before
    )


def test_upsert_progress_is_idempotent(tables):
    merged_rows = count_rows(maintenance.upsert_progress(tables), *PROGRESS.names)
    assert ("inserted",) not in count_rows(
        maintenance.upsert_progress(tables), "action"
    )
    assert count_rows(tables.read("progress_v2")) == merged_rows


def test_deduplicated_table_is_partitioned_by_date_and_keeps_fact_schema(tables):
    distinct_rows = count_rows(maintenance.deduplicate_facts(tables), *FACT.names)
    assert count_rows(tables.read("search_fact")) == distinct_rows
    assert all(
        name.startswith("data_date=")
        for name in get_input_folder_names(tables.read("search_fact"))
    )
    assert count_rows(maintenance.deduplicate_facts(tables), "copies") == {
        (1,): distinct_rows.total()
    }


@pytest.mark.parametrize(
    "layout, rows_per_task",
    [(BY_DATE, 99), (BY_DATE, 2), (CLUSTERED, 99), (UNPARTITIONED, 99)],
)
def test_removes_duplicates_with_nulls_in_every_layout(
    warehouse, frame, monkeypatch, layout, rows_per_task
):
    monkeypatch.setattr(maintenance, "ROWS_PER_TASK", rows_per_task)
    row_counts = {
        make_fact(): 1,
        make_fact(clicks=2): 1,
        make_fact(None): 2,
        make_fact(""): 1,
        (1, *[None] * 7): 3,
        make_fact(site_id=None): 3,
    }
    retried_rows = [
        (*make_fact(site_id=2)[:-1], timestamp)
        for timestamp in (RUN_TIME, None, CUTOFF)
    ]
    warehouse.configure(SITE_BUCKETS_SETTING, 2)
    warehouse.append(
        "search_fact",
        frame([*Counter(row_counts).elements(), *retried_rows], FACT),
        layout,
    )
    row_counts[make_fact(site_id=2)] = 3
    assert count_rows(maintenance.deduplicate_facts(warehouse)) == {
        (*row, count): 1 for row, count in row_counts.items()
    }
    assert count_rows(reopen_warehouse(warehouse).read("search_fact")) == dict.fromkeys(
        row_counts, 1
    )


def test_deduplication_and_date_partitioning_share_one_shuffle(tables):
    with (
        mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as parquet_spy,
        mock.patch.object(
            DataFrameWriter, "save", autospec=True, side_effect=DataFrameWriter.save
        ) as save_spy,
    ):
        result_df = maintenance.deduplicate_facts(tables)
    written_dfs = [
        call.args[0]._df
        for call in parquet_spy.call_args_list + save_spy.call_args_list
    ]
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, result_df]
    )
    assert len(re.findall(r"\bExchange ", plans)) == 1
    file_counts = Counter(
        Path(path).parent for path in tables.read("search_fact").inputFiles()
    )
    assert file_counts.total() < len(file_counts) + 2 * shuffle_partitions(tables.spark)


def test_consolidation_quarantines_exactly_the_null_key_rows(tables):
    null_key_rows = {
        row: count
        for row, count in count_rows(tables.read("search_fact")).items()
        if None in row[1:4]
    }
    maintenance.consolidate_facts(tables)
    maintenance.consolidate_facts(tables)
    assert count_rows(tables.read(maintenance.QUARANTINED_FACTS)) == null_key_rows


def test_set_sites_preserves_existing_values_and_applies_defaults(warehouse, frame):
    create_table(warehouse, "sites")
    maintenance.set_sites(warehouse, frame([site(1)], SITES))
    updates = [
        (1, None, None, 9, *[None] * 4),
        (2, "https://new.example/", *[None] * 6),
    ]
    expected = {
        site(1, batch_size=9): 1,
        (2, "https://new.example/", None, 25_000, 200, True, 365, 3): 1,
    }
    assert (
        count_rows(maintenance.set_sites(warehouse, frame(updates, SITES))) == expected
    )

    for invalid_rows in (
        [site(3, batch_size=0)],
        [site(3), site(3)],
        [(3, *[None] * 7)],
    ):
        with pytest.raises(ValueError, match="site 3"):
            maintenance.set_sites(warehouse, frame(invalid_rows, SITES))
    assert count_rows(warehouse.read("sites")) == expected
