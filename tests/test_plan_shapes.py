"""Tests for physical plan properties that affect performance at scale but not query results."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partialmethod

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from searchperf.catalogue import get_named_queries
from searchperf.jobs import load
from tests.made_up import DUE_DATE

QUERIES = get_named_queries()


def explained(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plan_of(spark, awkward_dir, monkeypatch):
    """Provide a function that runs queries and returns the plans of their results and intermediate writes."""
    write_plans = []

    def explain_and_write(
        writer: DataFrameWriter, original_write, *args, **kwargs
    ) -> None:
        write_plans.append(explained(writer._df))
        original_write(writer, *args, **kwargs)

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            partialmethod(explain_and_write, getattr(DataFrameWriter, method)),
        )

    def run_query(name: str, auto_broadcast: bool, **kwargs) -> DataFrame:
        session = spark.newSession()
        if not auto_broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return QUERIES[name](session, awkward_dir, **kwargs)

    def explain(*names: str, auto_broadcast: bool = True, **kwargs) -> str:
        with ThreadPoolExecutor(6) as pool:
            results = list(
                pool.map(lambda name: run_query(name, auto_broadcast, **kwargs), names)
            )
        return "\n".join([*write_plans, *map(explained, results)])

    return explain


def test_plans_have_no_keyless_joins_or_row_wise_python_udfs(plan_of):
    assert (
        re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            plan_of(*QUERIES),
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "aggregate_daily",
        "aggregate_by_dimension",
        "latest_progress",
        "fact_quality_profile",
    ],
)
def test_core_aggregates_use_partial_aggregation_and_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "partial_" in plan
    )


@pytest.mark.parametrize("name", ["page_chain", "quota_plan"])
def test_page_selection_prunes_nested_keys_column(plan_of, name):
    schemas = "".join(re.findall("ReadSchema: .*", plan_of(name)))
    assert "response" in schemas and "keys" not in schemas


@pytest.mark.parametrize("name", ["api_retry_outcomes", "api_quota_usage"])
def test_api_call_audits_prune_body_columns(plan_of, name):
    assert "body" not in plan_of(name)


@pytest.mark.parametrize("name", ["recent_progress", "top_queries"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_period_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(data_date,2023-12-15\)",
        plan_of("period_comparison"),
    )


@pytest.mark.parametrize(
    "name", ["date_health", "fetch_vs_saved", "audit_chosen_dates"]
)
def test_single_date_audit_pushes_filter_down_to_every_dated_table(plan_of, name):
    plan = plan_of(name, dates=[DUE_DATE])
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*(?:record_position|query|response)", plan
    )
    assert pushed_filters and all(
        "EqualTo(data_date,2024-02-08)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["scheduled_run", "resume_load", "append_page_aggregates"]
)
def test_load_explodes_records_once_and_filters_pages_before_shuffle(plan_of, name):
    (plan,) = [
        plan
        for plan in plan_of(name, auto_broadcast=False).split("== Physical Plan ==")
        if "keys:array" in plan
    ]
    assert plan.count("posexplode(") == plan.count("keys:array") == 1
    assert re.search(r"Exchange \(\d+\)\n[ :]+\+- BroadcastHashJoin LeftSemi", plan)


def test_upsert_scans_source_and_target_once(plan_of):
    (plan,) = [
        plan
        for plan in plan_of("fact_upsert").split("== Physical Plan ==")
        if "inserted" in plan
    ]
    assert len(re.findall("ReadSchema: .*query", plan)) == 2


def test_upsert_avoids_window_when_stored_site_day_is_large(plan_of, monkeypatch):
    monkeypatch.setattr(load, "ROWS_PER_TASK", 1)
    (plan,) = [
        plan
        for plan in plan_of("fact_upsert").split("== Physical Plan ==")
        if "inserted" in plan
    ]
    assert "Window" not in plan


def test_cleanup_preview_scans_log_once(plan_of):
    assert plan_of("cleanup_preview").count("ReadSchema") == 1


def test_page_overlap_detection_prunes_string_columns(plan_of):
    plans = plan_of("overlapping_pages").split("== Physical Plan ==")
    schemas = re.findall(
        "ReadSchema: .*", "".join(plan for plan in plans if "remaining" in plan)
    )
    assert schemas and not any("string" in schema for schema in schemas)


def test_topic_clustering_uses_no_python_udfs(plan_of):
    assert not re.search("Arrow|Python|Pandas", plan_of("topic_clusters"))
