"""Maintenance jobs: update site settings, prune and merge progress tables, and clean up the fact table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.operators.facts import consolidated, without_copies
from searchperf.operators.groups import ROWS_PER_TASK, split_by_group_size
from searchperf.operators.pages import has_required_keys
from searchperf.operators.progress import last_written, upsert_by_date
from searchperf.operators.pruning import RETENTION, PruningRule, keep_latest
from searchperf.schemas import FACT_KEY, SITE_DEFAULTS, SITES
from searchperf.session import materialize, shuffle_partitions
from searchperf.sources.warehouse import (
    BY_DATE,
    SITE_BUCKETS_SETTING,
    Layout,
    Warehouse,
)

CONSOLIDATED_FACTS = "consolidated_facts"
QUARANTINED_FACTS = "quarantined_facts"


def set_sites(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert sites. A null setting falls back to its existing value, then to the default."""
    old = warehouse.read("sites").alias("old")
    new = updates.alias("new")
    settings = [
        F.coalesce(f"new.{name}", f"old.{name}", F.lit(SITE_DEFAULTS.get(name))).alias(
            name
        )
        for name in SITES.names[1:]
    ]
    min_setting = F.least(
        "batch_size", "daily_api_limit", "initial_fetch_days", "daily_fetch_days"
    )
    is_valid = (
        F.col("site_id").isNotNull()
        & F.col("site_url").isNotNull()
        & (min_setting >= 1)
    )
    with warehouse.transaction():
        sites = warehouse.replace(
            "sites", old.join(new, "site_id", "full").select("site_id", *settings)
        )
        site_validity = sites.groupBy("site_id").agg(
            (F.bool_and(is_valid) & (F.count("*") == 1)).alias("is_valid")
        )
        if invalid := site_validity.filter(~F.col("is_valid")).first():
            raise ValueError(
                f"site {invalid.site_id} needs exactly one row, with a url and numbers of at least 1"
            )
    return sites


def prune_progress(
    warehouse: Warehouse,
    run_time: datetime,
    rule: PruningRule = keep_latest,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Overwrite the progress log with the rows retained by `rule`, and return them."""
    name = warehouse.progress_table
    return warehouse.replace(name, rule(warehouse.read(name), run_time - retention))


def upsert_progress(warehouse: Warehouse, target: str = "progress_v2") -> DataFrame:
    """Upsert each site-day's latest log row into `target`. Returns the target's rows, each with its merge action."""
    merged = upsert_by_date(
        warehouse.read(target), last_written(warehouse.read(warehouse.progress_table))
    )
    warehouse.replace(target, merged)
    return merged


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Remove duplicates appended by retries and restarts. Returns the remaining rows with their occurrence counts."""
    facts = warehouse.read(warehouse.fact_table, full_scan=True)
    layout = warehouse.layout(warehouse.fact_table)
    # A clustered write needs its own range partitioning, and an unpartitioned write has no shuffle to eliminate.
    prepartition = bool(layout.date_column) and not layout.cluster_by
    deduped = materialize(
        (
            _repartition_and_deduplicate(facts, layout)
            if prepartition
            else without_copies(facts)
        ),
        "distinct",
    )
    warehouse.replace(warehouse.fact_table, deduped, is_dealt=prepartition)
    return deduped


def _repartition_and_deduplicate(facts: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate and co-locate each partition's rows. Duplicates share a partition, so one shuffle does both."""
    facts = facts.withColumn(
        "partition", F.xxhash64(*map(F.expr, layout.folder_columns.values()))
    )
    # Partial and final aggregation run in the same task, so give each task half the usual number of rows.
    num_partitions = 2 * shuffle_partitions(facts.sparkSession)
    range_keys = ["partition", *FACT_KEY]
    small_groups, large_groups = split_by_group_size(
        facts, ["partition", "site_id"], ROWS_PER_TASK
    )
    deduped = without_copies(
        small_groups.repartitionByRange(num_partitions, *range_keys), "partition"
    )
    if large_groups is not None:
        # Skewed site-days may have more duplicates of a row than fit in one task, so deduplicate before repartitioning.
        deduped = deduped.unionByName(
            without_copies(large_groups, "partition").repartitionByRange(*range_keys)
        )
    return deduped.drop("partition")


def consolidate_facts(
    warehouse: Warehouse, target: str = CONSOLIDATED_FACTS
) -> DataFrame:
    """Write the facts aggregated to one row per site-day, URL and query. Rows missing a key are quarantined.

    The result goes to a separate table because averaging the per-page averages is irreversible.
    """
    facts = warehouse.read(warehouse.fact_table, full_scan=True)
    has_key = has_required_keys() & F.col("data_date").isNotNull()
    with warehouse.transaction():
        warehouse.replace(QUARANTINED_FACTS, facts.filter(~has_key))
        return warehouse.replace(target, consolidated(facts.filter(has_key)), BY_DATE)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the many small folders created by appends, without changing any rows."""
    for name in warehouse.tables:
        warehouse.compact(name)


def set_site_buckets(warehouse: Warehouse, buckets: int) -> None:
    """Rewrite partitioned tables with a new number of site buckets per date, without changing any rows."""
    if buckets < 1:
        raise ValueError("a warehouse needs at least one bucket")
    with warehouse.transaction():
        warehouse.configure(SITE_BUCKETS_SETTING, buckets)
        for name in warehouse.tables:
            layout = warehouse.layout(name)
            if (
                layout.date_column
                and layout.site_buckets != buckets
                and "site_id" in warehouse.schema(name).names
            ):
                warehouse.replace(name, warehouse.read(name, full_scan=True))
