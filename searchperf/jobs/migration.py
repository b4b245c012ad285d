"""Jobs that migrate the fact table and progress log to new layouts, verify the new tables and swap them in."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.clock import as_utc
from searchperf.functions.measures import (
    zero_if_null,
    total,
    sum_columns,
    fill_nulls_with_zero,
)
from searchperf.operators.facts import (
    reconcile_tables,
    compute_daily_totals,
    watermarks,
)
from searchperf.operators.pages import prune_to_dates
from searchperf.operators.progress import filter_dated_rows, has_records, migrated_state
from searchperf.schemas import SITE_DAY
from searchperf.session import materialize
from searchperf.sources.snapshot import last_written_setting
from searchperf.sources.warehouse import (
    BY_DATE,
    DATE_FILTER_REQUIRED,
    UNPARTITIONED,
    Warehouse,
)

logger = logging.getLogger(__name__)

FACTS = "search_fact"
MIGRATED_FACTS = "search_fact_v2"
PROGRESS_LOG = "progress_log"
MIGRATED_PROGRESS = "progress_v2"
REBUILT_PROGRESS = "progress_rebuilt"

MIGRATED_LAYOUT = DATE_FILTER_REQUIRED

# Setting that records which fact table the most recent load wrote to.
LAST_LOADED_SETTING = "last_loaded_table"

# Default watermark for a site that has no rows in the target yet.
NO_WATERMARK = date(1900, 1, 1)


class VerificationError(RuntimeError):
    """A rebuilt or repaired table does not match its source, so it was not committed."""


def _watermark() -> Column:
    return F.coalesce("watermark", F.lit(NO_WATERMARK))


def migrate_facts(
    warehouse: Warehouse, source: str = FACTS, target: str = MIGRATED_FACTS
) -> DataFrame:
    """Copy facts that have a date to a partitioned, clustered table and make it the active fact table.

    If the target exists, only rows after each site's watermark (its latest date in the target) are appended;
    `repair_facts` handles earlier dates. Subsequent runs read only source rows written since the previous run,
    and scan the target only from the earliest date in those rows. Returns the appended rows.
    """
    checkpoint_key = f"migrated_writes.{source}.{target}"
    checkpoint = (
        warehouse.setting(checkpoint_key) if target in warehouse.tables else None
    )
    df = filter_dated_rows(
        warehouse.read(source, full_scan=True)
        if checkpoint is None
        else warehouse.read_since(source, checkpoint)
    )
    if target in warehouse.tables and (
        min_date := df.agg(F.min("data_date")).first()[0]
    ):
        site_watermarks = materialize(
            watermarks(warehouse.read_range(target, min_date, date.max)), "watermarks"
        )
        df = df.join(site_watermarks, "site_id", "left").filter(
            F.col("data_date") > _watermark()
        )
    with warehouse.transaction():
        appended = warehouse.append(target, df, MIGRATED_LAYOUT)
        warehouse.configure(checkpoint_key, warehouse.writes(source))
        warehouse.configure("fact_table", target)
    return appended


def summarize_backfill(
    source: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Summarize a `migrate_facts` run per site, given `before` and `after` snapshots of the target."""
    old_stats = before.groupBy("site_id").agg(
        F.max("data_date").alias("watermark"), F.count("*").alias("rows_before")
    )
    new_stats = after.groupBy("site_id").agg(
        F.count("*").alias("rows_after"),
        F.max("data_date").alias("newest_date"),
        *sum_columns("clicks", "impressions"),
    )
    sites = (
        source.select("site_id")
        .distinct()
        .join(new_stats.join(old_stats, "site_id", "left"), "site_id", "full")
    )
    return sites.select(
        "site_id",
        _watermark().alias("watermark"),
        *fill_nulls_with_zero("rows_before"),
        (zero_if_null("rows_after") - zero_if_null("rows_before")).alias("rows_added"),
        *fill_nulls_with_zero("rows_after"),
        "newest_date",
        *fill_nulls_with_zero("clicks", "impressions"),
    )


def repair_facts(
    warehouse: Warehouse, source: str = FACTS, target: str = MIGRATED_FACTS
) -> DataFrame:
    """Recopy site-days that differ from the source, up to each site's watermark. Returns a summary of the changes."""
    if warehouse.setting(LAST_LOADED_SETTING) == target:
        raise RuntimeError(
            f"{target} has been loaded into since it was copied; a repair from {source} would undo that"
        )
    target_facts = warehouse.read(target, full_scan=True)
    site_watermarks = materialize(watermarks(target_facts), "watermarks")
    source_facts = warehouse.read(source, full_scan=True).join(
        site_watermarks, "site_id"
    )
    expected = source_facts.filter(F.col("data_date") <= F.col("watermark")).drop(
        "watermark"
    )
    mismatches = materialize(
        reconcile_tables(expected, target_facts).filter(~F.col("is_equal")),
        "differing-days",
    )
    days = mismatches.select(SITE_DAY)
    # All other site-days already match, so only these need to be reconciled again.
    expected = prune_to_dates(expected, days).join(days, SITE_DAY, "left_semi")
    with warehouse.transaction():
        warehouse.replace_rows(target, days, expected)
        repaired = warehouse.read_touched(target, days).join(
            days, SITE_DAY, "left_semi"
        )
        if (
            not reconcile_tables(expected, repaired)
            .filter(~F.col("is_equal"))
            .isEmpty()
        ):
            raise VerificationError(
                f"{target} still differs from {source} after its repair"
            )
    action = F.when(F.col("copy_rows") == 0, "added").when(
        F.col("fact_rows").isNull(), "removed"
    )
    return mismatches.join(compute_daily_totals(repaired), SITE_DAY, "left").select(
        *SITE_DAY,
        action.otherwise("replaced").alias("action"),
        F.col("copy_rows").alias("rows_before"),
        zero_if_null("fact_rows").alias("rows_after"),
        zero_if_null("impressions").alias("impressions_after"),
    )


def migrate_progress(
    warehouse: Warehouse, source: str = PROGRESS_LOG, target: str = MIGRATED_PROGRESS
) -> DataFrame:
    """Append each site-day's top-ranked progress row to a date-partitioned table. Returns the appended rows.

    Not idempotent: a second run duplicates the rows. Use `rebuild_progress` for an idempotent alternative.
    """
    appended = warehouse.append(target, migrated_state(warehouse.read(source)), BY_DATE)
    logger.info("%s now holds %d rows", target, warehouse.read(target).count())
    return appended


def rebuild_progress(
    warehouse: Warehouse, source: str = PROGRESS_LOG, target: str = REBUILT_PROGRESS
) -> DataFrame:
    """Rebuild a progress table with one row per site-day, and switch to it after verifying its row count."""
    if warehouse.setting(last_written_setting(PROGRESS_LOG)) == target:
        raise RuntimeError(
            f"{target} has been written to since it was built; a rebuild from {source} would undo that"
        )
    log = warehouse.read(source)
    with warehouse.transaction():
        warehouse.drop(target)
        rebuilt = warehouse.append(target, migrated_state(log), UNPARTITIONED)
        actual = rebuilt.count()
        expected = (
            filter_dated_rows(log)
            .filter(has_records())
            .select(SITE_DAY)
            .distinct()
            .count()
        )
        if actual != expected:
            raise VerificationError(
                f"{target} holds {actual} rows, but {source} has {expected} site-days"
            )
        warehouse.configure("progress_table", target)
    return rebuilt


def swap_in_migrated(
    warehouse: Warehouse,
    run_time: datetime,
    facts: str = MIGRATED_FACTS,
    progress: str = MIGRATED_PROGRESS,
) -> None:
    """Back up the two main tables, replace them with the migrated versions and drop the staging tables.

    Rows that a table still reads from external files are copied into the warehouse, so that no backup depends on files
    that someone else may modify. The swap is atomic, and repeating a completed swap is a no-op.
    """
    swaps = {FACTS: facts, PROGRESS_LOG: progress}
    missing = [
        migrated_table
        for migrated_table in swaps.values()
        if migrated_table not in warehouse.tables
    ]
    if len(missing) == len(swaps):
        logger.info("there is nothing to swap in")
        return
    if missing:
        raise LookupError(f"cannot swap before {missing[0]} exists")
    with warehouse.transaction():
        for main_table in swaps:
            if main_table in warehouse.tables:
                warehouse.absorb_origin(main_table)
                warehouse.copy(
                    main_table, f"{main_table}_backup_{as_utc(run_time):%Y%m%d%H%M%S}"
                )
        for main_table, migrated_table in swaps.items():
            warehouse.absorb_origin(migrated_table)
            warehouse.copy(migrated_table, main_table)
        warehouse.configure("fact_table", FACTS)
        warehouse.configure("progress_table", PROGRESS_LOG)
        warehouse.configure(LAST_LOADED_SETTING, FACTS)
        warehouse.configure(last_written_setting(PROGRESS_LOG), PROGRESS_LOG)
        for migrated_table in swaps.values():
            warehouse.drop(migrated_table)


def summarize_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Summarize a fact or progress table per site: row count, date range, and total impressions or record positions."""
    df = warehouse.read(name, full_scan=True)
    return df.groupBy(F.lit(name).alias("table_name"), "site_id").agg(
        F.count("*").alias("row_count"),
        F.min("data_date").alias("first_date"),
        F.max("data_date").alias("last_date"),
        total(
            "impressions" if "impressions" in df.columns else "record_position"
        ).alias("total"),
    )
