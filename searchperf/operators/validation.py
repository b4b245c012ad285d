"""Data quality rules applied to landed records before loading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchperf.functions.urls import has_broken_host
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import PAGE_KEY, SITE_DAY


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add the list of rules each record violates. Only 'missing_key' rejects a record; the others are warnings."""
    # Window partitions are bounded by the page size.
    key_window = Window.partitionBy(*PAGE_KEY, "query", "url").orderBy("source_row")
    rules = {
        "missing_key": ~has_required_keys(),
        "bad_url": has_broken_host(F.col("url")),
        "missing_measure": F.isnull("clicks")
        | F.isnull("impressions")
        | F.isnull("position"),
        "clicks_over_impressions": F.col("clicks") > F.col("impressions"),
        "repeated": has_required_keys() & (F.row_number().over(key_window) > 1),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return records.withColumn("broken_rules", violations)


def explode_violations(validated_records: DataFrame) -> DataFrame:
    """Return one row per record and violated rule."""
    return validated_records.select(
        "page_id",
        "source_row",
        F.explode("broken_rules").alias("rule"),
        *SITE_DAY,
        (~has_required_keys()).alias("rejected")
    )
