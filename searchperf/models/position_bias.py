"""Position bias: the effect of rank on clicks, controlling for the attractiveness of each query-page pair.

Clicks are modelled as impressions x item attractiveness (`appeal`) x slot bias, fitted by alternating updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchperf.functions.measures import (
    MAX_RANK_SLOT,
    is_ranked,
    zero_if_null,
    rank_slot,
    total,
    sum_columns,
)
from searchperf.operators.pages import has_required_keys
from searchperf.session import materialize

_SLOTS = range(1, MAX_RANK_SLOT + 1)


def estimate_slot_bias(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Return clicks, impressions and bias per slot, with the bias normalized by its maximum."""
    valid_facts = facts.filter(
        has_required_keys()
        & is_ranked()
        & (F.col("impressions") > 0)
        & F.col("clicks").isNotNull()
    )
    valid_facts = valid_facts.withColumn("slot", rank_slot())
    slot_totals = materialize(
        valid_facts.groupBy("slot").agg(*sum_columns("clicks", "impressions")), "slots"
    )
    clicks_by_slot = {row.slot: row.clicks for row in slot_totals.collect()}
    items = materialize(_build_item_profiles(valid_facts), "item-profiles")

    bias = [1.0 for _ in _SLOTS]
    for _ in range(iterations):
        exposures = _compute_exposure(items, bias)
        bias = [
            clicks_by_slot.get(slot, 0) / exposure if exposure else 0.0
            for slot, exposure in zip(_SLOTS, exposures)
        ]
    return slot_totals.withColumn(
        "bias", F.try_divide(F.element_at(F.lit(bias), F.col("slot")), F.lit(max(bias)))
    )


def _build_item_profiles(facts: DataFrame) -> DataFrame:
    """Sum item clicks, grouped by the items' share of impressions in each slot.

    Attractiveness can then be computed from a single row, so each iteration is a scan with no join. Items with equal
    shares, such as the many that only appear in one slot, are indistinguishable to the fit and collapse into one row.
    """
    shares = {
        f"shown_{slot}": total(F.when(F.col("slot") == slot, F.col("impressions")))
        / F.sum("impressions")
        for slot in _SLOTS
    }
    items = facts.groupBy("site_id", "query", "url").agg(
        *sum_columns("clicks"), *(share.alias(name) for name, share in shares.items())
    )
    return (
        items.filter(F.col("clicks") > 0).groupBy(*shares).agg(*sum_columns("clicks"))
    )


def _compute_exposure(items: DataFrame, bias: list[float]) -> list[float]:
    """Return each slot's impressions, weighted by the item attractiveness implied by `bias`."""
    weighted_bias_sql = " + ".join(
        f"shown_{slot} * {value!r}D" for slot, value in zip(_SLOTS, bias)
    )
    scored_items = items.withColumn(
        "appeal", zero_if_null(F.try_divide("clicks", F.expr(weighted_bias_sql)))
    )
    return list(
        scored_items.selectExpr(
            *(f"sum(shown_{slot} * appeal)" for slot in _SLOTS)
        ).first()
    )
