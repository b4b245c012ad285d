"""Expected click-through rate (CTR) for a query, page and rank.

The model multiplies a CTR-by-rank curve by a factor for how a site, page and page-query pair have performed
relative to that curve. Each factor is shrunk towards its parent level, so a pair with little history falls
back to its page, and a new page to its site. Training takes two aggregations, and the model is stored as
four tables that scale with the data, so it does not have to fit on one machine.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.functions.measures import is_plausible, zero_if_null, sum_columns
from searchperf.operators.pages import has_required_keys
from searchperf.schemas import FACT_KEY, SITE_PAGE
from searchperf.session import materialize
from searchperf.sources.warehouse import Warehouse

RANK_CURVE = "ctr_model_ranks"

# The factor tables and their keys, from the coarsest grain to the finest.
FACTORS = {
    "ctr_model_sites": ["site_id"],
    "ctr_model_pages": SITE_PAGE,
    "ctr_model_pairs": [*SITE_PAGE, "query"],
}

# The curve uses log-scale rank buckets (steps): four per doubling of the rank, up to rank 128.
_STEPS_PER_DOUBLING = 4
_MAX_STEP = 28

# Prior strength as pseudo-counts: impressions for a rank bucket, expected clicks for a factor.
_PRIOR_IMPRESSIONS = 100
_PRIOR_CLICKS = 10

_LOWEST_RATE, _HIGHEST_RATE = 1e-6, 0.99


@dataclass(frozen=True)
class HeldOutLoss:
    """Log loss per impression for the model and for a baseline that always predicts the overall training CTR."""

    model: float | None
    constant_rate: float | None


def split_by_date(
    facts: DataFrame, last_training_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split valid rows into a training set through `last_training_date` and a held-out set after it."""
    valid_facts = facts.filter(has_required_keys() & is_plausible())
    data_date = F.col("data_date")
    return valid_facts.filter(data_date <= last_training_date), valid_facts.filter(
        data_date > last_training_date
    )


def train(warehouse: Warehouse, facts: DataFrame) -> None:
    """Train the model on `facts` and save it, overwriting any existing model."""
    with warehouse.transaction():
        click_stats = _with_expected_clicks(
            facts, warehouse.replace(RANK_CURVE, _fit_rank_curve(facts))
        )
        for table_name, key in reversed(FACTORS.items()):
            click_stats = warehouse.replace(
                table_name,
                click_stats.groupBy(key).agg(*sum_columns("clicks", "expected")),
            )


def score(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return the saved model's CTR and missed clicks (predicted minus actual) per site-day, URL and query."""
    aggregated = (
        _with_expected_clicks(facts, warehouse.read(RANK_CURVE))
        .groupBy(FACT_KEY)
        .agg(
            *sum_columns("impressions", "clicks", "expected"),
            F.lit(1.0).alias("factor")
        )
    )
    for table_name, key in FACTORS.items():
        history = warehouse.read(table_name).select(
            *key, F.struct("clicks", "expected").alias("history")
        )
        smoothed_clicks = zero_if_null("history.clicks") + _PRIOR_CLICKS * F.col(
            "factor"
        )
        factor = smoothed_clicks / (zero_if_null("history.expected") + _PRIOR_CLICKS)
        aggregated = (
            aggregated.join(history, key, "left")
            .withColumn("factor", factor)
            .drop("history")
        )
    predicted_ctr = _clip_rate(
        F.col("factor") * F.col("expected") / F.col("impressions")
    )
    missed_clicks = predicted_ctr * F.col("impressions") - F.col("clicks")
    return aggregated.select(
        *FACT_KEY,
        "impressions",
        "clicks",
        predicted_ctr.alias("predicted_ctr"),
        missed_clicks.alias("missed_clicks")
    )


def compute_held_out_loss(warehouse: Warehouse, predictions: DataFrame) -> HeldOutLoss:
    """Compute log loss for the model and the constant-rate baseline, treating each impression as a Bernoulli trial."""

    def log_loss(rate: Column) -> Column:
        non_clicks = F.col("impressions") - F.col("clicks")
        return -F.sum(
            F.col("clicks") * F.log(rate) + non_clicks * F.log1p(-rate)
        ) / F.sum("impressions")

    baseline_rate = F.lit(warehouse.read(RANK_CURVE).first().overall_rate)
    return HeldOutLoss(
        *predictions.agg(
            log_loss(F.col("predicted_ctr")), log_loss(baseline_rate)
        ).first()
    )


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(_LOWEST_RATE)), F.lit(_HIGHEST_RATE))


def _step() -> Column:
    return F.least(
        F.floor(F.log2("avg_position") * _STEPS_PER_DOUBLING), F.lit(_MAX_STEP)
    ).alias("step")


def _fit_rank_curve(facts: DataFrame) -> DataFrame:
    """Estimate a smoothed CTR for every rank bucket, including empty ones."""
    step_totals = materialize(
        facts.groupBy(_step()).agg(*sum_columns("clicks", "impressions")), "rank-steps"
    )
    overall_rate = step_totals.agg(
        _clip_rate(F.sum("clicks") / F.sum("impressions"))
    ).first()[0]
    rate = (zero_if_null("clicks") + _PRIOR_IMPRESSIONS * overall_rate) / (
        zero_if_null("impressions") + _PRIOR_IMPRESSIONS
    )
    steps = facts.sparkSession.range(0, _MAX_STEP + 1, numPartitions=1).toDF("step")
    return steps.join(step_totals, "step", "left").select(
        "step", rate.alias("rate"), F.lit(overall_rate).alias("overall_rate")
    )


def _with_expected_clicks(facts: DataFrame, curve: DataFrame) -> DataFrame:
    # The curve is safe to broadcast: it has 29 rows regardless of the input size.
    joined = facts.select("*", _step()).join(F.broadcast(curve), "step")
    return joined.withColumn("expected", F.col("impressions") * F.col("rate"))
