"""Daily click forecasts per site: the recent level multiplied by a day-of-week seasonal factor.

Partial loads, duplicate loads and one-day spikes are common, so both components use robust estimators.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.operators.facts import compute_daily_totals
from searchperf.schemas import SITE_DAY
from searchperf.session import materialize

MIN_HISTORY_DAYS = 14

# Candidate lookback window sizes. A site's level is the trimean over that many of its most recent dates.
LEVEL_DAYS = (7, 14, 28, 56, 112, 365)


@dataclass(frozen=True)
class HeldOutError:
    """Mean absolute error, normalized by each site's click volume, for the forecast and the site-mean baseline."""

    model: float | None
    plain_mean: float | None


def forecast_clicks(
    facts: DataFrame,
    last_training_date: date,
    horizon_days: int = 7,
    level_days: Sequence[int] = LEVEL_DAYS,
) -> DataFrame:
    """Return forecast, actual and mean clicks for each date in the horizon and each site with enough history.

    The lookback window is selected from `level_days` by backtesting on the last `horizon_days` of training data.
    """
    horizon = timedelta(horizon_days)
    daily_clicks = compute_daily_totals(
        facts.filter(F.col("data_date") <= last_training_date + horizon)
    ).select(*SITE_DAY, "clicks")
    daily_clicks = materialize(daily_clicks, "daily-clicks")
    backtests = _build_forecasts(
        daily_clicks, last_training_date - horizon, last_training_date, level_days
    )
    ranked_lookbacks = (
        backtests.groupBy("level_days")
        .agg(_normalized_mae("forecast_clicks").alias("error"))
        .orderBy("error", "level_days")
    )
    best_lookback = next(
        (row.level_days for row in ranked_lookbacks.take(1)), max(level_days)
    )
    return _build_forecasts(
        daily_clicks, last_training_date, last_training_date + horizon, [best_lookback]
    ).drop("level_days")


def _build_forecasts(
    daily_clicks: DataFrame,
    last_training_date: date,
    end_date: date,
    level_days: Sequence[int],
) -> DataFrame:
    site_window = Window.partitionBy("site_id")
    history = (
        daily_clicks.filter(F.col("data_date") <= last_training_date)
        .withColumns(
            {
                "history_days": F.count("*").over(site_window),
                "mean_clicks": F.avg("clicks").over(site_window),
                "age": F.row_number().over(site_window.orderBy(F.desc("data_date"))),
            }
        )
        .filter(F.col("history_days") >= MIN_HISTORY_DAYS)
    )
    weekday_effect = F.get(
        F.lit(_estimate_weekday_effects(history)), F.weekday("data_date")
    )
    quartiles = F.percentile(F.col("clicks") / weekday_effect, [0.25, 0.5, 0.75])
    levels = (
        history.withColumn("level_days", F.explode(F.lit(list(level_days))))
        .filter(F.col("age") <= F.col("level_days"))
        .groupBy("site_id", "mean_clicks", "level_days")
        .agg(((quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4).alias("level"))
    )
    forecast_date = F.explode(
        F.sequence(F.lit(last_training_date + timedelta(1)), F.lit(end_date))
    )
    return (
        levels.withColumn("data_date", forecast_date)
        .join(daily_clicks, SITE_DAY, "left")
        .select(
            *SITE_DAY,
            (F.col("level") * weekday_effect).alias("forecast_clicks"),
            F.col("clicks").alias("actual_clicks"),
            "mean_clicks",
            "level_days",
        )
    )


def _estimate_weekday_effects(history: DataFrame) -> list[float]:
    """Return each weekday's ratio of median clicks to the site mean, averaged across sites, starting with Monday."""
    site_effects = history.groupBy(
        "site_id", "mean_clicks", F.weekday("data_date").alias("weekday")
    ).agg(((F.median("clicks") + 1) / (F.col("mean_clicks") + 1)).alias("effect"))
    effects = dict(site_effects.groupBy("weekday").avg("effect").collect())
    return [effects.get(weekday, 1.0) for weekday in range(7)]


def compute_held_out_error(forecast: DataFrame) -> HeldOutError:
    """Evaluate a forecast on the dates for which actual clicks are known."""
    return HeldOutError(
        *forecast.agg(
            _normalized_mae("forecast_clicks"), _normalized_mae("mean_clicks")
        ).first()
    )


def _normalized_mae(prediction_col: str) -> Column:
    return F.avg(
        F.abs(F.col(prediction_col) - F.col("actual_clicks"))
        / (F.col("mean_clicks") + 1)
    )
