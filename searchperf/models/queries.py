"""Model training and evaluation on a snapshot. The latest dates are held out."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from searchperf.functions.clock import latest_available_date
from searchperf.models import click_rate, forecast, segments
from searchperf.models.position_bias import estimate_slot_bias
from searchperf.sources.snapshot import SNAPSHOT_TIME, read_table, create_shallow_clone

logger = logging.getLogger(__name__)


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each rank on clicks, independent of the result shown."""
    return estimate_slot_bias(read_table(spark, data_dir, "search_fact"))


def ctr_model(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return predicted CTR and missed clicks for the last two weeks, using a model trained on earlier data."""
    warehouse = create_shallow_clone(spark, data_dir)
    facts = read_table(spark, data_dir, "search_fact")
    training, held_out = click_rate.split_by_date(
        facts, latest_available_date(run_time) - timedelta(days=14)
    )
    click_rate.train(warehouse, training)
    predictions = warehouse.replace("ctr_scores", click_rate.score(warehouse, held_out))
    logger.info(
        "click rate model: %s", click_rate.compute_held_out_loss(warehouse, predictions)
    )
    return predictions


def click_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast each site's daily clicks for the last week from earlier data, and return them with the actuals."""
    facts = read_table(spark, data_dir, "search_fact")
    predictions = forecast.forecast_clicks(
        facts, latest_available_date(run_time) - timedelta(days=7)
    )
    logger.info("click forecast: %s", forecast.compute_held_out_error(predictions))
    return predictions.drop("mean_clicks")


def query_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the queries of all sites into six segments by demand, CTR and rank."""
    return segments.segment_queries(
        create_shallow_clone(spark, data_dir),
        read_table(spark, data_dir, "search_fact"),
    )
