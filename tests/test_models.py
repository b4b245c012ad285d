"""Test that models outperform their baselines on held-out data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchperf.models import click_rate, forecast, queries, segments
from searchperf.models.position_bias import estimate_slot_bias
from searchperf.schemas import FACT, FACT_KEY
from searchperf.sources.snapshot import read_table
from tests.helpers import count_rows, reopen_warehouse
from tests.made_up import make_fact

CTR_TRAINING_END = date(2024, 1, 25)
FORECAST_TRAINING_END = date(2024, 2, 1)


def is_plausible(row) -> bool:
    has_required_fields = None not in (
        row.query,
        row.clicks,
        row.impressions,
        row.avg_position,
    )
    return (
        has_required_fields
        and row.impressions > 0
        and row.clicks <= row.impressions
        and row.avg_position >= 1
    )


def zero_clicks_after(facts_df, cutoff: date):
    return facts_df.withColumn(
        "clicks", F.col("clicks") * (F.col("data_date") <= cutoff).cast("long")
    )


def test_position_bias_recovers_true_effect_despite_confounding(frame):
    """The more relevant page usually ranks first, so raw CTR overstates the effect of position."""
    placements = [
        ("good", 0.4, 1, 3_000),
        ("good", 0.4, 2, 1_000),
        ("poor", 0.1, 1, 1_000),
        ("poor", 0.1, 2, 3_000),
    ]
    rows = [
        make_fact(
            url=url,
            clicks=int(impressions * relevance / slot),
            impressions=impressions,
            position=slot + 0.5,
        )
        for url, relevance, slot, impressions in placements
    ]
    bias_by_slot = {
        row.slot: row.bias for row in estimate_slot_bias(frame(rows, FACT)).collect()
    }
    assert bias_by_slot == pytest.approx({1: 1.0, 2: 0.5}, abs=1e-4)


def test_ctr_model_scores_exactly_the_held_out_groups(spark, data_dir):
    expected = defaultdict(lambda: np.zeros(2, int))
    for row in (
        read_table(spark, data_dir, "search_fact").dropna(subset=FACT_KEY).collect()
    ):
        if is_plausible(row) and row.data_date > CTR_TRAINING_END:
            expected[row[:4]] += (row.impressions, row.clicks)
    predictions = queries.ctr_model(spark, data_dir).collect()
    assert Counter(row[:6] for row in predictions) == {
        (*key, *totals): 1 for key, totals in expected.items()
    }
    for row in predictions:
        assert 0 < row.predicted_ctr < 1
        assert row.missed_clicks == pytest.approx(
            row.predicted_ctr * row.impressions - row.clicks
        )


def test_saved_ctr_model_beats_constant_baseline_without_leakage(
    spark, warehouse, sample_dir
):
    train_df, test_df = click_rate.split_by_date(
        read_table(spark, sample_dir, "search_fact"), CTR_TRAINING_END
    )
    click_rate.train(warehouse, train_df)
    scored_df = click_rate.score(reopen_warehouse(warehouse), test_df)
    rows = scored_df.orderBy(FACT_KEY).collect()
    baseline_ctr = train_df.agg(F.sum("clicks") / F.sum("impressions")).first()[0]

    def log_loss(ctrs: list[float]) -> float:
        terms = (
            r.clicks * math.log(p) + (r.impressions - r.clicks) * math.log(1 - p)
            for r, p in zip(rows, ctrs)
        )
        return -sum(terms) / sum(row.impressions for row in rows)

    predicted_ctrs = [row.predicted_ctr for row in rows]
    losses = click_rate.compute_held_out_loss(warehouse, scored_df)
    assert (losses.model, losses.constant_rate) == pytest.approx(
        (log_loss(predicted_ctrs), log_loss([baseline_ctr] * len(rows)))
    )
    assert losses.model <= 0.95 * losses.constant_rate

    masked_scored_df = click_rate.score(
        warehouse, zero_clicks_after(test_df, CTR_TRAINING_END)
    )
    assert [
        row.predicted_ctr for row in masked_scored_df.orderBy(FACT_KEY).collect()
    ] == pytest.approx(predicted_ctrs)


def test_forecast_covers_one_week_for_each_site_with_enough_history(spark, data_dir):
    clicks = Counter()
    for row in (
        read_table(spark, data_dir, "search_fact").dropna(subset="data_date").collect()
    ):
        clicks[row.site_id, row.data_date] += row.clicks or 0
    history_days = Counter(
        site_id for site_id, day in clicks if day <= FORECAST_TRAINING_END
    )
    forecast_dates = [
        FORECAST_TRAINING_END + timedelta(offset) for offset in range(1, 8)
    ]
    forecast_df = queries.click_forecast(spark, data_dir)
    assert count_rows(forecast_df, "site_id", "data_date", "actual_clicks") == {
        (site_id, day, clicks.get((site_id, day))): 1
        for site_id, days in history_days.items()
        if days >= 14
        for day in forecast_dates
    }
    assert all(0 <= row.forecast_clicks < math.inf for row in forecast_df.collect())


def test_forecast_beats_mean_baseline_without_leakage(spark, sample_dir):
    facts_df = read_table(spark, sample_dir, "search_fact")
    forecast_df = forecast.forecast_clicks(facts_df, FORECAST_TRAINING_END)
    error = forecast.compute_held_out_error(forecast_df)
    assert error.model <= 0.85 * error.plain_mean

    masked_forecast_df = forecast.forecast_clicks(
        zero_clicks_after(facts_df, FORECAST_TRAINING_END), FORECAST_TRAINING_END
    )
    assert {row[:2]: row[2] for row in masked_forecast_df.collect()} == pytest.approx(
        {row[:2]: row[2] for row in forecast_df.collect()}
    )


def test_forecast_captures_weekly_seasonality_and_ignores_single_outlier(frame):
    days = [FORECAST_TRAINING_END - timedelta(offset) for offset in range(35)]
    rows = [
        make_fact(day=day, clicks=400 if day.weekday() < 5 else 100) for day in days
    ] + [make_fact(day=days[3], clicks=9_000)]
    for row in forecast.forecast_clicks(
        frame(rows, FACT), FORECAST_TRAINING_END
    ).collect():
        assert row.forecast_clicks == pytest.approx(
            400 if row.data_date.weekday() < 5 else 100, rel=0.02
        )


def test_every_valid_query_is_assigned_a_segment(spark, data_dir):
    totals = defaultdict(lambda: np.zeros(3))
    for row in filter(
        is_plausible, read_table(spark, data_dir, "search_fact").collect()
    ):
        totals[row.site_id, row.query] += (
            row.impressions,
            row.clicks,
            row.impressions * row.avg_position,
        )
    result = queries.query_segments(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(totals)
    for row in result:
        impressions, clicks, position_sum = totals[row[:2]]
        assert row[2:5] == pytest.approx(
            (impressions, clicks / impressions, position_sum / impressions)
        ) and row.segment in range(6)


def test_segments_explain_most_variance_and_are_persisted(spark, warehouse, sample_dir):
    segments_pdf = segments.segment_queries(
        warehouse, read_table(spark, sample_dir, "search_fact")
    ).toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.impressions),
            segments_pdf.ctr,
            np.log(segments_pdf.position),
        ]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    means, stddevs = zip(*warehouse.read(segments.SCALING).first()[1:])
    assert means == pytest.approx(features.mean(axis=0)) and stddevs == pytest.approx(
        features.std(axis=0)
    )

    centroids_pdf = warehouse.read(segments.CENTROIDS).orderBy("segment").toPandas()
    assert (
        list(centroids_pdf.queries) == list(np.bincount(segments_pdf.segment))
        and len(centroids_pdf) == 6
    )
    assigned_centroids = centroids_pdf[["demand", "click_rate", "rank"]].to_numpy()[
        segments_pdf.segment
    ]
    assert ((scaled_features - assigned_centroids) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("distinct_points", [1, 2, 5])
def test_identical_points_share_segment_with_fewer_distinct_points_than_clusters(
    warehouse, frame, distinct_points
):
    rows = [
        make_fact(f"query {n}", clicks=0, position=2.0 ** (n % distinct_points))
        for n in range(10)
    ]
    assignments = count_rows(
        segments.segment_queries(warehouse, frame(rows, FACT)), "position", "segment"
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == distinct_points
    )
