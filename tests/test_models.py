"""Tests that models perform well on held-out data, have no look-ahead bias and handle missing training data."""

from __future__ import annotations

import math
import random
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.functions.times import timestamp_or_now
from quoteflow.models import queries
from quoteflow.models.anomalies import score_quotes
from quoteflow.models.daily_volatility import forecast_daily_moves
from quoteflow.models.early_warning import forecast_alerts
from quoteflow.models.next_price import forecast_next_prices
from quoteflow.models.segments import FEATURES, segment_symbols
from quoteflow.sources.inputs import read_bronze
from tests.comparing import to_row_tuples, run_reference_sql
from tests.markets import at, frame, quote

MINUTES_PER_DAY = 24 * 60
TRAINING_END = datetime(2024, 3, 6)


def test_next_price_forecast_beats_no_change_baseline(spark, medium_dir):
    forecast = forecast_next_prices(read_bronze(spark, medium_dir))
    predictions = forecast.predictions.toPandas().sort_values("timestamp")
    assert (
        len(predictions)
        == (
            run_reference_sql("usable_quotes", medium_dir).to_pandas().timestamp
            >= TRAINING_END
        ).sum()
    )

    next_prices = predictions.groupby("symbol").price.shift(-1)
    model_error, baseline_error = (
        np.log(predictions[column] / next_prices).abs().mean()
        for column in ("predicted_price", "price")
    )
    assert model_error < baseline_error
    assert (
        forecast.quality["model_error"],
        forecast.quality["no_change_error"],
    ) == pytest.approx((model_error, baseline_error))


def test_next_price_falls_back_to_current_price_without_training_data(spark):
    bronze_df = frame(spark, [quote("A", n, 10 + n) for n in range(30)])
    assert all(
        row.predicted_price == row.price
        for row in forecast_next_prices(bronze_df, at(0)).predictions.collect()
    )


def test_early_warning_roc_auc_exceeds_threshold(spark, medium_dir):
    forecast = forecast_alerts(read_bronze(spark, medium_dir))
    predictions = forecast.predictions.toPandas()
    num_positive = predictions.alerted.sum()
    num_negative = (~predictions.alerted).sum()
    auc = (
        predictions.probability.rank()[predictions.alerted].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc > 0.8 and predictions.probability.between(0, 1).all()
    assert forecast.quality["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_early_warnings_cover_exactly_the_alert_free_hours_with_next_hour_data(
    session, awkward_dir
):
    scored_hours_df = queries.alert_early_warning(session, awkward_dir).drop(
        "probability"
    )
    assert sorted(to_row_tuples(scored_hours_df)) == sorted(
        to_row_tuples(run_reference_sql("calm_hours", awkward_dir))
    )


def test_daily_volatility_forecast_beats_constant_baseline(spark, medium_dir):
    returns = run_reference_sql("hourly_returns", medium_dir).to_pandas()
    actual = (
        100
        * returns.log_return.abs()
        .groupby([returns.symbol, returns.hour_start.dt.date])
        .mean()
    )
    actual = actual[actual > 0]
    is_training = actual.index.get_level_values(1) < TRAINING_END.date()

    predictions = (
        queries.volatility_forecast(spark, medium_dir)
        .toPandas()
        .set_index(["symbol", "quote_date"])
    )
    assert predictions.actual_pct.to_dict() == pytest.approx(
        actual[~is_training].to_dict()
    )
    model_error, baseline_error = (
        np.log(estimate / predictions.actual_pct).abs().median()
        for estimate in (predictions.predicted_pct, actual[is_training].median())
    )
    assert model_error < 0.8 * baseline_error


def test_daily_volatility_model_learns_from_ten_samples(spark):
    """Each symbol alternates daily between low and high volatility, so carrying forward its last value fails."""
    rows = [
        quote(
            f"S{n}",
            day * MINUTES_PER_DAY + 60 * hour,
            math.exp(hour * (0.04 if (n + day) % 2 else 0.01)),
        )
        for n in range(12)
        for day in ((0, 1) if n < 10 else (1, 2))
        for hour in (0, 1)
    ]
    rows += [
        quote(f"MIDDLING{n}", 60 * hour, math.exp(hour * 0.02))
        for n in range(3)
        for hour in (0, 1)
    ]
    predictions = forecast_daily_moves(frame(spark, rows)).predictions.collect()
    assert len(predictions) == 2 and all(
        row.predicted_pct == pytest.approx(row.actual_pct, rel=0.1)
        for row in predictions
    )


@pytest.mark.parametrize(
    "forecast", [forecast_next_prices, forecast_alerts, forecast_daily_moves]
)
def test_forecasts_have_no_lookahead_bias(spark, small_dir, forecast):
    bronze_df = read_bronze(spark, small_dir)
    truncated_df = bronze_df.where(
        F.col("timestamp") < timestamp_or_now(datetime(2024, 3, 7, 18))
    )
    before, after = (
        {row[:2]: row[-1] for row in to_row_tuples(forecast(df).predictions)}
        for df in (truncated_df, bronze_df)
    )
    assert before and before == pytest.approx(
        {key: after[key] for key in before}, rel=1e-6
    )


def test_segments_are_compact_and_non_empty(spark, medium_dir):
    symbols = (
        queries.symbol_segments(spark, medium_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    quotes = run_reference_sql("usable_quotes", medium_dir).to_pandas()
    means = (
        quotes.assign(move=quotes.change_percent.abs())
        .groupby("symbol")[["price", "volume", "move"]]
        .mean()
    )
    assert np.allclose(
        symbols[FEATURES].T,
        [np.log(means.price), np.log1p(means.volume), means.move.fillna(0)],
    )

    points = (symbols[FEATURES] - symbols[FEATURES].mean()) / symbols[FEATURES].std()
    centroids = points.groupby(symbols.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == symbols.segment).mean() >= 0.98
    assert (
        squared_distances[range(len(points)), symbols.segment].sum()
        <= 0.55 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [2, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    rows = [quote(f"S{n}", 0, 1 + min(n, distinct - 1)) for n in range(60)]
    assert {
        row.segment for row in segment_symbols(frame(spark, rows)).collect()
    } == set(range(min(distinct, 5)))


def test_segmentation_ignores_rounding_noise_in_constant_feature(spark):
    rows = [
        quote(f"S{n}", minute, 10 ** (n % 5), change=0.1)
        for n in range(60)
        for minute in range(1 + n % 13)
    ]
    symbols = segment_symbols(frame(spark, rows)).collect()
    assert len({row.mean_move for row in symbols}) > 1
    assert (
        len({(row.log_price, row.segment) for row in symbols})
        == len({row.segment for row in symbols})
        == 5
    )


def test_flags_bad_opening_tick_but_not_next_quote_or_normal_overnight_gap(session):
    rng = random.Random(8)
    rows, price = [], 50.0
    for day, minute in product(range(5), range(60)):
        price *= math.exp(rng.gauss(0, 0.001 if minute else 0.015))
        rows.append(
            quote(
                "A",
                day * MINUTES_PER_DAY + minute,
                price * (10 if (day, minute) == (3, 0) else 1),
                1000 * minute,
            )
        )
    anomalies_df = (
        score_quotes(frame(session, rows))
        .where("is_anomaly")
        .select("timestamp", "aspect")
    )
    assert to_row_tuples(anomalies_df) == [(at(3 * MINUTES_PER_DAY), "price")]


def test_detects_and_classifies_injected_anomalies(session):
    rng = random.Random(4)
    rows, price, volume = [], 50.0, 0
    for minute in [*range(200), *range(260, 400)]:
        price *= math.exp(rng.gauss(0, 0.001)) * (1.2 if minute == 100 else 1)
        volume += rng.randrange(900, 1100) * {150: 500, 260: 30}.get(minute, 1)
        rows.append(
            quote(
                "A",
                minute,
                price * (10 if minute == 300 else 1),
                volume * (minute != 350),
            )
        )
    anomalies_df = (
        score_quotes(frame(session, rows))
        .where("is_anomaly")
        .select("timestamp", "aspect")
    )
    expected = {100: "price", 150: "volume", 260: "timing", 300: "price", 350: "volume"}
    assert sorted(to_row_tuples(anomalies_df)) == [
        (at(minute), aspect) for minute, aspect in expected.items()
    ]
