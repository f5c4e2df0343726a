"""Forecast the price of a symbol's next quote.

Prices are close to a random walk, so the learnable signal is mean reversion: almost complete
after a bad tick, and negligible after an ordinary move.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import array_median, is_finite
from quoteflow.functions.times import timestamp_or_now
from quoteflow.layers.usable import quote_series
from quoteflow.models.training import Forecast, fit_median_line
from quoteflow.rules import FRAMES, TRAINING_END
from quoteflow.session import checkpoint_rows

FEATURES = ["tick_gap", "mean_gap", "last_step"]
# Absolute log returns above the first threshold count as bad ticks; those below the second, as ordinary trading.
BAD_TICK_LOG_RETURN = math.log(5)
ORDINARY_MOVE = 0.02


def forecast_next_prices(
    bronze: DataFrame, training_end: datetime = TRAINING_END
) -> Forecast:
    """Train on quotes before ``training_end`` and compute ``predicted_price`` for the remaining quotes.

    Reports the mean absolute log error of both the model and a no-change baseline.
    """
    quotes = checkpoint_rows(_build_features(bronze))
    # Each sample pairs a quote's log return with the features available at the previous quote.
    samples = quotes.where(F.isnotnull("before")).select(
        "timestamp", "label", "before.*"
    )
    predicted_return = _fit(
        samples.where(F.col("timestamp") < timestamp_or_now(training_end))
    )
    metrics = _compute_error_metrics(
        samples.where(F.col("known_at") >= timestamp_or_now(training_end)),
        predicted_return,
    )

    holdout = quotes.where(F.col("timestamp") >= timestamp_or_now(training_end)).select(
        "symbol", "timestamp", "price", "now.*"
    )
    predicted = F.col("price") * F.exp(predicted_return)
    predicted = F.when(is_finite(predicted) & (predicted > 0), predicted).otherwise(
        F.col("price")
    )
    predictions = holdout.select(
        "symbol", "timestamp", "price", predicted.alias("predicted_price")
    )
    return Forecast.reported("next-price forecast", predictions, metrics)


def _build_features(bronze: DataFrame) -> DataFrame:
    timeline = quote_series(bronze, lookback=FRAMES.medium).with_columns(
        {"level": F.log("price")}
    )
    timeline = timeline.with_columns(
        {
            "label": F.col("level") - timeline.previous("level"),
            "recent": F.array(
                *(
                    F.lag("level", lag).over(timeline.window)
                    for lag in range(FRAMES.short)
                )
            ),
            "to_mean": F.avg("level").over(timeline.last(FRAMES.medium))
            - F.col("level"),
        }
    ).with_columns(
        {"to_median": F.zeroifnull(array_median(F.col("recent")) - F.col("level"))}
    )

    def zero_if_outlier(name: str) -> Column:
        return F.when(F.abs(name) < ORDINARY_MOVE, F.col(name)).otherwise(0.0)

    has_history = F.col("recent")[FRAMES.short - 1].isNotNull()
    features = F.struct(
        F.when(
            has_history & (F.abs("to_median") > BAD_TICK_LOG_RETURN), F.col("to_median")
        )
        .otherwise(0.0)
        .alias("tick_gap"),
        zero_if_outlier("to_mean").alias("mean_gap"),
        zero_if_outlier("label").alias("last_step"),
        F.col("timestamp").alias("known_at"),
    )
    timeline = timeline.with_columns({"now": features}).with_columns(
        {"before": timeline.previous("now")}
    )
    return timeline.rows().select(
        "symbol", "timestamp", "price", "label", "now", "before"
    )


def _fit(samples: DataFrame) -> Column:
    """Fit the model and return the predicted log return.

    Returns zero if the labels have no variance or the model does not beat the no-change baseline on the training set.
    """
    no_change = F.lit(0.0)
    if not samples.agg(F.var_pop("label")).first()[0]:
        return no_change
    predicted_return = fit_median_line(
        samples, FEATURES, start=F.col("tick_gap"), noise=1e-4, passes=2
    )
    metrics = _compute_error_metrics(samples, predicted_return)
    return (
        predicted_return
        if metrics["model_error"] < metrics["no_change_error"]
        else no_change
    )


def _compute_error_metrics(
    samples: DataFrame, predicted_return: Column
) -> dict[str, float | None]:
    metrics = samples.agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(F.col("label") - predicted_return)).alias("model_error"),
        F.avg(F.abs("label")).alias("no_change_error"),
    )
    return metrics.first().asDict()
