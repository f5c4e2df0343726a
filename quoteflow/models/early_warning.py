"""Predict which symbols currently within the alert threshold will spike or drop in the next hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.numbers import clamp, is_finite
from quoteflow.functions.times import (
    HOUR,
    floor_to_period,
    timestamp_or_now,
    micros_between,
    add_micros,
)
from quoteflow.layers.usable import usable_quotes
from quoteflow.models.training import Forecast, feature_vector, linear
from quoteflow.rules import THRESHOLDS, TRAINING_END, Thresholds
from quoteflow.session import checkpoint_rows

FEATURES = ["log_headroom", "log_swing", "closeness", "log_quotes", "alert_share"]
HISTORY_HOURS = 24


def forecast_alerts(
    bronze: DataFrame,
    training_end: datetime = TRAINING_END,
    thresholds: Thresholds = THRESHOLDS,
) -> Forecast:
    """Predict the ``probability`` of a next-hour alert per symbol and hour, from ``training_end`` onwards.

    Only hours that close within the alert threshold are scored. A logistic regression weighs the distance to the
    threshold against the average hourly range of the percent change. Reports the area under the ROC curve.
    """
    samples = checkpoint_rows(_build_samples(bronze, thresholds))
    label_known_at_cutoff = add_micros("hour_start", 2 * HOUR) <= timestamp_or_now(
        training_end
    )
    probability = _fit(samples.where(label_known_at_cutoff))
    predictions = samples.where(
        F.col("hour_start") >= timestamp_or_now(training_end)
    ).select("symbol", "hour_start", "alerted", probability.alias("probability"))
    return Forecast.reported(
        "alert early warning", predictions, _evaluate_predictions(predictions)
    )


def _build_samples(bronze: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build a sample for each hour that closes within the alert threshold and is followed by an hour with quotes.

    Features use only data from that hour and earlier.
    """
    threshold = thresholds.alert_change
    change = F.when(
        is_finite("change_percent"),
        clamp("change_percent", -10 * threshold, 10 * threshold),
    )
    hourly_stats = (
        usable_quotes(bronze, "change_percent")
        .groupBy("symbol", floor_to_period("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.max_by("change_percent", "timestamp").alias("last_change"),
            F.least(
                F.zeroifnull(F.max(change) - F.min(change)), F.lit(float(threshold))
            ).alias("swing"),
            F.count("*").alias("quotes"),
            F.bool_or(labels.change_alert(thresholds).isNotNull()).alias("has_alert"),
        )
    )
    window = Window.partitionBy("symbol").orderBy("hour_start")
    history_window = window.rowsBetween(1 - HISTORY_HOURS, Window.currentRow)
    hourly_stats = hourly_stats.withColumns(
        {
            "is_followed": micros_between(
                "hour_start", F.lead("hour_start").over(window)
            )
            == HOUR,
            "alerted": F.lead("has_alert").over(window),
            "headroom": threshold - F.abs("last_change"),
            "usual_swing": 0.01 + F.avg("swing").over(history_window),
            "log_quotes": F.log(F.avg("quotes").over(history_window)),
            "alert_share": F.avg(F.col("has_alert").cast("double")).over(
                history_window
            ),
        }
    )
    headroom = F.col("headroom")
    swing = F.col("usual_swing")
    eligible_hours = hourly_stats.where(
        F.col("is_followed") & (F.abs("last_change") <= threshold)
    )
    samples = eligible_hours.withColumns(
        {
            "log_headroom": F.log(0.05 + headroom),
            "log_swing": F.log(swing),
            "closeness": F.exp(-headroom / swing),
        }
    )
    return samples.select("symbol", "hour_start", "alerted", *FEATURES)


def _fit(samples: DataFrame) -> Column:
    """Fit the model and return the alert probability, or the smoothed base rate if either class is missing."""
    n_samples, n_positive = samples.agg(F.count("*"), F.count_if("alerted")).first()
    if n_positive in (0, n_samples):
        return F.lit((n_positive + 1) / (n_samples + 2))
    labelled = samples.select(
        F.col("alerted").cast("double").alias("label"), feature_vector(FEATURES)
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(labelled)
    return 1 / (1 + F.exp(-linear(FEATURES, model.coefficients, model.intercept)))


def _evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    n_samples, n_positive = predictions.agg(F.count("*"), F.count_if("alerted")).first()
    scored = predictions.select(
        F.col("alerted").cast("double").alias("label"), "probability"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if n_positive in (0, n_samples) else evaluator.evaluate(scored)
    return {"cases": n_samples, "alerted": n_positive, "area_under_roc": auc}
