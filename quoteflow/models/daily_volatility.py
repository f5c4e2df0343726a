"""Next-day volatility forecasting per symbol."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import array_median, clamp
from quoteflow.functions.times import timestamp_or_now, utc_date
from quoteflow.market.returns import hourly_returns
from quoteflow.models.training import Forecast, fit_median_line
from quoteflow.rules import TRAINING_END
from quoteflow.session import checkpoint_rows

FEATURES = ["own_level", "last_surprise"]
HISTORY_DAYS = 10
# Two synthetic samples (features and label) that regularise the fit towards ``own_level`` when training data is scarce.
PRIOR_SAMPLES = [(0.3, 0.0, 0.3), (0.0, 0.3, 0.0)]


def forecast_daily_moves(
    bronze: DataFrame, training_end: datetime = TRAINING_END
) -> Forecast:
    """Forecast each symbol's mean absolute hourly return, in percent, for each day from ``training_end`` onwards.

    The target is log-transformed and centred on the training median, so new symbols are forecast at that baseline.
    Reports the median absolute log error of both the model and the constant baseline.
    """
    daily_volatility = checkpoint_rows(
        hourly_returns(bronze)
        .groupBy("symbol", utc_date("hour").alias("quote_date"))
        .agg((100 * F.avg(F.abs("log_return"))).alias("actual_pct"))
        .where(F.col("actual_pct") > 0)
    )
    is_training = F.col("quote_date") < utc_date(timestamp_or_now(training_end))
    baseline = (
        daily_volatility.where(is_training).agg(_median(F.log("actual_pct"))).first()[0]
        or 0.0
    )

    samples = checkpoint_rows(
        _with_features(
            daily_volatility.withColumn("label", F.log("actual_pct") - baseline)
        )
    )
    predicted_label = _fit(samples.where(is_training))
    holdout = samples.where(~is_training)
    metrics = holdout.agg(
        F.count("*").alias("cases"),
        _median(F.abs(F.col("label") - predicted_label)).alias("model_error"),
        _median(F.abs("label")).alias("constant_error"),
    )
    predictions = holdout.select(
        *daily_volatility.columns,
        F.exp(baseline + predicted_label).alias("predicted_pct"),
    )
    return Forecast.reported(
        "daily volatility forecast", predictions, metrics.first().asDict()
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the symbol's trailing median, shrunk towards zero for short histories, and the previous day's deviation."""
    history_window = (
        Window.partitionBy("symbol")
        .orderBy("quote_date")
        .rowsBetween(-HISTORY_DAYS, -1)
    )
    history = F.col("history")
    median = array_median(history)
    n_days = F.array_size(history)
    features = {
        "own_level": F.zeroifnull(median * n_days / (n_days + 0.5)),
        "last_surprise": F.zeroifnull(
            clamp(F.get(history, n_days - 1) - median, -1.0, 1.0)
        ),
    }
    return (
        df.withColumn("history", F.collect_list("label").over(history_window))
        .withColumns(features)
        .drop("history")
    )


def _fit(samples: DataFrame) -> Column:
    """Fit the model and return the predicted centred log volatility. The prior allows fitting on any sample size."""
    prior = samples.sparkSession.createDataFrame(PRIOR_SAMPLES, [*FEATURES, "label"])
    samples = samples.select(*prior.columns).unionByName(prior.coalesce(1))
    return clamp(
        fit_median_line(samples, FEATURES, start=F.col("own_level"), noise=0.05),
        -50.0,
        50.0,
    )


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)
