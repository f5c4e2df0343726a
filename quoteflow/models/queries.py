"""Named queries that fit a model on a data directory. Forecasts log their holdout metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteflow.models.anomalies import score_quotes
from quoteflow.models.daily_volatility import forecast_daily_moves
from quoteflow.models.early_warning import forecast_alerts
from quoteflow.models.next_price import forecast_next_prices
from quoteflow.models.segments import segment_symbols
from quoteflow.rules import TRAINING_END
from quoteflow.sources.inputs import read_bronze


def next_price_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast the symbol's next price for each quote after the training period."""
    return forecast_next_prices(read_bronze(spark, data_dir), training_end).predictions


def alert_early_warning(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the next-hour spike or drop probability for each holdout hour that closes within the alert threshold."""
    return forecast_alerts(read_bronze(spark, data_dir), training_end).predictions


def volatility_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Forecast volatility for each symbol and day after the training period."""
    return forecast_daily_moves(read_bronze(spark, data_dir), training_end).predictions


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five segments by price level, trading volume and mean absolute change."""
    return segment_symbols(read_bronze(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote's price, volume and timing for anomalies against its symbol's baseline."""
    return score_quotes(read_bronze(spark, data_dir))
