"""Named queries on the price history in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.prices import bars, clock, daily, signals, smoothing, splits
from quoteflow.sources.inputs import read_bronze


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5, 15 and 60-minute OHLC bars."""
    return bars.build_ohlc_bars(read_bronze(spark, data_dir))


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one row per symbol and minute, forward-filling prices to align symbols."""
    return bars.minute_grid(read_bronze(spark, data_dir))


def clock_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based 5, 15 and 60-minute moving averages and volatility, suited to irregular polling."""
    return clock.time_window_averages(read_bronze(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short, medium and long exponential moving averages."""
    return smoothing.exponential_averages(read_bronze(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index on 15-minute closes to identify overbought and oversold symbols."""
    return smoothing.relative_strength(read_bronze(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily open, close, overnight gap, daily return and five-day return."""
    return daily.returns(read_bronze(spark, data_dir))


def daily_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume-weighted and time-weighted average prices (VWAP and TWAP)."""
    return daily.compute_weighted_prices(read_bronze(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility from returns instead of price levels."""
    return daily.realized_volatility(read_bronze(spark, data_dir))


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol's volume was far above its trailing average."""
    return daily.find_unusual_volume(read_bronze(spark, data_dir))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes outside the Bollinger Bands, two standard deviations around the 60-quote moving average."""
    return signals.band_breakouts(read_bronze(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between each symbol's 5-quote and 15-quote moving averages."""
    return signals.find_crossovers(read_bronze(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a crossover strategy for each pair of moving averages against buy-and-hold."""
    return signals.crossover_backtest(read_bronze(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery timestamp."""
    return signals.max_drawdown(read_bronze(spark, data_dir))


def stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits, using the feed's reported percent change to distinguish them from crashes."""
    return splits.find_splits(read_bronze(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each quote's price for later splits so that a symbol's history is continuous."""
    return splits.adjust_for_splits(
        read_bronze(spark, data_dir), stock_splits(spark, data_dir)
    )
