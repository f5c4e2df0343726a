"""Metrics per symbol and UTC day. Multi-day windows run after aggregation, on one row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.functions.numbers import clamp, log_return, percent_change
from quoteflow.functions.times import micros_between, utc_date
from quoteflow.layers.silver import dedup_sort_keys
from quoteflow.layers.usable import daily_series, usable_quotes, filter_usable_rows
from quoteflow.operators.picks import newest_first
from quoteflow.operators.timeline import SeriesAggregate

SYMBOL_DAY = ("symbol", "quote_date")


def returns(bronze: DataFrame) -> DataFrame:
    """Compute the open, close, overnight gap, daily return and five-day return, skipping days without quotes."""
    quotes = filter_usable_rows(bronze).withColumn("quote_date", utc_date("timestamp"))
    daily_prices = quotes.groupBy(*SYMBOL_DAY).agg(
        F.min_by("price", F.struct("timestamp", *dedup_sort_keys(quotes))).alias(
            "open_price"
        ),
        F.min_by(
            "price", F.struct(newest_first("timestamp"), *dedup_sort_keys(quotes))
        ).alias("close_price"),
    )

    def lag_close(offset: int) -> Column:
        return F.lag("close_price", offset).over(_daily_window())

    return daily_prices.select(
        *SYMBOL_DAY,
        "open_price",
        "close_price",
        percent_change(lag_close(1), "open_price").alias("gap_pct"),
        percent_change(lag_close(1), "close_price").alias("return_pct"),
        percent_change(lag_close(5), "close_price").alias("return_5d_pct"),
    )


def compute_weighted_prices(bronze: DataFrame) -> DataFrame:
    """Compute the daily volume-weighted (``vwap``) and time-weighted (``twap``) average prices.

    Volume is cumulative within a day, so a quote's traded volume is its increase over the previous running maximum.
    """
    series = daily_series(bronze, "volume", lookback=1)
    series = series.with_columns(
        {
            "price_before": series.previous("price"),
            "volume_before": F.coalesce(series.previous("volume"), F.lit(0)),
            "waited": micros_between(series.previous("timestamp"), "timestamp"),
        }
    ).with_totals(most_before=SeriesAggregate(F.max, "volume_before"))
    quotes = series.rows().withColumn(
        "amount", F.greatest(F.col("volume") - F.col("most_before"), F.lit(0))
    )

    def weighted_mean(price_col: str, weight_col: str) -> Column:
        mean = F.try_divide(
            F.sum(F.col(price_col) * F.col(weight_col)), F.sum(weight_col)
        )
        return clamp(mean, F.min("price"), F.max("price"))

    return quotes.groupBy(*SYMBOL_DAY).agg(
        F.sum("amount").alias("traded"),
        weighted_mean("price", "amount").alias("vwap"),
        weighted_mean("price_before", "waited").alias("twap"),
    )


def realized_volatility(bronze: DataFrame) -> DataFrame:
    """Compute the square root of each day's sum of squared log returns, in percent.

    A steady trend has little effect on this measure.
    """
    series = daily_series(bronze, lookback=1)
    log_returns = series.with_columns(
        {"step": log_return(series.previous("price"), "price")}
    ).rows()
    return log_returns.groupBy(*SYMBOL_DAY).agg(
        F.count("step").alias("steps"),
        (100 * F.sqrt(F.sum(F.col("step") * F.col("step")))).alias("realized_pct"),
    )


def find_unusual_volume(
    bronze: DataFrame, lookback_days: int = 5, factor: float = 2
) -> DataFrame:
    """Return days whose volume exceeds ``factor`` times the symbol's trailing average.

    The average covers the previous ``lookback_days`` days that have quotes.
    """
    quotes = usable_quotes(bronze, "volume").withColumn(
        "quote_date", utc_date("timestamp")
    )
    daily_volumes = quotes.groupBy(*SYMBOL_DAY).agg(F.max("volume").alias("day_volume"))
    window = _daily_window().rowsBetween(-lookback_days, -1)
    baseline = F.when(
        F.count("*").over(window) == lookback_days, F.avg("day_volume").over(window)
    )
    return (
        daily_volumes.withColumn("usual_volume", baseline)
        .withColumn("volume_ratio", F.try_divide("day_volume", "usual_volume"))
        .where(F.col("volume_ratio") > factor)
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("quote_date")
