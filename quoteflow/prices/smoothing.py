"""Exponentially smoothed indicators, computed by a recurrence over each symbol's full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import MINUTE, floor_to_period
from quoteflow.layers.usable import get_closing_quotes, quote_series
from quoteflow.operators.recurrence import decaying_sums
from quoteflow.operators.timeline import Timeline
from quoteflow.rules import FRAMES


def exponential_averages(
    bronze: DataFrame, spans: Sequence[int] = (FRAMES.short, FRAMES.medium, FRAMES.long)
) -> DataFrame:
    """Compute an exponential moving average ``ema_<span>`` for each span, seeded with the symbol's first price.

    The recurrence runs on the average's offset from the price, so a constant price is reproduced exactly.
    """
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    series = quote_series(bronze, lookback=1)
    series = series.with_columns(
        {"fall": F.coalesce(series.previous("price") - F.col("price"), F.lit(0.0))}
    )
    series = series.with_columns(
        {name: decay * F.col("fall") for name, decay in decays.items()}
    )
    offsets = decaying_sums(series, decays, keep=["price"])
    return offsets.withColumns({name: F.col("price") + F.col(name) for name in decays})


def relative_strength(
    bronze: DataFrame, period: int = 14, bar_minutes: int = 15
) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) on bar closes.

    The RSI is null until ``period`` price changes are available, and 50 if there are no gains or losses.
    """
    closes = get_closing_quotes(
        bronze, bar_start=floor_to_period("timestamp", bar_minutes * MINUTE)
    )
    closes = closes.select("symbol", "bar_start", F.col("price").alias("close_price"))
    series = Timeline.of(closes, ["symbol"], ["bar_start"], lookback=period + 1)
    series = series.with_columns(
        {
            "move": F.col("close_price") - series.previous("close_price"),
            # This count is only accurate up to the lookback, which is enough to detect the end of the first period.
            "moves": F.row_number().over(series.window) - 1,
        }
    )

    def smoothing_term(change: Column) -> Column:
        change = F.greatest(change, F.lit(0.0))
        initial_mean = F.when(
            F.col("moves") == period, F.avg(change).over(series.last(period))
        )
        return initial_mean.when(F.col("moves") > period, change / period).otherwise(
            0.0
        )

    series = series.with_columns(
        {"gain": smoothing_term(F.col("move")), "loss": smoothing_term(-F.col("move"))}
    )
    averages = decaying_sums(
        series,
        dict.fromkeys(["gain", "loss"], 1 - 1 / period),
        keep=["close_price", "moves"],
    )
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return averages.select(
        *closes.columns, F.when(F.col("moves") >= period, rsi).alias("rsi")
    )
