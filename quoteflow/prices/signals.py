"""Trading signals, backtests and drawdowns computed from each symbol's price history."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import log_return
from quoteflow.layers.usable import quote_series
from quoteflow.operators.picks import first_per_key, newest_first
from quoteflow.operators.rolling import RollingStddev, RollingMean, with_rolling
from quoteflow.operators.runs import find_runs
from quoteflow.operators.timeline import Span, SeriesAggregate
from quoteflow.rules import FRAMES, Frames

# Relative tolerance for treating two averages as equal, so that rounding error does not trigger a signal.
TOLERANCE = 1e-9


def band_breakouts(
    bronze: DataFrame, deviations: float = 2, frames: Frames = FRAMES
) -> DataFrame:
    """Return quotes more than ``deviations`` standard deviations from the long moving average.

    Only quotes with a full window are considered.
    """
    series = quote_series(bronze, lookback=frames.lookback)
    series = series.with_columns(
        {"is_full": F.row_number().over(series.window) >= frames.long}
    )
    series = with_rolling(
        series,
        ma_1hr=RollingMean("price", frames.long),
        price_stddev_1hr=RollingStddev("price", frames.long),
    )
    z_score = F.col("z_score")
    return (
        series.rows()
        .withColumn(
            "z_score",
            F.try_divide(F.col("price") - F.col("ma_1hr"), "price_stddev_1hr"),
        )
        .where(F.col("is_full") & (F.abs(z_score) > deviations))
        .withColumn("side", F.when(z_score > 0, "upper").otherwise("lower"))
        .select(
            "symbol",
            "timestamp",
            "price",
            "ma_1hr",
            "price_stddev_1hr",
            "z_score",
            "side",
        )
    )


def find_crossovers(bronze: DataFrame, frames: Frames = FRAMES) -> DataFrame:
    """Return the quotes at which the short moving average crosses the medium one."""
    series = quote_series(bronze, lookback=frames.medium - 1)
    series = with_rolling(
        series,
        ma_5min=RollingMean("price", frames.short),
        ma_15min=RollingMean("price", frames.medium),
    )
    ma_diff = F.col("ma_5min") - F.col("ma_15min")
    without_ties = series.where(F.abs(ma_diff) > TOLERANCE * F.col("ma_15min"))
    with_direction = without_ties.with_columns(
        {"direction": F.when(ma_diff > 0, "up").otherwise("down")}
    )
    output_cols = ["price", "ma_5min", "ma_15min"]
    return (
        find_runs(with_direction, ["direction"], opening=output_cols)
        .where(F.isnotnull("previous_at"))
        .select(
            "symbol", F.col("first_at").alias("timestamp"), "direction", *output_cols
        )
    )


def crossover_backtest(bronze: DataFrame, frames: Frames = FRAMES) -> DataFrame:
    """Backtest, for each pair of window sizes, holding a symbol only while the fast average is above the slow one.

    A position taken at one quote earns the return to the next quote. Transaction costs are ignored.
    """
    window_sizes = sorted({frames.short, frames.medium, frames.long})
    strategies = {
        f"{fast}_{slow}": (fast, slow) for fast, slow in combinations(window_sizes, 2)
    }
    series = quote_series(bronze, lookback=frames.lookback + 2)
    series = with_rolling(
        series, **{f"mean_{size}": RollingMean("price", size) for size in window_sizes}
    )

    def lag_signal(name: str, offset: int) -> Column:
        fast, slow = strategies[name]
        buy_signal = F.col(f"mean_{fast}") > (1 + TOLERANCE) * F.col(f"mean_{slow}")
        return F.lag(buy_signal, offset, False).over(series.window)

    positions = series.with_columns(
        {
            "step": log_return(series.previous("price"), "price"),
            **{f"held_{name}": lag_signal(name, 1) for name in strategies},
            **{f"held_before_{name}": lag_signal(name, 2) for name in strategies},
        }
    ).rows()

    def summarize_strategy(name: str) -> Column:
        fast, slow = strategies[name]
        in_position = F.col(f"held_{name}")
        return F.struct(
            F.lit(fast).alias("fast_rows"),
            F.lit(slow).alias("slow_rows"),
            F.count_if(in_position & ~F.col(f"held_before_{name}")).alias("trades"),
            F.count_if(in_position).alias("held_steps"),
            F.round(F.sum(F.when(in_position, F.col("step")).otherwise(0.0)), 8).alias(
                "strategy_log_return"
            ),
        )

    buy_and_hold_return = log_return(
        F.min_by("price", "timestamp"), F.max_by("price", "timestamp")
    )
    results = positions.groupBy("symbol").agg(
        F.array(*map(summarize_strategy, strategies)).alias("outcomes"),
        F.round(buy_and_hold_return, 8).alias("hold_log_return"),
    )
    return results.select("symbol", F.inline("outcomes"), "hold_log_return")


def max_drawdown(bronze: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and its recovery timestamp, keeping the earliest on ties."""
    running_peak = SeriesAggregate(
        F.max, F.struct("price", newest_first("timestamp").alias("age"))
    )
    series = quote_series(bronze).with_totals(peak=running_peak)
    # A drawdown is recovered at the next quote whose price equals its running peak.
    ts_if_peak = F.when(F.col("price") == F.col("peak.price"), F.col("timestamp"))
    quotes = series.with_totals(
        recovered_ts=SeriesAggregate(F.min, ts_if_peak, Span.AHEAD)
    ).rows()
    drawdowns = quotes.select(
        "symbol",
        (100 * (1 - F.col("price") / F.col("peak.price"))).alias("drawdown_pct"),
        F.timestamp_micros(-F.col("peak.age")).alias("peak_ts"),
        F.col("peak.price").alias("peak_price"),
        F.col("timestamp").alias("trough_ts"),
        F.col("price").alias("trough_price"),
        "recovered_ts",
    )
    return first_per_key(drawdowns, ["symbol"], [-F.col("drawdown_pct"), "trough_ts"])
