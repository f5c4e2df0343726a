"""Anomaly detection for quotes that pass cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import array_median, is_finite, percent_change
from quoteflow.functions.times import utc_date
from quoteflow.layers.usable import (
    get_closing_quotes,
    daily_series,
    quote_series,
    usable_quotes,
)
from quoteflow.operators.lookup import lookup_join
from quoteflow.operators.runs import find_runs


def find_outliers(bronze: DataFrame, history: int = 15, factor: float = 2) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median of the preceding ``history`` prices."""
    timeline = quote_series(bronze, lookback=history)
    prior_prices = F.collect_list("price").over(
        timeline.window.rowsBetween(-history, -1)
    )
    candidates = (
        timeline.with_columns({"earlier": prior_prices})
        .rows()
        .where(F.array_size("earlier") == history)
    )

    price = F.col("price")
    median = F.col("median_price")
    # Most prices are close to all prior prices, so a min/max check avoids computing their median.
    is_suspect = (price > factor * F.array_min("earlier")) | (
        price < F.array_max("earlier") / factor
    )
    direction = F.when(price > factor * median, "high").when(
        price < median / factor, "low"
    )
    return (
        candidates.withColumn(
            "median_price", F.when(is_suspect, array_median(F.col("earlier")))
        )
        .select(
            "symbol", "timestamp", "price", "median_price", direction.alias("direction")
        )
        .where(F.isnotnull("direction"))
    )


def find_frozen_quotes(bronze: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find intraday runs of stale quotes, where the timestamp advances but price and volume do not change."""
    return find_runs(
        daily_series(bronze, "volume"), ["price", "volume"], min_length=min_quotes
    ).select(
        "symbol",
        F.col("first_at").alias("first_ts"),
        F.col("last_at").alias("last_ts"),
        F.col("length").alias("quotes"),
        "price",
        "volume",
    )


def find_inconsistent_changes(bronze: DataFrame, tolerance: float = 1) -> DataFrame:
    """Find quotes whose reported change is over ``tolerance`` points from that implied by the previous close."""
    symbol_window = Window.partitionBy("symbol").orderBy("quote_date")
    closes = get_closing_quotes(bronze, quote_date=utc_date("timestamp")).select(
        "symbol",
        "quote_date",
        F.lag("price").over(symbol_window).alias("previous_close"),
    )
    quotes = usable_quotes(bronze, "change_percent").where(is_finite("change_percent"))
    return (
        lookup_join(
            quotes.withColumn("quote_date", utc_date("timestamp")),
            closes,
            ["symbol", "quote_date"],
        )
        .withColumn("implied_change", percent_change("previous_close", "price"))
        .where(
            F.round(F.abs(F.col("change_percent") - F.col("implied_change")), 6)
            > tolerance
        )
        .select(
            "symbol",
            "timestamp",
            "price",
            "previous_close",
            "change_percent",
            "implied_change",
        )
    )
