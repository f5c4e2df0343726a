"""Hourly log returns, the basis for cross-symbol comparisons.

Quotes are first downsampled to one close per symbol and hour, so hot symbols do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import clamp, log_return
from quoteflow.functions.times import HOUR, floor_to_period, micros_between
from quoteflow.layers.usable import get_closing_quotes
from quoteflow.session import checkpoint_rows

MIN_HOURS = 20
RETURN_LIMIT = 0.05


def hourly_returns(bronze: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and clock ``hour``, where both that hour and the previous one have quotes."""
    closes = get_closing_quotes(bronze, hour=floor_to_period("timestamp", HOUR))
    window = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive = micros_between(F.lag("hour").over(window), "hour") == HOUR
    hourly_return = F.when(
        is_consecutive, log_return(F.lag("price").over(window), "price")
    )
    return closes.select("symbol", "hour", hourly_return.alias("log_return")).where(
        F.isnotnull("log_return")
    )


def align_returns(returns: DataFrame) -> DataFrame:
    """Collect each symbol's ``returns`` into an array aligned on all market hours, with nulls for missing hours."""
    returns = checkpoint_rows(returns)
    all_hours = returns.agg(
        F.map_from_entries(F.collect_set(F.struct("hour", F.lit(True))))
    ).scalar()
    returns_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "log_return")))
    symbols = returns.groupBy("symbol").agg(
        F.count("*").alias("hours"), returns_by_hour.alias("own")
    )
    padded = F.map_zip_with("all_hours", "own", lambda hour, is_open, value: value)
    return symbols.withColumn("all_hours", all_hours).select(
        "symbol", "hours", F.sort_array(F.map_entries(padded))["value"].alias("returns")
    )


def build_return_vectors(returns: DataFrame, limit: float = RETURN_LIMIT) -> DataFrame:
    """Build a zero-filled ``vector`` of returns per symbol, dropping all-zero vectors.

    Returns are clipped to ``[-limit, limit]`` so that a bad tick cannot dominate.
    """
    vector = F.transform(
        "returns", lambda value: F.coalesce(clamp(value, -limit, limit), F.lit(0.0))
    )
    vectors = align_returns(returns).select("symbol", vector.alias("vector"))
    return vectors.where(F.exists("vector", lambda value: value != 0))
