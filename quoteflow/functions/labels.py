"""Classification rules for a single quote: validity, volatility, quality, movement and alert type.

Spark orders NaN above every number, so NaN satisfies every "greater than" comparison here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions.numbers import as_column
from quoteflow.rules import THRESHOLDS, Thresholds


def has_valid_price(finite_only: bool = False) -> Column:
    """Return whether the price is positive. NaN and infinity are valid unless ``finite_only`` is set."""
    price = F.col("price")
    if finite_only:
        return (price > 0) & (price < math.inf)
    # Parquet statistics can omit NaN, so predicate pushdown on the comparison alone could skip NaN rows.
    return (price > 0) | F.isnan(price)


def is_valid(finite_only: bool = False) -> Column:
    """Return whether a row has a valid price and a non-negative volume."""
    return has_valid_price(finite_only) & (F.col("volume") >= 0)


def volatility(stddev: Column | str, mean: Column | str) -> Column:
    """Return the standard deviation as a percentage of the mean, or 0 if the mean is not positive."""
    mean = as_column(mean)
    return F.when(mean > 0, 100 * as_column(stddev) / mean).otherwise(0.0)


def quality_score(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Score a quote: 50 without trades, 100 with trades and plausible volatility, and 80 otherwise."""
    has_trades = F.col("price").isNotNull() & (F.col("volume") > 0)
    is_plausible = F.col("volatility") < thresholds.trusted_volatility
    return F.when(has_trades, F.when(is_plausible, 100).otherwise(80)).otherwise(50)


def movement_type(thresholds: Thresholds = THRESHOLDS) -> Column:
    """The class of ``change_percent``, from Strong Gainer to Strong Loser; 0 and null are Neutral."""
    change = F.col("change_percent")
    direction = (
        F.when(change > 0, "Gainer").when(change < 0, "Loser").otherwise("Neutral")
    )
    return F.when(
        F.abs(change) > thresholds.strong_move, F.concat(F.lit("Strong "), direction)
    ).otherwise(direction)


def change_alert(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return SPIKE or DROP if the absolute ``change_percent`` exceeds the alert threshold, otherwise null."""
    change = F.col("change_percent")
    return F.when(
        F.abs(change) > thresholds.alert_change,
        F.when(change > 0, "SPIKE").otherwise("DROP"),
    )


def alert_type(thresholds: Thresholds = THRESHOLDS) -> Column:
    """Return the quote's alert type, or null. SPIKE and DROP take precedence over HIGH_VOLATILITY."""
    volatility_alert = F.when(
        F.col("volatility") > thresholds.alert_volatility, "HIGH_VOLATILITY"
    )
    return F.coalesce(change_alert(thresholds), volatility_alert)
