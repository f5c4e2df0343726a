"""Market breadth and top gainers and losers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.numbers import is_finite
from quoteflow.functions.times import HOUR, floor_to_period, utc_date
from quoteflow.layers.usable import get_closing_quotes
from quoteflow.operators.picks import top_per_key
from quoteflow.rules import THRESHOLDS, Thresholds

CLASS_COLUMNS = {
    "Strong Gainer": "strong_gainers",
    "Gainer": "gainers",
    "Neutral": "neutral",
    "Loser": "losers",
    "Strong Loser": "strong_losers",
}


def hourly_breadth(bronze: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Count the symbols quoted in each clock hour by the movement class of their closing quote."""
    closes = get_closing_quotes(
        bronze, "change_percent", hour_start=floor_to_period("timestamp", HOUR)
    )
    counts = (
        F.count_if(F.col("movement") == label).alias(name)
        for label, name in CLASS_COLUMNS.items()
    )
    return (
        closes.withColumn("movement", labels.movement_type(thresholds))
        .groupBy("hour_start")
        .agg(F.count("*").alias("symbols"), *counts)
    )


def daily_movers(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers per UTC day, ranked by the percent change of their closing quote."""
    change = F.col("change_percent")
    closes = get_closing_quotes(
        bronze, "change_percent", quote_date=utc_date("timestamp")
    )
    movers = closes.where(is_finite(change) & (change != 0))
    labelled = movers.withColumn(
        "side", F.when(change > 0, "gainer").otherwise("loser")
    )
    ranked = top_per_key(
        labelled, ["quote_date", "side"], [F.abs(change).desc(), "symbol"], top_n
    )
    return ranked.select(
        "quote_date", "side", "position", "symbol", "price", "change_percent"
    )
