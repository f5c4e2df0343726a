"""Select current quotes and format them for display. The views accept any DataFrame with one quote per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import text
from quoteflow.operators.picks import first_per_key, newest_first


def get_current_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest raw quote for each symbol, without filtering out zero or negative values."""
    return first_per_key(
        quotes,
        ["symbol"],
        [newest_first("timestamp"), "price", "volume", "change_percent"],
    )


def format_price_cards(current_quotes: DataFrame) -> DataFrame:
    """Format price and change as strings, plus a summary line such as ``SYM: $1.50 (0.25%)``."""
    formatted = current_quotes.select(
        "symbol",
        text.format_currency("price").alias("price_text"),
        text.percent("change_percent").alias("change_text"),
    )
    change = F.concat(F.lit("("), "change_text", F.lit(")"))
    return formatted.withColumn(
        "line", F.concat_ws(" ", F.concat("symbol", F.lit(":")), "price_text", change)
    )


def build_comparison_series(current_quotes: DataFrame) -> DataFrame:
    """Return the values and labels for the price and volume charts."""
    return current_quotes.select(
        "symbol",
        "price",
        text.format_currency("price").alias("price_label"),
        "volume",
        text.format_thousands("volume").alias("volume_label"),
    )


def format_detail_rows(current_quotes: DataFrame) -> DataFrame:
    """Return the detail table rows, with price, signed change and volume formatted as strings."""
    return current_quotes.select(
        "symbol",
        text.format_currency("price").alias("price"),
        text.percent("change_percent", signed=True).alias("change"),
        text.format_thousands("volume").alias("volume"),
        "timestamp",
    )
