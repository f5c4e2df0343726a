"""Detect and adjust for stock splits, which look like crashes in stored prices and raise false volatility alerts.

The quote service reports each change relative to a split-adjusted previous close. A split therefore
appears as a simple ratio between the stored close and the close implied by the next day's changes,
whereas the two are equal after a real crash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import array_median, clamp, is_finite
from quoteflow.functions.times import utc_date
from quoteflow.layers.usable import usable_quotes
from quoteflow.operators.lookup import lookup_join
from quoteflow.operators.picks import top_per_key
from quoteflow.operators.ranking import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from quoteflow.prices.daily import SYMBOL_DAY
from quoteflow.session import checkpoint_rows

# A split ratio is rounded to a multiple of the coarsest step that matches within its relative tolerance.
RATIO_STEP_TOLERANCES = {5: 0.03, 1: 0.05, 1 / 2: 0.04, 1 / 3: 0.015, 1 / 4: 0.015}
# A day's close is the latest of its last CLOSING_QUOTES prices, skipping bad ticks (off the median by TICK_FACTOR).
CLOSING_QUOTES, TICK_FACTOR = 5, 1.5


def find_splits(bronze: DataFrame) -> DataFrame:
    """Return each split's effective date, ``ratio`` of new to old shares, and stored and implied previous close.

    Any integer ratio qualifies if its smaller term is at most four. A split observed in only one quote must be
    confirmed on the next day, since a bad tick would look the same.
    """
    window = Window.partitionBy("symbol").orderBy("quote_date")
    daily = _summarize_days(bronze).withColumns(
        {
            "prices": F.lag("last_prices").over(window),
            "close_before": F.lag("low").over(window),
        }
    )
    prices = F.col("prices")
    implied = F.col("implied_close")
    stored = F.col("stored_close")
    daily = daily.dropna(subset=["low", "prices"])
    daily = daily.withColumn(
        "implied_close", clamp(prices[0], F.col("low"), F.col("high"))
    )

    def is_valid_tick(price: Column) -> Column:
        # Include the adjacent closes so that the median stays robust on days with few quotes.
        median = array_median(
            F.concat(prices, F.array_compact(F.array("close_before", implied)))
        )
        return (F.abs(F.log(price / median)) < math.log(TICK_FACTOR)) | _is_near_one(
            price / implied
        )

    daily = daily.withColumn("stored_close", F.get(F.filter(prices, is_valid_tick), 0))
    daily = daily.withColumn(
        "shares", _nearest_split_ratio(F.greatest(stored / implied, implied / stored))
    )
    daily = daily.withColumn(
        "ratio",
        F.when(stored > implied, F.col("shares")).otherwise(1 / F.col("shares")),
    )

    ratio = F.col("ratio")
    is_single_quote = F.col("witnesses") == 1
    is_confirmed = F.coalesce(
        ~_is_near_one(ratio * F.lead(ratio).over(window)), F.lit(False)
    )
    reverts_bad_tick = F.coalesce(
        F.lag(is_single_quote).over(window)
        & _is_near_one(ratio * F.lag(ratio).over(window)),
        F.lit(False),
    )
    daily = daily.withColumn(
        "is_split", (ratio != 1) & (is_confirmed | ~is_single_quote) & ~reverts_bad_tick
    )
    return daily.where("is_split").select(
        *SYMBOL_DAY, "stored_close", "implied_close", "ratio"
    )


def adjust_for_splits(bronze: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute each quote's split-adjusted price, given each split's ``symbol``, ``quote_date`` and ``ratio``."""

    def apply_if_later(factor: Column, split: Column) -> Column:
        return F.when(
            split["quote_date"] > utc_date("timestamp"), factor * split["ratio"]
        ).otherwise(factor)

    sorted_splits = F.sort_array(F.collect_list(F.struct("quote_date", "ratio")))
    quotes = lookup_join(
        usable_quotes(bronze),
        splits.groupBy("symbol").agg(sorted_splits.alias("splits")),
        ["symbol"],
        "left",
    )
    factor = F.coalesce(F.aggregate("splits", F.lit(1.0), apply_if_later), F.lit(1.0))
    with_factor = quotes.select(
        "symbol", "timestamp", "price", factor.alias("split_factor")
    )
    return with_factor.withColumn(
        "adjusted_price", F.col("price") / F.col("split_factor")
    )


def _summarize_days(bronze: DataFrame) -> DataFrame:
    """Return each day's ``last_prices``, newest first, and the low and high medians of its implied previous closes.

    ``witnesses`` is the number of quotes that imply a previous close.
    """
    change = F.col("change_percent")
    implied_close = F.when(
        is_finite(change) & (change > -100), F.col("price") / (1 + change / 100)
    )
    quotes = usable_quotes(bronze, "change_percent").withColumns(
        {"quote_date": utc_date("timestamp"), "base": implied_close}
    )
    quotes = checkpoint_rows(quotes.select(*SYMBOL_DAY, "timestamp", "price", "base"))
    last_quotes = top_per_key(
        quotes, SYMBOL_DAY, [F.desc("timestamp")], CLOSING_QUOTES
    ).groupBy(*SYMBOL_DAY)
    closes = last_quotes.agg(
        F.sort_array(F.collect_list(F.struct("position", "price")))["price"].alias(
            "last_prices"
        )
    )

    implied_closes = quotes.where(F.col("base") > 0)
    medians = values_at_ranks(
        implied_closes,
        SYMBOL_DAY,
        "base",
        {"low": percentile_rank(50), "high": upper_middle_rank},
    )
    quote_counts = implied_closes.groupBy(*SYMBOL_DAY).agg(
        F.count("*").alias("witnesses")
    )
    return closes.join(
        medians.join(quote_counts, list(SYMBOL_DAY)), list(SYMBOL_DAY), "left"
    )


def _nearest_split_ratio(factor: Column) -> Column:
    nearest = {step: F.round(factor / step) * step for step in RATIO_STEP_TOLERANCES}
    return F.coalesce(
        *(
            F.when(
                F.abs(nearest[step] / factor - 1) <= RATIO_STEP_TOLERANCES[step],
                nearest[step],
            )
            for step in RATIO_STEP_TOLERANCES
        )
    )


def _is_near_one(ratio: Column) -> Column:
    return F.abs(ratio - 1) <= RATIO_STEP_TOLERANCES[1]
