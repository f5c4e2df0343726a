"""Input quotes for analytics: Silver quotes excluding NaN and infinite prices.

Each function takes the value columns the caller needs in addition to price, and reads only the
tie-breaker columns required to deduplicate those values deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quoteflow.functions.times import utc_date
from quoteflow.layers.silver import (
    build_timeline,
    dedup_sort_keys,
    filter_valid_rows,
    with_indicators,
    deduplicate_quotes,
)
from quoteflow.operators.picks import first_per_key, newest_first
from quoteflow.operators.timeline import Timeline
from quoteflow.rules import EARLIEST_INGESTED, FRAMES, Frames
from quoteflow.schemas import QUOTE_KEY


def filter_usable_rows(bronze_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return the valid Bronze rows with a finite price, including duplicates."""
    num_tiebreakers = 1 + max(
        EARLIEST_INGESTED.index(name) for name in ("price", *value_cols)
    )
    return filter_valid_rows(bronze_df, finite_only=True).select(
        *QUOTE_KEY, *EARLIEST_INGESTED[:num_tiebreakers]
    )


def usable_quotes(bronze_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return the usable rows, deduplicated by symbol and timestamp."""
    return deduplicate_quotes(filter_usable_rows(bronze_df, *value_cols))


def quote_series(bronze_df: DataFrame, *value_cols: str, lookback: int = 0) -> Timeline:
    """Build a timeline of usable quotes per symbol, ordered by timestamp."""
    return build_timeline(filter_usable_rows(bronze_df, *value_cols), lookback)


def daily_series(bronze_df: DataFrame, *value_cols: str, lookback: int = 0) -> Timeline:
    """Build a timeline partitioned by symbol and UTC ``quote_date``, so windows never cross a day boundary."""
    usable_df = filter_usable_rows(bronze_df, *value_cols).withColumn(
        "quote_date", utc_date("timestamp")
    )
    return Timeline.of(
        usable_df,
        ["symbol", "quote_date"],
        ["timestamp"],
        lookback=lookback,
        prefer=dedup_sort_keys(usable_df),
    )


def volatility_series(bronze_df: DataFrame, frames: Frames = FRAMES) -> Timeline:
    """Build a per-symbol timeline with ``change_percent`` and indicators. The lookback allows an extra one-row lag."""
    return with_indicators(
        quote_series(bronze_df, "change_percent", lookback=frames.lookback + 1), frames
    )


def get_closing_quotes(
    bronze_df: DataFrame, *value_cols: str, **period_cols: Column
) -> DataFrame:
    """Return the last usable quote per symbol and period, selecting and deduplicating in a single aggregation."""
    usable_df = filter_usable_rows(bronze_df, *value_cols).withColumns(period_cols)
    return first_per_key(
        usable_df,
        ["symbol", *period_cols],
        [newest_first("timestamp"), *dedup_sort_keys(usable_df)],
    )
