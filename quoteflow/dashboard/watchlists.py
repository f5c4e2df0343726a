"""Join per-symbol results to watchlists and requests. Each result is computed once and reused across watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import is_finite
from quoteflow.functions.times import SECOND, add_micros, utc_date, format_utc
from quoteflow.layers.usable import usable_quotes, filter_usable_rows
from quoteflow.operators.asof import asof_join
from quoteflow.operators.lookup import SizedTable, lookup_join
from quoteflow.operators.picks import newest_first
from quoteflow.rules import REFRESH_SECONDS
from quoteflow.session import checkpoint_rows


def get_distinct_entries(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols of each watchlist."""
    return (
        watchlists.select("watchlist_id", "symbol").dropna(subset="symbol").distinct()
    )


def join_to_watchlists(watchlists: DataFrame, per_symbol: DataFrame) -> DataFrame:
    """Join a DataFrame with one row per symbol to every watchlist that contains the symbol."""
    return lookup_join(get_distinct_entries(watchlists), per_symbol, ["symbol"]).select(
        "watchlist_id", *per_symbol.columns
    )


def compute_coverage(watchlists: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the requested and fetched symbol counts and the latest quote timestamp for each watchlist."""
    latest_timestamps = quotes.groupBy("symbol").agg(
        F.max("timestamp").alias("timestamp")
    )
    coverage = (
        lookup_join(
            watchlists.select("watchlist_id", "symbol").distinct(),
            latest_timestamps,
            ["symbol"],
            "left",
        )
        .groupBy("watchlist_id")
        .agg(
            F.count("symbol").alias("requested"),
            F.count("timestamp").alias("fetched"),
            F.max("timestamp").alias("last_updated"),
        )
    )
    return coverage.withColumn("last_updated_text", format_utc("last_updated"))


def build_daily_digest(watchlists: DataFrame, bronze: DataFrame) -> DataFrame:
    """Summarize gainers, losers, best and worst symbol per watchlist and UTC day, by last finite change per symbol."""
    daily_changes = (
        usable_quotes(bronze, "change_percent")
        .where(is_finite("change_percent"))
        .groupBy("symbol", utc_date("timestamp").alias("quote_date"))
        .agg(F.max_by("change_percent", "timestamp").alias("change"))
    )
    changes_by_symbol = daily_changes.groupBy("symbol").agg(
        F.collect_list(F.struct("quote_date", "change")).alias("days")
    )
    change = F.col("change")
    return (
        join_to_watchlists(watchlists, changes_by_symbol)
        .select("watchlist_id", "symbol", F.inline("days"))
        .groupBy("watchlist_id", "quote_date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(change > 0).alias("gainers"),
            F.count_if(change < 0).alias("losers"),
            F.min_by("symbol", F.struct(-change, "symbol")).alias("best_symbol"),
            F.max(change).alias("best_change"),
            F.min_by("symbol", F.struct(change, "symbol")).alias("worst_symbol"),
            F.min(change).alias("worst_change"),
        )
    )


def group_symbols_by_watchlist(watchlists: DataFrame) -> SizedTable:
    """Collect distinct ``symbols`` into one row per watchlist, so hot keys can be broadcast separately."""
    return SizedTable.stored(
        watchlists.groupBy("watchlist_id").agg(F.collect_set("symbol").alias("symbols"))
    )


def explode_request_symbols(
    requests: DataFrame, watchlist_symbols: SizedTable
) -> DataFrame:
    """Return one row per request and watchlist symbol, with the refresh interval in ``interval_us``."""
    interval_us = (
        F.coalesce("refresh_seconds", F.lit(REFRESH_SECONDS)).cast("bigint") * SECOND
    )
    return watchlist_symbols.join_to(requests, ["watchlist_id"]).select(
        "request_id",
        F.explode("symbols").alias("symbol"),
        "requested_at",
        interval_us.alias("interval_us"),
    )


def get_quotes_as_of_requests(
    requests: DataFrame, watchlists: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the latest quote ingested as of the request time for each request and symbol, with a staleness flag.

    Deduplication keeps the earliest ingested record, as this join does, so no separate deduplication pass is needed.
    """
    joined = asof_join(
        checkpoint_rows(
            explode_request_symbols(requests, group_symbols_by_watchlist(watchlists))
        ),
        filter_usable_rows(bronze),
        ["symbol"],
        probe_time="requested_at",
        probe_id="request_id",
        fact_time="ingestion_timestamp",
        fact_order=[
            newest_first("timestamp").alias("age"),
            "ingestion_timestamp",
            "price",
        ],
    )
    quote_ts = F.timestamp_micros(-F.col("match.age"))
    is_stale = F.coalesce(
        F.col("requested_at") > add_micros(quote_ts, F.col("interval_us")), F.lit(True)
    )
    return joined.select(
        "request_id",
        "symbol",
        quote_ts.alias("quote_ts"),
        "match.price",
        is_stale.alias("is_stale"),
    )
