"""Named queries that serve a dashboard from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.dashboard import board, watchlists
from quoteflow.layers import gold
from quoteflow.layers.bronze import parse_payloads
from quoteflow.sources.inputs import (
    read_bronze,
    read_payloads_to_decode,
    read_requests,
    read_watchlists,
)


def price_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each symbol's current price and change as card labels and a one-line summary."""
    return board.format_price_cards(_read_latest_raw_quotes(spark, data_dir))


def quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each watchlist's detail table from the raw API responses."""
    return watchlists.join_to_watchlists(
        read_watchlists(spark, data_dir),
        board.format_detail_rows(_read_latest_raw_quotes(spark, data_dir)),
    )


def watchlist_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each watchlist's price and volume chart series from the raw API responses."""
    return watchlists.join_to_watchlists(
        read_watchlists(spark, data_dir),
        board.build_comparison_series(_read_latest_raw_quotes(spark, data_dir)),
    )


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price chart series from each symbol's latest clean quote."""
    return board.build_comparison_series(
        _read_latest_clean_quotes(spark, data_dir)
    ).select("symbol", "price", F.col("price_label").alias("label"))


def volume_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volume chart series from each symbol's latest clean quote."""
    return board.build_comparison_series(
        _read_latest_clean_quotes(spark, data_dir)
    ).select("symbol", "volume", F.col("volume_label").alias("label"))


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of successfully fetched symbols and the last update time for each watchlist."""
    quotes = parse_payloads(read_payloads_to_decode(spark, data_dir))
    return watchlists.compute_coverage(read_watchlists(spark, data_dir), quotes)


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alerts for the symbols in each watchlist."""
    alerts = gold.alerts(_read_latest_clean_quotes(spark, data_dir))
    alert_details = alerts.select(
        "symbol", "alert_type", "price", "change_percent", "timestamp"
    )
    return watchlists.join_to_watchlists(
        read_watchlists(spark, data_dir), alert_details
    )


def watchlist_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gainer and loser counts and the best and worst symbol for each watchlist."""
    return watchlists.build_daily_digest(
        read_watchlists(spark, data_dir), read_bronze(spark, data_dir)
    )


def request_quotes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested symbol's latest quote as of the dashboard request time, with a staleness flag."""
    return watchlists.get_quotes_as_of_requests(
        read_requests(spark, data_dir),
        read_watchlists(spark, data_dir),
        read_bronze(spark, data_dir),
    )


def _read_latest_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return board.get_current_quotes(
        parse_payloads(read_payloads_to_decode(spark, data_dir))
    )


def _read_latest_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.get_latest_from_bronze(read_bronze(spark, data_dir))
