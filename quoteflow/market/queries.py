"""Named cross-symbol queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.market import breadth, comovement, factors, risk
from quoteflow.sources.inputs import read_bronze, read_watchlists


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaining and losing symbols per hour."""
    return breadth.hourly_breadth(read_bronze(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers per day."""
    return breadth.daily_movers(read_bronze(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market."""
    return factors.compute_betas(read_bronze(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor in returns."""
    return factors.compute_factor_loadings(read_bronze(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations for symbol pairs that share a watchlist."""
    return comovement.watched_pair_correlations(
        read_bronze(spark, data_dir), read_watchlists(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated symbols that share watchlists, so their alerts can be treated as one event."""
    return comovement.find_correlated_groups(
        read_bronze(spark, data_dir), read_watchlists(spark, data_dir)
    )


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, find the five others with the most similar returns."""
    return comovement.find_similar_symbols(read_bronze(spark, data_dir))


def watchlist_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's hourly value at risk and expected shortfall as an equally weighted portfolio."""
    return risk.compute_tail_risk(
        read_bronze(spark, data_dir), read_watchlists(spark, data_dir)
    )
