"""Named queries over a data directory, covering each pipeline step from API responses to Gold, plus reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteflow.layers import bronze, gold, reports, silver
from quoteflow.rules import AUDIT_TIME, RUN_TIME
from quoteflow.schemas import QUOTE_KEY, QUOTES
from quoteflow.sources.inputs import (
    read_batches,
    read_bronze,
    read_payloads,
    read_watchlists,
)


def parse_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed responses into typed quotes, skipping failed responses."""
    return bronze.parse_payloads(read_payloads(spark, data_dir))


def ingest_quote_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes for one ingestion run, parsed from successful responses for watchlist symbols."""
    return bronze.parse_payloads(
        bronze.filter_by_symbols(
            read_payloads(spark, data_dir), read_watchlists(spark, data_dir)
        )
    )


def typed_quote_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes from every fetched batch that passes schema validation."""
    return bronze.select_valid_batch_quotes(read_batches(spark, data_dir))


def quote_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema validation result for each fetched batch, including any missing fields."""
    return bronze.validate_batches(read_batches(spark, data_dir))


def ingestion_metadata(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the quotes from valid batches with ingestion timestamp, date and source, ready for Bronze."""
    return bronze.with_ingestion_metadata(typed_quote_batch(spark, data_dir), run_time)


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows for symbols on any watchlist."""
    return bronze.filter_by_symbols(
        read_bronze(spark, data_dir), read_watchlists(spark, data_dir)
    )


def bronze_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = AUDIT_TIME
) -> DataFrame:
    """Return a snapshot of Bronze as of ``cutoff``."""
    return bronze.known_at(read_bronze(spark, data_dir), cutoff)


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows with a positive price and non-negative volume."""
    return silver.filter_valid_rows(read_bronze(spark, data_dir))


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid Bronze rows by symbol and timestamp, keeping the earliest ingested."""
    return silver.deduplicate_quotes(valid_quotes(spark, data_dir))


def ma_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the moving average of its symbol's last 5 prices."""
    return _compute_silver_columns(spark, data_dir, "price", "ma_5min")


def ma_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the moving average of its symbol's last 15 prices."""
    return _compute_silver_columns(spark, data_dir, "price", "ma_15min")


def ma_1hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the moving average of its symbol's last 60 prices."""
    return _compute_silver_columns(spark, data_dir, "price", "ma_1hr")


def volume_avg_1hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the moving average of its symbol's last 60 volumes."""
    return _compute_silver_columns(spark, data_dir, "volume", "volume_avg_1hr")


def price_stddev_1hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the sample standard deviation of its symbol's last 60 prices."""
    return _compute_silver_columns(spark, data_dir, "price", "price_stddev_1hr")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with the coefficient of variation (in percent) of its symbol's last 60 prices."""
    return _compute_silver_columns(
        spark, data_dir, "ma_1hr", "price_stddev_1hr", "volatility"
    )


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned quote with its data quality score of 100, 80 or 50."""
    return _compute_silver_columns(
        spark, data_dir, "volume", "volatility", "data_quality_score"
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned quote per symbol with its moving average and volatility."""
    return gold.get_latest_from_bronze(read_bronze(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per symbol with its movement type."""
    return gold.movers(latest_quotes(spark, data_dir))


def price_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the symbols with an active alert and its type: price spike, price drop or high volatility."""
    return gold.alerts(latest_quotes(spark, data_dir), run_time)


def movers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by percent change descending."""
    return gold.rank_movers(latest_quotes(spark, data_dir))


def volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by volatility descending."""
    return gold.rank_volatility_leaders(latest_quotes(spark, data_dir))


def gold_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = AUDIT_TIME
) -> DataFrame:
    """Reconstruct the Gold movers and alerts as of ``cutoff``, for auditing."""
    return gold.with_alert_type(
        gold.movers(gold.get_latest_from_bronze(bronze_as_of(spark, data_dir, cutoff)))
    )


def bronze_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze row count, distinct symbol count and fetch time range."""
    return reports.summarize_bronze(read_bronze(spark, data_dir))


def symbols_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct symbols in Bronze."""
    return bronze_statistics(spark, data_dir).select("symbols_tracked")


def quote_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest fetch times in Bronze."""
    return bronze_statistics(spark, data_dir).select("first_ts", "last_ts")


def silver_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver row count, distinct symbol count, average volatility and average quality score."""
    return reports.summarize_silver(
        _compute_silver_columns(spark, data_dir, "volatility", "data_quality_score")
    )


def silver_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average volatility and average quality score across all cleaned quotes."""
    return silver_statistics(spark, data_dir).select(
        "avg_volatility", "avg_quality_score"
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts in Bronze, after validation, in Silver and in Gold."""
    return reports.count_rows_by_stage(read_bronze(spark, data_dir))


def recent_bronze_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent raw rows across all symbols, for spot-checking an ingestion run."""
    return reports.get_recent_rows(read_bronze(spark, data_dir))


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent raw quotes without ingestion metadata."""
    return recent_bronze_quotes(spark, data_dir).select("position", *QUOTES)


def recent_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent cleaned quotes with their indicators, for spot-checking a rebuild."""
    return reports.compute_recent_silver_rows(read_bronze(spark, data_dir))


def _compute_silver_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Compute the given Silver columns. Indicators depend only on price and volume, so other values are not read."""
    bronze_df = read_bronze(spark, data_dir).select(
        *QUOTE_KEY, "ingestion_timestamp", "price", "volume"
    )
    return silver.build_silver(bronze_df).select(*QUOTE_KEY, *columns)
