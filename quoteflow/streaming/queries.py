"""Named queries that replay a data directory through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.session import new_scratch_path
from quoteflow.sources.inputs import (
    read_bronze,
    read_payloads,
    read_requests,
    read_watchlists,
)
from quoteflow.sources.replay import split_into_micro_batches
from quoteflow.streaming.ingestion import FetchHealth, LakeRefresh, QuoteFeed
from quoteflow.streaming.job import StreamingJob
from quoteflow.streaming.refinement import CleanQuotes, Indicators, LatestMovers
from quoteflow.streaming.summaries import FeedSessions, PriceBars, SlidingVolatility
from quoteflow.streaming.watchlists import RequestUpdates, WatchlistNotices


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed quotes for watchlist symbols, excluding failed responses."""
    return _create_job(
        QuoteFeed, spark, symbols=read_watchlists(spark, data_dir)
    ).replay(_payload_micro_batches(spark, data_dir))


def micro_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Bronze, Silver and Gold with every micro-batch of responses and return each symbol's status."""
    return _create_job(
        LakeRefresh, spark, symbols=read_watchlists(spark, data_dir)
    ).replay(_payload_micro_batches(spark, data_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of fetch successes and failures by reason per five-minute window."""
    return _create_job(FetchHealth, spark).replay(
        _payload_micro_batches(spark, data_dir)
    )


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid quotes, deduplicated regardless of how late the duplicates arrive."""
    return _create_job(CleanQuotes, spark).replay(
        _bronze_micro_batches(spark, data_dir)
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's rolling indicators, updated and corrected with each micro-batch."""
    return _create_job(Indicators, spark).replay(_bronze_micro_batches(spark, data_dir))


def stream_latest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote and movement class."""
    return _create_job(LatestMovers, spark).replay(
        _bronze_micro_batches(spark, data_dir)
    )


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute OHLC bars, built incrementally."""
    return _create_job(PriceBars, spark).replay(_bronze_micro_batches(spark, data_dir))


def stream_sliding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's volatility over one-hour windows that slide every 15 minutes."""
    return _create_job(SlidingVolatility, spark).replay(
        _bronze_micro_batches(spark, data_dir)
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows in which each symbol's feed was active."""
    return _create_job(FeedSessions, spark).replay(
        _bronze_micro_batches(spark, data_dir)
    )


def stream_watchlist_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist's spike and drop notifications, one per symbol, alert type and day."""
    return _create_job(
        WatchlistNotices, spark, watchlists=read_watchlists(spark, data_dir)
    ).replay(_bronze_micro_batches(spark, data_dir))


def stream_request_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first new quote per symbol within each dashboard request's refresh interval."""
    request_batches = split_into_micro_batches(
        read_requests(spark, data_dir), F.unix_micros("requested_at")
    )
    job = _create_job(
        RequestUpdates, spark, watchlists=read_watchlists(spark, data_dir)
    )
    return job.replay(request_batches, _bronze_micro_batches(spark, data_dir))


def _create_job(
    job_class: type[StreamingJob], spark: SparkSession, **inputs: DataFrame
) -> StreamingJob:
    return job_class(
        spark, new_scratch_path(spark, "stream"), until_drained=True, **inputs
    )


def _payload_micro_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_micro_batches(
        read_payloads(spark, data_dir), F.unix_micros("fetched_at")
    )


def _bronze_micro_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_micro_batches(
        read_bronze(spark, data_dir), F.unix_micros("ingestion_timestamp")
    )
