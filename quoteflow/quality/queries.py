"""Named queries that monitor data quality in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.layers.bronze import parse_payloads
from quoteflow.quality import cleaning, estimates, feed, pollers, responses, ticks
from quoteflow.sources.inputs import read_batches, read_bronze, read_payloads_to_decode
from quoteflow.sources.lake import Lake


def cleaning_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Bronze rows dropped by cleaning, with the reason, to the quarantine table and read it back."""
    quarantine = Lake.scratch(spark).dropped_quotes
    quarantine.overwrite(cleaning.find_dropped_rows(read_bronze(spark, data_dir)))
    return quarantine.read()


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose valid duplicates have conflicting values."""
    return cleaning.find_conflicting_duplicates(read_bronze(spark, data_dir))


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows, duplicates and quality scores per ingestion date and source."""
    return cleaning.build_daily_report(read_bronze(spark, data_dir))


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of fetch-to-Bronze latency per ingestion date and source."""
    return feed.compute_latency_percentiles(read_bronze(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that arrived after a newer quote for the same symbol."""
    return feed.find_late_quotes(read_bronze(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's feed, relative to its median polling interval."""
    return feed.find_gaps(read_bronze(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose Gold row is stale or missing because they have no recent valid quotes."""
    return feed.find_stale_symbols(read_bronze(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed polls for a symbol, such as those caused by rate limiting."""
    return responses.find_outages(read_payloads_to_decode(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields present in each day's responses to detect schema drift."""
    return responses.profile_fields(read_payloads_to_decode(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad ticks and unadjusted splits that would distort averages and alerts."""
    return ticks.find_outliers(read_bronze(spark, data_dir))


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the feed repeated the same quote with new timestamps."""
    return ticks.find_frozen_quotes(read_bronze(spark, data_dir))


def change_percent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose reported percent change is inconsistent with the stored prices."""
    return ticks.find_inconsistent_changes(read_bronze(spark, data_dir))


def poller_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each batch quote to the nearest landed response and check whether their prices agree."""
    return pollers.reconcile_quotes(
        read_batches(spark, data_dir),
        parse_payloads(read_payloads_to_decode(spark, data_dir)),
    )


def approx_tracked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and quotes in Bronze, per ingestion date and cumulatively."""
    return estimates.estimate_distinct_counts(read_bronze(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by ingested row count."""
    return estimates.top_symbols_by_row_count(read_bronze(spark, data_dir))
