"""Named queries that run a table job on a data directory in a scratch lake and return its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.times import DAY, timestamp_or_now
from quoteflow.layers import bronze, gold, reports, silver
from quoteflow.plans import loading, maintenance, medallion, removal
from quoteflow.rules import EXPIRY_TIME, FAULTY_DATE, FAULTY_SOURCE, RUN_TIME
from quoteflow.schemas import INDICATORS, QUOTE_KEY
from quoteflow.sources.inputs import (
    read_batches,
    read_bronze,
    read_payloads_to_decode,
    read_watchlists,
)
from quoteflow.sources.lake import Lake
from quoteflow.sources.replay import NUM_MICRO_BATCHES, split_into_micro_batches


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the responses for watchlist symbols into Bronze, quarantining rejected responses."""
    lake = Lake.scratch(spark)
    medallion.ingest(
        lake,
        read_payloads_to_decode(spark, data_dir),
        read_watchlists(spark, data_dir),
        run_time,
    )
    return lake.bronze.read()


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be decoded into quotes, each with its rejection reason."""
    quarantine_table = Lake.scratch(spark).rejected_payloads
    quarantine_table.append(
        bronze.select_rejected_payloads(
            bronze.decode_payloads(read_payloads_to_decode(spark, data_dir))
        )
    )
    return quarantine_table.read().select("symbol", "fetched_at", "reason")


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Bronze history as a partitioned table and read it back in full."""
    return _create_lake_with_history(spark, data_dir).bronze.read()


def bronze_append(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append valid batches to the Bronze history and return the full table."""
    lake = _create_lake_with_history(spark, data_dir)
    loading.append_batches(lake, read_batches(spark, data_dir), run_time)
    return lake.bronze.read()


def bronze_replay_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge valid batches into Bronze, skipping duplicate quotes, and return the inserted rows."""
    lake = _create_lake_with_history(spark, data_dir)
    loading.merge_batches(lake, read_batches(spark, data_dir), run_time)
    is_current_run = F.col("ingestion_timestamp") == timestamp_or_now(run_time)
    return (
        lake.bronze.read()
        .where(is_current_run)
        .exceptAll(read_bronze(spark, data_dir).where(is_current_run))
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, num_appends: int = NUM_MICRO_BATCHES
) -> DataFrame:
    """Load Bronze in micro-batches, compact it, and profile each date with its file counts before and after."""
    table = Lake.scratch(spark).bronze
    time_of_day = F.unix_micros("ingestion_timestamp") % DAY
    for batch_df in split_into_micro_batches(
        read_bronze(spark, data_dir), time_of_day, num_appends
    ):
        table.append(batch_df, spread=False)
    before_df = maintenance.count_files_per_day(table).withColumnRenamed(
        "files", "files_before"
    )
    maintenance.compact(table)
    after_df = maintenance.count_files_per_day(table).withColumnRenamed(
        "files", "files_after"
    )
    return (
        reports.summarize_bronze_by_date(table.read())
        .join(before_df, "ingestion_date")
        .join(after_df, "ingestion_date")
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPIRY_TIME
) -> DataFrame:
    """Archive Bronze rows that are past the retention period and no longer needed, and return the remaining rows."""
    lake = _create_lake_with_history(spark, data_dir)
    removal.expire_bronze(lake, run_time)
    return lake.bronze.read()


def load_retraction(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Retract a faulty load from all three layers and return the affected Silver rows."""
    lake = _create_lake_with_history(spark, data_dir)
    medallion.refine(lake)
    medallion.publish(lake, run_time)
    changes_df = removal.retract_load(lake, FAULTY_SOURCE, FAULTY_DATE, run_time)
    return changes_df.select(
        *QUOTE_KEY, "action", "price", "volume", "ma_1hr", "volatility"
    )


def silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze, partitioned by ingestion date and symbol, and read it back."""
    lake = Lake.scratch(spark, symbol_folders=True)
    medallion.store_silver(lake, read_bronze(spark, data_dir))
    return lake.silver.read()


def silver_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver in the compact layout, partitioned by ingestion date and sorted by symbol, and read it back."""
    return _create_lake_with_silver(spark, data_dir).silver.read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge valid batches into an existing Silver table and return the inserted or updated rows."""
    lake = _create_lake_with_silver(spark, data_dir)
    quotes_df = loading.validate_batches(lake, read_batches(spark, data_dir))
    incoming_df = bronze.with_monotonic_ingestion_metadata(
        quotes_df, lake.silver.read(), run_time
    )
    return maintenance.merge_into_silver(lake, incoming_df).select(
        *QUOTE_KEY, "action", "price", "volume", *INDICATORS
    )


def latest_quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid batches into the last quotes table. A late-arriving quote never replaces a newer one."""
    lake = Lake.scratch(spark)
    loading.rebuild_last_quotes(lake, read_bronze(spark, data_dir))
    loading.upsert_last_quotes(lake, read_batches(spark, data_dir))
    return lake.last_quotes.read()


def gold_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish movers, volatility leaders and alerts from Silver, and return them joined by symbol."""
    lake = Lake.scratch(spark)
    medallion.publish_from_silver(
        lake, silver.build_silver(read_bronze(spark, data_dir)), run_time
    )
    return medallion.read_gold_by_symbol(lake)


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold, then count movers, leaders, highly volatile symbols and alerts from the stored tables."""
    lake = Lake.scratch(spark)
    medallion.store_gold(
        lake, gold.get_latest_from_bronze(read_bronze(spark, data_dir)), RUN_TIME
    )
    return medallion.read_gold_counts(lake)


def gold_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold and return the row count of each table."""
    counts_df = (
        gold_summary(spark, data_dir)
        .drop("high_volatility")
        .toDF("top_movers", "volatility", "alerts")
    )
    return counts_df.unpivot([], counts_df.columns, "table_name", "row_count")


def medallion_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest, refine and publish on top of the Bronze history, and return each symbol's status."""
    lake = _create_lake_with_history(spark, data_dir)
    medallion.refresh(
        lake,
        read_payloads_to_decode(spark, data_dir),
        read_watchlists(spark, data_dir),
        run_time,
    )
    return medallion.read_symbol_status(lake)


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    lake.bronze.append(read_bronze(spark, data_dir), spread=False)
    return lake


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    medallion.store_silver(lake, read_bronze(spark, data_dir))
    return lake
