"""Load fetched batches into Bronze, with or without deduplication, and into the last quotes table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import as_utc
from quoteflow.layers import bronze, silver
from quoteflow.operators.lookup import SizedTable, find_missing_rows
from quoteflow.operators.picks import first_per_key, newest_first
from quoteflow.rules import SOURCE
from quoteflow.schemas import QUOTE_KEY, QUOTES
from quoteflow.sources.lake import Lake

log = logging.getLogger(__name__)


def validate_batches(lake: Lake, batches: DataFrame) -> DataFrame:
    """Return the quotes from batches that match the quote schema, and record failed batches in the quarantine table."""
    failed_batches = SizedTable.stored(bronze.failed_batches(batches))
    if failed_batches.rows:
        lake.failed_batches.append(failed_batches.table)
        log.warning(
            "Skipping %d batches that lack required fields; see %s",
            failed_batches.rows,
            lake.failed_batches.path,
        )
    return bronze.select_valid_batch_quotes(batches, failed_batches)


def append_batches(
    lake: Lake,
    batches: DataFrame,
    run_time: datetime | None = None,
    source: str = SOURCE,
) -> None:
    """Append all rows from valid batches to Bronze without deduplicating."""
    lake.bronze.append(
        bronze.with_ingestion_metadata(
            validate_batches(lake, batches), as_utc(run_time), source
        ),
        spread=False,
    )


def merge_batches(
    lake: Lake,
    batches: DataFrame,
    run_time: datetime | None = None,
    source: str = SOURCE,
) -> None:
    """Append distinct quotes from valid batches, skipping any that match a Bronze row on all five quote columns."""
    new_quotes_df = find_missing_rows(
        validate_batches(lake, batches), lake.bronze.read_or_empty(), QUOTE_KEY
    )
    lake.bronze.append(
        bronze.with_ingestion_metadata(new_quotes_df, as_utc(run_time), source),
        spread=False,
    )


def rebuild_last_quotes(lake: Lake, bronze_rows: DataFrame) -> None:
    """Rebuild the last quotes table from Bronze rows."""
    lake.last_quotes.overwrite(
        _get_latest_valid_quotes(bronze_rows).withColumn("action", F.lit("inserted"))
    )


def upsert_last_quotes(lake: Lake, batches: DataFrame) -> None:
    """Upsert each symbol's latest batch quote, updating only if it is newer. ``action`` records the outcome."""
    existing_df = lake.last_quotes.read_or_empty().select(
        "symbol", F.struct(*QUOTES).alias("stored")
    )
    incoming_df = _get_latest_valid_quotes(validate_batches(lake, batches)).select(
        "symbol", F.struct(*QUOTES).alias("offered")
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("offered.timestamp") > F.col("stored.timestamp"), "updated")
        .otherwise("kept")
    )
    merged_df = existing_df.join(incoming_df, "symbol", "full").select(
        F.when(action == "kept", F.col("stored"))
        .otherwise(F.col("offered"))
        .alias("quote"),
        action.alias("action"),
    )
    lake.last_quotes.rewrite(merged_df.select("quote.*", "action"))


def _get_latest_valid_quotes(df: DataFrame) -> DataFrame:
    valid_df = silver.filter_valid_rows(df).drop("source", "ingestion_date")
    sort_keys = [newest_first("timestamp"), *silver.dedup_sort_keys(valid_df)]
    return first_per_key(valid_df, ["symbol"], sort_keys).select(*QUOTES)
