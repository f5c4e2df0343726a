"""Incremental table maintenance without a full rebuild: merge, backfill and compaction."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quoteflow.functions.times import epoch_hour
from quoteflow.layers import silver
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.pruning import split_by_hours
from quoteflow.plans.medallion import MAX_SINGLE_TASK_DAYS, store_silver
from quoteflow.rules import EARLIEST_INGESTED, FRAMES, THRESHOLDS, Frames, Thresholds
from quoteflow.schemas import BRONZE, QUOTE_KEY
from quoteflow.session import cached_on_disk, checkpoint_rows, defaulting
from quoteflow.sources.lake import Lake
from quoteflow.sources.silver_index import SilverIndex
from quoteflow.sources.table import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64


def merge_into_silver(
    lake: Lake,
    incoming_df: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    prefer: Sequence[str] = EARLIEST_INGESTED,
) -> DataFrame:
    """Merge new Bronze rows into Silver and return the changes. The resulting table matches a full rebuild.

    Only ingestion date partitions near the incoming rows are read. A partition is rewritten only if an existing row
    changes; otherwise new quotes are appended. The merge is idempotent, even after an interrupted run.
    """
    table = lake.silver
    index = SilverIndex(lake.silver)
    if not table.is_complete():
        store_silver(lake, incoming_df, frames, thresholds, prefer)
        return table.read().withColumn("action", F.lit("insert"))

    with cached_on_disk(incoming_df):
        valid_df = silver.filter_valid_rows(incoming_df)
        context_df = checkpoint_rows(
            index.rows_around(valid_df, frames.lookback).select(*BRONZE)
        )
        changes_df, changed_dates = table.checkpoint_with_parts(
            silver.compute_upserts(context_df, valid_df, frames, thresholds, prefer)
        )
    if not changed_dates:
        return changes_df

    index_updates = index.prepare(context_df, changes_df)
    changed_keys = SizedTable.of(changes_df.select(*QUOTE_KEY))
    # A superseded row may be in a different ingestion date partition than its replacement.
    superseded_df, _ = _split_by_keys(context_df, changed_keys)
    rewrite_dates = table.parts_of(superseded_df)
    upserts_df = changes_df.drop("action")
    needs_rewrite = F.col("ingestion_date").isin(rewrite_dates)
    if len(changed_dates) > MAX_SINGLE_TASK_DAYS:
        upserts_df = upserts_df.hint("rebalance", "ingestion_date")
    # Rewrite before appending: until an incoming row is written, a rerun can still find every row it affects.
    if rewrite_dates:
        _, unchanged_df = _split_by_keys(table.read(rewrite_dates), changed_keys)
        table.rewrite(
            unchanged_df.unionByName(upserts_df.where(needs_rewrite)),
            rewrite_dates,
            spread=False,
        )
    if set(changed_dates) - set(rewrite_dates):
        table.append(upserts_df.where(~needs_rewrite), spread=False)
    index.confirm(index_updates)
    log.info(
        "Merged into %d ingestion dates of %s, rewriting %d",
        len(changed_dates),
        table.path,
        len(rewrite_dates),
    )
    return changes_df


def backfill_silver(
    lake: Lake,
    bronze_rows: DataFrame,
    first: date,
    last: date,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    prefer: Sequence[str] = EARLIEST_INGESTED,
) -> DataFrame:
    """Rebuild only Silver's ingestion date partitions from ``first`` through ``last``, and read them back."""
    if first > last:
        raise ValueError(f"The range from {first} to {last} is empty.")
    dates = [
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    ]
    SilverIndex(lake.silver).forget()
    lake.silver.rewrite(
        silver.build_silver_for_dates(
            bronze_rows, first, last, frames, thresholds, prefer
        ),
        dates,
    )
    log.info("Backfilled %s from %s to %s", lake.silver.path, first, last)
    return lake.silver.read(dates)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Compact each date partition whose file count can be at least halved, and return the compacted dates.

    Whole input files are assigned to output files, so a hot symbol cannot skew file sizes. Both the staged
    and the final files are verified against the original row count and checksum.
    """
    # Without concurrent output writers, each task first sorts its rows by date, even if they all share one date.
    with defaulting(table.spark, OPEN_FILES_SETTING, OPEN_FILES):
        return _compact(table, target_bytes)


def count_files_per_day(table: Table) -> DataFrame:
    """Return a snapshot of the data file count per date partition, in the ``files`` column."""
    return checkpoint_rows(
        table.files().groupBy(table.part_column).agg(F.count("*").alias("files"))
    )


def _compact(table: Table, target_bytes: int) -> list[date]:
    partition_col = table.part_column
    table.finish_staged_change()
    partition_stats = (
        table.files()
        .groupBy(partition_col)
        .agg(F.count("*"), F.sum("file_size"))
        .collect()
    )
    target_file_counts = {
        day: math.ceil(num_bytes / target_bytes)
        for day, _, num_bytes in partition_stats
    }
    dates = sorted(
        day
        for day, num_files, _ in partition_stats
        if num_files >= 2 * target_file_counts[day]
    )
    if not dates:
        return []

    df = table.read(dates)
    expected_fingerprint = _fingerprint(df)

    def verify_fingerprint(compacted_df: DataFrame) -> None:
        if _fingerprint(compacted_df) != expected_fingerprint:
            raise RuntimeError(
                f"Compaction would have changed the rows of {table.path}; it was stopped."
            )

    def lookup_by_date(values: Iterable[int]) -> Column:
        return F.create_map(
            *(F.lit(item) for entry in zip(dates, values) for item in entry)
        )[F.col(partition_col)]

    file_counts = [target_file_counts[day] for day in dates]
    file_id = lookup_by_date(accumulate(file_counts, initial=0)) + F.pmod(
        F.xxhash64("_metadata.file_path"), lookup_by_date(file_counts)
    )
    repartitioned_df = df.withColumn("_file", file_id.cast("int")).repartitionById(
        sum(file_counts), "_file"
    )
    table.rewrite(repartitioned_df, dates, spread=False, verify=verify_fingerprint)
    log.info("Compacted %d days of %s", len(dates), table.path)
    return dates


def _split_by_keys(df: DataFrame, keys: SizedTable) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match a quote key in ``keys`` and rows that do not.

    If ``keys`` is too large to broadcast, only rows that share a symbol and hour with a key are shuffled.
    """
    join_keys = list(QUOTE_KEY)
    if keys.fits:
        return df.join(keys.hinted, join_keys, "left_semi"), df.join(
            keys.hinted, join_keys, "left_anti"
        )
    candidates_df, unmatched_df = split_by_hours(
        df, keys.table.withColumn("hour", epoch_hour("timestamp"))
    )
    return candidates_df.join(keys.hinted, join_keys, "left_semi"), candidates_df.join(
        keys.hinted, join_keys, "left_anti"
    ).unionByName(unmatched_df)


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum in which duplicate rows do not cancel out."""
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20, 0)"))
    ).first()
