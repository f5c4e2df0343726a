"""Remove rows from Bronze by retracting a faulty load or enforcing the retention period."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import as_utc, timestamp_or_now
from quoteflow.layers import silver
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.picks import top_per_key
from quoteflow.plans import medallion
from quoteflow.rules import FRAMES, RETENTION, THRESHOLDS, Frames, Thresholds
from quoteflow.schemas import BRONZE, QUOTE_KEY, SILVER
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics
from quoteflow.sources.lake import Lake
from quoteflow.sources.silver_index import SilverIndex

log = logging.getLogger(__name__)


def retract_load(
    lake: Lake,
    source: str,
    ingestion_date: date,
    run_time: datetime | None = None,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Retract the rows loaded from ``source`` on ``ingestion_date`` and return the Silver changes.

    All layers then match a full rebuild. Each is updated in one step from persisted data, so a rerun completes
    an interrupted run.
    """
    in_load = (F.col("source") == source) & (F.col("ingestion_date") == ingestion_date)
    index = SilverIndex(lake.silver)
    lake.silver.finish_staged_change()
    retracted_keys = SizedTable.stored(
        lake.silver.read([ingestion_date]).where(in_load).select(*QUOTE_KEY)
    )
    context_df = checkpoint_rows(
        index.rows_around(retracted_keys.table, frames.lookback).select(*BRONZE)
    )
    duplicates_df = checkpoint_rows(
        retracted_keys.join_to(
            lake.bronze.read().where(~in_load), QUOTE_KEY, "left_semi"
        )
    )
    changes_df, date_metrics = checkpoint_with_metrics(
        silver.compute_retractions(
            context_df, in_load, duplicates_df, frames, thresholds
        ),
        old=F.collect_set("old_date"),
        new=F.collect_set("ingestion_date"),
    )

    rewrite_dates = sorted({*date_metrics["old"], *date_metrics["new"]})
    unchanged_df = lake.silver.read(rewrite_dates).join(
        SizedTable.of(changes_df.select(*QUOTE_KEY)).hinted,
        list(QUOTE_KEY),
        "left_anti",
    )
    index.forget()
    lake.silver.rewrite(
        unchanged_df.unionByName(
            changes_df.where(F.col("action") != "delete").select(*SILVER)
        ),
        rewrite_dates,
    )
    medallion.publish(lake, run_time, thresholds)
    lake.bronze.finish_staged_change()
    lake.bronze.rewrite(
        lake.bronze.read([ingestion_date]).where(~in_load), [ingestion_date]
    )
    log.info(
        "Retracted the load of %s on %s, which held %d of Silver's quotes",
        source,
        ingestion_date,
        retracted_keys.rows,
    )
    return changes_df.drop("old_date")


def expire_bronze(
    lake: Lake,
    run_time: datetime | None = None,
    retention: timedelta = RETENTION,
    frames: Frames = FRAMES,
) -> None:
    """Archive rows ingested before the ``retention`` cutoff, except each symbol's last ``frames.long`` such quotes.

    Gold can then still be computed from Bronze as of any time in the retention period. Rows are archived before
    deletion from Bronze, and only if not already archived, so rerunning after a failure loses or duplicates no data.
    """
    table, archive = lake.bronze, lake.bronze_archive
    table.finish_staged_change()
    is_before_cutoff = F.col("ingestion_timestamp") < timestamp_or_now(
        as_utc(run_time) - retention
    )
    candidates_df = table.read().where(is_before_cutoff)
    quotes_df = silver.deduplicate_quotes(silver.filter_valid_rows(candidates_df))
    retained_df = checkpoint_rows(
        top_per_key(quotes_df, ["symbol"], [F.desc("timestamp")], frames.long).select(
            *BRONZE
        )
    )

    # Flag duplicates: the last identical row may expire long after the others and must not appear already archived.
    duplicates_df = candidates_df.exceptAll(candidates_df.distinct()).withColumn(
        "is_repeat", F.lit(True)
    )
    expired_df, dates = table.checkpoint_with_parts(
        duplicates_df.union(
            candidates_df.subtract(retained_df).select("*", F.lit(False))
        )
    )
    if dates:
        archive.append(expired_df.exceptAll(archive.read_or_empty(dates)))
        remaining_df = (
            table.read(dates)
            .where(~is_before_cutoff)
            .unionByName(retained_df.where(F.col("ingestion_date").isin(dates)))
        )
        table.rewrite(remaining_df, dates)
    log.info("Archived rows of %d ingestion dates of %s", len(dates), table.path)
