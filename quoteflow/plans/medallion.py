"""The three stages of a medallion refresh: ingest, refine and publish.

Stages communicate only through persisted tables, so each can run independently, and a refresh that fails at any
point can be recovered by rerunning it. Each stage logs and returns a report of what it wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import as_utc, from_micros
from quoteflow.layers import bronze, gold, reports, silver
from quoteflow.operators.lookup import lookup_join
from quoteflow.rules import (
    EARLIEST_INGESTED,
    FRAMES,
    SOURCE,
    THRESHOLDS,
    Frames,
    Thresholds,
)
from quoteflow.schemas import QUOTE_KEY
from quoteflow.session import cached, checkpoint_rows, observe_metrics
from quoteflow.sources.lake import Lake
from quoteflow.sources.table import Table

log = logging.getLogger(__name__)

MAX_SINGLE_TASK_DAYS = 16


@dataclass(frozen=True)
class IngestReport:
    """Appended and rejected counts for one ingestion, and statistics for the resulting Bronze table."""

    appended: int
    rejected: int
    bronze_rows: int
    symbols: int
    first_quote: datetime | None
    last_quote: datetime | None


@dataclass(frozen=True)
class RefineReport:
    """Row counts before and after cleaning."""

    bronze_rows: int
    silver_rows: int


@dataclass(frozen=True)
class PublishReport:
    """Row counts of the Gold tables as read back, and the number of highly volatile symbols."""

    top_movers: int
    volatility_leaders: int
    high_volatility: int
    active_alerts: int


@dataclass(frozen=True)
class RefreshReport:
    """The reports of all three stages."""

    ingest: IngestReport
    refine: RefineReport
    publish: PublishReport


@dataclass(frozen=True)
class RebuildPlan:
    """The rebuilt Silver ``rows``, with the Bronze input's row count and ingestion date span in days."""

    rows: DataFrame
    bronze_rows: int
    days: int


def refresh(
    lake: Lake,
    payloads: DataFrame,
    symbols: bronze.Symbols,
    run_time: datetime | None = None,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
) -> RefreshReport:
    """Ingest the landed responses for ``symbols``, then rebuild Silver and Gold from the full Bronze history."""
    run_time = as_utc(run_time)
    return RefreshReport(
        ingest(lake, payloads, symbols, run_time),
        refine(lake, frames, thresholds),
        publish(lake, run_time, thresholds),
    )


def ingest(
    lake: Lake,
    payloads: DataFrame,
    symbols: bronze.Symbols,
    run_time: datetime | None = None,
    source: str = SOURCE,
) -> IngestReport:
    """Decode the responses for ``symbols``, append accepted quotes to Bronze and quarantine rejected responses."""
    decoded_df = bronze.decode_payloads(bronze.filter_by_symbols(payloads, symbols))
    with cached(
        decoded_df.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))
    ) as decoded_df:
        response_count, rejected_count = decoded_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        lake.rejected_payloads.append(bronze.select_rejected_payloads(decoded_df))
        quotes_df = bronze.select_accepted_quotes(decoded_df)
        existing_df = lake.bronze.read_or_empty()
        lake.bronze.append(
            bronze.with_monotonic_ingestion_metadata(
                quotes_df, existing_df, as_utc(run_time), source
            ),
            spread=False,
        )

    summary_df = reports.summarize_bronze(lake.bronze.read())
    row_count, symbol_count, *timestamp_range = summary_df.select(
        "total_records",
        "symbols_tracked",
        F.unix_micros("first_ts"),
        F.unix_micros("last_ts"),
    ).first()
    first_ts, last_ts = (
        None if micros is None else from_micros(micros) for micros in timestamp_range
    )
    report = IngestReport(
        response_count - rejected_count,
        rejected_count,
        row_count,
        symbol_count,
        first_ts,
        last_ts,
    )
    log.info("Ingested into %s: %s", lake.bronze.path, report)
    return report


def refine(
    lake: Lake, frames: Frames = FRAMES, thresholds: Thresholds = THRESHOLDS
) -> RefineReport:
    """Rebuild Silver from the full Bronze table."""
    return store_silver(lake, lake.bronze.read(), frames, thresholds)


def plan_silver_rebuild(
    bronze_rows: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    prefer: Sequence[str] = EARLIEST_INGESTED,
) -> RebuildPlan:
    """Plan a Silver rebuild. Callers should cache the plan's rows if the write may be retried."""
    num_days = F.zeroifnull(
        F.date_diff(F.max("ingestion_date"), F.min("ingestion_date")) + 1
    )
    bronze_rows, get_metrics = observe_metrics(
        bronze_rows, bronze_rows=F.count("*"), days=num_days
    )
    # The metrics are collected in the same pass that estimates the series sizes.
    return RebuildPlan(
        silver.build_silver(bronze_rows, frames, thresholds, prefer), **get_metrics()
    )


def store_silver(
    lake: Lake,
    bronze_rows: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    prefer: Sequence[str] = EARLIEST_INGESTED,
    rebuild: RebuildPlan | None = None,
) -> RefineReport:
    """Overwrite Silver with a rebuild from ``bronze_rows``, which need not come from the lake.

    Pass ``rebuild`` to reuse a plan that :func:`plan_silver_rebuild` created from the same rows and rules.
    """
    rebuild = rebuild or plan_silver_rebuild(bronze_rows, frames, thresholds, prefer)
    # The window output is partitioned by symbol. Only a long history needs repartitioning to avoid small files.
    needs_repartition = rebuild.days > MAX_SINGLE_TASK_DAYS and not lake.symbol_folders
    report = RefineReport(
        rebuild.bronze_rows,
        lake.silver.overwrite(rebuild.rows, spread=needs_repartition),
    )
    log.info("Rebuilt %s: %s", lake.silver.path, report)
    return report


def publish(
    lake: Lake, run_time: datetime | None = None, thresholds: Thresholds = THRESHOLDS
) -> PublishReport:
    """Rebuild the three Gold tables from the Silver table."""
    if not lake.silver.is_complete():
        raise RuntimeError(
            f"{lake.silver.path} is missing or half written; refine before publishing."
        )
    silver_df = lake.silver.read()
    latest_keys_df = silver_df.groupBy("symbol").agg(
        F.max("timestamp").alias("timestamp")
    )
    return publish_from_silver(
        lake,
        lookup_join(silver_df, latest_keys_df, QUOTE_KEY, "left_semi"),
        run_time,
        thresholds,
    )


def publish_from_silver(
    lake: Lake,
    silver_rows: DataFrame,
    run_time: datetime | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> PublishReport:
    """Rebuild the three Gold tables from ``silver_rows``, which need not come from the lake."""
    store_gold(lake, gold.get_latest_from_silver(silver_rows), run_time, thresholds)
    report = PublishReport(**read_gold_counts(lake, thresholds).first().asDict())
    log.info("Published Gold under %s: %s", lake.root, report)
    return report


def store_gold(
    lake: Lake,
    latest_df: DataFrame,
    run_time: datetime | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> None:
    """Overwrite the three Gold tables from a single snapshot of the latest quotes, materialized once."""
    for table, df in build_gold_tables(
        lake, checkpoint_rows(latest_df), run_time, thresholds
    ):
        table.overwrite(df, spread=False)


def build_gold_tables(
    lake: Lake,
    latest_df: DataFrame,
    run_time: datetime | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> list[tuple[Table, DataFrame]]:
    """Return each Gold table paired with its DataFrame, derived from the latest quotes."""
    return [
        (lake.top_movers, gold.movers(latest_df, thresholds)),
        (lake.volatility, gold.leaders(latest_df)),
        (lake.alerts, gold.alerts(latest_df, as_utc(run_time), thresholds)),
    ]


def read_gold_counts(lake: Lake, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Return a single row of counts from the Gold tables."""
    return reports.summarize_gold(
        lake.top_movers.read(), lake.volatility.read(), lake.alerts.read(), thresholds
    )


def read_gold_by_symbol(lake: Lake) -> DataFrame:
    """Join the Gold tables into one row per symbol."""
    return (
        lake.top_movers.read()
        .join(
            lake.volatility.read().select("symbol", "volatility_pct"), "symbol", "left"
        )
        .join(
            lake.alerts.read().select("symbol", "alert_type", "alert_timestamp"),
            "symbol",
            "left",
        )
    )


def read_symbol_metrics(lake: Lake) -> DataFrame:
    """Return each symbol's Gold metrics, with its Silver row count in ``silver_rows``."""
    silver_counts_df = (
        lake.silver.read().groupBy("symbol").agg(F.count("*").alias("silver_rows"))
    )
    return silver_counts_df.join(read_gold_by_symbol(lake), "symbol")


def read_symbol_status(lake: Lake) -> DataFrame:
    """Return the columns of :func:`read_symbol_metrics` used to verify a refresh."""
    return read_symbol_metrics(lake).select(
        "symbol",
        "silver_rows",
        "price",
        "change_percent",
        "timestamp",
        "volatility",
        "movement_type",
        "alert_type",
    )
