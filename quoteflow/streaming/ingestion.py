"""Streaming jobs that ingest raw API responses from the landing zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.times import (
    MINUTE,
    floor_to_period,
    from_micros,
    timestamp_or_now,
    utc_date,
)
from quoteflow.layers import bronze, gold
from quoteflow.plans import maintenance, medallion
from quoteflow.rules import (
    FRAMES,
    LOWEST_VALUES,
    POLL_SECONDS,
    THRESHOLDS,
    Frames,
    Thresholds,
)
from quoteflow.schemas import LATEST, QUOTES
from quoteflow.session import cached
from quoteflow.sources.lake import Lake
from quoteflow.sources.silver_index import SilverIndex
from quoteflow.sources.table import Table
from quoteflow.streaming.job import StreamingJob


@dataclass(frozen=True, kw_only=True)
class QuoteFeed(StreamingJob):
    """Append a typed quote for each successful response for ``symbols``, using the exactly-once file sink."""

    symbols: bronze.Symbols
    interval_seconds: float = POLL_SECONDS

    def start(self, payloads: DataFrame) -> StreamingQuery:
        quotes = bronze.parse_payloads(bronze.filter_by_symbols(payloads, self.symbols))
        return self._launch(
            quotes.writeStream.format(self._quotes.file_format).option(
                "path", self._quotes.path
            )
        )

    def result(self) -> DataFrame:
        return self._quotes.read_or_empty()

    @property
    def _quotes(self) -> Table:
        return self._table("quotes", QUOTES)


@dataclass(frozen=True, kw_only=True)
class LakeRefresh(StreamingJob):
    """Refresh Bronze, Silver and Gold under ``folder`` as responses for ``symbols`` arrive.

    Deduplication resolves conflicts by keeping the lowest values rather than the first arrival. Silver and
    Gold are therefore unaffected by micro-batch order or replays, although a replay is appended to Bronze again.
    """

    symbols: bronze.Symbols
    frames: Frames = FRAMES
    thresholds: Thresholds = THRESHOLDS

    @property
    def lake(self) -> Lake:
        """The tables that this job maintains."""
        return Lake(self.spark, self.folder)

    def start(self, payloads: DataFrame) -> StreamingQuery:
        # The checkpoint stores the micro-batch timestamp, so a replay gets the same ingestion timestamp.
        bronze_df = bronze.with_ingestion_metadata(
            bronze.parse_payloads(bronze.filter_by_symbols(payloads, self.symbols))
        )
        return self._launch(bronze_df.writeStream.foreachBatch(self.take_delivery))

    def result(self) -> DataFrame:
        return medallion.read_symbol_status(self.lake)

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to all three layers. The first batch runs a full rebuild to include existing history."""
        with cached(batch_df):
            time_bounds = batch_df.agg(
                F.unix_micros(F.min("timestamp")),
                F.unix_micros(F.max("ingestion_timestamp")),
            )
            min_event_us, max_ingestion_us = time_bounds.first()
            if min_event_us is None and self.lake.alerts.is_complete():
                return
            self.lake.bronze.append(batch_df)
            is_incremental = batch_id > 0 and self.lake.silver.is_complete()
            if is_incremental:
                maintenance.merge_into_silver(
                    self.lake, batch_df, self.frames, self.thresholds, LOWEST_VALUES
                )
            else:
                medallion.store_silver(
                    self.lake,
                    self.lake.bronze.read(),
                    self.frames,
                    self.thresholds,
                    LOWEST_VALUES,
                )
        latest = self._latest(min_event_us if is_incremental else None)
        medallion.store_gold(
            self.lake,
            latest,
            None if max_ingestion_us is None else from_micros(max_ingestion_us),
            self.thresholds,
        )

    def _latest(self, min_event_us: int | None) -> DataFrame:
        """Return the latest row per symbol, reusing Gold rows that predate the micro-batch to limit the Silver scan."""
        published = self.lake.top_movers
        if min_event_us is None or not published.is_complete():
            return gold.get_latest_from_silver(self.lake.silver.read())
        cutoff = from_micros(min_event_us)
        is_recent = F.col("timestamp") >= timestamp_or_now(cutoff)
        recent = (
            SilverIndex(self.lake.silver)
            .rows_from(cutoff.date())
            .where(is_recent)
            .select(*LATEST)
        )
        return gold.get_latest_from_silver(
            recent.unionByName(published.read().where(~is_recent).select(*LATEST))
        )


class FetchHealth(StreamingJob):
    """Count successes and failures by reason in five-minute windows of fetch time.

    The state is only one row per window, so it is retained indefinitely and late responses are still counted.
    """

    OUTCOMES = ("accepted", *bronze.REJECTION_REASONS)

    def start(self, payloads: DataFrame) -> StreamingQuery:
        outcomes = bronze.decode_payloads(payloads).select(
            floor_to_period("fetched_at", 5 * MINUTE).alias("window_start"),
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        )
        window_counts = outcomes.groupBy("window_start").agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in self.OUTCOMES
            ),
        )
        return self._launch(
            window_counts.writeStream.outputMode("update").foreachBatch(
                self.take_delivery
            )
        )

    def result(self) -> DataFrame:
        return self._windows.read_or_empty().drop("day")

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the window counts updated by a micro-batch."""
        self._windows.upsert(
            batch_df.withColumn("day", utc_date("window_start")), ["window_start"]
        )

    @property
    def _windows(self) -> Table:
        count_columns = dict.fromkeys(["responses", *self.OUTCOMES], "bigint")
        return self._table(
            "windows",
            {"window_start": "timestamp", **count_columns, "day": "date"},
            "day",
        )
