"""Paths and partition layouts of the tables in the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from quoteflow import schemas
from quoteflow.session import new_scratch_path
from quoteflow.sources.table import Table


@dataclass(frozen=True)
class Lake:
    """The Bronze, Silver, Gold and quarantine tables under ``root``.

    Silver is partitioned by ingestion date and sorted by symbol within each file. With ``symbol_folders``,
    it is also subpartitioned by symbol, which is worthwhile once a symbol's daily data fills a file.
    """

    spark: SparkSession
    root: str
    symbol_folders: bool = False
    file_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, symbol_folders: bool = False) -> Lake:
        """Return a new, empty lake under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "lake"), symbol_folders)

    @property
    def bronze(self) -> Table:
        """Append-only table of all ingested quotes."""
        return self._table("bronze", schemas.BRONZE, part_column="ingestion_date")

    @property
    def bronze_archive(self) -> Table:
        """Bronze rows older than the retention period."""
        return self._table(
            "archive/bronze", schemas.ARCHIVED_QUOTES, part_column="ingestion_date"
        )

    @property
    def silver(self) -> Table:
        """Validated, deduplicated quotes with their indicators."""
        return self._table(
            "silver",
            schemas.SILVER,
            part_column="ingestion_date",
            subfolder_column="symbol" if self.symbol_folders else None,
            sort_by=schemas.QUOTE_KEY,
            time_statistics=True,
        )

    @property
    def top_movers(self) -> Table:
        """Gold: latest quote and movement type per symbol."""
        return self._table("gold/top_movers", schemas.TOP_MOVERS)

    @property
    def volatility(self) -> Table:
        """Gold: current volatility per symbol."""
        return self._table("gold/volatility", schemas.VOLATILITY)

    @property
    def alerts(self) -> Table:
        """Gold: symbols that triggered an alert."""
        return self._table("gold/alerts", schemas.ALERTS)

    @property
    def movement_history(self) -> Table:
        """Gold: movement type history per symbol, with validity intervals (SCD Type 2)."""
        return self._table(
            "gold/movement_history",
            schemas.MOVEMENT_HISTORY,
            sort_by=("symbol", "valid_from"),
        )

    @property
    def last_quotes(self) -> Table:
        """Latest valid quote per symbol, maintained by upserts."""
        return self._table("last_quotes", schemas.LAST_QUOTES, sort_by=("symbol",))

    @property
    def rejected_payloads(self) -> Table:
        """Quarantine: responses that could not be decoded into quotes."""
        return self._table(
            "quarantine/payloads", schemas.REJECTED_PAYLOADS, part_column="fetch_date"
        )

    @property
    def failed_batches(self) -> Table:
        """Quarantine: skipped batches and their missing fields."""
        return self._table("quarantine/batches", schemas.FAILED_BATCHES)

    @property
    def dropped_quotes(self) -> Table:
        """Quarantine: Bronze rows dropped during cleaning."""
        return self._table(
            "quarantine/quotes", schemas.DROPPED_QUOTES, part_column="ingestion_date"
        )

    def _table(self, name: str, schema: schemas.Schema, **layout) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            file_format=self.file_format,
            **layout,
        )
