"""Streaming jobs that read Bronze and maintain clean quotes, indicators and movers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.times import epoch_hour
from quoteflow.layers import gold, silver
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.picks import first_per_key, newest_first
from quoteflow.plans.maintenance import merge_into_silver
from quoteflow.schemas import INDICATORS, QUOTE_KEY, QUOTES, TOP_MOVERS
from quoteflow.sources.lake import Lake
from quoteflow.sources.table import Table
from quoteflow.streaming.job import StreamingJob


class CleanQuotes(StreamingJob):
    """Append the first valid occurrence of each quote to a table.

    Quotes are deduplicated against the target table, so there is no unbounded streaming state and arbitrarily
    late duplicates are detected. Only the hourly partitions affected by a micro-batch are read.
    """

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        valid_quotes = silver.filter_valid_rows(bronze_df).select(
            *QUOTES, epoch_hour("timestamp").alias("hour")
        )
        return self._launch(valid_quotes.writeStream.foreachBatch(self.take_delivery))

    def result(self) -> DataFrame:
        return self._quotes.read_or_empty().drop("hour")

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and append the quotes that are not already in the table."""
        stored_keys = self._quotes.read_or_empty(
            self._quotes.parts_of(batch_df)
        ).select(*QUOTE_KEY)
        existing_keys = SizedTable.of(batch_df.select(*QUOTE_KEY)).narrow(stored_keys)
        self._quotes.append(
            silver.deduplicate_quotes(batch_df).join(
                existing_keys, ["timestamp", "symbol"], "left_anti"
            )
        )

    @property
    def _quotes(self) -> Table:
        return self._table("quotes", {**QUOTES, "hour": "bigint"}, "hour")


class Indicators(StreamingJob):
    """Maintain a Silver table under ``folder``, correcting rows when late quotes or higher-priority duplicates arrive."""

    @property
    def lake(self) -> Lake:
        """The lake whose Silver table this job maintains."""
        return Lake(self.spark, self.folder)

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        return self._launch(bronze_df.writeStream.foreachBatch(self.take_delivery))

    def result(self) -> DataFrame:
        return self.lake.silver.read_or_empty().select(
            *QUOTE_KEY, "price", "volume", *INDICATORS
        )

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into Silver."""
        merge_into_silver(self.lake, batch_df)


class LatestMovers(StreamingJob):
    """Maintain each symbol's latest valid quote and its movement class. The state is one quote per symbol."""

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        valid_quotes = silver.filter_valid_rows(bronze_df).select(
            *QUOTES, "ingestion_timestamp"
        )
        latest = first_per_key(
            valid_quotes,
            ["symbol"],
            [newest_first("timestamp"), *silver.dedup_sort_keys(valid_quotes)],
        )
        return self._launch(
            gold.movers(latest)
            .writeStream.outputMode("update")
            .foreachBatch(self.take_delivery)
        )

    def result(self) -> DataFrame:
        return self._movers.read_or_empty()

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the symbols updated by a micro-batch."""
        self._movers.upsert(batch_df, ["symbol"])

    @property
    def _movers(self) -> Table:
        return self._table(
            "movers",
            {
                name: dtype
                for name, dtype in TOP_MOVERS.items()
                if name not in INDICATORS
            },
        )
