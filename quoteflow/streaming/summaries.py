"""Streaming jobs that read Bronze and incrementally aggregate its distinct quotes.

Spark's built-in deduplication would need unbounded state to detect arbitrarily late duplicates. These
jobs track processed quotes in a ledger table instead, read only the hourly partitions affected by a
micro-batch, and merge partial aggregates of the unseen quotes into the stored summary.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions import labels
from quoteflow.functions.numbers import clamp
from quoteflow.functions.times import (
    MINUTE,
    floor_to_period,
    epoch_hour,
    micros_between,
)
from quoteflow.layers.usable import filter_usable_rows
from quoteflow.operators.lookup import find_missing_rows
from quoteflow.operators.picks import newest_first
from quoteflow.rules import THRESHOLDS
from quoteflow.schemas import QUOTE_KEY, QUOTES, Schema
from quoteflow.sources.table import Table
from quoteflow.streaming.job import StreamingJob


class QuoteSummary(StreamingJob):
    """Base class for aggregations that count each distinct quote exactly once.

    Ledger and summary rows store their batch ID in the ``delivery`` column. A replayed micro-batch uses it to
    identify which of its quotes were new and whether they have already been merged into the summary.
    """

    IDENTITY: ClassVar[tuple[str, ...]] = (*QUOTE_KEY, "price")
    SCHEMA: ClassVar[Schema]

    @abstractmethod
    def summarise(self, quotes: DataFrame) -> DataFrame:
        """Compute partial aggregates of deduplicated quotes, with the columns in ``SCHEMA``."""

    @abstractmethod
    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge stored and new summary rows, keeping the maximum ``delivery`` per group."""

    def hours_to_merge(self, new_hours: list[int]) -> list[int]:
        """Return the hourly summary partitions that new rows in ``new_hours`` can affect."""
        return new_hours

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        quotes = filter_usable_rows(bronze_df).select(
            *self.IDENTITY, epoch_hour("timestamp").alias("hour")
        )
        return self._launch(quotes.writeStream.foreachBatch(self.take_delivery))

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's unseen quotes to the ledger and merge them into the summary."""
        batch_id_col = F.lit(batch_id).cast("bigint")
        hours = self._ledger.parts_of(batch_df)
        has_ledger_partitions = not self._ledger.parts().isdisjoint(hours)
        unseen_quotes = (
            find_missing_rows(batch_df, self._ledger.read(hours), QUOTE_KEY)
            if has_ledger_partitions
            else batch_df.distinct()
        )
        self._ledger.append(unseen_quotes.withColumn("delivery", batch_id_col))

        new_quotes = self._ledger.read(hours).where(F.col("delivery") == batch_id_col)
        partial_aggs, hours = self._summary.checkpoint_with_parts(
            self.summarise(new_quotes).withColumn("delivery", batch_id_col)
        )
        hours = self.hours_to_merge(hours)
        stored_aggs = self._summary.read_or_empty(hours)
        if stored_aggs.where(F.col("delivery") == batch_id_col).isEmpty():
            self._summary.rewrite(
                self.merge(stored_aggs.unionByName(partial_aggs)), hours
            )

    @property
    def _ledger(self) -> Table:
        key_schema = {name: QUOTES[name] for name in self.IDENTITY}
        return self._table(
            "ledger", {**key_schema, "delivery": "bigint", "hour": "bigint"}, "hour"
        )

    @property
    def _summary(self) -> Table:
        return self._table("summary", {**self.SCHEMA, "delivery": "bigint"}, "hour")


class PriceBars(QuoteSummary):
    """Build five-minute OHLC bars by fetch time. Timestamp ties at the open or close resolve to the lowest price."""

    SCHEMA = {
        "symbol": "string",
        "bar_start": "timestamp",
        **dict.fromkeys(
            ["open_price", "high_price", "low_price", "close_price"], "double"
        ),
        "quotes": "bigint",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "hour": "bigint",
    }

    def summarise(self, quotes: DataFrame) -> DataFrame:
        single_quote_bars = quotes.withColumns(
            {
                "bar_start": floor_to_period("timestamp", 5 * MINUTE),
                **dict.fromkeys(
                    ["open_price", "high_price", "low_price", "close_price"],
                    F.col("price"),
                ),
                **dict.fromkeys(["first_ts", "last_ts"], F.col("timestamp")),
                "quotes": F.lit(1),
            }
        )
        return self.merge(single_quote_bars)

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("bar_start", "symbol", "hour").agg(
            F.min_by("open_price", F.struct("first_ts", "open_price")).alias(
                "open_price"
            ),
            F.min_by(
                "close_price", F.struct(newest_first("last_ts"), "close_price")
            ).alias("close_price"),
            F.sum("quotes").alias("quotes"),
            *(F.min(name).alias(name) for name in ("low_price", "first_ts")),
            *(
                F.max(name).alias(name)
                for name in ("high_price", "last_ts", "delivery")
            ),
        )

    def result(self) -> DataFrame:
        return self._summary.read_or_empty().drop(
            "first_ts", "last_ts", "hour", "delivery"
        )


class SlidingVolatility(QuoteSummary):
    """Compute each symbol's volatility over one-hour windows that slide every 15 minutes."""

    SCHEMA = {
        "symbol": "string",
        "window_start": "timestamp",
        "quotes": "bigint",
        "mean_price": "double",
        "squared_deviations": "double",
        "hour": "bigint",
    }

    def summarise(self, quotes: DataFrame) -> DataFrame:
        windowed = quotes.withColumn(
            "window_start", F.window("timestamp", "1 hour", "15 minutes")["start"]
        )
        # Merging variances across tasks introduces floating-point error even when all prices are equal.
        variance = F.when(F.min("price") == F.max("price"), 0.0).otherwise(
            F.var_pop("price")
        )
        return windowed.groupBy(
            "symbol", "window_start", epoch_hour("window_start").alias("hour")
        ).agg(
            F.count("*").alias("quotes"),
            clamp(F.avg("price"), F.min("price"), F.max("price")).alias("mean_price"),
            (variance * F.count("*")).alias("squared_deviations"),
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        # Chan's parallel variance formula. A window has at most two partial aggregates: one stored, one new.
        count = F.sum("quotes")
        min_mean = F.min("mean_price")
        max_mean = F.max("mean_price")
        correction_term = (
            (max_mean - min_mean)
            * (max_mean - min_mean)
            * F.min("quotes")
            * F.max("quotes")
            / count
        )
        return partial_aggs.groupBy("symbol", "window_start", "hour").agg(
            count.alias("quotes"),
            clamp(
                F.sum(F.col("quotes") * F.col("mean_price")) / count, min_mean, max_mean
            ).alias("mean_price"),
            (F.sum("squared_deviations") + correction_term).alias("squared_deviations"),
            F.max("delivery").alias("delivery"),
        )

    def result(self) -> DataFrame:
        stddev = F.sqrt(F.try_divide("squared_deviations", F.col("quotes") - 1))
        return (
            self._summary.read_or_empty()
            .withColumn("volatility", labels.volatility(stddev, "mean_price"))
            .withColumn(
                "is_high",
                F.coalesce(
                    F.col("volatility") > THRESHOLDS.alert_volatility, F.lit(False)
                ),
            )
            .drop("squared_deviations", "hour", "delivery")
        )


class FeedSessions(QuoteSummary):
    """Sessionize each symbol's quotes, allowing gaps of up to 30 minutes. A late quote can merge two sessions."""

    MAX_PAUSE = 30 * MINUTE
    IDENTITY = QUOTE_KEY
    SCHEMA = {
        "symbol": "string",
        "first_ts": "timestamp",
        "last_ts": "timestamp",
        "quotes": "bigint",
        "hour": "bigint",
    }

    def summarise(self, quotes: DataFrame) -> DataFrame:
        # A gap within a 30-minute bucket cannot end a session, so pre-aggregate to at most 48 rows per symbol per day.
        partial_sessions = quotes.groupBy(
            "symbol", "hour", floor_to_period("timestamp", self.MAX_PAUSE)
        ).agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count("*").alias("quotes"),
        )
        return partial_sessions.select(*self.SCHEMA)

    def hours_to_merge(self, new_hours: list[int]) -> list[int]:
        # Sessions are partitioned by end hour, so a quote can affect any partition from the previous hour onward.
        affected_hours = {
            hour
            for hour in self._summary.parts()
            if new_hours and hour >= min(new_hours) - 1
        }
        return sorted({*new_hours, *affected_hours})

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_aggs.withColumn(
                "after_pause", micros_between(previous_end, "first_ts") > self.MAX_PAUSE
            )
            .withColumn("session", F.count_if("after_pause").over(symbol_window))
            .groupBy("symbol", "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.sum("quotes").alias("quotes"),
                *(F.max(name).alias(name) for name in ("last_ts", "hour", "delivery")),
            )
        )

    def result(self) -> DataFrame:
        return self._summary.read_or_empty().drop("hour", "delivery")
