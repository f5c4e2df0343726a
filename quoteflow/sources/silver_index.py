"""An index mapping each (symbol, hour) bucket to the Silver ingestion date partitions that contain its quotes.

Window frames are row-based, so no fixed time range is guaranteed to cover a new quote's lookback. The index lets
a merge find those rows without a full scan of Silver. It is stored in a hidden directory under Silver's path, so
rebuilding Silver deletes it and the next merge recreates it.

Extra dates and undercounts are safe: they only make a merge read more data. For crash safety, the index is therefore
written before Silver, listing the dates of incoming rows but counting only existing rows. New rows are counted
after they are written to Silver; otherwise the next merge would have to scan past all of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.times import HOUR, epoch_hour, utc_date
from quoteflow.operators.pruning import is_near_target, split_by_hours
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics
from quoteflow.sources.table import Table

INDEX_SCHEMA = {
    "symbol": "string",
    "hour": "bigint",
    "ingestion_date": "date",
    "quotes": "bigint",
    "quote_date": "date",
}
BUCKET_KEY = ["symbol", "hour"]
# Initial search margin around the incoming quotes, in quote date partitions, and its growth factor per iteration.
FIRST_REACH, WIDENING = 2, 8


@dataclass(frozen=True)
class SilverIndex:
    """Index of a Silver table. Any job that partially updates Silver must call :meth:`prepare` or :meth:`forget`."""

    silver: Table

    def rows_around(self, quotes: DataFrame, num_rows: int) -> DataFrame:
        """Read the full hourly buckets covering ``quotes`` and the ``num_rows`` stored rows before and after each."""
        entries = self._current()
        targets, dates = entries.checkpoint_with_parts(
            quotes.select(*_index_key_columns()).distinct()
        )
        if not dates:
            return self.silver.read(parts=[])
        partitions = sorted(entries.parts())
        margin = FIRST_REACH
        while True:
            low = max(0, bisect_left(partitions, dates[0]) - margin)
            high = bisect_right(partitions, dates[-1]) + margin
            buckets, stats = checkpoint_with_metrics(
                _find_surrounding_buckets(
                    entries.read(partitions[low:high]), targets, num_rows
                ),
                dates=F.array_distinct(F.flatten(F.collect_set("dates"))),
                first=F.min("hour"),
                last=F.max("hour"),
                **{
                    side: F.min(F.when(F.col("is_wanted"), F.col(side)))
                    for side in ("before", "after")
                },
            )
            if (low == 0 or stats["before"] >= num_rows) and (
                high >= len(partitions) or stats["after"] >= num_rows
            ):
                break
            margin *= WIDENING

        start, end = (
            F.timestamp_micros(F.lit(hour * HOUR))
            for hour in (stats["first"], stats["last"] + 1)
        )
        candidates = self.silver.read(stats["dates"]).where(
            (F.col("timestamp") >= start) & (F.col("timestamp") < end)
        )
        matched, _ = split_by_hours(candidates, buckets)
        return matched

    def rows_from(self, start_date: date) -> DataFrame:
        """Read every Silver partition that contains a quote dated on or after ``start_date``."""
        entries = self._current()
        recent_entries = entries.read(
            quote_date for quote_date in entries.parts() if quote_date >= start_date
        )
        return self.silver.read(self.silver.parts_of(recent_entries))

    def prepare(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Register the partitions of deduplicated ``incoming`` quotes, given ``existing`` from :meth:`rows_around`.

        Returns the row count increase per bucket, to pass to :meth:`confirm` once the quotes are written.
        """
        combined = existing.withColumn("is_stored", F.lit(True)).unionByName(
            incoming, allowMissingColumns=True
        )
        counts = checkpoint_rows(
            _count_by_bucket(
                combined, quotes=F.col("is_stored"), coming=F.isnull("is_stored")
            )
        )
        self._entries.upsert(counts, BUCKET_KEY)
        # An incoming row may replace an existing row in any partition, so only a bucket's net increase is surely new.
        deltas = counts.groupBy(*BUCKET_KEY, "quote_date").agg(
            F.max("ingestion_date").alias("ingestion_date"),
            (F.sum("coming") - F.sum("quotes")).alias("quotes"),
        )
        return deltas.where(F.col("quotes") > 0)

    def confirm(self, deltas: DataFrame) -> None:
        """Append the count ``deltas`` from :meth:`prepare`. Call once, and only after the Silver write succeeds."""
        self._entries.append(deltas, spread=False)

    def forget(self) -> None:
        """Invalidate the index so that the next merge rebuilds it."""
        if self._entries.parts():
            self._entries.overwrite(self._entries.read(parts=[]))

    @property
    def _entries(self) -> Table:
        return Table(
            self.silver.spark,
            f"{self.silver.path}/_index/entries",
            INDEX_SCHEMA,
            "quote_date",
        )

    def _current(self) -> Table:
        self.silver.finish_staged_change()
        if not (self._entries.is_complete() and self._entries.parts()):
            self._entries.overwrite(
                _count_by_bucket(self.silver.read(), quotes=F.lit(True))
            )
        return self._entries


def _index_key_columns() -> list[Column | str]:
    return [
        "symbol",
        epoch_hour("timestamp").alias("hour"),
        utc_date("timestamp").alias("quote_date"),
    ]


def _count_by_bucket(df: DataFrame, **conditions: Column) -> DataFrame:
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.groupBy(*_index_key_columns(), "ingestion_date").agg(*counts)


def _find_surrounding_buckets(
    entries: DataFrame, targets: DataFrame, num_rows: int
) -> DataFrame:
    """Return the buckets to read, with their ingestion ``dates`` and indexed quote counts ``before`` and ``after``."""
    combined = entries.unionByName(
        targets.withColumn("quotes", F.lit(0)), allowMissingColumns=True
    )
    buckets = combined.groupBy(*BUCKET_KEY).agg(
        F.sum("quotes").alias("quotes"),
        F.collect_set("ingestion_date").alias("dates"),
        F.bool_or(F.isnull("ingestion_date")).alias("is_wanted"),
    )
    running_counts = {
        side: F.sum("quotes").over(Window.partitionBy("symbol").orderBy(order))
        - F.col("quotes")
        for side, order in (("before", F.asc("hour")), ("after", F.desc("hour")))
    }
    is_needed = is_near_target(
        "hour", F.col("before"), F.col("quotes"), F.col("is_wanted"), num_rows, num_rows
    )
    return (
        buckets.withColumns(running_counts)
        .withColumn("is_needed", is_needed)
        .where("is_needed")
    )
