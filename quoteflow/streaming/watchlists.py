"""Streaming jobs that match quotes to watchlists and dashboard requests.

Both jobs keep the earliest quote seen so far per key. Processing a quote is idempotent, so they need
no state beyond their tables and handle late data and replays safely.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.dashboard.watchlists import (
    join_to_watchlists,
    explode_request_symbols,
    group_symbols_by_watchlist,
)
from quoteflow.functions import labels
from quoteflow.functions.times import (
    HOUR,
    epoch_hour,
    micros_between,
    add_micros,
    utc_date,
)
from quoteflow.layers.usable import filter_usable_rows
from quoteflow.operators.asof import asof_join
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.picks import first_per_key
from quoteflow.schemas import QUOTE_KEY, REQUESTS
from quoteflow.session import checkpoint_with_metrics
from quoteflow.sources.table import Table
from quoteflow.streaming.job import StreamingJob

ALERT_KEY = ["symbol", "quote_date", "alert_type"]
ALERTS = {
    "symbol": "string",
    "quote_date": "date",
    "alert_type": "string",
    "first_ts": "timestamp",
    "price": "double",
}
NOTIFICATIONS = {"watchlist_id": "bigint", **ALERTS, "hour": "bigint"}
SEEN_QUOTES = {
    "symbol": "string",
    "timestamp": "timestamp",
    "price": "double",
    "hour": "bigint",
}
PENDING_REQUESTS = {
    "request_id": "bigint",
    "symbol": "string",
    "requested_at": "timestamp",
    "deadline": "timestamp",
    "hour": "bigint",
}
UPDATES = {
    "request_id": "bigint",
    "symbol": "string",
    "quote_ts": "timestamp",
    "price": "double",
    "hour": "bigint",
}
# Pending requests are partitioned by request hour. The rare ones with an interval over an hour share this partition.
LONG_WAIT_PARTITION = -1


@dataclass(frozen=True, kw_only=True)
class WatchlistNotices(StreamingJob):
    """Notify each watchlist of the first spike and the first drop per symbol and UTC day."""

    watchlists: DataFrame

    def start(self, bronze_df: DataFrame) -> StreamingQuery:
        alerts = filter_usable_rows(bronze_df, "change_percent").select(
            "symbol",
            utc_date("timestamp").alias("quote_date"),
            labels.change_alert().alias("alert_type"),
            F.col("timestamp").alias("first_ts"),
            "price",
        )
        return self._launch(
            alerts.where(F.isnotnull("alert_type")).writeStream.foreachBatch(
                self.take_delivery
            )
        )

    def result(self) -> DataFrame:
        return self._notices.read_or_empty().drop("hour")

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Filter a micro-batch to alerts that are new or precede the stored ones, then fan them out to watchlists."""
        first_alerts_table = self._table("first_alerts", ALERTS, "quote_date")
        candidates, days = first_alerts_table.checkpoint_with_parts(
            first_per_key(batch_df, ALERT_KEY, ["first_ts", "price"])
        )
        stored_alerts = first_alerts_table.read_or_empty(days).select(
            *ALERT_KEY, F.struct("first_ts", "price").alias("known")
        )
        is_new_or_earlier = F.isnull("known") | (
            F.struct("first_ts", "price") < F.col("known")
        )
        new_alerts = (
            candidates.join(stored_alerts, ALERT_KEY, "left")
            .where(is_new_or_earlier)
            .withColumn("hour", epoch_hour("first_ts"))
        )
        old_hour = epoch_hour("known.first_ts")
        new_alerts, metrics = checkpoint_with_metrics(
            new_alerts, new=F.collect_set("hour"), old=F.collect_set(old_hour)
        )

        notification = F.struct("quote_date", "alert_type", "first_ts", "price", "hour")
        per_symbol = new_alerts.groupBy("symbol").agg(
            F.collect_list(notification).alias("notices")
        )
        notifications = join_to_watchlists(self.watchlists, per_symbol).select(
            "watchlist_id", "symbol", F.inline("notices")
        )
        hours = sorted({*metrics["new"], *metrics["old"]})
        unchanged = SizedTable.of(new_alerts.select(*ALERT_KEY)).join_to(
            self._notices.read_or_empty(hours), ALERT_KEY, "left_anti"
        )
        self._notices.rewrite(unchanged.unionByName(notifications), hours)
        # Upsert last, so that a replay after an earlier failure still treats these alerts as new.
        first_alerts_table.upsert(new_alerts, ALERT_KEY)

    @property
    def _notices(self) -> Table:
        return self._table("notices", NOTIFICATIONS, "hour")


@dataclass(frozen=True, kw_only=True)
class RequestUpdates(StreamingJob):
    """Match each dashboard request with the first quote per symbol within its refresh interval.

    A stream-stream join would pair every request with every quote of a hot symbol in one task, and could not
    evict state for either side. Instead, both sides are stored in tables and each micro-batch runs one as-of join.
    """

    watchlists: DataFrame

    def start(self, requests: DataFrame, bronze_df: DataFrame) -> StreamingQuery:
        quotes = filter_usable_rows(bronze_df).select(
            *QUOTE_KEY, "price", epoch_hour("timestamp").alias("hour")
        )
        combined = requests.select(*REQUESTS).unionByName(
            quotes, allowMissingColumns=True
        )
        return self._launch(combined.writeStream.foreachBatch(self.take_delivery))

    def result(self) -> DataFrame:
        return self._updates.read_or_empty().drop("hour")

    def take_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join requests to quotes across the micro-batch and the relevant stored hourly partitions."""
        pending_table = self._table("waits", PENDING_REQUESTS, "hour")
        quotes_table = self._table("quotes", SEEN_QUOTES, "hour")
        new_quotes = batch_df.where(F.isnull("request_id")).select(*SEEN_QUOTES)
        new_requests, metrics = checkpoint_with_metrics(
            self._waits_of(batch_df.where(F.isnotnull("request_id")).select(*REQUESTS)),
            spans=F.collect_set(F.array("hour", epoch_hour("deadline"))),
        )
        request_partitions = {
            partition
            for hour in quotes_table.parts_of(new_quotes)
            for partition in (hour, hour - 1, LONG_WAIT_PARTITION)
        }
        quote_partitions = [
            hour
            for hour in quotes_table.parts()
            if any(start <= hour <= end for start, end in metrics["spans"])
        ]

        matched = asof_join(
            pending_table.read(request_partitions)
            .withColumn("hour", epoch_hour("requested_at"))
            .unionByName(new_requests),
            quotes_table.read(quote_partitions).unionByName(new_quotes),
            ["symbol"],
            probe_time="requested_at",
            probe_id="request_id",
            fact_time="timestamp",
            fact_order=[F.col("timestamp").alias("quote_ts"), "price"],
            forward=True,
        )
        self._keep_earliest(
            matched.select("*", "match.*").where(F.col("quote_ts") < F.col("deadline"))
        )
        is_long_wait = micros_between("requested_at", "deadline") > HOUR
        pending_table.append(
            new_requests.withColumn(
                "hour",
                F.when(is_long_wait, LONG_WAIT_PARTITION).otherwise(F.col("hour")),
            )
        )
        quotes_table.append(new_quotes)

    @property
    def _updates(self) -> Table:
        return self._table("updates", UPDATES, "hour")

    @cached_property
    def _lists(self) -> SizedTable:
        return group_symbols_by_watchlist(self.watchlists)

    def _waits_of(self, requests: DataFrame) -> DataFrame:
        request_symbols = explode_request_symbols(requests, self._lists)
        request_symbols = request_symbols.withColumn(
            "deadline", add_micros("requested_at", F.col("interval_us"))
        )
        return request_symbols.withColumn("hour", epoch_hour("requested_at")).select(
            *PENDING_REQUESTS
        )

    def _keep_earliest(self, candidates: DataFrame) -> None:
        candidates, hours = self._updates.checkpoint_with_parts(
            candidates.select(*UPDATES)
        )
        combined = self._updates.read_or_empty(hours).unionByName(candidates)
        self._updates.rewrite(
            first_per_key(
                combined, ["request_id", "symbol", "hour"], ["quote_ts", "price"]
            ),
            hours,
        )
