"""Historical movement periods, alert episodes and post-alert returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.numbers import percent_change
from quoteflow.functions.times import HOUR, add_micros
from quoteflow.layers.usable import quote_series, filter_usable_rows, volatility_series
from quoteflow.operators.asof import asof_join
from quoteflow.operators.runs import find_runs
from quoteflow.operators.spacing import throttle
from quoteflow.operators.timeline import Timeline
from quoteflow.rules import THRESHOLDS, Thresholds
from quoteflow.session import checkpoint_rows

ALERT_COLUMNS = ("symbol", "timestamp", "alert_type", "price")


def build_movement_periods(
    bronze: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's movement type, with no gaps or overlaps between periods."""
    timeline = quote_series(bronze, "change_percent").with_columns(
        {"movement_type": labels.movement_type(thresholds)}
    )
    return find_runs(timeline, ["movement_type"]).select(
        "symbol",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        "movement_type",
        F.col("length").alias("quotes"),
        F.isnull("next_at").alias("is_current"),
    )


def build_alert_episodes(
    bronze: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Group consecutive alerts of one type into episodes. ``ended_at`` is the next quote's time, or null if active."""
    return (
        find_runs(_alert_series(bronze, thresholds), ["alert_type"], opening=["price"])
        .where(F.isnotnull("alert_type"))
        .select(
            "symbol",
            F.col("first_at").alias("started_at"),
            F.col("next_at").alias("ended_at"),
            "alert_type",
            F.col("price").alias("start_price"),
            F.col("length").alias("quotes"),
        )
    )


def outcomes(
    bronze: DataFrame, horizon_us: int = HOUR, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Join each new alert to the symbol's first quote at least ``horizon_us`` later and compute the forward return."""
    timeline = _alert_series(bronze, thresholds)
    is_new = F.isnotnull("alert_type") & ~F.col("alert_type").eqNullSafe(
        timeline.previous("alert_type")
    )
    new_alerts = checkpoint_rows(
        timeline.with_columns({"is_new": is_new})
        .rows()
        .where("is_new")
        .select(*ALERT_COLUMNS)
    )
    joined = asof_join(
        new_alerts,
        filter_usable_rows(bronze),
        ["symbol"],
        probe_time=add_micros("timestamp", horizon_us),
        probe_id=F.lit(0),
        fact_time="timestamp",
        fact_order=["timestamp", "ingestion_timestamp", "price"],
        forward=True,
    )
    return joined.select(
        *ALERT_COLUMNS,
        F.col("match.timestamp").alias("later_ts"),
        F.col("match.price").alias("later_price"),
        percent_change("price", "match.price").alias("return_pct"),
    )


def throttle_alerts(
    bronze: DataFrame, cooldown_us: int = HOUR, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the alerts sent under a per-symbol cooldown of ``cooldown_us``, with the number each one suppresses."""
    alerts = (
        _alert_series(bronze, thresholds)
        .rows()
        .where(F.isnotnull("alert_type"))
        .select(*ALERT_COLUMNS)
    )
    sent_alerts = throttle(
        Timeline.of(checkpoint_rows(alerts), ["symbol"], ["timestamp"]), cooldown_us
    )
    return sent_alerts.select(*ALERT_COLUMNS, F.col("skipped").alias("suppressed"))


def _alert_series(bronze: DataFrame, thresholds: Thresholds) -> Timeline:
    return volatility_series(bronze).with_columns(
        {"alert_type": labels.alert_type(thresholds)}
    )
