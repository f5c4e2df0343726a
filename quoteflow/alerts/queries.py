"""Named queries for alert and price movement history in a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quoteflow.alerts import history, tuning
from quoteflow.layers import gold
from quoteflow.layers.bronze import known_at
from quoteflow.rules import AUDIT_TIME
from quoteflow.sources.inputs import read_bronze
from quoteflow.sources.lake import Lake


def alert_changes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = AUDIT_TIME,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the alerts that were raised, cleared or changed between two refreshes."""
    bronze = read_bronze(spark, data_dir)
    old, new = (
        gold.alerts(gold.get_latest_from_bronze(known_at(bronze, as_of)))
        for as_of in (cutoff, cutoff + interval)
    )
    return tuning.diff_alert_snapshots(old, new)


def movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's movement types with their validity periods, then read the table back."""
    table = Lake.scratch(spark).movement_history
    table.overwrite(history.build_movement_periods(read_bronze(spark, data_dir)))
    return table.read()


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of every alert episode in the full history."""
    return history.build_alert_episodes(read_bronze(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hour forward return for each newly raised alert."""
    return history.outcomes(read_bronze(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alert notifications with a one-hour cooldown per symbol."""
    return history.throttle_alerts(read_bronze(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative thresholds would have raised."""
    return tuning.sweep_thresholds(read_bronze(spark, data_dir))


def approx_alert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily change and volatility quantiles to show how often the thresholds are exceeded."""
    return tuning.estimate_daily_quantiles(read_bronze(spark, data_dir))
