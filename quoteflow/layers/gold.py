"""Silver to Gold transformations: the latest quote per symbol, top movers, volatility leaders and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.times import timestamp_or_now
from quoteflow.layers.silver import filter_valid_rows, deduplicate_quotes
from quoteflow.operators.picks import first_per_key, newest_first, top_per_key
from quoteflow.operators.pruning import prune_to_latest_days
from quoteflow.operators.ranking import descending_sort_keys, with_position
from quoteflow.rules import FRAMES, THRESHOLDS, Frames, Thresholds
from quoteflow.schemas import LATEST, QUOTES, VOLATILITY


def get_latest_from_silver(silver_df: DataFrame) -> DataFrame:
    """Return the latest Silver row per symbol, regardless of age, with only the columns Gold uses."""
    return first_per_key(
        silver_df.select(*LATEST), ["symbol"], [newest_first("timestamp")]
    )


def get_latest_from_bronze(bronze_df: DataFrame, frames: Frames = FRAMES) -> DataFrame:
    """Compute the result of :func:`get_latest_from_silver` from Bronze, using only each symbol's last window frame."""
    recent_df = prune_to_latest_days(
        filter_valid_rows(bronze_df).select(*QUOTES, "ingestion_timestamp"), frames.long
    )
    last_frame_df = top_per_key(
        deduplicate_quotes(recent_df), ["symbol"], [F.desc("timestamp")], frames.long
    )
    latest_df = last_frame_df.groupBy("symbol").agg(
        *(
            F.max_by(name, "timestamp").alias(name)
            for name in ("price", "change_percent", "volume")
        ),
        F.max("timestamp").alias("timestamp"),
        F.avg("price").alias("ma_1hr"),
        labels.volatility(F.stddev_samp("price"), F.avg("price")).alias("volatility"),
    )
    return latest_df.select(*LATEST)


def movers(latest_df: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Add a ``movement_type`` classification for each symbol."""
    return latest_df.withColumn("movement_type", labels.movement_type(thresholds))


def leaders(latest_df: DataFrame) -> DataFrame:
    """Return the symbols with non-null volatility, with ``volatility_pct`` rounded to two decimals."""
    return _with_rounded_volatility(latest_df).select(*VOLATILITY)


def with_alert_type(
    latest_df: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Add ``alert_type``, which is null for symbols that trigger no alert."""
    return latest_df.withColumn("alert_type", labels.alert_type(thresholds))


def alerts(
    latest_df: DataFrame,
    run_time: datetime | None = None,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the symbols that trigger an alert, with ``alert_timestamp`` set to ``run_time`` (default: now)."""
    alerts_df = with_alert_type(latest_df, thresholds).where(F.isnotnull("alert_type"))
    return alerts_df.withColumn("alert_timestamp", timestamp_or_now(run_time))


def rank_movers(latest_df: DataFrame, thresholds: Thresholds = THRESHOLDS) -> DataFrame:
    """Rank all movers by ``change_percent`` descending, nulls last."""
    return with_position(
        movers(latest_df, thresholds),
        [*descending_sort_keys("change_percent"), "symbol"],
    )


def rank_volatility_leaders(latest_df: DataFrame) -> DataFrame:
    """Rank all volatility leaders by unrounded volatility descending."""
    ranked_df = with_position(
        _with_rounded_volatility(latest_df),
        [*descending_sort_keys("volatility"), "symbol"],
    )
    return ranked_df.select("position", *VOLATILITY)


def _with_rounded_volatility(latest_df: DataFrame) -> DataFrame:
    return latest_df.where(F.isnotnull("volatility")).withColumn(
        "volatility_pct", F.round("volatility", 2)
    )
