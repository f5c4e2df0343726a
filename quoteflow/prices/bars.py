"""Resample irregularly spaced quotes into fixed-interval bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import integer_divide
from quoteflow.functions.times import (
    MINUTE,
    floor_to_period,
    micros_between,
    add_micros,
    utc_date,
)
from quoteflow.layers.usable import quote_series
from quoteflow.operators.tasks import repartition_by_size


def build_ohlc_bars(
    bronze_df: DataFrame, interval_minutes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Build OHLC bars at several intervals. Quotes are aggregated once into base bars, which are then rolled up."""
    base_bars_df = (
        quote_series(bronze_df, "volume")
        .rows()
        .groupBy(
            "symbol",
            floor_to_period("timestamp", math.gcd(*interval_minutes) * MINUTE).alias(
                "start"
            ),
        )
        .agg(
            F.min_by("price", "timestamp").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "timestamp").alias("close"),
            F.max_by("volume", "timestamp").alias("volume"),
            F.count("*").alias("quotes"),
        )
    )
    bar_start = floor_to_period("start", F.col("bar_minutes").cast("bigint") * MINUTE)
    return (
        base_bars_df.withColumn("bar_minutes", F.explode(F.lit(list(interval_minutes))))
        .groupBy("symbol", "bar_minutes", bar_start.alias("bar_start"))
        .agg(
            F.min_by("open", "start").alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max_by("close", "start").alias("close_price"),
            F.max_by("volume", "start").alias("last_volume"),
            F.sum("quotes").alias("quotes"),
        )
    )


def minute_grid(bronze_df: DataFrame) -> DataFrame:
    """Return one row per minute between each symbol's first and last quote of the day, forward-filling prices."""
    timeline = quote_series(bronze_df)
    minute_df = (
        timeline.own_rows()
        .groupBy(*timeline.group, floor_to_period("timestamp", MINUTE).alias("minute"))
        .agg(
            F.max_by("price", "timestamp").alias("price"),
            F.max("timestamp").alias("quote_ts"),
            F.count("*").alias("quotes"),
        )
        .withColumn("day", utc_date("minute"))
    )
    if timeline.is_cut:
        # A slice boundary can split a minute. Merge the partial aggregates in the shuffle by symbol and day.
        minute_df = (
            repartition_by_size(
                minute_df.repartition("symbol", "day"), timeline.size, "symbol", "day"
            )
            .groupBy("symbol", "day", "minute")
            .agg(
                F.max_by("price", "quote_ts").alias("price"),
                F.max("quote_ts").alias("quote_ts"),
                F.sum("quotes").alias("quotes"),
            )
        )
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    duration_minutes = F.coalesce(
        integer_divide(
            micros_between("minute", F.lead("minute").over(day_window)), MINUTE
        ),
        F.lit(1),
    )
    minute_offset = F.col("age")
    return (
        minute_df.withColumn("lasts", duration_minutes)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .select(
            "symbol",
            add_micros("minute", minute_offset * MINUTE).alias("minute_start"),
            "price",
            "quote_ts",
            F.when(minute_offset == 0, F.col("quotes")).otherwise(0).alias("quotes"),
        )
    )
