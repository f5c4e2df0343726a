"""Prune quote history to the days that a set of target quotes depends on, to avoid shuffling the rest.

Window frames are row-based, so no fixed number of days is guaranteed to be enough. Instead, each symbol's
daily quote count is estimated with a 64-bit mask of hashed timestamps. Its bit count is a lower bound on
the number of distinct quotes, even with duplicates, so at worst pruning keeps more days than needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quoteflow.functions.times import DAY, epoch_hour, utc_date
from quoteflow.operators.lookup import SizedTable


def prune_to_latest_days(quotes: DataFrame, count: int) -> DataFrame:
    """Keep at least the days that contain each symbol's latest ``count`` timestamps."""
    later_days = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = _aggregate_days(quotes).withColumn(
        "_later", F.coalesce(F.sum("_size").over(later_days), F.lit(0))
    )
    return _filter_to_days(quotes, days.where(F.col("_later") < count))


def prune_to_surrounding_days(
    quotes: DataFrame, is_target: Column, before: int, after: int
) -> DataFrame:
    """Keep at least the days covering the target rows plus ``before`` earlier and ``after`` later timestamps."""
    size = F.col("_size")
    days = _aggregate_days(quotes, F.bool_or(is_target).alias("_wanted"))
    days = days.withColumn(
        "_start", F.sum(size).over(Window.partitionBy("symbol").orderBy("_day")) - size
    )
    is_needed = is_near_target(
        "_day", F.col("_start"), size, F.col("_wanted"), before, after
    )
    return _filter_to_days(
        quotes, days.withColumn("_needed", is_needed).where("_needed")
    )


def is_near_target(
    period_col: str,
    start: Column,
    size: Column,
    is_target: Column,
    before: int,
    after: int,
) -> Column:
    """Check whether a symbol's period is a target, or overlaps the ``before`` or ``after`` quotes around one.

    ``size`` is the number of quotes in the period, and ``start`` is the number that precede it.
    """
    forward, backward = (
        Window.partitionBy("symbol").orderBy(direction(period_col))
        for direction in (F.asc, F.desc)
    )
    gap_to_next = F.min(F.when(is_target, start)).over(backward) - (start + size)
    gap_from_previous = start - F.max(F.when(is_target, start + size)).over(forward)
    return is_target | (gap_to_next < before) | (gap_from_previous < after)


def split_by_hours(quotes: DataFrame, hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quotes into those that match a (``symbol``, epoch ``hour``) row of ``hours`` and those that do not.

    The hours are packed into 64-bit masks, so they can be broadcast even when a plain list would be too large.
    """
    bit = F.expr("shiftleft(1L, int(pmod(hour, 64)))")
    masks = hours.groupBy("symbol", F.shiftright("hour", 6).alias("_page")).agg(
        F.bit_or(bit).alias("_mask")
    )
    hour = epoch_hour("timestamp")
    with_page = quotes.withColumn("_page", F.shiftright(hour, 6))
    with_mask = SizedTable.stored(masks).join_to(with_page, ["symbol", "_page"], "left")
    is_match = F.getbit("_mask", F.pmod(hour, F.lit(64)).cast("int")).eqNullSafe(1)
    return with_mask.where(is_match).select(*quotes.columns), with_mask.where(
        ~is_match
    ).select(*quotes.columns)


def _aggregate_days(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    size = F.expr("bit_count(bit_or(shiftleft(1L, pmod(hash(`timestamp`), 64))))")
    return quotes.groupBy("symbol", _day().alias("_day")).agg(
        size.alias("_size"), *aggregates
    )


def _filter_to_days(quotes: DataFrame, days: DataFrame) -> DataFrame:
    """Filter quotes to each symbol's ``days``, pushing down the overall time range to enable file skipping."""
    bounds = Observation()
    day_keys = days.select("symbol", "_day").observe(
        bounds, F.min("_day").alias("first"), F.max("_day").alias("last")
    )
    day_keys = SizedTable.stored(day_keys)
    start = (bounds.get["first"] or 0) * DAY
    end = (bounds.get["last"] or 0) * DAY + DAY - 1
    in_range = quotes.where(
        F.col("timestamp").between(
            F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
        )
    )
    return day_keys.join_to(
        in_range.withColumn("_day", _day()), ["symbol", "_day"], "left_semi"
    ).select(*quotes.columns)


def _day() -> Column:
    return F.unix_date(utc_date("timestamp"))
