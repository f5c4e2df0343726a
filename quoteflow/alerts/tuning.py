"""Statistics for tuning alert thresholds and comparing alerts between refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import is_finite
from quoteflow.functions.times import utc_date
from quoteflow.layers.usable import volatility_series


def diff_alert_snapshots(old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Return the symbols whose alert was raised, cleared or changed between two snapshots of the alerts table."""
    old = old_alerts.select("symbol", F.col("alert_type").alias("old_alert"))
    new = new_alerts.select("symbol", F.col("alert_type").alias("new_alert"))
    action = (
        F.when(F.isnull("old_alert"), "raised")
        .when(F.isnull("new_alert"), "cleared")
        .otherwise("changed")
    )
    has_changed = ~F.col("old_alert").eqNullSafe(F.col("new_alert"))
    return (
        old.join(new, "symbol", "full").where(has_changed).withColumn("action", action)
    )


def sweep_thresholds(
    bronze: DataFrame,
    change_limits: Sequence[float] = (2, 3, 5, 10),
    volatility_limits: Sequence[float] = (3, 5, 10),
) -> DataFrame:
    """Count alerting quotes, new alerts and alerting symbols per threshold pair, in one pass over the full history."""
    timeline = volatility_series(bronze)
    timeline = timeline.with_columns(
        {"now": F.struct(F.abs("change_percent").alias("change"), "volatility")}
    )
    quotes = timeline.with_columns({"before": timeline.previous("now")}).rows()

    def exceeds_limits(
        struct_col: str, change_limit: float, volatility_limit: float
    ) -> Column:
        exceeds = (F.col(f"{struct_col}.change") > change_limit) | (
            F.col(f"{struct_col}.volatility") > volatility_limit
        )
        return F.coalesce(exceeds, F.lit(False))

    symbol_aggs, total_aggs = [], []
    for index, limits in enumerate(product(change_limits, volatility_limits)):
        alerting_col = f"alerting_{index}"
        raised_col = f"raised_{index}"
        is_alerting = exceeds_limits("now", *limits)
        symbol_aggs += [
            F.count_if(is_alerting).alias(alerting_col),
            F.count_if(is_alerting & ~exceeds_limits("before", *limits)).alias(
                raised_col
            ),
        ]
        total_aggs.append(
            F.struct(
                F.lit(limits[0]).alias("change_limit"),
                F.lit(limits[1]).alias("volatility_limit"),
                F.zeroifnull(F.sum(alerting_col)).alias("alerting_quotes"),
                F.zeroifnull(F.sum(raised_col)).alias("raised"),
                F.count_if(F.col(alerting_col) > 0).alias("symbols"),
            )
        )
    symbol_counts = quotes.groupBy("symbol").agg(*symbol_aggs)
    return symbol_counts.agg(F.array(*total_aggs).alias("settings")).select(
        F.inline("settings")
    )


def estimate_daily_quantiles(
    bronze: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily quantiles of absolute change and volatility, with relative rank error at most ``1 / accuracy``."""
    metrics = [F.abs("change_percent").alias("change"), F.col("volatility")]
    metric_values = (
        volatility_series(bronze)
        .rows()
        .unpivot(utc_date("timestamp").alias("quote_date"), metrics, "metric", "value")
        .where(is_finite("value"))
    )
    daily_quantiles = metric_values.groupBy("quote_date", "metric").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("estimate"),
    )
    return (
        daily_quantiles.withColumn("percent", F.lit(list(percentiles)))
        .select(
            "quote_date", "metric", "n", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select("quote_date", "metric", "percent", "n", "estimate")
    )
