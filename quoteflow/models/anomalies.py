"""Anomaly detection: score each quote against its symbol's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import MINUTE, micros_between, utc_date
from quoteflow.layers.usable import quote_series
from quoteflow.operators.lookup import lookup_join
from quoteflow.session import checkpoint_rows

# Minimum scale per metric, so that a symbol with no variance is not flagged for a tiny deviation.
MIN_SCALE = {"price": 1e-4, "volume": 0.25, "timing": 0.25}
# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.5631
# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745
# Without overnight data, assume prices move as much overnight as in 100 minutes of trading.
DEFAULT_OVERNIGHT_SCALE = 10.0
# Number of observations at which a symbol's own scale and the market's get equal weight.
SHRINKAGE_PRIOR_STEPS = 10


def score_quotes(bronze: DataFrame, z_threshold: float = 6) -> DataFrame:
    """Compute robust z-scores for each quote's price change, traded volume and time since the previous quote.

    ``anomaly_score`` is the largest absolute z-score, ``aspect`` names its metric, and ``is_anomaly`` flags scores
    above ``z_threshold``. Baselines use medians and interdecile ranges, which are robust to outliers.
    The first quote of a day is scored on price only, using the overnight scale.
    """
    deltas = checkpoint_rows(_steps(bronze))
    with_baselines = lookup_join(deltas, _compute_baselines(deltas), ["symbol"])
    price_step = F.coalesce(
        "price_step", F.col("night_move") / _estimate_overnight_scale(with_baselines)
    )
    scored = with_baselines.withColumn("price_step", price_step).select(
        "symbol",
        "timestamp",
        "price",
        "volume",
        *(
            F.zeroifnull(
                (F.col(f"{name}_step") - F.col(f"{name}_centre"))
                / F.col(f"{name}_spread")
            ).alias(f"{name}_z")
            for name in MIN_SCALE
        ),
    )
    score = F.col("anomaly_score")
    aspect = F.coalesce(
        *(F.when(F.abs(f"{name}_z") == score, name) for name in MIN_SCALE)
    )
    scored = scored.withColumn(
        "anomaly_score", F.greatest(*(F.abs(f"{name}_z") for name in MIN_SCALE))
    )
    return scored.withColumns(
        {"aspect": F.when(score > 0, aspect), "is_anomaly": score > z_threshold}
    )


def _steps(bronze: DataFrame) -> DataFrame:
    """Compute deltas from the previous same-day quote, normalising price and volume by elapsed time.

    A price change from an earlier day goes in ``night_move`` instead. The quote two rows back may serve as the
    reference, so that the recovery after a single bad tick is not flagged as an anomaly.
    """
    timeline = quote_series(bronze, "volume", lookback=2)
    quote = F.struct("timestamp", F.log("price").alias("level"), "volume")
    timeline = timeline.with_columns(
        {
            name: F.lag(quote, lag).over(timeline.window)
            for name, lag in (("last", 1), ("early", 2))
        }
    )
    lag1 = F.col("last")
    lag2 = F.col("early")
    log_price = F.log("price")

    def keep_if_same_day(other: Column) -> Column:
        return F.when(utc_date(other["timestamp"]) == utc_date("timestamp"), other)

    reference = F.when(
        F.abs(log_price - lag2["level"]) < F.abs(log_price - lag1["level"]) / 10, lag2
    ).otherwise(lag1)
    minutes = micros_between(keep_if_same_day(lag1)["timestamp"], "timestamp") / MINUTE
    volume_rate = (
        F.col("volume") - F.greatest(lag1["volume"], keep_if_same_day(lag2)["volume"])
    ) / (1 + minutes)
    deltas = {
        "price_step": (log_price - keep_if_same_day(reference)["level"])
        / F.sqrt(1 + minutes),
        "night_move": F.when(
            keep_if_same_day(reference).isNull(), log_price - reference["level"]
        ),
        # Use a signed log transform, which stays defined when cumulative volume is flat or decreases.
        "volume_step": F.signum(volume_rate) * F.log1p(F.abs(volume_rate)),
        "timing_step": F.log(minutes),
    }
    return (
        timeline.with_columns(deltas)
        .rows()
        .select("symbol", "timestamp", "price", "volume", *deltas)
    )


def _estimate_overnight_scale(deltas: DataFrame) -> float:
    """Estimate the overnight-to-intraday scale ratio from the median over all symbols, shrunk towards the default."""
    ratios = deltas.select(
        F.abs(F.col("night_move") / F.col("price_spread")).alias("size")
    ).where(F.col("size") > 0)
    n_nights, median = ratios.agg(
        F.count("*"), F.percentile_approx("size", 0.5)
    ).first()
    weight = n_nights / (n_nights + SHRINKAGE_PRIOR_STEPS)
    return (
        DEFAULT_OVERNIGHT_SCALE ** (1 - weight)
        * ((median or 1.0) / NORMAL_MAD) ** weight
    )


def _compute_baselines(deltas: DataFrame) -> DataFrame:
    """Compute the median and scale per symbol and metric, shrinking short-history scales towards the market median."""
    aggs = [F.count("timing_step").alias("steps")]
    for name in MIN_SCALE:
        deciles = F.percentile_approx(f"{name}_step", [0.1, 0.5, 0.9], 200)
        aggs += [
            deciles[1].alias(f"{name}_centre"),
            ((deciles[2] - deciles[0]) / NORMAL_INTERDECILE_RANGE).alias(name),
        ]
    symbol_stats = checkpoint_rows(deltas.groupBy("symbol").agg(*aggs))
    market_scales = symbol_stats.agg(
        *(F.percentile_approx(name, 0.5).alias(name) for name in MIN_SCALE)
    ).first()
    weight = F.col("steps") / (F.col("steps") + SHRINKAGE_PRIOR_STEPS)

    def shrink_scale(name: str) -> Column:
        return F.greatest(
            weight * F.col(name) + (1 - weight) * (market_scales[name] or 0.0),
            F.lit(MIN_SCALE[name]),
        )

    return symbol_stats.withColumns(
        {f"{name}_spread": shrink_scale(name) for name in MIN_SCALE}
    ).drop("steps", *MIN_SCALE)
