"""Historical tail risk metrics for watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.dashboard.watchlists import join_to_watchlists
from quoteflow.market.returns import MIN_HOURS, hourly_returns


def compute_tail_risk(
    bronze: DataFrame,
    watchlists: DataFrame,
    tail_divisor: int = 20,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Compute each watchlist's historical value at risk (VaR) and expected shortfall, in percent.

    These are the minimum and mean loss over its worst ``ceil(hours / tail_divisor)`` hours. A watchlist is treated as
    an equally weighted portfolio: its hourly loss is the mean over the symbols with a return in that hour.
    Watchlists with fewer than ``min_hours`` hourly losses are excluded.
    """
    loss = F.struct("hour", (100 * (1 - F.exp("log_return"))).alias("loss"))
    symbol_losses = (
        hourly_returns(bronze)
        .groupBy("symbol")
        .agg(F.collect_list(loss).alias("losses"))
    )
    position_losses = join_to_watchlists(watchlists, symbol_losses).select(
        "watchlist_id", F.inline("losses")
    )
    portfolio_losses = position_losses.groupBy("watchlist_id", "hour").agg(
        F.avg("loss").alias("loss")
    )

    window = Window.partitionBy("watchlist_id")
    loss_rank = F.row_number().over(window.orderBy(F.desc("loss"))) - 1
    ranked = portfolio_losses.withColumns(
        {"hours": F.count("*").over(window), "worse_hours": loss_rank}
    )
    return (
        ranked.where(
            (F.col("hours") >= min_hours)
            & (F.col("worse_hours") * tail_divisor < F.col("hours"))
        )
        .groupBy("watchlist_id", "hours")
        .agg(
            F.min("loss").alias("value_at_risk_pct"),
            F.avg("loss").alias("expected_shortfall_pct"),
            F.max("loss").alias("worst_loss_pct"),
        )
    )
