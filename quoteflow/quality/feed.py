"""Feed timeliness checks: ingestion latency, late-arriving quotes, gaps and stale symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.times import HOUR, MINUTE, SECOND, micros_between, add_micros
from quoteflow.layers.usable import daily_series, usable_quotes, filter_usable_rows
from quoteflow.operators.lookup import SizedTable, lookup_join
from quoteflow.operators.ranking import percentile_rank, values_at_ranks
from quoteflow.operators.timeline import Timeline, SeriesAggregate
from quoteflow.rules import REFRESH_SECONDS
from quoteflow.session import checkpoint_rows


def compute_latency_percentiles(
    bronze: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    interval_us: int = REFRESH_SECONDS * SECOND,
) -> DataFrame:
    """Compute exact percentiles of fetch-to-Bronze latency per ingestion date and source."""
    group_keys = ["ingestion_date", "source"]
    latencies = bronze.select(
        *group_keys, micros_between("timestamp", "ingestion_timestamp").alias("lag")
    )
    ranks = {
        f"p{percentile}_us": percentile_rank(percentile) for percentile in percentiles
    }
    totals = latencies.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.max("lag").alias("max_us"),
        F.count_if(F.col("lag") > interval_us).alias("over_interval"),
    )
    percentile_values = values_at_ranks(latencies, group_keys, "lag", ranks)
    return totals.join(percentile_values, group_keys).select(
        *group_keys, "row_count", *ranks, "max_us", "over_interval"
    )


def find_late_quotes(bronze: DataFrame) -> DataFrame:
    """Return quotes that were ingested after a newer quote for the same symbol and so changed published indicators.

    Quotes ingested together are ordered by event time, so they are never late relative to each other.
    """
    arrivals = Timeline.of(
        usable_quotes(bronze).drop("price"),
        ["symbol"],
        ["ingestion_timestamp", "timestamp"],
        sample=filter_usable_rows(bronze),
    )
    with_max_ts = arrivals.with_totals(
        newest_known=SeriesAggregate(F.max, "timestamp")
    ).rows()
    return with_max_ts.withColumn(
        "behind_us", micros_between("timestamp", "newest_known")
    ).where(F.col("behind_us") > 0)


def find_gaps(
    bronze: DataFrame, min_gap_us: int = 5 * MINUTE, factor: float = 3
) -> DataFrame:
    """Return intraday gaps that exceed both ``min_gap_us`` and ``factor`` times the symbol's median quote interval."""
    series = daily_series(bronze, lookback=1)
    series = series.with_columns(
        {"gap_us": micros_between(series.previous("timestamp"), "timestamp")}
    )
    intervals = checkpoint_rows(
        series.rows().select("symbol", "timestamp", "gap_us").dropna(subset="gap_us")
    )

    candidate_gaps = intervals.where(F.col("gap_us") > min_gap_us)
    candidate_symbol_intervals = SizedTable.stored(
        candidate_gaps.select("symbol").distinct()
    ).narrow(intervals)
    medians = values_at_ranks(
        candidate_symbol_intervals,
        ["symbol"],
        "gap_us",
        {"usual_us": percentile_rank(50)},
    )
    return (
        lookup_join(candidate_gaps, medians, ["symbol"])
        .where(F.col("gap_us") > factor * F.col("usual_us"))
        .select(
            "symbol",
            add_micros("timestamp", -F.col("gap_us")).alias("gap_start"),
            F.col("timestamp").alias("gap_end"),
            "gap_us",
            "usual_us",
        )
    )


def find_stale_symbols(bronze: DataFrame, max_age_us: int = HOUR) -> DataFrame:
    """Return symbols without a recent valid quote, with the cause in ``status``.

    Age is measured from the latest timestamp across all symbols.
    """
    symbols = bronze.groupBy("symbol").agg(
        F.max("timestamp").alias("last_polled"),
        F.max(F.when(labels.is_valid(), F.col("timestamp"))).alias("last_valid"),
    )
    freshness_cutoff = bronze.agg(add_micros(F.max("timestamp"), -max_age_us)).scalar()
    status = (
        F.when(F.isnull("last_valid"), "never_valid")
        .when(F.col("last_polled") < freshness_cutoff, "silent")
        .when(F.col("last_valid") < freshness_cutoff, "invalid_only")
    )
    return symbols.withColumn("status", status).where(F.isnotnull("status"))
