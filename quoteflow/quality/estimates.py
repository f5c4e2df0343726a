"""Metrics cheap enough to compute on every refresh, since each task shuffles only a small partial aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.picks import top


def estimate_distinct_counts(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct symbols and quotes, per ingestion date and cumulatively, using HyperLogLog sketches.

    The default precision gives a standard error of 0.8%. Cumulative counts merge the daily sketches.
    """
    key_hashes = {
        "symbols": F.xxhash64("symbol"),
        "quotes": F.xxhash64("symbol", "timestamp"),
    }
    daily_sketches = bronze.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key_hash, precision).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    running_window = Window.orderBy("ingestion_date")
    return daily_sketches.select(
        "ingestion_date",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in key_hashes),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(running_window)).alias(
                f"{name}_to_date"
            )
            for name in key_hashes
        ),
    )


def top_symbols_by_row_count(bronze: DataFrame, limit: int = 10) -> DataFrame:
    """Return the symbols with the most rows. Counts are exact, as a counter per symbol costs no more than a sketch."""
    row_counts = bronze.groupBy("symbol").agg(F.count("*").alias("estimated_rows"))
    return top(row_counts, [F.desc("estimated_rows"), F.col("symbol")], limit)
