"""Co-movement of symbols: return correlations, correlated groups and similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.dashboard.watchlists import get_distinct_entries
from quoteflow.functions.numbers import pearson_corr
from quoteflow.layers.usable import filter_usable_rows
from quoteflow.market.returns import (
    MIN_HOURS,
    align_returns,
    hourly_returns,
    build_return_vectors,
)
from quoteflow.operators.components import connected_components
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.neighbours import nearest_neighbours
from quoteflow.operators.pairs import count_cooccurrences
from quoteflow.session import checkpoint_rows


def watched_pair_correlations(
    bronze: DataFrame, watchlists: DataFrame, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Correlate hourly returns for symbol pairs that share a watchlist and overlap for at least ``min_hours`` hours.

    Each pair is computed once, regardless of how many watchlists contain it.
    """
    series = SizedTable.stored(
        align_returns(hourly_returns(bronze))
        .where(F.col("hours") >= min_hours)
        .drop("hours")
    )
    entries = checkpoint_rows(
        series.join_to(get_distinct_entries(watchlists), ["symbol"], "left_semi")
    )
    pair_cols = ["symbol_a", "symbol_b", "shared_lists"]
    pairs = checkpoint_rows(
        count_cooccurrences(entries, "watchlist_id", "symbol").toDF(*pair_cols)
    )
    for side in ("a", "b"):
        pairs = series.join_to(
            pairs.withColumn("symbol", F.col(f"symbol_{side}")), ["symbol"]
        )
        pairs = pairs.withColumnRenamed("returns", side)
    return (
        pairs.select(*pair_cols, F.inline(F.arrays_zip("a", "b")))
        .where(F.isnotnull("a") & F.isnotnull("b"))
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("hours"), pearson_corr("a", "b").alias("correlation"))
        .where(F.col("hours") >= min_hours)
    )


def find_correlated_groups(
    bronze: DataFrame, watchlists: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Group symbols into connected components, using watchlist pairs above ``min_correlation`` as edges."""
    edges = watched_pair_correlations(bronze, watchlists).where(
        F.col("correlation") > min_correlation
    )
    symbols = (
        filter_usable_rows(bronze).select(F.col("symbol").alias("node")).distinct()
    )
    components = connected_components(
        symbols, edges.select("symbol_a", "symbol_b").toDF("a", "b")
    )
    return components.select("node", "lowest", "size").toDF(
        "symbol", "group_symbol", "group_size"
    )


def find_similar_symbols(bronze: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each symbol's ``top_n`` approximate nearest neighbours by cosine similarity of hourly returns."""
    vectors = build_return_vectors(hourly_returns(bronze)).withColumnRenamed(
        "symbol", "id"
    )
    return nearest_neighbours(vectors, top_n).withColumnRenamed("id", "symbol")
