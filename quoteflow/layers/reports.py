"""Summary statistics and sample rows for checking the output of each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.layers.silver import build_silver, dedup_sort_keys, filter_valid_rows
from quoteflow.operators.picks import top
from quoteflow.operators.pruning import prune_to_latest_days
from quoteflow.rules import FRAMES, THRESHOLDS, Frames, Thresholds

RECENT_ROWS = 20


def summarize_bronze(bronze_df: DataFrame) -> DataFrame:
    """Return one row with the Bronze row count, distinct symbol count and fetch time range."""
    return bronze_df.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("symbol").alias("symbols_tracked"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def summarize_bronze_by_date(bronze_df: DataFrame) -> DataFrame:
    """Return the row, distinct symbol and null ``change_percent`` counts and fetch time range per ingestion date."""
    return bronze_df.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(F.isnull("change_percent")).alias("null_changes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def summarize_silver(silver_df: DataFrame) -> DataFrame:
    """Return one row with the Silver row count, distinct symbol count and averages.

    A single NaN price propagates to ``avg_volatility``, so an average that excludes NaN is also reported.
    """
    return silver_df.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("symbol").alias("symbols_tracked"),
        F.avg("volatility").alias("avg_volatility"),
        F.avg(F.when(~F.isnan("volatility"), F.col("volatility"))).alias(
            "avg_finite_volatility"
        ),
        F.avg("data_quality_score").alias("avg_quality_score"),
    )


def summarize_gold(
    movers_df: DataFrame,
    leaders_df: DataFrame,
    alerts_df: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return one row with the row counts of the three Gold tables and the number of high-volatility leaders."""
    table = F.col("table")
    combined_df = (
        leaders_df.select(F.lit("leaders").alias("table"), "volatility_pct")
        .unionByName(
            movers_df.select(F.lit("movers").alias("table")), allowMissingColumns=True
        )
        .unionByName(
            alerts_df.select(F.lit("alerts").alias("table")), allowMissingColumns=True
        )
    )
    return combined_df.agg(
        F.count_if(table == "movers").alias("top_movers"),
        F.count_if(table == "leaders").alias("volatility_leaders"),
        F.count_if(F.col("volatility_pct") > thresholds.high_volatility).alias(
            "high_volatility"
        ),
        F.count_if(table == "alerts").alias("active_alerts"),
    )


def count_rows_by_stage(bronze_df: DataFrame) -> DataFrame:
    """Count the rows in Bronze, after validation, in Silver and in Gold, using a single scan."""
    quote_counts_df = bronze_df.groupBy("symbol", "timestamp").agg(
        F.count("*").alias("bronze"), F.count_if(labels.is_valid()).alias("valid")
    )
    symbol_counts_df = quote_counts_df.groupBy("symbol").agg(
        F.sum("bronze").alias("bronze"),
        F.sum("valid").alias("valid"),
        F.count_if(F.col("valid") > 0).alias("silver"),
    )
    totals_df = symbol_counts_df.agg(
        *(
            F.coalesce(F.sum(stage), F.lit(0)).alias(stage)
            for stage in ("bronze", "valid", "silver")
        ),
        F.count_if(F.col("silver") > 0).alias("gold"),
    )
    return totals_df.unpivot([], totals_df.columns, "stage", "row_count")


def get_recent_rows(df: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the ``limit`` most recent Bronze or Silver rows across all symbols, ranked newest first."""
    return top(df, [F.desc("timestamp"), F.col("symbol"), *dedup_sort_keys(df)], limit)


def compute_recent_silver_rows(
    bronze_df: DataFrame, limit: int = RECENT_ROWS, frames: Frames = FRAMES
) -> DataFrame:
    """Compute the ``limit`` most recent Silver rows without building the full table.

    These rows must come from the ``limit`` most recently quoted symbols, so only their latest days are processed.
    """
    valid_df = filter_valid_rows(bronze_df)
    last_quoted_df = valid_df.groupBy("symbol").agg(F.max("timestamp").alias("last"))
    symbols = [
        row.symbol
        for row in last_quoted_df.orderBy(F.desc("last"), "symbol").take(limit)
    ]
    history_df = prune_to_latest_days(
        valid_df.where(F.col("symbol").isin(symbols)), limit + frames.lookback
    )
    return get_recent_rows(build_silver(history_df, frames), limit)
