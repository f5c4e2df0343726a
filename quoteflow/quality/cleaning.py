"""Reconciliation between the Bronze and Silver layers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.numbers import is_finite
from quoteflow.layers.silver import build_silver, dedup_sort_keys, filter_valid_rows
from quoteflow.operators.copies import find_hot_keys, flag_duplicates
from quoteflow.rules import EARLIEST_INGESTED, FRAMES, THRESHOLDS, Frames, Thresholds
from quoteflow.schemas import INDICATORS, QUOTE_KEY, SILVER

SCORES = (100, 80, 50)
DRIFT_STATUSES = ("agreeing", "differing", "missing", "surplus")


def find_dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows dropped by cleaning, with a ``reason``. These plus Silver's rows add up exactly to Bronze."""
    reason = F.when(labels.has_valid_price(), "bad_volume").otherwise("bad_price")
    invalid = bronze.where(~labels.is_valid().eqNullSafe(True)).withColumn(
        "reason", reason
    )
    flagged = flag_duplicates(
        filter_valid_rows(bronze), ["timestamp", "symbol"], dedup_sort_keys(bronze)
    )
    duplicates = (
        flagged.where("is_copy")
        .drop("is_copy")
        .withColumn("reason", F.lit("duplicate"))
    )
    return invalid.unionByName(duplicates)


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return quotes whose valid duplicates have conflicting values, so the deduplication order affects Silver."""
    valid_rows = filter_valid_rows(bronze)
    if not find_hot_keys(valid_rows, QUOTE_KEY).rows:
        # Without hot keys, both aggregations can share one shuffle.
        valid_rows = valid_rows.repartition(*QUOTE_KEY)
    versions = valid_rows.groupBy(*QUOTE_KEY, "price", "volume", "change_percent").agg(
        F.count("*").alias("copies"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    quotes = versions.groupBy(*QUOTE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return quotes.where(F.col("versions") > 1)


def build_daily_report(bronze: DataFrame) -> DataFrame:
    """Count invalid rows, duplicates and Silver rows by quality score, per ingestion date and source."""
    group_keys = ["ingestion_date", "source"]
    bronze_counts = bronze.groupBy(*group_keys).agg(
        F.count("*").alias("bronze_rows"), F.count_if(labels.is_valid()).alias("valid")
    )
    score_counts = {
        f"score_{score}": F.count_if(F.col("data_quality_score") == score)
        for score in SCORES
    }
    silver_counts = (
        build_silver(bronze)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("kept"),
            *(count.alias(name) for name, count in score_counts.items()),
        )
    )
    return (
        bronze_counts.join(silver_counts, group_keys, "left")
        .fillna(0, ["kept", *score_counts])
        .select(
            *group_keys,
            "bronze_rows",
            (F.col("bronze_rows") - F.col("valid")).alias("invalid_rows"),
            (F.col("valid") - F.col("kept")).alias("duplicate_rows"),
            *score_counts,
        )
    )


def measure_silver_drift(
    silver: DataFrame,
    bronze: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    prefer: Sequence[str] = EARLIEST_INGESTED,
) -> DataFrame:
    """Compare stored Silver with a rebuild, counting matching, differing, missing and extra rows per ingestion date.

    Pass the same rules that are used to maintain the table. Dates with any non-matching rows need a backfill.
    Indicators are compared with a floating-point tolerance.
    """

    def column_matches(name: str) -> Column:
        stored = F.col(f"stored.{name}")
        rebuilt = F.col(f"rebuilt.{name}")
        if name not in INDICATORS:
            return stored.eqNullSafe(rebuilt)
        return stored.eqNullSafe(rebuilt) | (
            is_finite(rebuilt) & (F.abs(stored - rebuilt) <= 1e-9 * F.abs(rebuilt))
        )

    join_keys = ["timestamp", "symbol", "ingestion_date"]
    value_cols = [name for name in SILVER if name not in join_keys]
    joined = silver.select(*join_keys, F.struct(*value_cols).alias("stored")).join(
        build_silver(bronze, frames, thresholds, prefer).select(
            *join_keys, F.struct(*value_cols).alias("rebuilt")
        ),
        join_keys,
        "full",
    )
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rebuilt"), "surplus")
        .when(reduce(operator.and_, map(column_matches, value_cols)), "agreeing")
        .otherwise("differing")
    )
    counts = (
        F.count_if(F.col("verdict") == name).alias(f"{name}_rows")
        for name in DRIFT_STATUSES
    )
    return joined.withColumn("verdict", status).groupBy("ingestion_date").agg(*counts)
