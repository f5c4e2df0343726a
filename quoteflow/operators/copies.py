"""Duplicate detection for skewed data, where a hot key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.slicing import get_min_slice_rows

SAMPLED_DUPLICATES = 32
SALT_BUCKETS = 16_384


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> SizedTable:
    """Find keys whose row count, estimated from a small random sample, exceeds the slice size."""
    fraction = min(1.0, SAMPLED_DUPLICATES / get_min_slice_rows(df.sparkSession))
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return SizedTable.stored(
        sample_counts.where(F.col("count") > SAMPLED_DUPLICATES).drop("count")
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``is_copy``, which is false for exactly one row per key: the first when sorted by ``order_by``."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys.rows:
        return df.withColumn("is_copy", _is_duplicate(keys, order_by))
    regular_rows = hot_keys.join_to(df, keys, "left_anti").withColumn(
        "is_copy", _is_duplicate(keys, order_by)
    )
    hot_key_rows = _flag_hot_key_duplicates(
        hot_keys.join_to(df, keys, "left_semi"), keys, order_by
    )
    return regular_rows.unionByName(hot_key_rows).select(*df.columns, "is_copy")


def _flag_hot_key_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Flag duplicates for hot keys using two-stage salted ranking.

    Identical rows are collapsed into one row with a count. Distinct rows are ranked within salt buckets, then only
    the first row of each bucket is ranked across the whole key.
    """
    is_duplicate_in_bucket = _is_duplicate([*keys, "_heat"], order_by)
    distinct_rows = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_heat", F.pmod(F.xxhash64(*df.columns), F.lit(SALT_BUCKETS)))
        .withColumn("is_copy", is_duplicate_in_bucket)
        .withColumn("_heat", F.when(F.col("is_copy"), F.col("_heat")))
        .withColumn("is_copy", F.col("is_copy") | is_duplicate_in_bucket)
    )
    # Explode the counts back into rows in slice-sized chunks, so this step is also spread across tasks.
    chunk_size = get_min_slice_rows(df.sparkSession)
    chunks = distinct_rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(chunk_size)))
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, "_copies")
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = chunks.repartition(n_partitions, *df.columns, "_first").withColumn(
        "_number", F.explode(copy_numbers)
    )
    return exploded.select(
        *df.columns, (F.col("is_copy") | (F.col("_number") > 1)).alias("is_copy")
    )


def _is_duplicate(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) > 1
