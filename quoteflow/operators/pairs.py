"""Pairwise co-occurrence counts for members of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.lookup import lookup_join

TILE_MEMBERS = 256


def count_cooccurrences(
    df: DataFrame, group_col: str, member_col: str, tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Count the ``shared`` groups of each member pair ``a < b``. Input (group, member) rows must be distinct.

    Only members that share a group are paired. Large groups are hashed into buckets of about ``tile_members``,
    and each pair of buckets is joined as a separate tile, which spreads a group's pairs across tasks.
    """
    bucket_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_members).alias("_hands")
    )
    with_counts = lookup_join(
        df, bucket_counts.where(F.col("_hands") > 1), [group_col], "left"
    ).fillna({"_hands": 1})
    bucketed = with_counts.select(
        group_col,
        member_col,
        F.pmod(F.xxhash64(member_col), "_hands").alias("_hand"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_hands") - 1)).alias(
            "_other"
        ),
    )
    tile_keys = [group_col, "_hand_a", "_hand_b"]
    left = bucketed.toDF(group_col, "a", "_hand_a", "_hand_b")
    right = bucketed.toDF(group_col, "b", "_hand_b", "_hand_a")
    pairs = left.join(right.hint("merge"), tile_keys).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
