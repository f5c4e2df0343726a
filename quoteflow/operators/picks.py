"""First-row and top-N selection per group. Groups are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(name: str) -> list[Column | str]:
    """Return ascending sort keys that put a column's nulls last."""
    return [F.isnull(name), name]


def newest_first(time_col: str) -> Column:
    """Return an ascending sort key that puts later timestamps first."""
    return -F.unix_micros(time_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``. Other columns break ties. Supports streaming."""
    used_cols = {*keys, *(expr for expr in order_by if isinstance(expr, str))}
    other_cols = [name for name in df.columns if name not in used_cols]
    sort_keys = [
        expr if isinstance(expr, str) else expr.alias(f"_term_{i}")
        for i, expr in enumerate(order_by)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_keys, *other_cols)).alias("_first")
    )
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``position``.

    For limits up to 1,000, Spark plans a window group limit, so each map task emits at most ``limit`` rows per key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def top(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered in a leading ``position`` column, without a full sort."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
