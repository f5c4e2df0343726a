"""Exact ranks and quantiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import integer_divide
from quoteflow.operators.timeline import Span, Timeline, SeriesAggregate
from quoteflow.session import checkpoint_rows

Rank = Callable[[Column], Column]


def descending_sort_keys(name: str) -> list[Column]:
    """Return ascending sort keys that order a double column descending, with NaN first and nulls last."""
    return [F.isnull(name), ~F.isnan(name), -F.col(name)]


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a 1-based global row number, ``position``, by ascending ``order_by``, which must have no ties."""
    keyed = checkpoint_rows(
        df.withColumns({"_list": F.lit(0), "_order": F.struct(*order_by)})
    )
    timeline = Timeline.of(keyed, ["_list"], ["_order"]).with_totals(
        position=SeriesAggregate(F.sum, F.lit(1))
    )
    return timeline.rows().select("position", *df.columns)


def percentile_rank(percent: int) -> Rank:
    """Return a function that maps a row count to the rank of the given percentile (nearest-rank method)."""
    return lambda count: integer_divide(count * percent + 99, 100)


def upper_middle_rank(count: Column) -> Column:
    """Return the rank of the median, using the upper median for an even count."""
    return integer_divide(count, 2) + 1


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each key's values at the named ranks, where each rank is a function of the key's row count.

    Rows are counted per distinct value, then the counts are accumulated in slices. ``df`` is read more than
    once, so it should be materialized or cheap to recompute. ``value_col`` must not contain nulls.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    timeline = Timeline.of(counts, keys, [value_col]).with_totals(
        _reached=SeriesAggregate(F.sum, "_count"),
        _all=SeriesAggregate(F.sum, "_count", Span.WHOLE),
    )
    aggregates = [
        F.min(F.when(F.col("_reached") >= rank(F.col("_all")), F.col(value_col))).alias(
            name
        )
        for name, rank in ranks.items()
    ]
    return timeline.rows().groupBy(*keys).agg(*aggregates)
