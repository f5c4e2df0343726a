"""Replay a stored table as micro-batches to run incremental jobs over historical data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_MICRO_BATCHES = 3


def split_into_micro_batches(
    df: DataFrame, order_col: Column, num_batches: int = NUM_MICRO_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size, ordered by the non-null numeric ``order_col``."""
    if num_batches == 1:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (bounds,) = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()
    bounds = bounds or [0] * len(quantiles)
    middle_filters = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.where(condition)
        for condition in (
            order_col <= bounds[0],
            *middle_filters,
            order_col > bounds[-1],
        )
    ]
