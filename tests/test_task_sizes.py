"""Tests that the task count scales with the number of quotes so partition sizes stay bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.slicing import SLICE_ROWS_SETTING
from quoteflow.operators.tasks import TASK_ROWS_SETTING
from quoteflow.prices.bars import minute_grid
from quoteflow.prices.smoothing import exponential_averages
from tests.comparing import assert_same_rows
from tests.markets import frame, quote
from tests.sessions import session_with

QUOTES = [
    quote(f"S{symbol_index}", 0.7 * i, 1 + (symbol_index + i) % 7)
    for symbol_index in range(200)
    for i in range(20)
]


def count_largest_partition_rows(df: DataFrame) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("slice_rows", ["512", "8"], ids=["whole", "sliced"])
def test_minute_grid_partition_size_is_bounded(spark, slice_rows):
    session = session_with(
        spark, {TASK_ROWS_SETTING: "200", SLICE_ROWS_SETTING: slice_rows}
    )
    grid_df = minute_grid(frame(session, QUOTES))
    assert count_largest_partition_rows(grid_df) <= 400
    assert_same_rows(grid_df, minute_grid(frame(spark, QUOTES)))


def test_exponential_averages_partition_size_is_bounded(spark):
    averages_df = exponential_averages(
        frame(session_with(spark, {TASK_ROWS_SETTING: "200"}), QUOTES)
    )
    assert count_largest_partition_rows(averages_df) <= 400
    assert_same_rows(averages_df, exponential_averages(frame(spark, QUOTES)))
