"""Limit the number of rows per task, independently of the session's shuffle partition count.

Adaptive query execution sizes tasks by compressed bytes and never exceeds that partition count. Quotes compress so
well that such a task holds millions of rows, each several times larger in a sort than in the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from quoteflow.session import get_shuffle_partitions

TASK_ROWS_SETTING = "spark.quoteflow.taskRows"
TASK_ROWS = 500_000
MAX_TASKS = 32_768


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def compute_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return the task count for ``num_rows``, capped at the larger of ``MAX_TASKS`` and the shuffle partition count."""
    return min(
        math.ceil(num_rows / get_rows_per_task(spark)),
        max(MAX_TASKS, get_shuffle_partitions(spark)),
    )


def repartition_by_size(df: DataFrame, estimated_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that groups by them. Small inputs are left for that step to shuffle."""
    spark = df.sparkSession
    num_tasks = compute_task_count(spark, estimated_rows)
    default_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(num_tasks, *keys) if num_tasks > default_tasks else df
