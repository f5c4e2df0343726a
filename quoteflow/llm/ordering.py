"""Distributed running totals over a global sort order, with large groups split across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_with_metrics


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an inclusive running total for each of ``values``, ordered by ``order_by`` within each ``group_by`` group.

    Rows are range-partitioned, and each partition's sums are offset by the totals of the preceding partitions.
    ``order_by`` should have no ties, the ``group_by`` columns must be non-null, and ``df`` is scanned twice.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned, metrics = checkpoint_with_metrics(
        partitioned, last=F.coalesce(F.max("_range"), F.lit(0))
    )
    partition_keys = ["_range", *group_by]

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in values)
    )
    # Only a group continuing from an earlier partition needs an offset, so there is at most one row per partition.
    offsets = subtotals.select(
        *partition_keys,
        F.when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
            "_carried"
        ),
    ).dropna()

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(value).over(running_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name, value in values.items()
    }
    with_offsets = partitioned.repartitionById(metrics["last"] + 1, "_range").join(
        F.broadcast(offsets), partition_keys, "left"
    )
    return with_offsets.withColumns(totals).drop("_range", "_carried")
