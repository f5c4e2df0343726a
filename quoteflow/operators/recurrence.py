"""Exponentially decaying sums, ``y = decay * previous y + x``, over entire series.

Spark has no window function for this recurrence. Because it is linear, each slice can be summed
independently from zero, and the carry-over from earlier slices added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quoteflow.operators.slicing import SLICE, UNSLICED
from quoteflow.operators.timeline import Timeline


def decaying_sums(
    timeline: Timeline, decays: Mapping[str, float], keep: Sequence[str] = ()
) -> DataFrame:
    """Replace each column in ``decays`` with its decaying sum over the series. Values must be non-null doubles.

    The result contains the keys, the time column, the ``keep`` columns and the sums.
    """
    (time_col,) = timeline.order
    df = timeline.own_rows().select(*timeline.group, time_col, *keep, *decays)
    df = df.withColumn("_row", F.row_number().over(timeline.window))
    sums_df = _scan(df, timeline.group, time_col, "_row", decays)
    if timeline.is_cut:
        carry_df = F.broadcast(_carried(df, timeline, decays))
        sums_df = sums_df.join(carry_df, timeline.group, "left").withColumns(
            {
                name: F.col(name)
                + F.coalesce(
                    F.col(f"_carried.{name}") * F.pow(F.lit(decay), "_row"), F.lit(0.0)
                )
                for name, decay in decays.items()
            }
        )
    return sums_df.select(*timeline.keys, time_col, *keep, *decays)


def _carried(
    df: DataFrame, timeline: Timeline, decays: Mapping[str, float]
) -> DataFrame:
    """Compute the sums carried into each slice. The result is bounded at one row per slice of a sliced series."""
    sized = df.where(F.col(SLICE) != UNSLICED).withColumn(
        "_rows", F.count("*").over(Window.partitionBy(*timeline.group))
    )
    steps_to_end = F.col("_rows") - F.col("_row")
    slices = sized.groupBy(*timeline.group).agg(
        F.count("*").alias("_rows"),
        *(
            F.sum(F.col(name) * F.pow(F.lit(decay), steps_to_end)).alias(name)
            for name, decay in decays.items()
        ),
    )
    window = Window.partitionBy(*timeline.keys).orderBy(SLICE)
    end_sums = _scan(
        slices.withColumn("_end", F.sum("_rows").over(window)),
        timeline.keys,
        SLICE,
        "_end",
        decays,
    )
    return end_sums.select(
        *timeline.group, F.lag(F.struct(*decays)).over(window).alias("_carried")
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    step_col: str,
    decays: Mapping[str, float],
) -> DataFrame:
    """Evaluate the recurrence per group, applying the decay once per unit of ``step_col`` between rows.

    ``step_col`` must increase with ``order_col``. The input is already sorted by ``order_col``, so using it
    avoids another sort. Only the last sums are carried between batches, so a group can be any size.
    """
    decays, schema = dict(decays), to_arrow_schema(df.schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(decays, 0.0)
        for batch in batches:
            # A group's first row has a null step. Treating it as infinite decays the previous sum to zero.
            steps = batch["_steps"].fill_null(np.inf).to_numpy()
            for name, decay in decays.items():
                sums = np.append(carry[name], batch[name])
                factors = np.append(0.0, decay**steps)
                offset = 1
                # Prefix scan: each pass doubles the number of preceding rows that a sum covers.
                while len(active := np.flatnonzero(factors)):
                    sums[active] += factors[active] * sums[active - offset]
                    factors[active] *= factors[active - offset]
                    offset *= 2
                carry[name] = sums[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(sums[1:])
                )
            # Input timestamps use the session time zone, but the output must be in UTC.
            yield batch.drop_columns("_steps").cast(schema)

    steps = F.col(step_col) - F.lag(step_col).over(
        Window.partitionBy(*keys).orderBy(order_col)
    )
    sorted_df = df.withColumn("_steps", steps.cast("double")).sortWithinPartitions(
        *keys, order_col
    )
    return sorted_df.mapInArrow(scan_batches, df.schema)
