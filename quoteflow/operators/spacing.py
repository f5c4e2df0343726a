"""Throttle a series so that the remaining rows are at least a minimum interval apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quoteflow.functions.times import micros_between, add_micros
from quoteflow.operators.asof import asof_join
from quoteflow.operators.lookup import SizedTable, lookup_join
from quoteflow.operators.timeline import Span, Timeline, SeriesAggregate
from quoteflow.session import checkpoint_rows

PASSES_PER_DOUBLING = 8


def throttle(timeline: Timeline, min_gap: int) -> DataFrame:
    """Keep each series' first row, then each row at least ``min_gap`` microseconds after the last kept row.

    ``skipped`` counts the rows dropped after each kept row. Each decision depends on the previous one, so
    series that fit in one slice are scanned sequentially, and longer series use pointer jumping.
    """
    (time_col,) = timeline.order
    keys = list(timeline.keys)
    row_counts = {
        "_row": SeriesAggregate(F.sum, F.lit(1)),
        "_rows": SeriesAggregate(F.sum, F.lit(1), Span.WHOLE),
    }

    throttled = _throttle_sequentially(
        timeline.short_series().with_totals(**row_counts).rows(),
        keys,
        time_col,
        min_gap,
    )
    if timeline.is_cut:
        sliced = timeline.long_series().with_columns(
            {"_pause": micros_between(timeline.previous(time_col), time_col)}
        )
        sliced_df = checkpoint_rows(sliced.with_totals(**row_counts).rows())
        throttled = throttled.unionByName(
            _throttle_by_pointer_jumping(sliced_df, keys, time_col, min_gap).drop(
                "_pause"
            )
        )

    next_kept_row = F.lead("_row").over(Window.partitionBy(*keys).orderBy("_row"))
    skipped = F.coalesce(next_kept_row - 1, "_rows") - F.col("_row")
    return throttled.withColumn("skipped", skipped).select(
        *timeline.rows().columns, "skipped"
    )


def _throttle_sequentially(
    df: DataFrame, keys: list[str], time_col: str, min_gap: int
) -> DataFrame:
    """Throttle series already co-located by a window, carrying a single timestamp between batches."""
    schema = to_arrow_schema(df.schema)

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_allowed_time = None
        for batch in batches:
            kept_indices = []
            timestamps = batch[time_col].cast(pa.int64()).to_pylist()
            for index, (row_number, micros) in enumerate(
                zip(batch["_row"].to_pylist(), timestamps)
            ):
                if row_number == 1 or micros >= next_allowed_time:
                    kept_indices.append(index)
                    next_allowed_time = micros + min_gap
            # Input timestamps use the session time zone, but the output must be in UTC.
            yield batch.take(pa.array(kept_indices, pa.int64())).cast(schema)

    return df.sortWithinPartitions(*keys, time_col).mapInArrow(
        throttle_batches, df.schema
    )


def _throttle_by_pointer_jumping(
    df: DataFrame, keys: list[str], time_col: str, min_gap: int
) -> DataFrame:
    """Link each row to the row that would be kept after it, then traverse the links from the seed rows.

    Seeds are always kept: a series' first row and any row after a gap of at least ``min_gap``. Each such gap,
    for example overnight, starts a separate chain, and all chains advance in parallel. The jump distance
    doubles every few iterations, which keeps the iteration count logarithmic even for a series with no gaps.
    """
    node_keys = [*keys, "_row"]
    is_seed = (F.col("_row") == 1) | (F.zeroifnull("_pause") >= min_gap)
    nodes = df.select(*node_keys, time_col, is_seed.alias("_is_sure"))
    successors = asof_join(
        nodes.drop("_is_sure"),
        nodes,
        keys,
        probe_time=add_micros(time_col, min_gap),
        probe_id=F.lit(0),
        fact_time=time_col,
        fact_order=["_row", "_is_sure"],
        forward=True,
    )
    links = checkpoint_rows(
        successors.where(~F.col("match._is_sure")).select(
            *node_keys, F.col("match._row").alias("_next")
        )
    )

    visited = SizedTable.stored(nodes.where("_is_sure").select(*node_keys))
    for iteration in count(1):
        reached = visited.join_to(links, node_keys, "left_semi").select(
            *keys, F.col("_next").alias("_row")
        )
        previous_count = visited.rows
        visited = SizedTable.stored(visited.table.unionByName(reached).distinct())
        if visited.rows == previous_count:
            break
        if iteration % PASSES_PER_DOUBLING == 0:
            two_hop_links = lookup_join(
                links, links.toDF(*keys, "_next", "_after_next"), [*keys, "_next"]
            )
            links = checkpoint_rows(
                two_hop_links.select(*node_keys, F.col("_after_next").alias("_next"))
            )
    return visited.join_to(df, node_keys, "left_semi")
