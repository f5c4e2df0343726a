"""Moving averages and volatility over time-based windows instead of row-based windows.

Spark re-aggregates a sliding window frame for every row, which is quadratic in a symbol's quotes per hour.
Instead, each symbol is split into blocks of as many hours as fit in a task, each overlapping the previous
block by one hour, so most quotes are shuffled once. If even one hour is too large, each frame is assembled
from partial aggregates: the end of its first minute, the whole minutes in between, and the start of the
current minute. That takes more shuffles, but no task needs more than a few minutes of a symbol's data.
Both strategies only ever add partial sums, so an outlier price causes no precision loss in later frames.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.functions.numbers import integer_divide
from quoteflow.functions.times import MINUTE, epoch_hour
from quoteflow.layers.silver import dedup_sort_keys, deduplicate_quotes
from quoteflow.layers.usable import filter_usable_rows
from quoteflow.operators.lookup import SizedTable
from quoteflow.operators.picks import first_per_key
from quoteflow.operators.tasks import repartition_by_size, get_rows_per_task
from quoteflow.schemas import QUOTE_KEY
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics

FRAME_MINUTES = {"ma_5min": 5, "ma_15min": 15, "ma_1hr": 60}
SPANS = tuple(FRAME_MINUTES.values())
MAX_SPAN = max(SPANS)
# The sums computed over each quote's window frames. Offsets are relative to a reference price within the
# longest frame, which keeps them small and makes them exactly zero for equal prices.
SUM_COLUMNS = (
    *(f"{kind}_{span}" for span in SPANS for kind in ("count", "prices")),
    "volumes",
    "offsets",
    "squares",
)


def time_window_averages(bronze: DataFrame) -> DataFrame:
    """Compute each quote's 5, 15 and 60-minute moving averages and trailing-hour count, mean volume and volatility.

    The lower bound of each window is exclusive.
    """
    sums = _frame_sums(filter_usable_rows(bronze, "volume"))
    count = F.col(f"count_{MAX_SPAN}")
    offsets = F.col("offsets")
    means = {span: F.col(f"prices_{span}") / F.col(f"count_{span}") for span in SPANS}
    variance = F.try_divide(
        F.greatest(F.col("squares") - offsets * offsets / count, F.lit(0.0)), count - 1
    )
    return sums.select(
        *QUOTE_KEY,
        *(means[span].alias(name) for name, span in FRAME_MINUTES.items()),
        count.cast("bigint").alias("quotes_1hr"),
        (F.col("volumes") / count).alias("volume_avg_1hr"),
        labels.volatility(F.sqrt(variance), means[MAX_SPAN]).alias("volatility"),
    )


def _frame_sums(df: DataFrame) -> DataFrame:
    """Compute ``SUM_COLUMNS`` for each quote.

    A symbol's busiest hour determines its block length, which is 0 if it cannot be processed in blocks.
    """
    hourly_counts = df.groupBy("symbol", epoch_hour("timestamp").alias("hour")).count()
    hours_per_task = integer_divide(
        F.lit(get_rows_per_task(df.sparkSession) // 2), F.max("count")
    )
    block_hours = F.when(
        F.isnotnull("symbol") & F.bool_and(F.isnotnull("hour")), hours_per_task
    ).otherwise(0)
    symbols = hourly_counts.groupBy("symbol").agg(
        block_hours.alias("block_hours"), F.sum("count").alias("size")
    )
    symbols, metrics = checkpoint_with_metrics(
        symbols, size=F.zeroifnull(F.sum("size")), shortest=F.min("block_hours")
    )

    with_block_hours = SizedTable.of(symbols.drop("size")).join_to(
        df, ["symbol"], "left"
    )
    has_blocks = F.zeroifnull("block_hours") > 0
    sums = _sums_by_block(with_block_hours.where(has_blocks), metrics["size"])
    if metrics["shortest"] == 0:
        return sums.unionByName(
            _sums_by_minute(with_block_hours.where(~has_blocks).drop("block_hours"))
        )
    return sums


def _sums_by_block(df: DataFrame, row_count: int) -> DataFrame:
    """Compute frame sums in blocks of ``block_hours``, replicating each block's last hour to the next as lookback."""

    def sum_frames(block: pa.Table) -> pa.Table:
        """Sum each frame from segments of 1, 2, 4, ... quotes, one for each set bit of its row count."""
        block = block.sort_by("micros")
        micros, price, volume, is_overlap = (
            block[name].to_numpy() for name in ("micros", "price", "volume", "lent")
        )
        output_idx = np.flatnonzero(is_overlap == 0)
        counts = {
            span: output_idx
            + 1
            - np.searchsorted(micros, micros[output_idx] - span * MINUTE, "right")
            for span in SPANS
        }
        sums = {name: np.zeros(len(output_idx)) for name in SUM_COLUMNS}
        # Sums over the segment of `width` rows ending at each quote, with offsets relative to that quote's price.
        width, prices, volumes, (offsets, squares) = (
            1,
            price.copy(),
            volume.astype(float),
            np.zeros((2, len(price))),
        )
        while width <= counts[MAX_SPAN].max(initial=0):
            for span, count in counts.items():
                frame_idx = np.flatnonzero(count & width)
                end_idx = output_idx[frame_idx] - count[frame_idx] % width
                sums[f"count_{span}"][frame_idx] += width
                sums[f"prices_{span}"][frame_idx] += prices[end_idx]
                if span == MAX_SPAN:
                    shift = price[end_idx] - price[output_idx[frame_idx]]
                    sums["volumes"][frame_idx] += volumes[end_idx]
                    sums["offsets"][frame_idx] += offsets[end_idx] + width * shift
                    sums["squares"][frame_idx] += squares[end_idx] + shift * (
                        2 * offsets[end_idx] + width * shift
                    )
            shift = price[:-width] - price[width:]
            squares[width:] += squares[:-width] + shift * (
                2 * offsets[:-width] + width * shift
            )
            offsets[width:] += offsets[:-width] + width * shift
            prices[width:] += prices[:-width]
            volumes[width:] += volumes[:-width]
            width *= 2
        return pa.table(
            {
                "symbol": block["symbol"].take(output_idx),
                "micros": micros[output_idx],
                **sums,
            }
        )

    keys = ["symbol", "block"]
    hour = epoch_hour("timestamp")
    block_ids = F.array_distinct(
        F.array(
            *(F.floor(F.try_divide(hour + offset, "block_hours")) for offset in (0, 1))
        )
    )
    exploded = df.select("*", F.posexplode(block_ids).alias("lent", "block")).drop(
        "block_hours"
    )
    partitioned = repartition_by_size(exploded.repartition(*keys), row_count, *keys)
    return (
        first_per_key(partitioned, [*keys, "timestamp"], dedup_sort_keys(df))
        .select(
            *keys, F.unix_micros("timestamp").alias("micros"), "price", "volume", "lent"
        )
        .groupBy(*keys)
        .applyInArrow(
            sum_frames,
            ", ".join(
                [
                    "symbol string",
                    "micros bigint",
                    *(f"{name} double" for name in SUM_COLUMNS),
                ]
            ),
        )
        .select("symbol", F.timestamp_micros("micros").alias("timestamp"), *SUM_COLUMNS)
    )


def _sums_by_minute(df: DataFrame) -> DataFrame:
    quotes = checkpoint_rows(
        deduplicate_quotes(df).select(*QUOTE_KEY, "price", "volume")
    )
    quotes = quotes.withColumn("minute", F.floor(F.unix_seconds("timestamp") / 60))
    partial_sums = _partial_minutes(quotes).join(
        _whole_minutes(quotes).hint("merge"), ["minute", "symbol"], "left"
    )
    totals = (
        sum(F.zeroifnull(f"{part}.{name}") for part in ("first", "whole", "own")).alias(
            name
        )
        for name in SUM_COLUMNS
    )
    return partial_sums.select(*QUOTE_KEY, *totals)


def _partial_minutes(quotes: DataFrame) -> DataFrame:
    """For each quote, sum the start of its minute (``own``) and the end of each frame's first minute (``first``).

    Every quote is replicated to the minute buckets 5, 15 and 60 minutes later, whose frames start in its minute.
    There it contributes to the quotes whose offset within the minute is smaller than its own.
    """
    age = F.col("age")
    exploded = quotes.withColumn("age", F.explode(F.lit([0, *SPANS]))).withColumns(
        {
            "minute": F.col("minute") + age,
            "micros": F.pmod(F.unix_micros("timestamp"), F.lit(MINUTE)),
        }
    )
    minute_window = Window.partitionBy("minute", "symbol")
    asc_window = minute_window.orderBy("micros", F.desc("age"))
    desc_window = minute_window.orderBy(F.desc("micros"), "age")
    open_price = F.first(F.when(age == 0, F.col("price")), ignorenulls=True)
    exploded = exploded.withColumn(
        "anchor",
        open_price.over(
            asc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )

    def running_sums(window: WindowSpec, in_frame: Callable[[int], Column]) -> Column:
        terms = _sum_contributions(
            F.lit(1),
            F.col("price"),
            F.lit(0.0),
            F.col("volume").cast("double"),
            in_frame,
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.struct(
            *(
                F.sum(term).over(running_window).alias(name)
                for name, term in terms.items()
            )
        )

    summed = exploded.withColumn("own", running_sums(asc_window, lambda span: age == 0))
    summed = summed.withColumn(
        "first", running_sums(desc_window, lambda span: age == span)
    )
    return summed.where(age == 0).select(*QUOTE_KEY, "minute", "own", "first")


def _whole_minutes(quotes: DataFrame) -> DataFrame:
    """For each minute with quotes, sum the preceding minutes that its quotes' frames fully cover (``whole``)."""
    mean = F.when(F.min("price") == F.max("price"), F.min("price")).otherwise(
        F.avg("price")
    )
    summary = F.struct(
        "minute",
        F.count("*").alias("count"),
        mean.alias("mean"),
        F.var_pop("price").alias("variance"),
        F.avg("volume").alias("volume"),
    )
    minute_stats = quotes.groupBy("symbol", "minute").agg(
        F.min_by("price", "timestamp").alias("anchor"), summary.alias("summary")
    )
    lookback_window = (
        Window.partitionBy("symbol").orderBy("minute").rangeBetween(1 - MAX_SPAN, -1)
    )
    minute_pairs = minute_stats.withColumn(
        "before", F.collect_list("summary").over(lookback_window)
    )
    minute_pairs = minute_pairs.select(
        "symbol", "minute", "anchor", F.explode("before").alias("part")
    )

    part = F.col("part")
    age = F.col("minute") - part["minute"]
    terms = _sum_contributions(
        part["count"],
        part["mean"],
        part["variance"],
        part["volume"],
        lambda span: age < span,
    )
    sums = F.struct(*(F.sum(term).alias(name) for name, term in terms.items()))
    return minute_pairs.groupBy("symbol", "minute").agg(sums.alias("whole"))


def _sum_contributions(
    count: Column,
    mean: Column,
    variance: Column,
    volume: Column,
    in_frame: Callable[[int], Column],
) -> dict[str, Column]:
    """Return the terms that a group of quotes contributes to the sums of each frame containing it.

    Offsets are relative to ``anchor``, the first price in the frame's last minute.
    """
    offset = mean - F.col("anchor")
    max_span_terms = {
        "volumes": count * volume,
        "offsets": count * offset,
        "squares": count * (variance + offset * offset),
    }
    terms = {
        name: F.when(in_frame(MAX_SPAN), term) for name, term in max_span_terms.items()
    }
    for span in SPANS:
        terms[f"count_{span}"] = F.when(in_frame(span), count)
        terms[f"prices_{span}"] = F.when(in_frame(span), count * mean)
    return terms
