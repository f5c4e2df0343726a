"""Range-partition long series into slices of similar size, without sorting or counting them in one task.

A *mark* is a sampled row whose key and position hash to a multiple of a stride. The sample is uniform even
for bursty series, treats duplicate rows consistently, and is deterministic across task retries. A series
is split at every n-th mark, so short series are never split. Because marks are actual rows, going back
k marks from a split point covers at least k rows, which gives each slice the lookback it needs.

The choice of split points affects only load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.numbers import integer_divide
from quoteflow.operators.tasks import compute_task_count
from quoteflow.session import cached, checkpoint_rows, get_shuffle_partitions

SLICE = "_slice"
OVERLAP = "_borrowed"
UNSLICED = -1

SLICE_ROWS_SETTING = "spark.quoteflow.sliceRows"
MIN_SLICE_ROWS = 32_768
SLICES_PER_PARTITION = 16
MAX_SLICES = 131_072
SAMPLES_PER_SLICE = 512
PAGE_BITS = 10


@dataclass(frozen=True)
class SlicePlan:
    """A plan for slicing the series in a DataFrame. ``size`` is the estimated row count, excluding duplicates."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    lookback: int
    stride: int
    marks_per_slice: int
    most_cuts: int
    has_crowded_copies: bool
    size: int
    boundaries: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lookback: int,
        has_copies: bool,
    ) -> SlicePlan:
        """Choose the slice size and find the split points in a single pass over ``df``.

        Slice size grows with the data, capping the number of slices at about ``MAX_SLICES``. This bounds
        the size of any per-slice state that is broadcast.
        """
        spark = df.sparkSession
        min_rows = get_min_slice_rows(spark)
        marks_per_slice = max(min(SAMPLES_PER_SLICE, min_rows), 2 * lookback)
        stride = max(1, min_rows // marks_per_slice)

        with cached(_sample(df, [*keys, *order_by], stride, has_copies)) as sample:
            num_marks, max_series_marks, max_duplicates = _estimate_sizes(
                sample, keys, order_by, stride, has_copies
            )
            size, max_slices = num_marks * stride, MAX_SLICES
            if spark.conf.get(SLICE_ROWS_SETTING, None) is None:
                max_slices = min(
                    max_slices,
                    SLICES_PER_PARTITION
                    * max(
                        get_shuffle_partitions(spark), compute_task_count(spark, size)
                    ),
                )
            stride_factor = max(
                1, math.ceil(num_marks / (marks_per_slice * max_slices))
            )
            max_series_slices = max_series_marks / (marks_per_slice * stride_factor)
            plan = cls(
                tuple(keys),
                tuple(order_by),
                lookback,
                stride * stride_factor,
                marks_per_slice,
                most_cuts=(
                    math.ceil(1.1 * max_series_slices) if max_series_slices > 2 else 0
                ),
                has_crowded_copies=max_duplicates > marks_per_slice * stride_factor,
                size=size,
            )
            if not plan.most_cuts:
                return plan
            return replace(plan, boundaries=checkpoint_rows(plan._boundaries(sample)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign a slice ID to each row, using ``UNSLICED`` for series that are not split.

        Lookback rows before a split point are replicated into the next slice and flagged in ``OVERLAP``.
        """
        with_zone = self._count_boundaries_passed(df, self.boundaries)
        zone = F.col("_zone")
        base_slice, in_overlap = (
            (F.shiftright(zone, 1), zone % 2 == 1)
            if self.lookback
            else (zone, F.lit(False))
        )
        overlap_flags = F.when(in_overlap, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        slice_id = base_slice + F.col(OVERLAP).cast("int")
        return (
            with_zone.withColumn(OVERLAP, F.explode(overlap_flags))
            .withColumn(SLICE, slice_id)
            .drop("_zone")
        )

    @property
    def _offsets(self) -> list[int]:
        """Boundary offsets, in marks before a split point: the split itself and the start of any overlap."""
        return [0, self.lookback] if self.lookback else [0]

    @property
    def _position(self) -> Column:
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)

    def _boundaries(self, sample: DataFrame) -> DataFrame:
        """Return each series' boundaries, numbered from 1. With a lookback, the even ones are split points."""
        columns = [*self.keys, *self.order]
        marks = (
            sample.select(*columns).where(_is_sampled(columns, self.stride)).distinct()
        )
        marks = marks.withColumn(
            "_mark",
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order)),
        )
        is_boundary, boundary_id = F.lit(False), F.lit(0)
        for offset in self._offsets:
            is_boundary |= (F.col("_mark") + offset) % self.marks_per_slice == 0
            boundary_id += integer_divide(
                F.col("_mark") + offset, self.marks_per_slice
            ).cast("int")
        return marks.where(is_boundary).select(
            *self.keys, boundary_id.alias("_number"), self._position.alias("_from")
        )

    def _count_boundaries_passed(
        self, df: DataFrame, boundaries: DataFrame
    ) -> DataFrame:
        """Add ``_zone``, the number of boundaries at or before each row, without shuffling ``df``.

        Uses a binary search with one projection per bit, so that it stays in generated code. Each broadcast join
        fetches the page of boundaries that determines the next ``PAGE_BITS`` bits, keeping per-row arrays small.
        """
        num_bits = (self.most_cuts * len(self._offsets)).bit_length()
        boundary_id = F.col("_number")
        zone = F.col("_zone")
        df = df.withColumns(
            {"_at": self._position, "_zone": F.lit(0), "_is_cut": F.lit(False)}
        )
        for low_bit in reversed(range(0, num_bits, PAGE_BITS)):
            width = min(PAGE_BITS, num_bits - low_bit)
            step, span = 2**low_bit, 2 ** (low_bit + width)
            pages = (
                boundaries.where((boundary_id % step == 0) & (boundary_id % span != 0))
                .groupBy(
                    *self.keys,
                    F.shiftright(boundary_id, low_bit + width).alias("_zone"),
                )
                .agg(F.sort_array(F.collect_list("_from")).alias("_page"))
            )
            df = df.join(F.broadcast(pages), [*self.keys, "_zone"], "left").withColumns(
                {
                    "_zone": F.shiftleft(zone, width),
                    "_is_cut": F.col("_is_cut") | F.isnotnull("_page"),
                }
            )
            for increment in (2**bit for bit in reversed(range(width))):
                reached_boundary = (
                    f"get(_page, _zone % {2**width} + {increment - 1}) <= _at"
                )
                df = df.withColumn(
                    "_zone", F.expr(f"_zone + IF({reached_boundary}, {increment}, 0)")
                )
            df = df.drop("_page")
        return df.withColumn(
            "_zone", F.when(F.col("_is_cut"), zone).otherwise(UNSLICED)
        ).drop("_at", "_is_cut")


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the session's configured slice size, defaulting to the smallest size that justifies a split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def _is_sampled(columns: Sequence[str], stride: int) -> Column:
    return F.xxhash64(*columns) % stride == 0


def _sample(
    df: DataFrame, columns: Sequence[str], stride: int, has_copies: bool
) -> DataFrame:
    """Sample rows by hash. With duplicates, add a random sample, since hashing selects all of them or none."""
    if not has_copies:
        return df.select(*columns).where(_is_sampled(columns, stride))
    flagged = df.select(*columns, (F.rand(0) < 1 / stride).alias("_drawn"))
    return flagged.where(_is_sampled(columns, stride) | F.col("_drawn"))


def _estimate_sizes(
    sample: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    stride: int,
    has_copies: bool,
) -> tuple[int, int, int]:
    """Estimate the distinct positions, longest series and maximum duplicate count, in units of ``stride`` rows.

    The duplicate count is the larger of the rows at one position and a series' rows beyond two per position.
    """
    columns = [*keys, *order_by]
    if has_copies:
        is_mark = _is_sampled(columns, stride)
        positions = sample.groupBy(*columns).agg(F.count_if("_drawn").alias("_drawn"))
        max_duplicates = F.greatest(
            F.max("_drawn"), F.sum("_drawn") - 2 * F.count_if(is_mark)
        )
        series = positions.groupBy(*keys).agg(
            F.count_if(is_mark).alias("_marks"), max_duplicates.alias("_crowd")
        )
    else:
        series = sample.groupBy(*keys).agg(
            F.count("*").alias("_marks"), F.lit(0).alias("_crowd")
        )
    num_marks, max_series_marks, max_duplicates = series.agg(
        F.sum("_marks"), F.max("_marks"), F.max("_crowd")
    ).first()
    return num_marks or 0, max_series_marks or 0, max_duplicates or 0
