"""Window functions over time series that may be too large for a single task.

A standard window sends all rows of a key to one task. A :class:`Timeline` partitions by key and time
slice instead, while producing the same results:

* bounded frames read overlap rows that each slice replicates from the preceding one;
* cumulative aggregates combine a slice's partial aggregate with a one-row summary of the other slices.

Deduplication and all time-ordered windows share a single shuffle and a single sort. As the data grows,
the number of tasks increases rather than their size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.operators.picks import first_per_key
from quoteflow.operators.slicing import OVERLAP, SLICE, UNSLICED, SlicePlan
from quoteflow.operators.tasks import repartition_by_size


class Span(Enum):
    """The rows of a series that an aggregate covers, relative to the current row."""

    SO_FAR = "this row and all before it"
    AHEAD = "all rows after this one"
    WHOLE = "all rows"


@dataclass(frozen=True)
class SeriesAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a span of its series."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    span: Span = Span.SO_FAR


_COMBINE = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class Timeline:
    """One time series per key, unique on the ordering columns. Long series are split into slices.

    ``size`` is the estimated row count across all series.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool
    size: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        lookback: int = 0,
        prefer: Sequence[Column | str] = (),
        sample: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline partitioned by non-null ``keys`` and sorted by ascending ``order``. Runs one sampling job.

        ``lookback`` is the total number of preceding rows that subsequent window steps may read. If ``rows`` can
        contain duplicates, ``prefer`` gives the ascending tie-breakers that select the row to keep. If ``rows``
        is expensive to compute, ``sample`` can supply a cheaper, similarly distributed DataFrame to sample instead.
        """
        needs_windows = bool(lookback or prefer)
        if sample is not None and needs_windows:
            raise ValueError(
                "Lookbacks and copies can only be measured on the rows themselves."
            )
        sample = rows if sample is None else sample
        slice_plan = SlicePlan.measure(
            sample, keys, order, lookback, has_copies=bool(prefer)
        )
        if slice_plan.has_crowded_copies:
            # A slice boundary cannot separate duplicates, so deduplicate before they all land in one task.
            rows = first_per_key(rows, [*order, *keys], prefer)
            prefer = ()

        if slice_plan.most_cuts:
            df = slice_plan.assign(rows)
        else:
            df = rows.withColumns({SLICE: F.lit(UNSLICED), OVERLAP: F.lit(False)})
        df = df.select(*rows.columns, SLICE, OVERLAP)
        timeline = cls(
            df, tuple(keys), tuple(order), slice_plan.most_cuts > 0, slice_plan.size
        )
        if needs_windows:
            timeline = replace(
                timeline, frame=repartition_by_size(df, timeline.size, *timeline.group)
            )
        return timeline._without_copies(prefer) if prefer else timeline

    @property
    def group(self) -> list[str]:
        """The partition columns that identify a slice. Grouping by them needs no additional shuffle."""
        return [*self.keys, SLICE] if self.is_cut else list(self.keys)

    @cached_property
    def window(self) -> WindowSpec:
        """The time-ordered window. Functions over it must not read beyond the lookback."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def last(self, num_rows: int) -> WindowSpec:
        """Return a window frame over the last ``num_rows`` rows, including the current row."""
        return self.window.rowsBetween(1 - num_rows, Window.currentRow)

    def previous(self, value: Column | str) -> Column:
        """Return ``value`` from the previous row, or null on the first row of a series."""
        return F.lag(value).over(self.window)

    def with_columns(self, columns: Mapping[str, Column]) -> Timeline:
        """Add or replace columns."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def select(self, *columns: str) -> Timeline:
        """Select ``columns`` along with the key, ordering, slice and overlap columns."""
        selected_columns = dict.fromkeys(
            [*columns, *self.keys, *self.order, SLICE, OVERLAP]
        )
        return replace(self, frame=self.frame.select(*selected_columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Unbounded aggregates and run detection can follow, but steps that need the lookback cannot."""
        return replace(self, frame=self.own_rows().where(condition))

    def short_series(self) -> Timeline:
        """Return the series that fit in a single slice and can therefore be processed whole."""
        return replace(
            self, frame=self.frame.where(F.col(SLICE) == UNSLICED), is_cut=False
        )

    def long_series(self) -> Timeline:
        """Return the series that were split into slices."""
        return replace(self, frame=self.frame.where(F.col(SLICE) != UNSLICED))

    def with_totals(self, **aggregates: SeriesAggregate) -> Timeline:
        """Add aggregates over unbounded frames. Steps that need the lookback cannot follow."""
        df = self.own_rows()
        partial_aggs = {
            name: spec.aggregate(spec.value).over(
                _frame(self.group, self.order, spec.span, Window.currentRow)
            )
            for name, spec in aggregates.items()
        }
        partial_df = df.withColumns(partial_aggs)
        if not self.is_cut:
            return replace(self, frame=partial_df)

        combined_aggs = {
            name: (F.coalesce if spec.span is Span.WHOLE else _COMBINE[spec.aggregate])(
                F.col(f"_carried.{name}"), F.col(name)
            )
            for name, spec in aggregates.items()
        }
        joined_df = partial_df.join(
            F.broadcast(self._carried(aggregates)), self.group, "left"
        )
        return replace(
            self, frame=joined_df.withColumns(combined_aggs).select(*partial_df.columns)
        )

    def own_rows(self) -> DataFrame:
        """Return the non-overlap rows, keeping the slice columns."""
        return self.frame.where(~F.col(OVERLAP))

    def rows(self) -> DataFrame:
        """Return the non-overlap rows without the slice columns."""
        return self.own_rows().drop(SLICE, OVERLAP)

    def _without_copies(self, prefer: Sequence[Column | str]) -> Timeline:
        window = Window.partitionBy(*self.group).orderBy(*self.order, *prefer)
        sort_key = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        flagged_df = self.frame.withColumn(
            "_is_copy", sort_key.eqNullSafe(F.lag(sort_key).over(window))
        )
        return replace(
            self, frame=flagged_df.where(~F.col("_is_copy")).drop("_is_copy")
        )

    def _carried(self, aggregates: Mapping[str, SeriesAggregate]) -> DataFrame:
        """Compute the cross-slice part of each aggregate. The result is bounded: one row per slice of a long series."""
        slice_aggs_df = (
            self.long_series()
            .own_rows()
            .groupBy(*self.group)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        cross_slice_aggs = [
            spec.aggregate(name)
            .over(_frame(self.keys, [SLICE], spec.span, -1))
            .alias(name)
            for name, spec in aggregates.items()
        ]
        return slice_aggs_df.select(
            *self.group, F.struct(*cross_slice_aggs).alias("_carried")
        )


def _frame(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    span: Span,
    cumulative_end: int,
) -> WindowSpec:
    """Build the window frame for ``span``. Its start is always unbounded, which Spark evaluates in linear time."""
    window = Window.partitionBy(*partition_cols)
    if span is Span.AHEAD:
        return window.orderBy(*map(F.desc, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    end = cumulative_end if span is Span.SO_FAR else Window.unboundedFollowing
    return window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
