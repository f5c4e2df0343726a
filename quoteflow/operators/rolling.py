"""Rolling means and standard deviations over the last n rows, at O(log n) cost per row.

Spark recomputes a sliding frame for every row. This module builds long frames from shorter ones
instead: 5 rows from single rows, 15 from three frames of 5, and 60 from four frames of 15. Partial sums
are added and never subtracted, so a NaN or an outlier affects only the frames that contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.operators.timeline import Timeline

MAX_GROWTH = 5


@dataclass(frozen=True)
class Subframe:
    """A window frame of ``rows`` rows that ends ``back`` rows before the current row."""

    rows: int
    back: int

    @property
    def count(self) -> str:
        """SQL for the frame's actual row count, which is lower at the start of a series."""
        return f"greatest(0, least(_row - {self.back}, {self.rows}))"

    def __getitem__(self, column: str) -> str:
        """Return the name of the column that exposes this subframe's ``column`` state on the current row."""
        return f"{column}_of_{self.rows}" + (f"_back_{self.back}" if self.back else "")


@dataclass(frozen=True)
class RollingMean:
    """The mean of a column over the last ``rows`` rows, or fewer at the start of a series."""

    column: str
    rows: int

    def of_one_row(self) -> dict[str, str]:
        """Return SQL for the aggregation state of a single-row frame."""
        return {f"_sum_{self.column}": f"double({self.column})"}

    def of_parts(self, parts: Sequence[Subframe]) -> dict[str, str]:
        """Return SQL that merges the aggregation states of ``parts``, which are ordered newest first."""
        (sum_col,) = self.of_one_row()
        return {sum_col: " + ".join(part[sum_col] for part in parts)}

    def result(self) -> str:
        """Return SQL that computes the mean from the aggregation state."""
        (sum_col,), frame = self.of_one_row(), Subframe(self.rows, 0)
        return f"{frame[sum_col]} / {frame.count}"


@dataclass(frozen=True)
class RollingStddev:
    """The sample standard deviation over the last ``rows`` rows: null for one row, 0 for equal values.

    For numerical stability, each frame sums offsets and squared offsets from its own last value. That origin
    lies within the frame, so the sums stay small regardless of the magnitude of the values.
    """

    column: str
    rows: int

    def of_one_row(self) -> dict[str, str]:
        """Return SQL for the aggregation state of a single-row frame."""
        name = self.column
        return {
            f"_origin_{name}": f"double({name})",
            f"_offsets_{name}": "0D",
            f"_squares_{name}": "0D",
        }

    def of_parts(self, parts: Sequence[Subframe]) -> dict[str, str]:
        """Return SQL that merges the aggregation states of ``parts``, shifting each to the newest one's origin."""
        origin, offsets, squares = self.of_one_row()
        shifts = [(part, f"({part[origin]} - {parts[0][origin]})") for part in parts]
        return {
            origin: parts[0][origin],
            offsets: " + ".join(
                f"{part[offsets]} + {part.count} * {shift}" for part, shift in shifts
            ),
            squares: " + ".join(
                f"{part[squares]} + {shift} * (2 * {part[offsets]} + {part.count} * {shift})"
                for part, shift in shifts
            ),
        }

    def result(self) -> str:
        """Return SQL that computes the standard deviation from the aggregation state."""
        (_, offsets, squares), frame = self.of_one_row(), Subframe(self.rows, 0)
        squared_deviations = f"greatest(0D, {frame[squares]} - {frame[offsets]} * {frame[offsets]} / {frame.count})"
        return f"sqrt(try_divide({squared_deviations}, {frame.count} - 1))"


def with_rolling(timeline: Timeline, **stats: RollingMean | RollingStddev) -> Timeline:
    """Add rolling statistics of non-null columns. The timeline's lookback must cover the longest frame."""

    def build_state_columns(
        frame_size: int, states: Iterable[dict[str, str]]
    ) -> dict[str, Column]:
        merged = {name: sql for state in states for name, sql in state.items()}
        return {
            Subframe(frame_size, 0)[name]: F.expr(sql) for name, sql in merged.items()
        }

    input_cols = timeline.frame.columns
    initial_states = [stat.of_one_row() for stat in stats.values()]
    state_names = sorted({name for state in initial_states for name in state})
    timeline = timeline.with_columns(build_state_columns(1, initial_states))
    numbering = {"_row": F.row_number().over(timeline.window)}
    for frame_size, sizes in plan_frame_tiling(
        stat.rows for stat in stats.values()
    ).items():
        parts = [Subframe(size, sum(sizes[:index])) for index, size in enumerate(sizes)]
        lagged_cols = {
            part[name]: F.lag(Subframe(part.rows, 0)[name], part.back, 0.0).over(
                timeline.window
            )
            for part in parts[1:]
            for name in state_names
        }
        timeline, numbering = timeline.with_columns(numbering | lagged_cols), {}
        timeline = timeline.with_columns(
            build_state_columns(
                frame_size, (stat.of_parts(parts) for stat in stats.values())
            )
        )
    results = {name: F.expr(stat.result()) for name, stat in stats.items()}
    return timeline.with_columns(results).select(*input_cols, *stats)


def plan_frame_tiling(sizes: Iterable[int]) -> dict[int, list[int]]:
    """Map each required frame size, in build order, to the sizes of the subframes it is built from."""
    plan: dict[int, list[int]] = {}
    longest = 1
    for target_size in sorted(set(sizes)):
        while longest < target_size:
            longest = min(target_size, longest * MAX_GROWTH)
            part_sizes = []
            for part_size in [*reversed(plan), 1]:
                part_sizes += [part_size] * ((longest - sum(part_sizes)) // part_size)
            plan[longest] = part_sizes
    return plan or {1: [1]}
