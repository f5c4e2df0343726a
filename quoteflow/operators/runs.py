"""Maximal runs of consecutive rows with equal values (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.slicing import SLICE, UNSLICED
from quoteflow.operators.timeline import Timeline


def find_runs(
    timeline: Timeline,
    value_cols: Sequence[str],
    opening: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Return one row per run of at least ``min_length`` rows with equal ``value_cols``, compared null-safely.

    The output has the keys, ``value_cols``, the ``opening`` columns of the run's first row, ``first_at``,
    ``last_at``, ``length``, and the timestamps of the adjacent rows in ``previous_at`` and ``next_at``.
    Runs are found per slice. Only a slice's first and last runs can cross a boundary, so only those are merged.
    """
    runs = _find_runs_within_slices(timeline, value_cols, opening)
    if timeline.is_cut:
        at_boundary = F.col("previous_at").isNull() | F.col("next_at").isNull()
        runs = runs.where(at_boundary | (F.col("length") >= min_length))
        runs = runs.withColumn(
            SLICE, F.when(at_boundary, UNSLICED).otherwise(F.col(SLICE))
        )
        runs = _merge_boundary_runs(runs, timeline.group, value_cols, opening)
    return runs.where(F.col("length") >= min_length).drop(SLICE)


def _find_runs_within_slices(
    timeline: Timeline, value_cols: Sequence[str], opening: Sequence[str]
) -> DataFrame:
    """Filter to rows that start a run or end a slice, then derive each run's extent from the next such row."""
    (time_col,) = timeline.order
    run_key = F.struct(*value_cols)
    flagged = timeline.own_rows().withColumns(
        {
            "_starts": ~run_key.eqNullSafe(timeline.previous(run_key)),
            "_row": F.row_number().over(timeline.window),
            "previous_at": timeline.previous(time_col),
            "_is_last": F.lead(time_col).over(timeline.window).isNull(),
        }
    )
    edge = F.struct("_starts", "_row", "previous_at", time_col)
    edges = flagged.where(F.col("_starts") | F.col("_is_last")).withColumn(
        "_next", F.lead(edge).over(timeline.window)
    )

    next_edge = F.col("_next")
    is_closed = next_edge["_starts"]
    last_row = F.when(is_closed, next_edge["_row"] - 1).otherwise(
        F.coalesce(next_edge["_row"], "_row")
    )
    return edges.where("_starts").select(
        *timeline.group,
        *value_cols,
        *opening,
        F.col(time_col).alias("first_at"),
        F.when(is_closed, next_edge["previous_at"])
        .otherwise(F.coalesce(next_edge[time_col], time_col))
        .alias("last_at"),
        (last_row - F.col("_row") + 1).cast("bigint").alias("length"),
        "previous_at",
        F.when(is_closed, next_edge[time_col]).alias("next_at"),
    )


def _merge_boundary_runs(
    runs: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    opening: Sequence[str],
) -> DataFrame:
    """Merge each slice's first run with the previous slice's last run if their values are equal."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    run_key = F.struct(*value_cols)
    flagged = runs.withColumns(
        {
            "_starts": F.col("previous_at").isNotNull()
            | ~run_key.eqNullSafe(F.lag(run_key).over(window)),
            "previous_at": F.coalesce("previous_at", F.lag("last_at").over(window)),
            "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
        }
    )
    return (
        flagged.withColumn("_run", F.count_if("_starts").over(window))
        .groupBy(*keys, "_run", *value_cols)
        .agg(
            *(
                F.min_by(name, "first_at").alias(name)
                for name in [*opening, "previous_at"]
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            F.max_by("next_at", "first_at").alias("next_at"),
        )
        .drop("_run")
    )
