"""As-of join: match each probe to its best earlier or later fact without materialising probe-fact pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import as_column
from quoteflow.operators.timeline import Timeline, SeriesAggregate


def asof_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column | str,
    probe_id: Column | str,
    fact_time: Column | str,
    fact_order: Sequence[Column | str],
    forward: bool = False,
) -> DataFrame:
    """Add ``match`` to each probe: the minimum ``fact_order`` struct among eligible facts with the same join key.

    A fact is eligible if its time is at or before the probe's (at or after if ``forward``). ``match`` is null if no
    fact is eligible. ``probe_id`` is an integer that distinguishes probes with the same key and time.
    Implemented as a running minimum over the union of both sides, partitioned into timeline slices.
    """

    def build_sort_columns(
        time: Column | str, is_probe: bool, row_id: Column | str
    ) -> list[Column]:
        micros = F.unix_micros(time)
        return [
            (-micros if forward else micros).alias("_time"),
            F.lit(is_probe).alias("_is_probe"),
            as_column(row_id).cast("bigint").alias("_id"),
        ]

    fact_rows = facts.select(
        *keys,
        *build_sort_columns(fact_time, False, F.lit(0)),
        F.struct(*fact_order).alias("_fact"),
    )
    probe_rows = probes.select("*", *build_sort_columns(probe_time, True, probe_id))
    merged = fact_rows.unionByName(probe_rows, allowMissingColumns=True)
    timeline = Timeline.of(
        merged, keys, ["_time", "_is_probe", "_id"], prefer=["_fact"]
    )
    return (
        timeline.with_totals(match=SeriesAggregate(F.min, "_fact"))
        .rows()
        .where("_is_probe")
        .select(*probes.columns, "match")
    )
