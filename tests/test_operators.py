"""Test the operators against brute-force reference results, on both heavily sliced and unsliced series."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions.times import MINUTE, timestamp_or_now
from quoteflow.operators.asof import asof_join
from quoteflow.operators.components import connected_components
from quoteflow.operators.copies import find_hot_keys, flag_duplicates
from quoteflow.operators.lookup import SizedTable, lookup_join, find_missing_rows
from quoteflow.operators.pairs import count_cooccurrences
from quoteflow.operators.pruning import prune_to_surrounding_days, prune_to_latest_days
from quoteflow.operators.ranking import (
    descending_sort_keys,
    percentile_rank,
    values_at_ranks,
    with_position,
)
from quoteflow.operators.recurrence import decaying_sums
from quoteflow.operators.rolling import (
    RollingStddev,
    RollingMean,
    plan_frame_tiling,
    with_rolling,
)
from quoteflow.operators.runs import find_runs
from quoteflow.operators.slicing import SLICE_ROWS_SETTING, SlicePlan
from quoteflow.operators.spacing import throttle
from quoteflow.operators.timeline import Span, Timeline, SeriesAggregate
from tests.comparing import assert_same_rows, to_row_tuples
from tests.markets import at, frame, quote
from tests.sessions import STRESS_SETTINGS, session_with

POINTS_SCHEMA = {"key": "string", "time": "timestamp", "value": "double"}


def make_series() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    series = {}
    for key, length in {"hot": 900, "warm": 40, "pair": 2, "": 1}.items():
        value, rows = 1.0, []
        for minute in sorted(rng.sample(range(-500, 3000), length)):
            value = float(rng.randrange(1, 6)) if rng.random() < 0.1 else value
            rows.append((key, at(minute), value))
        series[key] = rows
    return series


SERIES = make_series()
ROWS = [row for rows in SERIES.values() for row in rows]


def make_timeline(session, rows=ROWS, **options) -> Timeline:
    return Timeline.of(
        frame(session, rows, POINTS_SCHEMA), ["key"], ["time"], **options
    )


def test_slices_bursty_hot_key_evenly_and_leaves_short_series_unsliced(spark):
    session = session_with(spark, {SLICE_ROWS_SETTING: "5000"})
    row_id = F.col("id")
    df = session.range(150_000).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 1000).alias("key"),
        F.when(row_id < 300, row_id * 10**9).otherwise(-row_id).alias("time"),
    )
    timeline = Timeline.of(df, ["key"], ["time"], lookback=59)
    slices = timeline.frame.groupBy(*timeline.group).count().collect()
    assert max(row["count"] for row in slices) < 7500
    assert [
        key for key, count in Counter(row.key for row in slices).items() if count > 1
    ] == [-1]
    assert timeline.rows().count() == 150_000


def test_slice_boundaries_can_span_multiple_pages(spark):
    session = session_with(spark, {SLICE_ROWS_SETTING: "4"})
    timeline = Timeline.of(
        session.range(9000).withColumn("key", F.col("id") % 1),
        ["key"],
        ["id"],
        lookback=2,
    )
    lagged = timeline.with_columns({"back": F.lag("id", 2).over(timeline.window)})
    assert_same_rows(
        lagged.rows().select("id", "back"),
        [(n, n - 2 if n > 1 else None) for n in range(9000)],
    )
    assert (
        timeline.frame.groupBy(*timeline.group).count().agg(F.max("count")).first()[0]
        == 6
    )


@pytest.mark.parametrize(("copies", "is_crowded"), [(10, False), (200_000, True)])
def test_detects_heavily_duplicated_keys(spark, copies, is_crowded):
    df = spark.range(300_000).select(
        (F.col("id") % 1).alias("key"), F.greatest("id", F.lit(copies)).alias("time")
    )
    assert (
        SlicePlan.measure(df, ["key"], ["time"], 0, has_copies=True).has_crowded_copies
        == is_crowded
    )
    assert (
        to_row_tuples(find_hot_keys(df, ["key", "time"]).table)
        == [(0, copies)] * is_crowded
    )


@pytest.mark.parametrize("repeats", [1, 300])
def test_deduplication_keeps_preferred_row(session, repeats):
    duplicates = [(key, time, value + 1) for key, time, value in ROWS[::40]] + [
        ROWS[5]
    ] * repeats
    assert_same_rows(
        make_timeline(session, duplicates + ROWS, prefer=["value"], lookback=30).rows(),
        ROWS,
    )
    flagged_df = flag_duplicates(
        frame(session, duplicates + ROWS, POINTS_SCHEMA).repartition(5),
        ["key", "time"],
        ["value"],
    )
    assert_same_rows(
        flagged_df,
        [(*row, False) for row in ROWS] + [(*row, True) for row in duplicates],
    )


def test_running_forward_and_whole_series_aggregates(session):
    timeline = make_timeline(session).with_totals(
        so_far=SeriesAggregate(F.sum, "value"),
        highest=SeriesAggregate(F.max, "value"),
        ahead=SeriesAggregate(F.min, "value", Span.AHEAD),
        whole=SeriesAggregate(F.sum, "value", Span.WHOLE),
    )
    expected = []
    for rows in SERIES.values():
        values = [value for *_, value in rows]
        for n, row in enumerate(rows, 1):
            expected.append(
                (
                    *row,
                    sum(values[:n]),
                    max(values[:n]),
                    min(values[n:], default=None),
                    sum(values),
                )
            )
    assert_same_rows(timeline.rows(), expected)


@given(st.sets(st.integers(1, 5000), min_size=1, max_size=4))
def test_frame_tiling_uses_logarithmic_number_of_earlier_frames(sizes):
    built_sizes = {1}
    for size, parts in plan_frame_tiling(sizes).items():
        assert (
            sum(parts) == size
            and set(parts) <= built_sizes
            and len(parts) <= 5 * size.bit_length()
        )
        built_sizes.add(size)
    assert sizes <= built_sizes


@pytest.mark.parametrize(("short", "long"), [(1, 1), (7, 53)])
def test_rolling_statistics_are_numerically_stable_for_large_values(
    session, short, long
):
    series = [
        [(key, time, 1e9 + value / 100) for key, time, value in rows]
        for rows in SERIES.values()
    ]
    timeline = make_timeline(
        session, [row for rows in series for row in rows], lookback=long - 1
    )
    expected = []
    for rows in series:
        for n, row in enumerate(rows, 1):
            values = [value for *_, value in rows[:n][-long:]]
            stddev = statistics.stdev(values) if len(values) > 1 else None
            expected.append((*row, statistics.fmean(values[-short:]), stddev))
    assert_same_rows(
        with_rolling(
            timeline,
            mean=RollingMean("value", short),
            spread=RollingStddev("value", long),
        ).rows(),
        expected,
    )


@pytest.mark.parametrize("min_length", [1, 12])
def test_finds_runs_of_equal_values(session, min_length):
    expected = []
    for key, rows in SERIES.items():
        runs = [
            (value, [time for _, time, _ in run])
            for value, run in groupby(rows, lambda row: row[2])
        ]
        for n, (value, times) in enumerate(runs):
            previous_at = runs[n - 1][1][-1] if n else None
            next_at = runs[n + 1][1][0] if n + 1 < len(runs) else None
            expected.append(
                (key, value, times[0], times[-1], previous_at, next_at, len(times))
            )
    runs_df = find_runs(make_timeline(session), ["value"], min_length=min_length)
    assert_same_rows(
        runs_df.select(
            "key", "value", "first_at", "last_at", "previous_at", "next_at", "length"
        ),
        [run for run in expected if run[-1] >= min_length],
    )


def test_decaying_sums(session):
    expected = []
    for rows in SERIES.values():
        slow = fast = 0.0
        for key, time, value in rows:
            slow = 0.999 * slow + value
            fast = 0.1 * fast + value
            expected.append((key, time, slow, fast))
    timeline = make_timeline(session).with_columns({"fast": F.col("value")})
    assert_same_rows(decaying_sums(timeline, {"value": 0.999, "fast": 0.1}), expected)


@pytest.mark.parametrize("minutes", [15, 45])
def test_throttle_enforces_minimum_interval(session, minutes):
    expected = []
    for rows in SERIES.values():
        emitted = []
        for row in rows:
            if emitted and row[1] < emitted[-1][1] + timedelta(minutes=minutes):
                emitted[-1][-1] += 1
            else:
                emitted.append([*row, 0])
        expected += emitted
    assert_same_rows(throttle(make_timeline(session), minutes * MINUTE), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(session, forward):
    rng = random.Random(5)
    probes = [
        (rng.choice([*SERIES, "unknown"]), at(rng.randrange(-600, 3100)), n)
        for n in range(150)
    ]
    probes += [("hot", ROWS[7][1], 1000 + n) for n in range(60)]
    facts = ROWS + [(key, time, value - 1) for key, time, value in ROWS[::7]]

    def find_nearest_value(key, time):
        candidates = [
            row
            for row in facts
            if row[0] == key and (row[1] >= time if forward else row[1] <= time)
        ]
        return (
            min(candidates, key=lambda row: (abs(row[1] - time), row[2]))[2]
            if candidates
            else None
        )

    joined_df = asof_join(
        frame(session, probes, {"key": "string", "asked": "timestamp", "id": "bigint"}),
        frame(session, facts, POINTS_SCHEMA),
        ["key"],
        probe_time="asked",
        probe_id="id",
        fact_time="time",
        fact_order=[F.unix_micros("time") * (1 if forward else -1), "value"],
        forward=forward,
    )
    assert_same_rows(
        joined_df.select("id", "match.value"),
        [(n, find_nearest_value(key, time)) for key, time, n in probes],
    )


def test_descending_positions_put_nan_first_and_null_last(session):
    sorted_values = [
        math.nan,
        math.nan,
        math.inf,
        *(float(n // 3) for n in range(150, 2, -1)),
        -0.0,
        0.0,
        -0.0,
        -1.0,
        None,
    ]
    rows = [(f"{n:04}", value) for n, value in enumerate(sorted_values)]
    unsorted_df = frame(
        session,
        random.Random(1).sample(rows, len(rows)),
        {"name": "string", "value": "double"},
    )
    ranked_df = with_position(unsorted_df, [*descending_sort_keys("value"), "name"])
    assert_same_rows(ranked_df, [(n, *row) for n, row in enumerate(rows, 1)])


def test_exact_percentiles(session):
    rng = random.Random(2)
    groups = {
        "many": [rng.randrange(-50, 400) for _ in range(700)] + [7] * 300,
        "two": [1, 9],
        "one": [4],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percents = (1, 50, 95, 100)
    ranks = {f"p{percent}": percentile_rank(percent) for percent in percents}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents
            ),
        )
        for key, values in groups.items()
    ]
    df = frame(session, rows, {"key": "string", "value": "bigint"})
    assert_same_rows(values_at_ranks(df, ["key"], "value", ranks), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_above_broadcast_threshold(spark, how):
    session = session_with(spark, STRESS_SETTINGS)
    df = session.range(500).select(
        F.expr("IF(id > 3, greatest(id - 400, 0), NULL) AS key"), "id"
    )
    lookup_df = session.range(0, 200, 2).select(
        F.col("id").alias("key"), (F.col("id") * 7).alias("value")
    )
    assert not SizedTable.of(lookup_df).fits
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_find_missing_rows_uses_null_safe_and_nan_safe_equality(session):
    stored_rows = [("a", at(0), None), ("a", at(1), math.nan), *ROWS]
    new_rows = [("a", at(0), 1.0), ("b", at(0), None)]
    incoming_df = frame(session, stored_rows[:50] + new_rows + new_rows, POINTS_SCHEMA)
    assert_same_rows(
        find_missing_rows(
            incoming_df, frame(session, stored_rows, POINTS_SCHEMA), ["key", "time"]
        ),
        new_rows,
    )


def test_pruning_keeps_only_days_with_required_history(spark):
    minutes_per_day = 24 * 60
    dense = [
        quote("DENSE", n * minutes_per_day + minute, 1)
        for n in range(30)
        for minute in range(400)
    ]
    sparse = [
        quote("SPARSE", n * minutes_per_day, 1) for n in range(70) for _ in range(20)
    ]
    quotes_df = frame(spark, dense + sparse)

    retained_counts = Counter(
        symbol
        for symbol, _ in set(
            to_row_tuples(
                prune_to_latest_days(quotes_df, 60).select("symbol", "timestamp")
            )
        )
    )
    assert retained_counts == {"DENSE": 400, "SPARSE": 60}

    surrounding_df = prune_to_surrounding_days(
        quotes_df,
        F.col("timestamp") == timestamp_or_now(at(20 * minutes_per_day)),
        before=5,
        after=3,
    )
    retained_counts = Counter(
        symbol
        for symbol, _ in set(
            to_row_tuples(surrounding_df.select("symbol", "timestamp"))
        )
    )
    assert retained_counts == {"DENSE": 3 * 400, "SPARSE": 5 + 1 + 3}


def test_counts_cooccurrences_when_group_spans_multiple_tiles(spark):
    groups = {0: range(40), 1: [3, 4, 5], 2: [4, 5, 99], 3: [7]}
    memberships = [
        (group, member) for group, members in groups.items() for member in members
    ]
    expected = Counter(
        pair for members in groups.values() for pair in combinations(members, 2)
    )
    df = frame(spark, memberships, {"group": "bigint", "member": "bigint"})
    assert_same_rows(
        count_cooccurrences(df, "group", "member", tile_members=6),
        [(*k, n) for k, n in expected.items()],
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(9)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(200, n) for n in range(150, 260)]
        + [(299, 299)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    component_by_node = {node: {node} for node in range(400)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        spark.range(400).toDF("node"),
        frame(spark, edges, {"a": "bigint", "b": "bigint"}),
    )
    expected = [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]
    assert_same_rows(components_df.select("node", "lowest", "size"), expected)
