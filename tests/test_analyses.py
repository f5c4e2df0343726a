"""Tests for queries that SQL cannot express, using plain Python and NumPy reference implementations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import groupby
from statistics import fmean, stdev

import numpy as np
import pandas as pd
import pytest

from quoteflow.alerts.queries import approx_alert_quantiles
from quoteflow.market.queries import market_factor, similar_symbols
from quoteflow.operators.neighbours import nearest_neighbours
from quoteflow.operators.tasks import TASK_ROWS_SETTING
from quoteflow.prices.clock import time_window_averages
from quoteflow.prices.queries import exponential_averages, relative_strength
from quoteflow.prices.splits import adjust_for_splits, find_splits
from quoteflow.quality.queries import approx_tracked_counts
from quoteflow.sources.inputs import read_bronze
from tests.comparing import assert_same_rows, to_row_tuples, run_reference_sql
from tests.markets import at, frame, quote
from tests.sessions import session_with


def group_by_symbol(rows: list[tuple]) -> list[list[tuple]]:
    return [list(series) for _, series in groupby(sorted(rows), lambda row: row[0])]


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    returns = run_reference_sql("hourly_returns", data_dir).to_pandas()
    matrix = (
        returns.pivot(index="symbol", columns="hour_start", values="log_return")
        .fillna(0)
        .clip(-0.05, 0.05)
    )
    return matrix[matrix.any(axis=1)]


def validate_and_score_neighbours(
    neighbour_rows: list[tuple], vectors: pd.DataFrame, k: int
) -> float:
    """Validate the neighbour rows and return recall@k against the exact nearest neighbours."""
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    assert Counter(row[0] for row in neighbour_rows) == dict.fromkeys(vectors.index, k)
    hits = 0
    for rows in group_by_symbol(neighbour_rows):
        (vector_id, *_), ranks, neighbours, similarities = zip(*rows)
        assert (
            ranks == tuple(range(1, k + 1)) and len({vector_id, *neighbours}) == k + 1
        )
        assert list(similarities) == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            tuple(cosines[vector_id][list(neighbours)])
        )
        hits += sum(
            np.array(similarities)
            >= cosines[vector_id].drop(vector_id).nlargest(k).min() - 1e-9
        )
    return hits / len(neighbour_rows)


def test_exponential_averages(session, awkward_dir):
    expected = []
    for series in group_by_symbol(
        to_row_tuples(
            run_reference_sql("usable_quotes", awkward_dir).select(
                ["symbol", "timestamp", "price"]
            )
        )
    ):
        averages = dict.fromkeys((5, 15, 60), series[0][2])
        for row in series:
            averages = {
                span: ema + 2 / (span + 1) * (row[2] - ema)
                for span, ema in averages.items()
            }
            expected.append((*row, *averages.values()))
    result = to_row_tuples(exponential_averages(session, awkward_dir))
    assert_same_rows(result, expected)
    assert {row[2:] for row in result if row[0] == "FLAT"} == {(0.1,) * 4}


def test_relative_strength(session, awkward_dir):
    bars = run_reference_sql("price_bars", awkward_dir).select(
        ["symbol", "bar_start", "close_price", "bar_minutes"]
    )
    expected = []
    for series in group_by_symbol(
        [row[:3] for row in to_row_tuples(bars) if row[3] == 15]
    ):
        deltas = np.diff([close for *_, close in series])
        expected += [(*row, None) for row in series[:14]]
        for n, row in enumerate(series[14:], 14):
            if n == 14:
                gain = fmean(deltas[:14].clip(min=0))
                loss = fmean((-deltas[:14]).clip(min=0))
            else:
                gain = (13 * gain + max(deltas[n - 1], 0)) / 14
                loss = (13 * loss + max(-deltas[n - 1], 0)) / 14
            expected.append((*row, 100 * gain / (gain + loss) if gain + loss else 50.0))
    assert_same_rows(relative_strength(session, awkward_dir), expected)


def test_time_windows_from_partial_aggregates_match_sliding_windows(
    session, awkward_dir
):
    averages = to_row_tuples(time_window_averages(read_bronze(session, awkward_dir)))
    assert_same_rows(averages, run_reference_sql("clock_moving_averages", awkward_dir))
    assert {row[-1] for row in averages if row[0] == "FLAT"} == {None, 0.0}


def test_time_windows_span_block_boundaries_and_oversized_hours(spark):
    poll_schedules = {
        "BUSY": (0.25, 400),
        "HOURLY_BLOCKS": (1, 400),
        "LONG_BLOCKS": (2.5, 400),
        "SPARSE": (70, 5),
    }
    rows, expected = [], []
    for symbol, (interval, count) in poll_schedules.items():
        series = [
            (n * interval, 1e12 if n == 3 else 100 + n % 7 / 100, n)
            for n in range(count)
        ]
        for minute, price, volume in series:
            rows += [
                quote(symbol, minute, price, volume),
                *[quote(symbol, minute, 1, delay=9)] * (volume % 10 == 0),
            ]
            windows = [
                [row for row in series if minute - span < row[0] <= minute]
                for span in (5, 15, 60)
            ]
            means = [fmean(row[1] for row in window) for window in windows]
            _, prices, volumes = zip(*windows[-1])
            volatility = 100 * stdev(prices) / means[-1] if len(prices) > 1 else None
            expected.append(
                (symbol, at(minute), *means, len(prices), fmean(volumes), volatility)
            )
    assert_same_rows(
        time_window_averages(
            frame(session_with(spark, {TASK_ROWS_SETTING: "200"}), rows)
        ),
        expected,
    )


def test_adjusts_for_splits_and_ignores_crashes_and_bad_ticks(spark):
    daily_quotes = {
        "SPLIT": [(120, 0.0), (33, 10.0), (66, 0.0)],
        "CRASH": [(120, 0.0), (60, -50.0)],
        "TICK": [(12, 0.0), (12, 0.0)],
    }
    rows = [
        quote(symbol, 24 * 60 * day + minute, price, change=change)
        for symbol, series in daily_quotes.items()
        for day, (price, change) in enumerate(series)
        for minute in range(4)
    ]
    bronze_df = frame(spark, [*rows, quote("TICK", 9, 120)])
    splits_df = find_splits(bronze_df)
    assert_same_rows(
        splits_df.select("symbol", "ratio"), [("SPLIT", 4.0), ("SPLIT", 0.5)]
    )
    adjusted_df = (
        adjust_for_splits(bronze_df, splits_df)
        .where("symbol = 'SPLIT'")
        .select("adjusted_price")
    )
    assert_same_rows(adjusted_df, [(60.0,), (66.0,), (66.0,)] * 4)


def test_detects_simple_ratio_splits_and_ignores_bad_ticks_around_sparse_days(spark):
    prices = {
        "1:25": [[2] * 4, [50] * 4],
        "50:1": [[1000] * 4, [20] * 4],
        "5:4": [[100] * 4, [80] * 4],
        "AFTER_TWO": [[100] * 4, [100] * 2, [50] * 4],
        "SEEN_ONCE": [[100] * 4, [50], [50] * 4],
        "BAD_OPEN": [[100] * 4, [10] * 3 + [100] * 9],
        "BAD_DAY": [[100] * 4, [1000], [100] * 4, [10]],
        "BAD_HALF": [[100] * 4, [100, 10], [100] * 4],
    }
    rows = [
        quote(symbol, 24 * 60 * day + minute, price)
        for symbol, days in prices.items()
        for day, day_prices in enumerate(days)
        for minute, price in enumerate(day_prices)
    ]
    expected = [
        ("1:25", 0.04),
        ("50:1", 50.0),
        ("5:4", 1.25),
        ("AFTER_TWO", 2.0),
        ("SEEN_ONCE", 2.0),
    ]
    assert_same_rows(
        find_splits(frame(spark, rows)).select("symbol", "ratio"), expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_market_factor(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = build_return_matrix(data_dir)
    loadings = matrix @ np.linalg.svd(matrix.to_numpy())[2][0]
    loadings *= np.sign(loadings.sum())
    explained_ratio = loadings**2 / (matrix**2).sum(axis=1)
    assert_same_rows(
        market_factor(spark, data_dir), zip(matrix.index, loadings, explained_ratio)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_similar_symbols(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert (
        validate_and_score_neighbours(
            to_row_tuples(similar_symbols(spark, data_dir)),
            build_return_matrix(data_dir),
            5,
        )
        >= 0.9
    )


def test_neighbour_recall_across_tiles_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 12))[rng.integers(20, size=900)] + rng.normal(
        scale=0.4, size=(900, 12)
    )
    points[:300] = points[0]
    vectors = pd.DataFrame(points, index=[f"v{n}" for n in range(900)])
    df = spark.createDataFrame(
        list(zip(vectors.index, points.tolist())), "id string, vector array<double>"
    )
    assert (
        validate_and_score_neighbours(
            to_row_tuples(nearest_neighbours(df, 5, tile_rows=50)), vectors, 5
        )
        >= 0.9
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_with_fewer_than_k_vectors(spark, size):
    df = spark.createDataFrame(
        [(str(n), [1.0, 1.0]) for n in range(size)], "id string, vector array<double>"
    )
    assert nearest_neighbours(df, 5).count() == size * (size - 1)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows = to_row_tuples(
        run_reference_sql("bronze", data_dir).select(
            ["ingestion_date", "symbol", "timestamp"]
        )
    )
    estimates = to_row_tuples(approx_tracked_counts(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == Counter(row[0] for row in rows)
    for day, _, *approx_counts in estimates:
        exact_counts = []
        for quotes in (
            {row[1:] for row in rows if row[0] == day},
            {row[1:] for row in rows if row[0] <= day},
        ):
            exact_counts += [len({symbol for symbol, _ in quotes}), len(quotes)]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    quotes = run_reference_sql("labelled_quotes", data_dir).to_pandas()
    values = quotes.assign(change=quotes.change_percent.abs()).melt(
        "quote_date", ["change", "volatility"]
    )
    groups = (
        values[np.isfinite(values.value)]
        .groupby(["quote_date", "variable"])
        .value.apply(sorted)
    )
    estimates = to_row_tuples(approx_alert_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == [
        (*key, p) for key in groups.index for p in (50, 90, 95, 99)
    ]
    for day, metric, percentile, count, estimate in estimates:
        sorted_values = groups[day, metric]
        rank = count * percentile / 100
        tolerance = count / 200 + 1
        assert count == len(sorted_values)
        assert bisect_left(sorted_values, estimate - 1e-9) <= rank + tolerance
        assert bisect_right(sorted_values, estimate + 1e-9) >= rank - tolerance
