"""Boundary tests with hand-computed results: exact thresholds, ties and first qualifying values."""

from __future__ import annotations

import math
from itertools import accumulate

from quoteflow import schemas
from quoteflow.alerts import history, tuning
from quoteflow.dashboard import watchlists
from quoteflow.functions.times import MINUTE
from quoteflow.market import breadth, comovement, factors, risk
from quoteflow.prices import bars, daily, signals
from quoteflow.quality import feed, pollers, ticks
from quoteflow.rules import Frames
from tests.comparing import assert_same_rows
from tests.markets import at, frame, quote

MINUTES_PER_DAY = 24 * 60
MICROSECOND_IN_MINUTES = 1 / MINUTE
LOG_RETURNS = [0.01, -0.02, 0.03, -0.01] * 5


def quotes_from_prices(symbol: str, prices, every: float = 1):
    return [quote(symbol, every * i, price) for i, price in enumerate(prices)]


def quotes_from_changes(symbol: str, changes_by_minute: dict[float, float]):
    return [
        quote(symbol, minute, 10, change=change)
        for minute, change in changes_by_minute.items()
    ]


def hourly_quotes_from_returns(symbol: str, log_returns):
    return quotes_from_prices(
        symbol,
        (math.exp(log_price) for log_price in accumulate(log_returns, initial=0)),
        every=60,
    )


def make_watchlists(spark, *symbol_groups: str):
    return frame(
        spark,
        [(i, symbol) for i, symbols in enumerate(symbol_groups) for symbol in symbols],
        schemas.WATCHLISTS,
    )


def test_ohlc_bar_includes_start_and_excludes_end(spark):
    rows = [
        quote("A", 0, 2),
        quote("A", 1, 4),
        quote("A", 2, 1),
        quote("A", 5 - MICROSECOND_IN_MINUTES, 3, 7),
        quote("A", 5, 9, 8),
    ]
    expected = [
        (5, at(0), 2.0, 4.0, 1.0, 3.0, 7, 4),
        (5, at(5), 9.0, 9.0, 9.0, 9.0, 8, 1),
    ]
    expected.append((15, at(0), 2.0, 9.0, 1.0, 9.0, 8, 5))
    assert_same_rows(
        bars.build_ohlc_bars(frame(spark, rows), (5, 15)).drop("symbol"), expected
    )


def test_minute_grid_forward_fills_prices_only_within_day(spark):
    rows = [
        quote("A", 0, 1),
        quote("A", 0.5, 2),
        quote("A", 2, 3),
        quote("A", MINUTES_PER_DAY, 4),
    ]
    expected = [
        (at(0), 2.0, 2),
        (at(1), 2.0, 0),
        (at(2), 3.0, 1),
        (at(MINUTES_PER_DAY), 4.0, 1),
    ]
    assert_same_rows(
        bars.minute_grid(frame(spark, rows)).select("minute_start", "price", "quotes"),
        expected,
    )


def test_daily_returns_skip_days_without_quotes(spark):
    rows = [
        quote("A", 0, 8),
        quote("A", 1, 10),
        quote("A", 3 * MINUTES_PER_DAY, 11),
        quote("A", 3 * MINUTES_PER_DAY + 1, 15),
    ]
    expected = [(8.0, 10.0, None, None, None), (11.0, 15.0, 10.0, 50.0, None)]
    assert_same_rows(
        daily.returns(frame(spark, rows)).drop(*daily.SYMBOL_DAY), expected
    )


def test_weighted_prices_count_only_volume_above_running_max(spark):
    rows = [quote("A", 0, 10, 100), quote("A", 1, 20, 50), quote("A", 4, 30, 400)]
    assert_same_rows(
        daily.compute_weighted_prices(frame(spark, rows)).drop(*daily.SYMBOL_DAY),
        [(400, 25.0, 17.5)],
    )


def test_realized_volatility_excludes_overnight_returns(spark):
    rows = [
        *quotes_from_prices("A", [1, math.exp(0.03), math.exp(-0.01)]),
        quote("A", MINUTES_PER_DAY, 50),
    ]
    assert_same_rows(
        daily.realized_volatility(frame(spark, rows)).drop(*daily.SYMBOL_DAY),
        [(2, 5.0), (0, None)],
    )


def test_unusual_volume_requires_enough_history_and_more_than_twice_baseline(spark):
    volumes_by_symbol = {
        "TWICE": [100] * 5 + [200],
        "MORE": [100] * 5 + [201],
        "YOUNG": [100] * 4 + [900],
    }
    rows = [
        quote(symbol, day * MINUTES_PER_DAY, 1, volume)
        for symbol, volumes in volumes_by_symbol.items()
        for day, volume in enumerate(volumes)
    ]
    assert_same_rows(
        daily.find_unusual_volume(frame(spark, rows)).select("symbol", "volume_ratio"),
        [("MORE", 2.01)],
    )


def test_breakout_requires_full_window_and_price_strictly_outside_band(spark):
    rows = [
        *quotes_from_prices("ON", [1, 2, 3]),
        *quotes_from_prices("OUT", [4, 4, 1]),
        *quotes_from_prices("FLAT", [2, 2, 2]),
        *quotes_from_prices("SHORT", [1, 9]),
    ]
    breakouts_df = signals.band_breakouts(
        frame(spark, rows), deviations=1, frames=Frames(1, 2, 3)
    )
    assert_same_rows(
        breakouts_df.select("symbol", "z_score", "side"),
        [("OUT", -2 / math.sqrt(3), "lower")],
    )


def test_equal_averages_are_not_a_crossover_and_backtest_uses_next_period_return(spark):
    bronze_df = frame(spark, quotes_from_prices("A", [1, 2, 2, 4, 8, 4, 8]))
    frames = Frames(1, 2, 2)
    crossovers_df = signals.find_crossovers(bronze_df, frames).select(
        "timestamp", "direction"
    )
    assert_same_rows(crossovers_df, [(at(5), "down"), (at(6), "up")])
    assert_same_rows(
        signals.crossover_backtest(bronze_df, frames),
        [("A", 1, 2, 2, 3, 0.0, round(math.log(8), 8))],
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    rows = [
        *quotes_from_prices("A", [10, 10, 5, 5, 10, 20, 10]),
        *quotes_from_prices("B", [4, 3, 3.99]),
    ]
    expected = [
        ("A", 50.0, at(0), 10.0, at(2), 5.0, at(4)),
        ("B", 25.0, at(0), 4.0, at(1), 3.0, None),
    ]
    assert_same_rows(signals.max_drawdown(frame(spark, rows)), expected)


def test_throttle_allows_alert_exactly_one_hour_after_last_sent(spark):
    rows = quotes_from_changes(
        "A",
        {
            0: 4.0,
            30: -4.0,
            60 - MICROSECOND_IN_MINUTES: 4.0,
            60: -4.0,
            119: 4.0,
            200: 3.0,
        },
    )
    sent_df = history.throttle_alerts(frame(spark, rows)).select(
        "timestamp", "alert_type", "suppressed"
    )
    assert_same_rows(sent_df, [(at(0), "SPIKE", 2), (at(60), "DROP", 1)])


def test_movement_periods_and_alert_episodes_end_at_next_quote(spark):
    bronze_df = frame(
        spark, quotes_from_changes("A", {0: 4.0, 1: 3.5, 2: 3.0, 3: 2.0, 4: -3.5})
    )
    periods_df = history.build_movement_periods(bronze_df).select(
        "valid_from", "valid_to", "movement_type", "quotes"
    )
    expected = [
        (at(0), at(3), "Strong Gainer", 3),
        (at(3), at(4), "Gainer", 1),
        (at(4), None, "Strong Loser", 1),
    ]
    assert_same_rows(periods_df, expected)
    episodes_df = history.build_alert_episodes(bronze_df).select(
        "started_at", "ended_at", "alert_type", "quotes"
    )
    assert_same_rows(
        episodes_df, [(at(0), at(2), "SPIKE", 2), (at(4), None, "DROP", 1)]
    )


def test_alert_outcome_uses_first_quote_at_least_one_hour_later(spark):
    rows = [
        quote("A", 0, 100, change=4.0),
        quote("A", 60 - MICROSECOND_IN_MINUTES, 101, change=4.0),
        quote("A", 60, 102, change=-4.0),
    ]
    outcomes_df = history.outcomes(frame(spark, rows)).select(
        "alert_type", "later_ts", "return_pct"
    )
    assert_same_rows(outcomes_df, [("SPIKE", at(60), 2.0), ("DROP", None, None)])


def test_snapshot_diff_reports_raised_cleared_and_changed_alerts(spark):
    schema = {"symbol": "string", "alert_type": "string"}
    old_df = frame(
        spark, [("SAME", "DROP"), ("GONE", "DROP"), ("TURNED", "DROP")], schema
    )
    new_df = frame(
        spark, [("SAME", "DROP"), ("NEW", "DROP"), ("TURNED", "SPIKE")], schema
    )
    expected = [("GONE", "cleared"), ("NEW", "raised"), ("TURNED", "changed")]
    assert_same_rows(
        tuning.diff_alert_snapshots(old_df, new_df).select("symbol", "action"), expected
    )


def test_sweep_does_not_alert_on_change_equal_to_threshold(spark):
    bronze_df = frame(
        spark, quotes_from_changes("A", {0: 4.0, 1: 3.0, 2: -4.0, 3: None})
    )
    expected = [(2, 5, 3, 1, 1), (3, 5, 2, 2, 1), (4, 5, 0, 0, 0)]
    assert_same_rows(tuning.sweep_thresholds(bronze_df, (2, 3, 4), (5,)), expected)


def test_latency_percentiles_are_not_interpolated(spark):
    rows = [quote("A", 0, 1, delay=minutes) for minutes in (-1, 1, 2, 10)]
    percentiles_df = feed.compute_latency_percentiles(
        frame(spark, rows), (50, 51)
    ).drop("ingestion_date", "source")
    assert_same_rows(percentiles_df, [(4, MINUTE, 2 * MINUTE, 10 * MINUTE, 2)])


def test_quote_ingested_at_same_time_as_newer_quote_is_not_late(spark):
    rows = [
        quote("A", 0, 1, delay=10),
        quote("A", 1, 1, delay=9 + MICROSECOND_IN_MINUTES),
        quote("A", 5, 1, delay=5),
    ]
    assert_same_rows(
        feed.find_late_quotes(frame(spark, rows)).select("timestamp", "behind_us"),
        [(at(1), 4 * MINUTE)],
    )


def test_gap_detection_uses_lower_median_interval_and_strict_thresholds(spark):
    intervals_by_symbol = {"LOWER": [2, 2, 6, 7], "FIVE": [1, 1, 1, 5]}
    rows = [
        quote(symbol, minute, 1)
        for symbol, intervals in intervals_by_symbol.items()
        for minute in accumulate(intervals, initial=0)
    ]
    assert_same_rows(
        feed.find_gaps(frame(spark, rows)),
        [("LOWER", at(10), at(17), 7 * MINUTE, 2 * MINUTE)],
    )


def test_quote_exactly_one_hour_old_is_not_stale(spark):
    rows = [
        quote("FRESH", 1, 1),
        quote("SILENT", 1 - MICROSECOND_IN_MINUTES, 1),
        *quotes_from_prices("BROKEN", [1, 0], 61),
        quote("NEVER", 0, 0),
    ]
    expected = [
        ("SILENT", "silent"),
        ("BROKEN", "invalid_only"),
        ("NEVER", "never_valid"),
    ]
    assert_same_rows(
        feed.find_stale_symbols(frame(spark, rows)).select("symbol", "status"), expected
    )


def test_price_at_exactly_twice_or_half_median_is_not_an_outlier(spark):
    rows = [
        row
        for last_price in (20, 20.1, 5, 4.9)
        for row in quotes_from_prices(str(last_price), [1, 10, 11, last_price])
    ]
    outliers_df = ticks.find_outliers(frame(spark, rows), history=3).select(
        "price", "median_price", "direction"
    )
    assert_same_rows(outliers_df, [(20.1, 10.0, "high"), (4.9, 10.0, "low")])


def test_five_unchanged_quotes_on_same_day_are_flagged_as_frozen(spark):
    rows = [
        *quotes_from_prices("FIVE", [2] * 5),
        *quotes_from_prices("FOUR", [2] * 4),
        quote("FOUR", MINUTES_PER_DAY, 2),
        quote("FOUR", -1, 2, volume=99),
    ]
    assert_same_rows(
        ticks.find_frozen_quotes(frame(spark, rows)),
        [("FIVE", at(0), at(4), 5, 2.0, 100)],
    )


def test_change_off_by_one_percentage_point_is_within_tolerance(spark):
    rows = [
        quote("A", 0, 100, change=50.0),
        quote("A", MINUTES_PER_DAY, 110, change=9.0),
        quote("A", MINUTES_PER_DAY + 1, 110, change=8.99),
    ]
    inconsistent_df = ticks.find_inconsistent_changes(frame(spark, rows)).select(
        "timestamp", "previous_close", "implied_change"
    )
    assert_same_rows(inconsistent_df, [(at(MINUTES_PER_DAY + 1), 100.0, 10.0)])


def test_reconciliation_matches_within_one_minute_and_breaks_ties_by_earlier_response(
    spark,
):
    responses_df = frame(
        spark, [quote("A", 0, 100), quote("A", 0, 200), quote("A", 2, 50)]
    )
    quotes_df = frame(
        spark,
        [
            quote("A", 1, 101),
            quote("A", 3, 50.51),
            quote("A", 3 + MICROSECOND_IN_MINUTES, 50),
            quote("A", 2, 0),
        ],
    )
    expected = [
        (at(1), at(0), "agrees"),
        (at(3), at(2), "differs"),
        (at(3 + MICROSECOND_IN_MINUTES), None, "unmatched"),
    ]
    assert_same_rows(
        pollers.reconcile_quotes(quotes_df, responses_df).select(
            "timestamp", "response_ts", "status"
        ),
        expected,
    )


def test_breadth_and_movers_use_latest_quote_per_symbol(spark):
    changes_by_symbol = {
        "A": {0: -9.0, 1: 2.0},
        "B": {0: 2.0},
        "C": {0: -2.5},
        "D": {0: 0.0},
        "E": {0: None},
    }
    bronze_df = frame(
        spark,
        [
            row
            for symbol, changes in changes_by_symbol.items()
            for row in quotes_from_changes(symbol, changes)
        ],
    )
    assert_same_rows(breadth.hourly_breadth(bronze_df), [(at(-30), 5, 0, 2, 2, 0, 1)])
    assert_same_rows(
        breadth.daily_movers(bronze_df, 1).select("side", "symbol"),
        [("gainer", "A"), ("loser", "C")],
    )


def test_beta_uses_median_return_and_is_null_for_flat_market(spark):
    rows = [
        *hourly_quotes_from_returns("FLAT", [0] * 20),
        *hourly_quotes_from_returns("ONE", LOG_RETURNS),
        *hourly_quotes_from_returns(
            "THREE", [3 * log_return for log_return in LOG_RETURNS]
        ),
    ]
    expected = [("FLAT", 20, 0.0, None), ("ONE", 20, 1.0, 1.0), ("THREE", 20, 3.0, 1.0)]
    assert_same_rows(factors.compute_betas(frame(spark, rows)), expected)
    rows = [
        *hourly_quotes_from_returns("FLAT", [0] * 20),
        *hourly_quotes_from_returns("STILL", [0] * 20),
        *hourly_quotes_from_returns("ONE", LOG_RETURNS),
        *hourly_quotes_from_returns("SHORT", [0] * 19),
    ]
    assert_same_rows(
        factors.compute_betas(frame(spark, rows)).drop("symbol"), [(20, None, None)] * 3
    )


def test_correlation_and_grouping_require_shared_watchlist_and_twenty_hourly_returns(
    spark,
):
    returns_by_symbol = {
        "A": LOG_RETURNS,
        "B": LOG_RETURNS,
        "C": LOG_RETURNS,
        "D": [-log_return for log_return in LOG_RETURNS],
        "E": LOG_RETURNS[:19],
        "F": LOG_RETURNS,
    }
    bronze_df = frame(
        spark,
        [
            row
            for symbol, log_returns in returns_by_symbol.items()
            for row in hourly_quotes_from_returns(symbol, log_returns)
        ],
    )
    watchlists_df = make_watchlists(spark, "ABA", "AB", "BCE", "CD")
    expected = [("A", "B", 2, 20, 1.0), ("B", "C", 1, 20, 1.0), ("C", "D", 1, 20, -1.0)]
    assert_same_rows(
        comovement.watched_pair_correlations(bronze_df, watchlists_df), expected
    )
    assert_same_rows(
        comovement.find_correlated_groups(bronze_df, watchlists_df),
        zip("ABCDEF", "AAADEF", [3, 3, 3, 1, 1, 1]),
    )


def test_tail_risk_uses_one_loss_for_twenty_returns_and_two_for_twenty_one(spark):
    prices_by_symbol = {
        "A": [100, 50, *[40] * 19],
        "B": [100, 50, *[40] * 20],
        "C": [1] * 20,
    }
    bronze_df = frame(
        spark,
        [
            row
            for symbol, prices in prices_by_symbol.items()
            for row in quotes_from_prices(symbol, prices, every=60)
        ],
    )
    expected = [
        (0, 20, 50.0, 50.0, 50.0),
        (1, 21, 20.0, 35.0, 50.0),
        (3, 20, 25.0, 25.0, 25.0),
    ]
    assert_same_rows(
        risk.compute_tail_risk(
            bronze_df, make_watchlists(spark, "A", "B", "C", "AACX")
        ),
        expected,
    )


def test_as_of_lookup_returns_latest_available_quote_and_ignores_late_older_quote(
    spark,
):
    bronze_df = frame(spark, [quote("A", 5, 50, delay=1), quote("A", 2, 20, delay=5)])
    request_params = [
        (6 - MICROSECOND_IN_MINUTES, None),
        (6, None),
        (6 + MICROSECOND_IN_MINUTES, None),
        (8, 180),
    ]
    requests_df = frame(
        spark,
        [
            (request_id, 0, at(minute), max_age_seconds)
            for request_id, (minute, max_age_seconds) in enumerate(request_params)
        ],
        schemas.REQUESTS,
    )
    as_of_df = watchlists.get_quotes_as_of_requests(
        requests_df, make_watchlists(spark, "A"), bronze_df
    )
    expected = [(0, None, True), (1, 50.0, False), (2, 50.0, True), (3, 50.0, False)]
    assert_same_rows(as_of_df.select("request_id", "price", "is_stale"), expected)


def test_watchlist_deduplicates_symbols_and_breaks_ties_by_name(spark):
    bronze_df = frame(
        spark,
        [
            *quotes_from_changes("A", {0: 1.0, 9: math.nan}),
            *quotes_from_changes("B", {0: 1.0}),
            *quotes_from_changes("C", {0: 0.0}),
        ],
    )
    watchlists_df = make_watchlists(spark, "CBAAX")
    assert_same_rows(
        watchlists.compute_coverage(watchlists_df, bronze_df),
        [(0, 4, 3, at(9), "2024-03-04 14:39:00")],
    )
    assert_same_rows(
        watchlists.build_daily_digest(watchlists_df, bronze_df),
        [(0, at(0).date(), 3, 2, 0, "A", 1.0, "C", 0.0)],
    )
