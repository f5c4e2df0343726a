"""Tests for the Bronze, Silver and Gold rules, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.layers import bronze, gold, reports, silver
from quoteflow.rules import Frames, Thresholds
from quoteflow.sources.inputs import read_bronze
from tests.comparing import assert_same_rows, to_row_tuples
from tests.markets import (
    MARKET_OPEN,
    at,
    make_edge_case_bronze,
    frame,
    quote,
    write_market_tables,
)

MINUTES_PER_DAY = 24 * 60


def test_null_in_required_field_raises(spark):
    quotes_df = frame(spark, [("A", None, 1, MARKET_OPEN, None)], schemas.QUOTES)
    with pytest.raises(SparkRuntimeException, match="required field 'price'"):
        bronze.enforce_quote_schema(quotes_df).collect()


def test_symbol_filter_matches_exactly_without_duplicating_rows(spark):
    bronze_df = frame(spark, [quote(symbol, 0, 1) for symbol in ("A", "a", "A ", "B")])
    watchlists_df = frame(spark, [(1, "A"), (2, "A"), (2, None)], schemas.WATCHLISTS)
    for symbols in (["A", "A"], watchlists_df):
        assert_same_rows(
            bronze.filter_by_symbols(bronze_df, symbols), [quote("A", 0, 1)]
        )


def test_ingestion_date_is_utc_date_of_run_time(session):
    run_time = datetime(2024, 3, 12, 1, tzinfo=timezone(timedelta(hours=3)))
    bronze_df = bronze.with_ingestion_metadata(
        frame(session, [quote("A", 0, 1)[:5]], schemas.QUOTES), run_time, "tag"
    )
    assert to_row_tuples(bronze_df)[0][5:] == (
        datetime(2024, 3, 11, 22),
        datetime(2024, 3, 11).date(),
        "tag",
    )


@pytest.mark.parametrize("prune_dates", [False, True])
def test_as_of_filter_uses_only_ingestion_time(spark, prune_dates):
    expected = [quote("A", 0, 1, delay=10), quote("A", 99, -1, delay=-95)]
    bronze_df = frame(
        spark,
        [
            *expected,
            quote("A", 1, 1, delay=10),
            quote("A", 2, 1, delay=MINUTES_PER_DAY),
        ],
    )
    assert_same_rows(bronze.known_at(bronze_df, at(10), prune_dates), expected)


def test_filters_invalid_rows_before_deduplicating(spark):
    expected = [
        quote("A", 0, 11),
        quote("B", 0, 10),
        quote("A", 1, 12, delay=2),
        quote("A", 3, 10, volume=0),
    ]
    dropped = [
        quote("A", 0, 10, delay=2),
        quote("B", 0, 10, change=None),
        quote("A", 1, 0),
        quote("A", 2, 9, -1),
    ]
    bronze_df = frame(spark, [*dropped, *expected, quote("C", 0, math.nan)])
    assert_same_rows(
        silver.build_silver(bronze_df).select(*schemas.BRONZE),
        [*expected, quote("C", 0, math.nan)],
    )
    assert_same_rows(
        silver.build_silver(bronze_df, finite_only=True).select(*schemas.BRONZE),
        expected,
    )


def test_nan_price_is_not_pruned_by_parquet_statistics(spark, tmp_path):
    data_dir = write_market_tables(
        tmp_path, bronze_quotes=[quote("A", 0, -1), quote("A", 1, math.nan)]
    )
    assert silver.filter_valid_rows(read_bronze(spark, data_dir)).count() == 1


def test_window_frames_are_row_based_not_time_based(spark):
    bronze_df = frame(
        spark, [quote("A", n * MINUTES_PER_DAY, 100 + 2 * n) for n in range(6)]
    )
    metrics_df = silver.build_silver(bronze_df).select(
        "ma_5min", "ma_1hr", F.round("volatility", 4), "data_quality_score"
    )
    assert_same_rows(
        metrics_df,
        [
            (100.0, 100.0, None, 80),
            (101.0, 101.0, 1.4002, 100),
            (102.0, 102.0, 1.9608, 100),
            (103.0, 103.0, 2.5068, 100),
            (104.0, 104.0, 3.0407, 100),
            (106.0, 105.0, 3.5635, 100),
        ],
    )


def test_quality_scores(spark):
    rows = [
        quote("A", 0, 10),
        quote("A", 1, 30),
        quote("B", 0, 5),
        quote("B", 1, 5),
        quote("B", 2, 5, volume=0),
    ]
    scores_df = (
        silver.build_silver(frame(spark, rows))
        .orderBy("symbol", "timestamp")
        .select("data_quality_score")
    )
    assert [score for (score,) in scores_df.collect()] == [80, 80, 80, 100, 50]


def test_nan_affects_only_its_windows_and_constant_prices_have_zero_volatility(session):
    bronze_df = frame(
        session, [quote("A", n, math.nan if n == 100 else 0.1) for n in range(400)]
    )
    volatilities = [
        value
        for (value,) in silver.build_silver(bronze_df)
        .orderBy("timestamp")
        .select("volatility")
        .collect()
    ]
    assert volatilities[0] is None
    assert all(map(math.isnan, volatilities[100:160]))
    assert set(volatilities[1:100] + volatilities[160:]) == {0.0}


def test_build_silver_is_idempotent_and_order_independent(spark):
    rows = make_edge_case_bronze()
    silver_df = silver.build_silver(frame(spark, rows))
    assert_same_rows(
        silver.build_silver(frame(spark, rows[::-1]).repartition(7)), silver_df
    )
    assert_same_rows(silver.build_silver(silver_df.select(*schemas.BRONZE)), silver_df)


@pytest.mark.parametrize("frames", [Frames(), Frames(2, 3, 100)])
def test_latest_quotes_from_bronze_and_silver_match(spark, frames):
    bronze_df = frame(spark, make_edge_case_bronze())
    assert_same_rows(
        gold.get_latest_from_bronze(bronze_df, frames),
        gold.get_latest_from_silver(silver.build_silver(bronze_df, frames)),
    )


def test_summary_uses_rounded_volatility_and_alerts_use_unrounded(spark):
    rows = [
        (str(value), 1.0, 0.0, 1, 1.0, value, MARKET_OPEN)
        for value in (3.004, 3.006, 5.0, 5.001, None)
    ]
    latest_df = frame(spark, rows, schemas.LATEST)
    summary_df = reports.summarize_gold(
        gold.movers(latest_df), gold.leaders(latest_df), gold.alerts(latest_df)
    )
    assert tuple(summary_df.first()) == (5, 4, 3, 1)
    assert (
        gold.alerts(latest_df, thresholds=Thresholds(alert_volatility=3)).count() == 4
    )


def test_reports_handle_single_quote_per_symbol_and_empty_input(spark):
    silver_df = silver.build_silver(frame(spark, [quote("A", 0, 1), quote("B", 0, 2)]))
    assert tuple(reports.summarize_silver(silver_df).first()) == (
        2,
        2,
        None,
        None,
        80.0,
    )
    assert tuple(reports.summarize_bronze(frame(spark, [])).first()) == (
        0,
        0,
        None,
        None,
    )
    expected_counts = [(stage, 0) for stage in ("bronze", "valid", "silver", "gold")]
    assert_same_rows(reports.count_rows_by_stage(frame(spark, [])), expected_counts)


def test_window_sizes_must_be_ascending():
    with pytest.raises(ValueError, match="ascending"):
        Frames(short=20)
