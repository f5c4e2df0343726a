"""Test the Spark query plan properties that the performance of the core jobs depends on."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.dashboard.watchlists import (
    explode_request_symbols,
    group_symbols_by_watchlist,
)
from quoteflow.layers import bronze, gold, queries, silver
from quoteflow.operators.slicing import SLICE_ROWS_SETTING
from quoteflow.prices.clock import time_window_averages
from quoteflow.prices.smoothing import exponential_averages
from quoteflow.sources.inputs import read_bronze, read_payloads
from quoteflow.sources.table import Table
from quoteflow.streaming.refinement import Indicators
from tests.comparing import assert_same_rows
from tests.markets import MARKET_OPEN, frame, quote
from tests.sessions import STRESS_SETTINGS, session_with


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_silver_uses_one_shuffle_one_sort_and_no_python_udfs(spark, small_dir):
    plan = get_query_plan(
        gold.get_latest_from_silver(silver.build_silver(read_bronze(spark, small_dir)))
    )
    assert (plan.count("- Exchange "), plan.count("- Sort "), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_sliced_silver_shuffles_prices_once_by_symbol_and_slice(spark, small_dir):
    session = session_with(spark, {SLICE_ROWS_SETTING: "128"})
    plan = get_query_plan(
        silver.build_silver(read_bronze(session, small_dir)), "formatted"
    )
    shuffles = re.findall(
        r"\) Exchange\nInput .*price.*\nArguments: hashpartitioning\((.*?)\)", plan
    )
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [["symbol", "_slice"]]


def test_sliced_silver_scans_bronze_once_after_slice_planning(spark, small_dir):
    session = session_with(spark, {SLICE_ROWS_SETTING: "128"})
    assert (
        get_query_plan(silver.build_silver(read_bronze(session, small_dir))).count(
            "FileScan"
        )
        == 1
    )


def test_hot_watchlist_is_split_across_partitions_without_aqe(spark):
    session = session_with(
        spark, {**STRESS_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    )
    watchlists = group_symbols_by_watchlist(
        frame(session, [(n, "A") for n in range(400)], schemas.WATCHLISTS)
    )
    requests_df = session.range(1200, numPartitions=8).selectExpr(
        "id request_id",
        "if(id % 3 = 0, id div 3, 0) watchlist_id",
        "now() requested_at",
        "60 refresh_seconds",
    )
    partition_sizes = (
        explode_request_symbols(requests_df, watchlists)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        not watchlists.fits
        and sum(size for _, size in partition_sizes) == 1200
        and max(size for _, size in partition_sizes) < 200
    )


def test_ingestion_parses_each_payload_once_without_shuffle(spark, small_dir):
    plan = get_query_plan(
        bronze.parse_payloads(
            bronze.filter_by_symbols(read_payloads(spark, small_dir), ["A", "B"])
        ),
        "formatted",
    )
    assert (plan.count("from_json"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        0,
        0,
    )
    assert "In(symbol, [A,B])" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(queries.gold_as_of(spark, small_dir), "formatted")
    assert (
        "LessThanOrEqual(ingestion_timestamp" in plan
        and "GreaterThanOrEqual(volume,0)" in plan
    )
    assert "source" not in re.search(r"ReadSchema: .*", plan)[0]


def test_window_and_top_n_limits_apply_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 60, Partial",
        get_query_plan(queries.price_alerts(spark, small_dir)),
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        queries.recent_bronze_quotes(spark, small_dir)
    )


def test_reading_by_date_prunes_partitions(spark, lake):
    lake.bronze.append(frame(spark, [quote("A", 0, 1), quote("A", 5000, 1)]))
    (input_file,) = lake.bronze.read([MARKET_OPEN.date()]).inputFiles()
    assert f"ingestion_date={MARKET_OPEN.date()}" in input_file


def test_streaming_indicators_are_written_without_shuffle(spark, tmp_path):
    job = Indicators(spark, str(tmp_path), until_drained=True)
    rows = [quote("A", 0, 1), quote("A", 5000, 2)]
    original_write = Table._write
    plans = []

    def spy_write(table, df, *args, **kwargs):
        if table.path == job.lake.silver.path:
            plans.append(get_query_plan(df, "formatted"))
        original_write(table, df, *args, **kwargs)

    with mock.patch.object(Table, "_write", spy_write):
        job.replay([frame(spark, [row]) for row in rows])
    assert [re.findall(r"\) Exchange\nInput .*ma_1hr", plan) for plan in plans] == [
        [],
        [],
    ]
    assert_same_rows(job.lake.silver.read(), silver.build_silver(frame(spark, rows)))


def test_time_window_averages_use_one_shuffle(spark):
    plan = get_query_plan(
        time_window_averages(
            frame(spark, [quote("A", minute, 1 + minute) for minute in range(90)])
        )
    )
    assert plan.count("- Exchange ") == 1


def test_exponential_averages_use_one_shuffle_and_one_sort(spark):
    plan = get_query_plan(
        exponential_averages(
            frame(spark, [quote("A", minute, 1 + minute) for minute in range(9)])
        )
    )
    assert (plan.count("- Exchange "), plan.count("- Sort ")) == (1, 1)
