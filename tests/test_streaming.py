"""Test that streaming jobs match their batch results regardless of arrival order or point of failure."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.times import as_utc
from quoteflow.operators.lookup import BROADCAST_BYTES_SETTING, lookup_join
from quoteflow.rules import Frames, Thresholds
from quoteflow.sources.inputs import (
    read_bronze,
    read_payloads,
    read_requests,
    read_watchlists,
)
from quoteflow.sources.replay import split_into_micro_batches
from quoteflow.sources.table import Table
from quoteflow.streaming.ingestion import FetchHealth, LakeRefresh, QuoteFeed
from quoteflow.streaming.queries import stream_clean_quotes
from quoteflow.streaming.refinement import CleanQuotes, Indicators, LatestMovers
from quoteflow.streaming.summaries import FeedSessions, PriceBars, SlidingVolatility
from quoteflow.streaming.watchlists import RequestUpdates, WatchlistNotices
from tests.comparing import assert_same_rows, to_row_tuples, run_reference_sql
from tests.failures import stopping
from tests.markets import MARKET_OPEN, at, body, frame, quote
from tests.opening import opened_files
from tests.sessions import session_with

# Maps each reference SQL name to (job class, input readers, keyword argument for the watchlists or None).
JOBS = {
    "micro_batch_refresh": (LakeRefresh, [read_payloads], "symbols"),
    "stream_indicators": (Indicators, [read_bronze], None),
    "stream_request_updates": (
        RequestUpdates,
        [read_requests, read_bronze],
        "watchlists",
    ),
    "stream_price_bars": (PriceBars, [read_bronze], None),
    "stream_sliding_volatility": (SlidingVolatility, [read_bronze], None),
    "stream_feed_sessions": (FeedSessions, [read_bronze], None),
    "stream_watchlist_notices": (WatchlistNotices, [read_bronze], "watchlists"),
    "stream_fetch_health": (FetchHealth, [read_payloads], None),
    "stream_latest_movers": (LatestMovers, [read_bronze], None),
    "stream_quotes": (QuoteFeed, [read_payloads], "symbols"),
}


def shuffled_and_replayed(
    spark, data_dir: str, folder: Path, kind, readers, watching
) -> pa.Table:
    """Run a job on out-of-order input, deleting the second micro-batch's commit so that it is reprocessed."""
    spark = spark.newSession()
    job_kwargs = {watching: read_watchlists(spark, data_dir)} if watching else {}
    job = kind(spark, str(folder), until_drained=True, **job_kwargs)
    source_batches = [
        read(spark, data_dir).randomSplit([1.0, 1.0, 1.0], seed=1) for read in readers
    ]
    job.replay(*(batches[:2] for batches in source_batches))
    for name in ("1", ".1.crc"):
        (folder / "checkpoint" / "commits" / name).unlink()
    return job.replay(*(batches[2:] for batches in source_batches)).toArrow()


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory) -> dict[str, Future]:
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                shuffled_and_replayed,
                spark,
                awkward_dir,
                tmp_path_factory.mktemp(name),
                *job_spec,
            )
            for name, job_spec in JOBS.items()
        }


def test_clean_quotes_keeps_one_valid_row_per_key(spark, awkward_dir, tmp_path):
    valid_rows = {
        repr(row[:5])
        for row in to_row_tuples(run_reference_sql("valid_quotes", awkward_dir))
    }
    in_order_result = stream_clean_quotes(spark, awkward_dir).toArrow()
    for result in (
        in_order_result,
        shuffled_and_replayed(
            spark, awkward_dir, tmp_path, CleanQuotes, [read_bronze], None
        ),
    ):
        assert_same_rows(
            result.select(schemas.QUOTE_KEY),
            run_reference_sql("dedup_quotes", awkward_dir).select(schemas.QUOTE_KEY),
        )
        assert set(map(repr, to_row_tuples(result))) <= valid_rows


@pytest.mark.parametrize("step", ["rewrite", "_apply"])
def test_late_quote_merges_sessions_exactly_once_after_batch_failure(
    spark, tmp_path, step
):
    job = FeedSessions(spark, str(tmp_path), until_drained=True)
    assert (
        job.replay([frame(spark, [quote("A", 0, 1), quote("A", 60, 1)])]).count() == 2
    )
    late_df = frame(spark, [quote("A", 30, 1)])
    with stopping(Table, step), pytest.raises(StreamingQueryException, match="Stopped"):
        job.replay([late_df])
    assert_same_rows(job.replay([late_df]), [("A", at(0), at(60), 3)])


@pytest.mark.parametrize(
    "kind",
    [
        PriceBars,
        SlidingVolatility,
        FeedSessions,
        CleanQuotes,
        WatchlistNotices,
        RequestUpdates,
    ],
)
def test_micro_batch_does_not_read_or_rewrite_earlier_hour_partitions(
    spark, tmp_path, kind
):
    watchlists_df = frame(spark, [(0, "A")], schemas.WATCHLISTS)
    job_kwargs = (
        {"watchlists": watchlists_df}
        if kind in (WatchlistNotices, RequestUpdates)
        else {}
    )
    job = kind(spark, str(tmp_path), until_drained=True, **job_kwargs)

    def run_micro_batch(minute: int, change: float) -> None:
        request_batches = [
            frame(spark, [(minute, 0, at(minute), None)], schemas.REQUESTS)
        ]
        job.replay(
            *[request_batches] * (kind is RequestUpdates),
            [frame(spark, [quote("A", minute, 1, change=change)])],
        )

    run_micro_batch(0, 4.0)
    earlier_files = set(
        tmp_path.glob(
            f"*/hour={int(as_utc(MARKET_OPEN).timestamp()) // 3600}/*.parquet"
        )
    )
    with opened_files() as opened, mock.patch.object(kind, "result"):
        run_micro_batch(180, -4.0)
    assert (
        earlier_files
        and opened.isdisjoint(earlier_files)
        and all(file.exists() for file in earlier_files)
    )
    assert job.result().count() == (8 if kind is SlidingVolatility else 2)


def test_constant_prices_across_partitions_have_exactly_zero_volatility(
    spark, tmp_path
):
    row_id = F.col("id")
    quotes_df = spark.range(3000, numPartitions=7).select(
        (row_id % 50).cast("string").alias("symbol"),
        F.timestamp_seconds(row_id).alias("timestamp"),
        (0.1 + row_id % 50 * 1.37).alias("price"),
    )
    windows_df = SlidingVolatility(spark, str(tmp_path)).summarise(quotes_df)
    assert to_row_tuples(windows_df.select("squared_deviations").distinct()) == [(0.0,)]


def test_refresh_includes_existing_bronze_history(spark, tmp_path):
    job = LakeRefresh(spark, str(tmp_path), until_drained=True, symbols=["A"])
    job.lake.bronze.append(
        frame(spark, [quote("A", 0, 10), quote("SILENT", 0, 3, change=-4.0)])
    )
    responses = [
        ("A", at(1), body(10)),
        ("A", at(2), None),
        ("A", at(3), body(10, change=4)),
    ]
    status_df = job.replay(
        [frame(spark, [response], schemas.PAYLOADS) for response in responses]
    )
    assert_same_rows(
        status_df.select("symbol", "silver_rows", "alert_type"),
        [("A", 3, "SPIKE"), ("SILENT", 1, "DROP")],
    )


def test_refresh_uses_configured_frames_and_thresholds(spark, tmp_path):
    rules = {
        "frames": Frames(1, 2, 2),
        "thresholds": Thresholds(alert_volatility=99, trusted_volatility=1),
    }
    job = LakeRefresh(spark, str(tmp_path), until_drained=True, symbols=["A"], **rules)
    responses = [("A", at(minute), body(10 + 2 * minute)) for minute in range(3)]
    job.replay(
        [
            frame(spark, batch, schemas.PAYLOADS)
            for batch in (responses[:2], responses[2:])
        ]
    )
    metrics_df = job.lake.silver.read().select("ma_1hr", "data_quality_score")
    assert_same_rows(metrics_df, [(10.0, 80), (11.0, 80), (13.0, 80)])
    assert job.lake.alerts.read().isEmpty()


def test_running_job_processes_new_files_on_trigger_interval(spark, tmp_path):
    landing = Table(spark, str(tmp_path / "landing"), schemas.PAYLOADS)
    landing.append(frame(spark, [("A", at(0), body(1))], schemas.PAYLOADS))
    job = QuoteFeed(spark, str(tmp_path / "job"), interval_seconds=0.2, symbols=["A"])
    query = job.start(landing.read_stream())
    try:
        landing.append(
            frame(
                spark, [("A", at(1), body(2)), ("B", at(1), body(3))], schemas.PAYLOADS
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().select("price"), [(1.0,), (2.0,)])


def test_job_streams_from_partitioned_bronze_table(spark, lake, tmp_path):
    job = LatestMovers(spark, str(tmp_path / "job"), until_drained=True)
    for row in (quote("A", 5, 2, change=2.5), quote("A", 0, 1, delay=5000)):
        lake.bronze.append(frame(spark, [row]))
        job.start(lake.bronze.read_stream()).awaitTermination()
        assert_same_rows(
            job.result().select("price", "movement_type"), [(2.0, "Strong Gainer")]
        )


def test_default_trigger_intervals(spark):
    assert QuoteFeed(spark, "folder", symbols=[]).interval_seconds == 5
    assert LakeRefresh(spark, "folder", symbols=[]).interval_seconds == 60


@pytest.mark.parametrize(("size", "count"), [(0, 3), (1, 3), (100, 1), (100, 4)])
def test_micro_batches_contain_every_row_exactly_once(spark, size, count):
    batches = split_into_micro_batches(spark.range(size), F.col("id") % 7, count)
    assert len(batches) == count
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(
        range(size)
    )


@pytest.mark.parametrize("how", ["left_semi", "left"])
def test_stream_static_join_splits_hot_key_above_broadcast_threshold(
    spark, tmp_path, how
):
    shuffle_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
    }
    session = session_with(spark, {BROADCAST_BYTES_SETTING: "1", **shuffle_settings})
    df = session.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    )
    lookup_df = session.range(50).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    landing = Table(session, str(tmp_path / "landing"), dict(df.dtypes))
    landing.append(df)

    joined_df = lookup_join(landing.read_stream(), lookup_df, ["key"], how).withColumn(
        "task", F.spark_partition_id()
    )
    writer = joined_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "joined")).awaitTermination()

    result_df = session.read.parquet(str(tmp_path / "joined"))
    assert sorted(result_df.drop("task").collect()) == sorted(
        df.join(lookup_df, "key", how).collect()
    )
    assert (
        result_df.where(F.col("key") == 0)
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )
