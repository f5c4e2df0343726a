"""Test that table jobs can be rerun after success or failure, and that incremental updates match a full rebuild."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.layers import gold
from quoteflow.layers.silver import build_silver
from quoteflow.operators.lookup import BROADCAST_BYTES_SETTING
from quoteflow.plans import loading, maintenance, medallion, removal
from quoteflow.plans.queries import bronze_compaction
from quoteflow.quality.cleaning import measure_silver_drift
from quoteflow.rules import LOWEST_VALUES, Frames
from quoteflow.session import cached, cached_on_disk
from quoteflow.sources.lake import Lake
from quoteflow.sources.silver_index import SilverIndex
from quoteflow.sources.table import TIMESTAMP_TYPE_SETTING, Table
from tests.comparing import assert_same_rows, to_row_tuples, run_reference_sql
from tests.failures import Stopped, stopping
from tests.markets import at, make_edge_case_bronze, body, frame, quote
from tests.opening import opened_files
from tests.reading import with_read_counter
from tests.sessions import session_with

MINUTES_PER_DAY = 24 * 60
RESPONSES = [
    ("A", at(0), body(10)),
    ("A", at(1), body(11, change=4)),
    ("B", at(0), body(5)),
    ("B", at(1), None),
]
BATCHES = [
    (1, *quote("A", 5, 7)[:5]),
    (2, *quote("A", 5, 7)[:5]),
    (2, *quote("B", 0, 8)[:5]),
]
FAILED_BATCH = [(3, *quote("C", 0, 1)[:5]), (3, "C", None, 1, at(1), None)]
# Synthetic data: a duplicated quote, plus one quote per nullable column with that column set to null.
EDGE_CASE_QUOTES = [
    *[quote("A", 0, 5)] * 2,
    *(
        quote("A", minute, 6)._replace(**{name: None})
        for minute, name in enumerate(schemas.BRONZE, 1)
    ),
]


def list_data_files(
    table: Table, partition_glob: str = "ingestion_date=*/**"
) -> set[Path]:
    return set(Path(table.path).glob(f"{partition_glob}/*.parquet"))


def test_refresh_reports_every_layer_and_quarantines_bad_payloads(spark, lake):
    payloads_df = frame(
        spark, [*RESPONSES, ("UNWATCHED", at(0), body(1))], schemas.PAYLOADS
    )
    report = medallion.refresh(lake, payloads_df, ["A", "B"], at(9))
    assert (report.ingest.appended, report.ingest.rejected, report.ingest.symbols) == (
        3,
        1,
        2,
    )
    assert report.ingest.last_quote.replace(tzinfo=None) == at(1)
    assert report.refine == medallion.RefineReport(bronze_rows=3, silver_rows=3)
    assert report.publish == medallion.PublishReport(2, 1, 1, 1)
    assert_same_rows(
        lake.rejected_payloads.read().drop("fetch_date"),
        [("B", at(1), None, "bad_json")],
    )
    assert_same_rows(
        lake.alerts.read().select("symbol", "alert_type", "alert_timestamp"),
        [("A", "SPIKE", at(9))],
    )


@pytest.mark.parametrize("stage", ["ingest", "refine", "publish"])
def test_rerun_after_failure_duplicates_only_bronze_rows(spark, lake, stage):
    payloads_df = frame(spark, RESPONSES, schemas.PAYLOADS)
    with stopping(medallion, stage, after=True), pytest.raises(Stopped):
        medallion.refresh(lake, payloads_df, ["A", "B"], at(9))
    report = medallion.refresh(lake, payloads_df, ["A", "B"], at(9))
    assert report.refine == medallion.RefineReport(bronze_rows=6, silver_rows=3)
    status_df = medallion.read_symbol_status(lake).select(
        "symbol", "silver_rows", "price", "alert_type"
    )
    assert_same_rows(status_df, [("A", 2, 11.0, "SPIKE"), ("B", 1, 5.0, None)])


def test_clock_skew_does_not_let_new_duplicate_replace_stored_quote(spark, lake):
    lake.bronze.append(frame(spark, [quote("B", 0, 6, delay=500)]))
    medallion.refresh(lake, frame(spark, RESPONSES, schemas.PAYLOADS), ["B"], at(9))
    assert lake.top_movers.read().first().price == 6


def test_future_ingestion_timestamp_does_not_affect_other_quotes(spark, lake):
    lake.bronze.append(frame(spark, [quote("B", 0, 6, delay=365 * MINUTES_PER_DAY)]))
    medallion.ingest(lake, frame(spark, RESPONSES, schemas.PAYLOADS), ["A", "B"], at(9))
    ingested_df = lake.bronze.read([at(9).date()])
    assert ingested_df.count() == 3
    assert_same_rows(
        ingested_df.where("symbol = 'A'").select("ingestion_timestamp"), [(at(9),)] * 2
    )


def test_publish_overwrites_alerts_snapshot(spark, lake):
    for row, expected_alerts in (
        (quote("A", 0, 10, change=9.0), 1),
        (quote("A", 1, 10), 0),
    ):
        lake.bronze.append(frame(spark, [row]))
        medallion.refine(lake)
        assert medallion.publish(lake).active_alerts == expected_alerts


def test_publish_rejects_partially_written_silver(lake):
    Path(lake.silver.path, "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="half written"):
        medallion.publish(lake)


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_bronze(), *EDGE_CASE_QUOTES], []], ids=["odd", "empty"]
)
def test_retry_writes_cached_rebuild_without_rereading_bronze(session, lake, rows):
    lake = replace(lake, spark=session)
    expected = to_row_tuples(build_silver(frame(session, rows)))
    bronze_df, read_counter = with_read_counter(frame(session, rows))
    rebuild = medallion.plan_silver_rebuild(bronze_df)
    with cached_on_disk(rebuild.rows):
        with stopping(Table, "_write", after=True), pytest.raises(Stopped):
            medallion.store_silver(lake, bronze_df, rebuild=rebuild)
        report = medallion.store_silver(lake, bronze_df, rebuild=rebuild)
    assert read_counter.value == 2 * len(rows)
    assert not rebuild.rows.storageLevel.useDisk
    assert report == medallion.RefineReport(len(rows), len(expected))
    assert_same_rows(lake.silver.read(), expected)


def test_failed_batch_is_reported_and_skipped_entirely(spark, lake, caplog):
    loading.append_batches(lake, frame(spark, BATCHES + FAILED_BATCH, schemas.BATCHES))
    assert "Skipping 1 batches" in caplog.text
    assert_same_rows(lake.failed_batches.read(), [(3, 2, 1, "price")])
    assert_same_rows(
        lake.bronze.read().select(*schemas.QUOTES), [row[1:] for row in BATCHES]
    )


def test_repeated_batch_merge_inserts_no_rows(spark, lake):
    for minute in (10, 20):
        loading.merge_batches(
            lake, frame(spark, BATCHES + FAILED_BATCH, schemas.BATCHES), at(minute)
        )
        assert_same_rows(
            lake.bronze.read().select("symbol", "ingestion_timestamp"),
            [("A", at(10)), ("B", at(10))],
        )


def test_repeated_upsert_leaves_quotes_unchanged(spark, lake):
    loading.rebuild_last_quotes(
        lake, frame(spark, [quote("A", 0, 1), quote("B", 0, 2)])
    )
    for action in ("updated", "kept"):
        loading.upsert_last_quotes(
            lake, frame(spark, BATCHES + FAILED_BATCH, schemas.BATCHES)
        )
        stored_df = lake.last_quotes.read().select("symbol", "price", "action")
        assert_same_rows(stored_df, [("A", 7.0, action), ("B", 2.0, "kept")])


def test_out_of_order_and_retried_merges_match_full_rebuild(session, lake):
    lake = replace(lake, spark=session)
    rows = make_edge_case_bronze()
    first_df, second_df, third_df = (
        frame(session, batch) for batch in (rows[:-600], rows[-600:-12], rows[-12:])
    )
    maintenance.merge_into_silver(lake, first_df)
    for injected_failure in (
        stopping(Table, "_apply"),
        stopping(Table, "_apply", on=lake.silver),
    ):
        with injected_failure, pytest.raises(Stopped):
            maintenance.merge_into_silver(lake, second_df)
    maintenance.merge_into_silver(lake, second_df)
    assert maintenance.merge_into_silver(lake, second_df).isEmpty()
    maintenance.merge_into_silver(lake, third_df)
    assert_same_rows(lake.silver.read(), build_silver(frame(session, rows)))


@pytest.mark.parametrize("symbol_folders", [False, True])
def test_merge_clears_partition_of_superseded_row_and_preserves_other_files(
    spark, lake, symbol_folders
):
    lake = replace(lake, symbol_folders=symbol_folders)
    unaffected_quote = quote("A", -MINUTES_PER_DAY, 4)
    preferred_quote = quote("A", 0, 6)
    medallion.store_silver(
        lake,
        frame(spark, [unaffected_quote, quote("A", 0, 5, delay=3 * MINUTES_PER_DAY)]),
    )
    files_before = list_data_files(lake.silver)
    maintenance.merge_into_silver(lake, frame(spark, [preferred_quote]))
    assert_same_rows(
        lake.silver.read(),
        build_silver(frame(spark, [unaffected_quote, preferred_quote])),
    )
    assert len(files_before & list_data_files(lake.silver)) == 1


def test_merge_cost_for_new_quote_is_independent_of_history_length(spark, tmp_path):
    def count_rows_scanned(days: int) -> int:
        lake = Lake(spark, str(tmp_path / str(days)))
        rows = [
            quote("A", day * MINUTES_PER_DAY + n, 1 + n % 7)
            for day in range(1 - days, 1)
            for n in range(100)
        ]
        rows += [
            quote("SPARSE", -days * MINUTES_PER_DAY, 1),
            quote("A", 100, 8),
            quote("A", 101, 9),
        ]
        medallion.store_silver(lake, frame(spark, rows[:-2]))
        maintenance.merge_into_silver(lake, frame(spark, rows[-2:-1]))
        row_counts = {
            file: pq.read_metadata(file).num_rows
            for file in list_data_files(lake.silver, "**")
        }
        files_before = list_data_files(lake.silver)

        with opened_files() as opened, stopping(Table, "append"), pytest.raises(
            Stopped
        ):
            maintenance.merge_into_silver(lake, frame(spark, rows[-1:]))
        assert {file.parent.name for file in opened & files_before} == {
            f"ingestion_date={at(0).date()}"
        }
        maintenance.merge_into_silver(lake, frame(spark, rows[-1:]))
        assert files_before < list_data_files(lake.silver)
        assert_same_rows(lake.silver.read(), build_silver(frame(spark, rows)))
        return sum(row_counts.get(file, 0) for file in opened)

    assert count_rows_scanned(10) == count_rows_scanned(40) < 120


def test_merge_reads_input_once_and_preserves_caller_cache(spark, lake):
    stored_rows = [quote("A", 2.5, 4)]
    incoming_rows = [
        row for row in EDGE_CASE_QUOTES if row.timestamp and row.ingestion_date
    ]
    medallion.store_silver(lake, frame(spark, stored_rows))
    incoming_df, read_counter = with_read_counter(frame(spark, incoming_rows))
    maintenance.merge_into_silver(lake, incoming_df)
    assert_same_rows(
        lake.silver.read(), build_silver(frame(spark, [*stored_rows, *incoming_rows]))
    )
    assert read_counter.value == len(incoming_rows)
    assert not incoming_df.storageLevel.useDisk
    with cached(frame(spark, [])) as empty_df:
        assert maintenance.merge_into_silver(lake, empty_df).isEmpty()
        assert empty_df.storageLevel.useMemory


def test_merge_needs_only_last_window_frame_of_previous_batch(spark, lake):
    rows = [quote("A", minute, 1 + minute % 7) for minute in range(391)]
    for batch in (rows[:30], rows[30:390]):
        maintenance.merge_into_silver(lake, frame(spark, batch))
    assert (
        SilverIndex(lake.silver).rows_around(frame(spark, rows[390:]), 59).count() == 60
    )


def test_index_excludes_superseded_and_uncommitted_rows(spark, lake):
    history = [quote("A", minute, 1 + minute % 7) for minute in range(30)]
    superseded_rows, preferred_rows = (
        [quote("A", minute, 9, delay=delay) for minute in range(30, 70)]
        for delay in (MINUTES_PER_DAY, 0)
    )
    medallion.store_silver(lake, frame(spark, history + superseded_rows))
    with stopping(Table, "append", on=lake.silver), pytest.raises(Stopped):
        maintenance.merge_into_silver(
            lake, frame(spark, [quote("A", minute, 3) for minute in range(90, 150)])
        )
    maintenance.merge_into_silver(lake, frame(spark, preferred_rows))
    assert (
        SilverIndex(lake.silver)
        .rows_around(frame(spark, [quote("A", 200, 2)]), 59)
        .count()
        == 70
    )


def test_silver_supports_timestamp_data_skipping_with_default_spark_config(spark, lake):
    session = spark.newSession()
    session.conf.unset(TIMESTAMP_TYPE_SETTING)
    lake = replace(lake, spark=session)
    late_quote = quote("B", -MINUTES_PER_DAY - 1, 2)
    rows = [
        quote("B", -MINUTES_PER_DAY, 1),
        *(row for row in EDGE_CASE_QUOTES if row.timestamp and row.ingestion_date),
    ]
    medallion.store_silver(lake, frame(session, rows))
    maintenance.merge_into_silver(lake, frame(session, [late_quote]))
    for file in list_data_files(lake.silver):
        columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
        timestamp_columns = [
            column
            for column in columns
            if column["path_in_schema"].endswith("timestamp")
        ]
        assert [
            (column["physical_type"], column["statistics"]["has_min_max"])
            for column in timestamp_columns
        ] == [("INT64", True)] * 2
    assert session.conf.get(TIMESTAMP_TYPE_SETTING, None) is None
    assert_same_rows(
        lake.silver.read(), build_silver(frame(session, [*rows, late_quote]))
    )


@pytest.mark.parametrize(
    "broadcast_bytes", ["1000000", "300"], ids=["keys_fit", "keys_do_not_fit"]
)
def test_merge_does_not_shuffle_unchanged_hours(spark, lake, broadcast_bytes):
    session = session_with(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes})
    lake, late_quote = replace(lake, spark=session), quote("A", 100.5, 9)
    rows = [
        quote(symbol, minute, 1 + minute % 7)
        for symbol in "AB"
        for minute in range(390)
    ]
    medallion.store_silver(lake, frame(session, rows))
    original_write, shuffled_keys = Table._write, []

    def spy_write(table, df, *args, **kwargs):
        if table.path.startswith(f"{lake.silver.path}.staged"):
            # input_file_name() is empty for rows that have been shuffled.
            row_sources = to_row_tuples(
                df.select("symbol", "timestamp", F.input_file_name())
            )
            shuffled_keys.extend(
                (symbol, time) for symbol, time, file in row_sources if not file
            )
        original_write(table, df, *args, **kwargs)

    with mock.patch.object(Table, "_write", spy_write):
        maintenance.merge_into_silver(lake, frame(session, [late_quote]))
    assert shuffled_keys and all(
        symbol == "A" and at(90) <= time < at(210) for symbol, time in shuffled_keys
    )
    assert_same_rows(
        lake.silver.read(), build_silver(frame(session, [*rows, late_quote]))
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(lake.silver)
    } == {"ZSTD"}


def test_merge_finds_old_history_written_by_backfill(spark, lake):
    rows = [quote("A", day * MINUTES_PER_DAY, 1 + day) for day in range(30)] + [
        quote("RARE", 0, 1),
        quote("RARE", 29 * MINUTES_PER_DAY, 3),
    ]
    medallion.store_silver(lake, frame(spark, rows[1:29]))
    maintenance.merge_into_silver(lake, frame(spark, rows[29:30]))
    maintenance.backfill_silver(
        lake, frame(spark, rows[:-1]), at(0).date(), at(29 * MINUTES_PER_DAY).date()
    )
    maintenance.merge_into_silver(lake, frame(spark, rows[-1:]))
    assert_same_rows(lake.silver.read(), build_silver(frame(spark, rows)))


def test_audit_and_backfill_respect_lowest_values_deduplication_rule(spark, lake):
    bronze_df = frame(
        spark, [quote("A", 0, 9), quote("A", 0, 5, delay=2), quote("A", 1, 7)]
    )
    day = at(0).date()
    rules = {"frames": Frames(1, 1, 2), "prefer": LOWEST_VALUES}
    medallion.store_silver(lake, bronze_df, **rules)
    assert_same_rows(
        measure_silver_drift(lake.silver.read(), bronze_df, **rules),
        [(day, 2, 0, 0, 0)],
    )
    assert_same_rows(
        maintenance.backfill_silver(lake, bronze_df, day, day, **rules).select("price"),
        [(5.0,), (7.0,)],
    )


def test_retried_retraction_matches_full_rebuild_in_all_layers(spark, lake):
    rows, day = make_edge_case_bronze(), at(0).date()
    remaining_df = frame(
        spark,
        [row for row in rows if (row.source, row.ingestion_date) != ("feed", day)],
    )
    lake.bronze.append(frame(spark, rows))
    medallion.refine(lake)
    medallion.publish(lake)
    with stopping(medallion, "publish"), pytest.raises(Stopped):
        removal.retract_load(lake, "feed", day)
    for _ in range(2):
        assert removal.retract_load(lake, "feed", day).isEmpty()
        assert_same_rows(lake.bronze.read(), remaining_df)
    assert_same_rows(lake.silver.read(), build_silver(remaining_df))
    assert_same_rows(
        lake.top_movers.read(),
        gold.movers(gold.get_latest_from_silver(build_silver(remaining_df))),
    )


def test_retraction_deletes_replaces_and_updates_rows(spark, lake):
    retained_rows = [
        quote("A", 0, 1),
        quote("A", 1, 3, delay=MINUTES_PER_DAY),
        quote("A", 3, 5),
        quote("A", 4, 6),
    ]
    lake.bronze.append(
        frame(
            spark,
            [
                *retained_rows,
                *(quote("A", minute, 99)._replace(source="bad") for minute in (1, 2)),
            ],
        )
    )
    medallion.refine(lake, Frames(1, 1, 2))
    changes_df = removal.retract_load(lake, "bad", at(0).date(), frames=Frames(1, 1, 2))
    expected = [
        (at(1), "replace", 2.0),
        (at(2), "delete", None),
        (at(3), "update", 4.0),
    ]
    assert_same_rows(changes_df.select("timestamp", "action", "ma_1hr"), expected)


def test_expiry_archives_exactly_once_across_retries_when_duplicates_expire_separately(
    spark, lake
):
    rows = [
        *[quote("A", 0, 1)] * 3,
        quote("A", 1, 0),
        quote("SILENT", 0, 2),
        *[quote("A", MINUTES_PER_DAY, 3, delay=0)] * 2,
    ]
    lake.bronze.append(frame(spark, rows))

    def expire(minute: float) -> None:
        removal.expire_bronze(
            lake, at(30 * MINUTES_PER_DAY + minute), frames=Frames(1, 1, 1)
        )

    with stopping(Table, "rewrite"), pytest.raises(Stopped):
        expire(MINUTES_PER_DAY)
    for minute, retained_rows in (
        (MINUTES_PER_DAY, [rows[0], *rows[4:]]),
        (MINUTES_PER_DAY + 1, rows[4:6]),
        (MINUTES_PER_DAY + 1, rows[4:6]),
    ):
        expire(minute)
        assert_same_rows(lake.bronze.read(), retained_rows)
        assert_same_rows(
            lake.bronze.read().union(lake.bronze_archive.read().drop("is_repeat")), rows
        )


def test_backfill_repairs_only_requested_dates(spark, lake):
    bronze_df = frame(spark, make_edge_case_bronze())
    start_date = date(2024, 3, 6)
    end_date = date(2024, 3, 7)
    in_range = F.col("ingestion_date").between(start_date, end_date)
    corrupted_df = build_silver(bronze_df).withColumn("ma_1hr", F.lit(-1.0))
    lake.silver.overwrite(corrupted_df)
    for _ in range(2):
        assert_same_rows(
            maintenance.backfill_silver(lake, bronze_df, start_date, end_date),
            build_silver(bronze_df).where(in_range),
        )
        assert_same_rows(
            lake.silver.read().where(~in_range), corrupted_df.where(~in_range)
        )


def test_audit_detects_mismatched_missing_and_extra_rows_but_ignores_rounding_error(
    spark,
):
    rows = [
        quote("A", 0, 1),
        quote("A", 1, math.nan),
        quote("B", 0, 2),
        quote("C", 0, 3),
    ]
    error = F.when(F.col("symbol") == "B", 1e-3).otherwise(1e-13)
    stored_df = build_silver(
        frame(spark, [*rows[:3], quote("D", MINUTES_PER_DAY, 4)])
    ).withColumn("ma_1hr", F.col("ma_1hr") + error)
    drift_df = measure_silver_drift(stored_df, frame(spark, rows))
    assert_same_rows(
        drift_df, [(at(0).date(), 2, 1, 1, 0), (at(MINUTES_PER_DAY).date(), 0, 0, 0, 1)]
    )


def test_interrupted_compaction_recovers_without_data_loss(spark, lake):
    rows = make_edge_case_bronze()
    for offset in range(3):
        lake.bronze.append(frame(spark, rows[offset::3]))
    with stopping(Table, "_apply"), pytest.raises(Stopped):
        maintenance.compact(lake.bronze)
    assert_same_rows(lake.bronze.read(), rows)
    assert maintenance.compact(lake.bronze) == []
    assert_same_rows(lake.bronze.read(), rows)
    assert len(list_data_files(lake.bronze)) == len(
        {row.ingestion_date for row in rows}
    )


def test_compaction_uses_one_task_per_file_without_sorting(spark, lake):
    rows = [quote("A", day * MINUTES_PER_DAY, 1) for day in range(14)]
    for _ in range(2):
        lake.bronze.append(frame(spark, rows))
    original_write = Table._write
    open_file_limits = []
    task_counts = []

    def spy_write(table, df, *args, **kwargs):
        open_file_limits.append(int(spark.conf.get(maintenance.OPEN_FILES_SETTING)))
        task_counts.append(df.select(F.spark_partition_id()).distinct().count())
        original_write(table, df, *args, **kwargs)

    with mock.patch.object(Table, "_write", spy_write):
        maintenance.compact(lake.bronze)
    assert (
        task_counts[0]
        == len(list_data_files(lake.bronze))
        == 14
        < min(open_file_limits)
    )
    assert spark.conf.get(maintenance.OPEN_FILES_SETTING, None) is None
    assert_same_rows(lake.bronze.read(), rows * 2)


def test_compaction_query_preserves_daily_aggregates(spark, awkward_dir):
    daily_stats = to_row_tuples(bronze_compaction(spark, awkward_dir))
    assert_same_rows(
        [row[:-2] for row in daily_stats],
        run_reference_sql("bronze_by_date", awkward_dir),
    )
    assert all(
        files_after == 1 <= files_before
        for *_, files_before, files_after in daily_stats
    )
    assert any(files_before > 1 for *_, files_before, _ in daily_stats)
