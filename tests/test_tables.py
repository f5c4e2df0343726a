"""Tests that stored tables preserve rows and types, including after interrupted writes."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.sources.table import LISTING_TASKS_SETTING, Table
from tests.comparing import assert_same_rows
from tests.failures import Stopped, stopping
from tests.markets import EDGE_CASE_SYMBOLS, frame, quote

MINUTES_PER_DAY = 24 * 60
ROWS = [
    quote(symbol, day * MINUTES_PER_DAY, 1 + day) for symbol in "AB" for day in range(3)
]
DAYS = sorted({row.ingestion_date for row in ROWS})


@pytest.fixture(params=[None, "symbol"], ids=["by_day", "by_day_and_symbol"])
def table(request, spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "table"), schemas.BRONZE, "ingestion_date", request.param
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_symbols_types_and_column_order(spark, table, file_format):
    table = replace(table, file_format=file_format)
    rows = [
        quote(symbol, 0, 1)
        for symbol in [
            *EDGE_CASE_SYMBOLS,
            "..",
            "~",
            "__HIVE_DEFAULT_PARTITION__",
            "a._COPYING_",
        ]
    ]
    assert table.overwrite(frame(spark, rows)) == len(rows)
    assert table.read().dtypes == list(schemas.BRONZE.items())
    assert_same_rows(table.read(), rows)


def test_empty_overwrite_leaves_table_readable(spark, table):
    assert table.read_or_empty().isEmpty()
    table.append(frame(spark, ROWS))
    assert table.overwrite(frame(spark, [])) == 0
    assert table.read().isEmpty()


def test_failed_overwrite_preserves_existing_rows(spark, table, caplog):
    table.append(frame(spark, ROWS))
    failing_df = frame(spark, ROWS).withColumn("price", 1 / (F.col("price") - 3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df, spread=False)
    assert "keeps its old rows" in caplog.text and table.is_complete()
    assert_same_rows(table.read(), ROWS)
    table.overwrite(frame(spark, ROWS[:1]))
    assert_same_rows(table.read(), ROWS[:1])


def test_overwrite_interrupted_after_staging_exposes_only_new_rows(spark, table):
    table.append(frame(spark, ROWS))
    with stopping(Table, "_apply"), pytest.raises(Stopped):
        table.overwrite(frame(spark, ROWS[:1]))
    assert_same_rows(table.read(), ROWS[:1])
    table.append(frame(spark, ROWS[1:2]))
    assert_same_rows(table.read(), ROWS[:2])


def test_file_listing_does_not_read_file_contents(spark, table):
    table.append(frame(spark, ROWS[:1]))
    (data_file,) = Path(table.path).rglob("*.parquet")
    # Corrupt the file so that any attempt to parse it fails.
    data_file.write_bytes(b"no rows")
    assert_same_rows(table.files().drop("file_path"), [(DAYS[0], 7)])


def test_rejects_formats_with_transaction_log(table):
    with pytest.raises(ValueError, match="plain files"):
        replace(table, file_format="delta")


def test_rewrite_fully_replaces_only_target_partitions(spark, table):
    table.append(frame(spark, ROWS))
    table.rewrite(frame(spark, [quote("C", 0, 9)]), DAYS[:2])
    assert_same_rows(
        table.read(),
        [
            quote("C", 0, 9),
            quote("A", 2 * MINUTES_PER_DAY, 3),
            quote("B", 2 * MINUTES_PER_DAY, 3),
        ],
    )
    assert not any(Path(f"{table.path}.staged").iterdir())


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    table.append(frame(spark, ROWS))
    with pytest.raises(ValueError, match="outside"):
        table.rewrite(frame(spark, [quote("C", MINUTES_PER_DAY, 9)]), DAYS[:1])
    assert_same_rows(table.read(), ROWS)


def test_interrupted_partition_swap_loses_no_data(spark, table):
    table.append(frame(spark, ROWS))
    with stopping(Table, "_apply"), pytest.raises(Stopped):
        table.upsert(frame(spark, [quote("A", 0, 9)]), schemas.QUOTE_KEY)
    shutil.rmtree(f"{table.path}/ingestion_date={DAYS[0]}")

    expected = [quote("A", 0, 9), *ROWS[1:]]
    assert_same_rows(table.read(), expected)
    for new_row in (quote("C", 0, 1), quote("D", 0, 1)):
        table.append(frame(spark, [new_row]))
        expected.append(new_row)
    assert_same_rows(table.read(), expected)


def test_append_does_not_commit_temporary_files_from_killed_job(spark, table):
    table.append(frame(spark, ROWS[:1]))
    partition_dir = f"ingestion_date={DAYS[0]}"
    shutil.copytree(
        f"{table.path}/{partition_dir}",
        f"{table.path}/_temporary/0/task_1_0001_m_000000/ingestion_date={DAYS[2]}",
    )
    table.append(frame(spark, ROWS[1:2]))
    assert_same_rows(table.read(), ROWS[:2])


def test_changing_partition_layout_requires_overwrite(spark, table):
    table.append(frame(spark, ROWS))
    other_layout_table = replace(
        table, subfolder_column=None if table.subfolder_column else "symbol"
    )
    with pytest.raises(ValueError, match="another layout"):
        other_layout_table.append(frame(spark, ROWS))
    other_layout_table.overwrite(frame(spark, ROWS))
    assert_same_rows(other_layout_table.read(), ROWS)


def test_partition_discovery_uses_default_parallelism_when_not_configured(
    spark, tmp_path
):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.unset(LISTING_TASKS_SETTING)
    table = Table(
        session, str(tmp_path / "table"), schemas.BRONZE, "ingestion_date", "symbol"
    )
    rows = [quote(f"S{i}", 0, 1) for i in range(40)]
    table.overwrite(frame(session, rows))

    sc.setLocalProperty("spark.jobGroup.id", "listing")
    stored_df = table.read()
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(stored_df, rows)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert [tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids] == [
        sc.defaultParallelism
    ]
    assert session.conf.get(LISTING_TASKS_SETTING, None) is None
