"""Tests for running each job type through the CLI."""

from __future__ import annotations

import json

import pytest

from quoteflow.catalog import discover_queries
from quoteflow.cli import main
from tests.comparing import assert_same_rows, run_reference_sql
from tests.markets import body


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_defaults_to_price_alerts(spark, small_dir, tmp_path):
    main(["query", "--data", small_dir, "--out", str(tmp_path / "out")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_sql("price_alerts", small_dir),
    )


def test_stages_run_individually_on_json_payloads_for_selected_symbols(
    lake, tmp_path, capsys
):
    # The prices are synthetic test data.
    payloads = [
        {"symbol": symbol, "fetched_at": "2024-03-04T15:00:00Z", "body": body(9)}
        for symbol in ("AMD", "OTHER")
    ]
    payloads_path = tmp_path / "landed.json"
    payloads_path.write_text("\n".join(map(json.dumps, payloads)))
    ingest = [
        "ingest",
        "--payloads",
        str(payloads_path),
        "--input-format",
        "json",
        "--run-time",
        "2024-03-05T00:00",
    ]
    ingest += ["--symbols", "AMD"]
    backfill = [
        "backfill",
        "--first",
        "2024-03-05",
        "--last",
        "2024-03-05",
        "--survivor",
        "lowest-values",
    ]
    expire = ["expire", "--run-time", "2024-03-06T00:00", "--retention-days", "1"]
    for command in (
        ingest,
        ingest,
        ["compact"],
        ["refine"],
        ["audit"],
        backfill,
        expire,
        ["publish"],
    ):
        main([*command, "--root", lake.root])
    assert (lake.bronze.read().count(), lake.bronze.files().count()) == (2, 1)
    assert_same_rows(lake.top_movers.read().select("symbol", "price"), [("AMD", 9.0)])

    for as_of, is_ingested in (("2024-03-04T23:59", False), ("2024-03-05T00:00", True)):
        main(["query", "bronze_as_of", "--data", lake.root, "--time", as_of])
        assert ("AMD" in capsys.readouterr().out) == is_ingested


def test_stream_until_drained_processes_all_available_input(spark, small_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    spark.read.parquet(f"{small_dir}/quote_payloads.parquet").write.parquet(landing_dir)
    watchlist_args = ["--watchlists", f"{small_dir}/watchlists.parquet"]
    main(
        [
            "stream",
            "quotes",
            "--inputs",
            landing_dir,
            "--folder",
            job_dir,
            "--until-drained",
            *watchlist_args,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/quotes"),
        run_reference_sql("stream_quotes", small_dir),
    )


def test_watchlist_notices_stream_requires_watchlists():
    with pytest.raises(SystemExit, match="needs --watchlists"):
        main(["stream", "watchlist-notices", "--inputs", "bronze", "--folder", "job"])


@pytest.mark.parametrize(
    "command", ["ingest", "refresh", "stream quotes", "stream refresh"]
)
def test_ingestion_requires_symbols_or_watchlists(command):
    path_args = (
        "--inputs landing --folder job"
        if "stream" in command
        else "--payloads landing --root lake"
    )
    with pytest.raises(SystemExit, match="--symbols or --watchlists"):
        main(f"{command} {path_args}".split())
