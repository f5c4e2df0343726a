"""The command line: run a table job on a lake, start a streaming job, or answer a named query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from quoteflow import schemas
from quoteflow.catalog import discover_queries
from quoteflow.layers.bronze import Symbols
from quoteflow.plans import loading, maintenance, medallion, removal
from quoteflow.quality import cleaning
from quoteflow.rules import EARLIEST_INGESTED, LOWEST_VALUES, RETENTION
from quoteflow.session import build_session
from quoteflow.sources.lake import Lake
from quoteflow.sources.table import FILE_FORMATS, Table
from quoteflow.streaming import ingestion, refinement, summaries, watchlists

Options = argparse.Namespace

DEFAULT_QUERY = "price_alerts"
DEDUP_STRATEGIES = {"first-ingested": EARLIEST_INGESTED, "lowest-values": LOWEST_VALUES}
# Each streaming job with the schemas of the streams that it follows.
STREAMS = {
    "refresh": (ingestion.LakeRefresh, [schemas.PAYLOADS]),
    "quotes": (ingestion.QuoteFeed, [schemas.PAYLOADS]),
    "fetch-health": (ingestion.FetchHealth, [schemas.PAYLOADS]),
    "clean-quotes": (refinement.CleanQuotes, [schemas.BRONZE]),
    "indicators": (refinement.Indicators, [schemas.BRONZE]),
    "latest-movers": (refinement.LatestMovers, [schemas.BRONZE]),
    "price-bars": (summaries.PriceBars, [schemas.BRONZE]),
    "sliding-volatility": (summaries.SlidingVolatility, [schemas.BRONZE]),
    "feed-sessions": (summaries.FeedSessions, [schemas.BRONZE]),
    "watchlist-notices": (watchlists.WatchlistNotices, [schemas.BRONZE]),
    "request-updates": (watchlists.RequestUpdates, [schemas.REQUESTS, schemas.BRONZE]),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Reports go to the log."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quoteflow").setLevel(logging.INFO)
    options.run(options)


def _list(options: Options) -> None:
    """List the named queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: Options) -> None:
    """Answer a named query from a data folder; by default, which symbols need attention."""
    query = discover_queries()[options.name]
    times = [
        name
        for name, given in inspect.signature(query).parameters.items()
        if isinstance(given.default, datetime)
    ]
    if options.time and not times:
        raise SystemExit(f"The query {options.name} does not depend on a time.")
    result = query(
        _get_session(options),
        options.data,
        **dict.fromkeys(times if options.time else [], options.time),
    )
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=False)


def _refresh(options: Options) -> None:
    """Ingest, refine and publish."""
    symbols = _resolve_symbols(options)
    payloads = _build_input_table(options, options.payloads, schemas.PAYLOADS).read()
    medallion.refresh(_build_lake(options), payloads, symbols, options.run_time)


def _ingest(options: Options) -> None:
    """Append landed responses to Bronze."""
    symbols = _resolve_symbols(options)
    payloads = _build_input_table(options, options.payloads, schemas.PAYLOADS).read()
    medallion.ingest(_build_lake(options), payloads, symbols, options.run_time)


def _load(options: Options) -> None:
    """Append the batches that meet the quote schema to Bronze."""
    load = loading.merge_batches if options.skip_known else loading.append_batches
    load(
        _build_lake(options),
        _build_input_table(options, options.batches, schemas.BATCHES).read(),
        options.run_time,
    )


def _refine(options: Options) -> None:
    """Rebuild Silver from Bronze."""
    medallion.refine(_build_lake(options))


def _publish(options: Options) -> None:
    """Replace the Gold tables from Silver."""
    medallion.publish(_build_lake(options), options.run_time)


def _audit(options: Options) -> None:
    """Compare Silver with a rebuild, date by date."""
    lake = _build_lake(options)
    dates = cleaning.measure_silver_drift(
        lake.silver.read(),
        lake.bronze.read(),
        prefer=DEDUP_STRATEGIES[options.survivor],
    )
    dates.orderBy("ingestion_date").show(len(lake.bronze.parts() | lake.silver.parts()))


def _backfill(options: Options) -> None:
    """Rebuild a range of Silver's ingestion dates."""
    lake = _build_lake(options)
    prefer = DEDUP_STRATEGIES[options.survivor]
    maintenance.backfill_silver(
        lake, lake.bronze.read(), options.first, options.last, prefer=prefer
    )


def _compact(options: Options) -> None:
    """Rewrite Bronze's small files into few."""
    maintenance.compact(_build_lake(options).bronze)


def _retract(options: Options) -> None:
    """Withdraw one loader's rows of one ingestion date from all layers."""
    removal.retract_load(
        _build_lake(options), options.source, options.date, options.run_time
    )


def _expire(options: Options) -> None:
    """Archive the Bronze rows that are past the retention."""
    removal.expire_bronze(
        _build_lake(options), options.run_time, timedelta(days=options.retention_days)
    )


def _stream(options: Options) -> None:
    """Start or resume a streaming job on the files that land in its input folders."""
    kind, input_schemas = STREAMS[options.job]
    if len(options.inputs) != len(input_schemas):
        raise SystemExit(
            f"The job {options.job} follows {len(input_schemas)} input folder(s)."
        )
    settings = {"until_drained": options.until_drained}
    if options.interval is not None:
        settings["interval_seconds"] = options.interval
    needs = {field.name for field in fields(kind)}
    if "symbols" in needs:
        settings["symbols"] = _resolve_symbols(options)
    if "watchlists" in needs:
        if not options.watchlists:
            raise SystemExit(f"The job {options.job} needs --watchlists.")
        settings["watchlists"] = _resolve_symbols(options)
    inputs = [
        _build_input_table(options, path, schema)
        for path, schema in zip(options.inputs, input_schemas)
    ]
    job = kind(_get_session(options), options.folder, **settings)
    job.start(
        *(table.read_stream(options.max_files) for table in inputs)
    ).awaitTermination()


def _get_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _build_lake(options: Options) -> Lake:
    return Lake(_get_session(options), options.root, options.symbol_folders)


def _build_input_table(options: Options, path: str, schema: schemas.Schema) -> Table:
    return Table(_get_session(options), path, schema, file_format=options.input_format)


def _resolve_symbols(options: Options) -> Symbols:
    if not (options.symbols or options.watchlists):
        raise SystemExit("Choose the symbols to ingest with --symbols or --watchlists.")
    return (
        _build_input_table(options, options.watchlists, schemas.WATCHLISTS).read()
        if options.watchlists
        else options.symbols
    )


def _build_parser() -> argparse.ArgumentParser:
    lake, timed, reading, watching, kept = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--root", required=True, help="folder of the Bronze, Silver and Gold tables"
    )
    lake.add_argument(
        "--symbol-folders",
        action="store_true",
        help="Silver has a folder per date and symbol",
    )
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless it says otherwise",
    )
    reading.add_argument("--input-format", default="parquet", choices=FILE_FORMATS)
    kept.add_argument(
        "--survivor",
        choices=DEDUP_STRATEGIES,
        default="first-ingested",
        help="which copy of a quote this Silver keeps; the streaming refresh keeps the lowest values",
    )
    chosen = watching.add_mutually_exclusive_group()
    chosen.add_argument("--symbols", nargs="+", help="the symbols to watch")
    chosen.add_argument("--watchlists", help="table whose symbols are all watched")

    parser = argparse.ArgumentParser(prog="quoteflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Options], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        added.set_defaults(run=run)
        return added

    command(_list)
    query = command(_query)
    query.add_argument(
        "name",
        nargs="?",
        default=DEFAULT_QUERY,
        choices=sorted(discover_queries()),
        metavar="name",
    )
    query.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or the root of a lake",
    )
    query.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="the query's run time, cut-off or end of training",
    )
    query.add_argument("--out", help="new Parquet folder for the whole result")
    query.add_argument(
        "--rows", type=int, default=20, help="rows to print without --out"
    )

    for run in (_refresh, _ingest):
        command(run, lake, timed, reading, watching).add_argument(
            "--payloads", required=True
        )
    load = command(_load, lake, timed, reading)
    load.add_argument("--batches", required=True)
    load.add_argument("--skip-known", action="store_true", help="store no quote twice")
    command(_refine, lake)
    command(_publish, lake, timed)
    command(_audit, lake, kept)
    backfill = command(_backfill, lake, kept)
    backfill.add_argument("--first", required=True, type=date.fromisoformat)
    backfill.add_argument("--last", required=True, type=date.fromisoformat)
    command(_compact, lake)
    retract = command(_retract, lake, timed)
    retract.add_argument("--source", required=True)
    retract.add_argument("--date", required=True, type=date.fromisoformat)
    command(_expire, lake, timed).add_argument(
        "--retention-days", type=float, default=RETENTION.days
    )

    stream = command(_stream, reading, watching)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inputs",
        nargs="+",
        required=True,
        help="folder to follow; requests, then Bronze, if two",
    )
    stream.add_argument(
        "--folder", required=True, help="where the job keeps its checkpoint and tables"
    )
    stream.add_argument("--interval", type=float, help="seconds between micro-batches")
    stream.add_argument("--max-files", type=int, help="most new files per micro-batch")
    stream.add_argument(
        "--until-drained", action="store_true", help="stop when no new file is left"
    )
    return parser
