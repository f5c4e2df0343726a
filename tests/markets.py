"""Small synthetic test inputs. All symbols, prices and responses are made up; invalid values are intentional."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quoteflow import schemas

MARKET_OPEN = datetime(2024, 3, 4, 14, 30)
INPUT_SCHEMAS = {
    "bronze_quotes": schemas.BRONZE,
    "quote_payloads": schemas.PAYLOADS,
    "quote_batches": schemas.BATCHES,
    "watchlists": schemas.WATCHLISTS,
    "board_requests": schemas.REQUESTS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
EDGE_CASE_SYMBOLS = [
    "0700",
    "700",
    "a/b",
    "A/B",
    " padded ",
    "ＷＩＤＥ",
    "😀",
    "x=1%41",
    "tilde~",
    "",
]
CHANGES = [
    None,
    math.nan,
    math.inf,
    -11.0,
    -3.01,
    -3.0,
    -2.0,
    -0.5,
    0.0,
    1.0,
    2.0,
    3.0,
    3.5,
    6.0,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>502</html>",
    "[]",
    '{"Global Quote": {"05. price": "1',
    '{"Global Quote": {}} and more',
    '{"Note": "slow down"}',
    '{"Global Quote": null}',
    '{"Global Quote": "paused"}',
    '{"Global Quote": {"05. price": null}}',
    '{"Global Quote": {"05. price": "1,5"}}',
    '{"Global Quote": {"06. volume": "12.5"}}',
]


class Quote(NamedTuple):
    """A Bronze row. Timestamps are naive UTC."""

    symbol: str
    price: float
    volume: int
    timestamp: datetime
    change_percent: float | None
    ingestion_timestamp: datetime
    ingestion_date: date
    source: str


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``MARKET_OPEN``."""
    return MARKET_OPEN + timedelta(minutes=minutes)


def quote(
    symbol: str,
    minute: float,
    price: float,
    volume: int = 100,
    change: float | None = 0.0,
    delay: float = 1,
) -> Quote:
    """Build a Bronze row fetched ``minute`` minutes after ``MARKET_OPEN`` and ingested ``delay`` minutes later."""
    ingested_at = at(minute + delay)
    return Quote(
        symbol,
        float(price),
        volume,
        at(minute),
        change,
        ingested_at,
        ingested_at.date(),
        "feed",
    )


def body(price: object, volume: object = 100, change: object = "0.5") -> str:
    """Build the JSON body of a successful response."""
    fields = {
        "05. price": str(price),
        "06. volume": str(volume),
        "10. change percent": f"{change}%",
    }
    return json.dumps({"Global Quote": {"01. symbol": "OTHER", **fields}})


def arrow(rows: Iterable[Sequence], schema: schemas.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: schemas.Schema = schemas.BRONZE,
) -> DataFrame:
    """Create a DataFrame from row tuples, using the Bronze schema by default."""
    return spark.createDataFrame(arrow(rows, schema), schemas.to_ddl(schema))


def write_market_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
            row_group_size=500,
        )
    return str(data_dir)


def generate_random_walk(
    symbol: str, minutes: Iterable[float], rng: random.Random, step: float = 0.01
) -> list[Quote]:
    """Generate random-walk quotes rounded to cents, with percent changes at and around the thresholds."""
    price = rng.uniform(20, 200)
    change = 0.0
    rows = []
    for minute in minutes:
        price = max(0.01, round(price * math.exp(rng.gauss(0, step)), 2))
        if rng.random() < 0.25:
            change = rng.choice(CHANGES)
        rows.append(
            quote(
                symbol,
                minute,
                price,
                rng.choice([0, 5, 700, 2**33 + len(rows)]),
                change,
            )
        )
    return rows


def make_edge_case_bronze() -> list[Quote]:
    """Generate eight full days of quotes with a skewed symbol, many duplicates and every kind of invalid value."""
    rng = random.Random(7)
    total_minutes = 8 * 24 * 60
    burst_minutes = [600 + n / 600 for n in range(150)]
    rows = generate_random_walk(
        "HOT",
        sorted({*range(700), *rng.sample(range(total_minutes), 300), *burst_minutes}),
        rng,
    )
    for symbol in EDGE_CASE_SYMBOLS:
        rows += generate_random_walk(
            symbol,
            sorted(rng.sample(range(0, total_minutes, 5), 70)),
            rng,
            step=rng.choice([0.002, 0.03]),
        )
    for base_symbol in ("NORTH", "SOUTH"):
        base_rows = generate_random_walk(base_symbol, range(0, 4 * 24 * 60, 60), rng)
        for suffix in range(4):
            rows += [
                row._replace(
                    symbol=f"{base_symbol}{suffix}",
                    price=row.price * rng.gauss(1, 0.003),
                )
                for row in base_rows
            ]
    rows = [
        row._replace(price=row.price * 10) if rng.random() < 0.005 else row
        for row in rows
    ]
    rows = [
        (
            _delay_ingestion(row, rng.choice([-3, 45, 3000, 40_000]))
            if rng.random() < 0.04
            else row
        )
        for row in rows
    ]

    for row in rng.sample(rows, 150):
        overrides = rng.choice(
            [
                {},
                {"price": row.price + 1},
                {"price": 0.0},
                {"volume": -1},
                {"change_percent": None},
            ]
        )
        rows.append(
            _delay_ingestion(row, rng.choice([-1, 0, 0, 2000]))._replace(
                source=rng.choice(["feed", "Feed"]), **overrides
            )
        )
    rows += [quote("FLAT", 20 * n, 0.1) for n in range(130)]
    rows += [
        quote("WILD", n, {3: math.nan, 70: math.inf, 140: 1e9}.get(n, 10 + n % 7))
        for n in range(210)
    ]
    rows += [
        quote("SPOILT", 0, 5),
        quote("SPOILT", 1, math.nan),
        quote("LONE", 5, 3),
        quote("NEVER", total_minutes, -1),
    ]
    rows += [
        quote("ANCIENT", -60 * 365 * 24 * 60 - n / 7, 1 + n, delay=60 * 365 * 24 * 60)
        for n in range(3)
    ]
    rows += [
        quote("MISFILED", 9, 4)._replace(ingestion_date=date(2024, 3, 20)),
        quote("MISFILED", total_minutes, 0),
    ]
    rows += [quote("HOT", total_minutes + 1, 50)] * 400
    rng.shuffle(rows)
    return rows


def write_edge_case_market(data_dir: Path) -> str:
    """Write all five input tables, based on the quotes from :func:`make_edge_case_bronze`."""
    rng = random.Random(11)
    bronze = make_edge_case_bronze()
    symbols = [*sorted({row.symbol for row in bronze}), "NEW", "UNWATCHED"]

    def sample_key() -> tuple[str, datetime]:
        existing = rng.choice(bronze)
        new_key = rng.choice([existing.symbol, rng.choice(symbols)]), at(
            rng.choice([10_000, 12_000]) + rng.randrange(40)
        )
        return rng.choice(
            [
                new_key,
                (
                    existing.symbol,
                    existing.timestamp + timedelta(seconds=rng.randrange(2)),
                ),
            ]
        )

    def sample_price() -> float:
        return (
            rng.choice([math.nan, 0.0, -1.0, 2.675, 0.125])
            if rng.random() < 0.1
            else rng.randrange(9000) / 8
        )

    payloads = [
        (
            *sample_key(),
            body(
                sample_price(),
                rng.randrange(-9, 10**7),
                rng.choice(["-0.001", "4", "0"]),
            ),
        )
        for _ in range(350)
    ]
    payloads += [
        (*sample_key(), rng.choice([*MALFORMED_BODIES, '{"Global Quote": {}}']))
        for _ in range(250)
    ]
    batches = [
        (
            index // 4,
            symbol,
            sample_price(),
            rng.choice([-1, 0, 9, 80]),
            timestamp,
            rng.choice([None, 1.5]),
        )
        for index, (symbol, timestamp) in enumerate(sample_key() for _ in range(160))
    ]
    batches += [
        (100 + index, *row[:5]) for index, row in enumerate(rng.sample(bronze, 30))
    ]
    batches += [
        (1, None, 1.0, 1, MARKET_OPEN, 0.0),
        (2, "HOT", None, None, MARKET_OPEN, 0.0),
        (2, "HOT", 1.0, 1, None, None),
    ]
    watchlists = [(0, symbol) for symbol in symbols[:-1]] + [(9, None), (8, "mistyped")]
    watchlists += [
        (rng.randrange(1, 8), rng.choice([*symbols[:-1], "HOT", "HOT", None]))
        for _ in range(40)
    ]
    requests = [
        (
            request_id,
            rng.choice([0, *range(11)]),
            at(rng.randrange(-5, 900, 5)),
            rng.choice([None, 0, 30, 300, 90_000]),
        )
        for request_id in range(80)
    ]
    return write_market_tables(
        data_dir,
        bronze_quotes=bronze,
        quote_payloads=payloads + payloads[::9],
        quote_batches=batches + batches[::9],
        watchlists=watchlists + watchlists[::5],
        board_requests=requests,
    )


def _delay_ingestion(row: Quote, minutes: float) -> Quote:
    ingested_at = row.ingestion_timestamp + timedelta(minutes=minutes)
    return row._replace(
        ingestion_timestamp=ingested_at, ingestion_date=ingested_at.date()
    )
