"""Schemas of the input tables and lake layers, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

PAYLOADS = {"symbol": "string", "fetched_at": "timestamp", "body": "string"}
WATCHLISTS = {"watchlist_id": "bigint", "symbol": "string"}
REQUESTS = {
    "request_id": "bigint",
    "watchlist_id": "bigint",
    "requested_at": "timestamp",
    "refresh_seconds": "int",
}

QUOTES = {
    "symbol": "string",
    "price": "double",
    "volume": "bigint",
    "timestamp": "timestamp",
    "change_percent": "double",
}
QUOTE_KEY = ("symbol", "timestamp")
REQUIRED_QUOTE_FIELDS = ("symbol", "price", "volume", "timestamp")
BATCHES = {"batch_id": "bigint", **QUOTES}

BRONZE = {
    **QUOTES,
    "ingestion_timestamp": "timestamp",
    "ingestion_date": "date",
    "source": "string",
}
INDICATORS = {
    "ma_5min": "double",
    "ma_15min": "double",
    "ma_1hr": "double",
    "volume_avg_1hr": "double",
    "price_stddev_1hr": "double",
    "volatility": "double",
    "data_quality_score": "int",
}
SILVER = {**BRONZE, **INDICATORS}

LATEST = {
    "symbol": "string",
    "price": "double",
    "change_percent": "double",
    "volume": "bigint",
    "ma_1hr": "double",
    "volatility": "double",
    "timestamp": "timestamp",
}
TOP_MOVERS = {**LATEST, "movement_type": "string"}
VOLATILITY = {
    "symbol": "string",
    "price": "double",
    "volatility_pct": "double",
    "volume": "bigint",
}
ALERTS = {**LATEST, "alert_type": "string", "alert_timestamp": "timestamp"}

REJECTED_PAYLOADS = {**PAYLOADS, "reason": "string", "fetch_date": "date"}
FAILED_BATCHES = {
    "batch_id": "bigint",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "missing_fields": "string",
}
DROPPED_QUOTES = {**BRONZE, "reason": "string"}
ARCHIVED_QUOTES = {**BRONZE, "is_repeat": "boolean"}
LAST_QUOTES = {**QUOTES, "action": "string"}
MOVEMENT_HISTORY = {
    "symbol": "string",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "movement_type": "string",
    "quotes": "bigint",
    "is_current": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
