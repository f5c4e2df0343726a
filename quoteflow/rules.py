"""Business parameters: window frame sizes, thresholds, tie-breakers and default timestamps for named queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class Frames:
    """Window frame size of each moving average, in quotes.

    The column names ``ma_5min``, ``ma_15min`` and ``ma_1hr`` assume one quote per minute.
    """

    short: int = 5
    medium: int = 15
    long: int = 60

    def __post_init__(self) -> None:
        if not 1 <= self.short <= self.medium <= self.long:
            raise ValueError(f"Frames must be positive and ascending, got {self}.")

    @property
    def lookback(self) -> int:
        """Number of preceding quotes needed to compute a quote's indicators."""
        return self.long - 1


@dataclass(frozen=True)
class Thresholds:
    """Percentage thresholds. All are exclusive: a value equal to a threshold does not exceed it."""

    strong_move: float = 2
    alert_change: float = 3
    alert_volatility: float = 5
    high_volatility: float = 3
    trusted_volatility: float = 50


FRAMES = Frames()
THRESHOLDS = Thresholds()

# Deduplication keeps the first row per (symbol, timestamp), ordered by these columns ascending, nulls last.
EARLIEST_INGESTED = (
    "ingestion_timestamp",
    "price",
    "volume",
    "change_percent",
    "source",
    "ingestion_date",
)
LOWEST_VALUES = (
    "price",
    "volume",
    "change_percent",
    "ingestion_timestamp",
    "source",
    "ingestion_date",
)

SOURCE = "quote_api"
REFRESH_SECONDS = 60
POLL_SECONDS = 5
RETENTION = timedelta(days=30)

# Named queries default to these fixed timestamps instead of the system clock, so results are reproducible.
RUN_TIME = datetime(2024, 3, 11, 22, tzinfo=timezone.utc)
AUDIT_TIME = datetime(2024, 3, 5, 18, tzinfo=timezone.utc)
TRAINING_END = datetime(2024, 3, 6, tzinfo=timezone.utc)
EXPIRY_TIME = datetime(2024, 4, 4, tzinfo=timezone.utc)
# Source and date of the load that the named query rolls back.
FAULTY_SOURCE = "quote_api_spare"
FAULTY_DATE = date(2024, 3, 7)
