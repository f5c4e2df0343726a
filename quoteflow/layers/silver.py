"""Bronze to Silver transformations: drop invalid rows, deduplicate and add rolling indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import labels
from quoteflow.operators.picks import first_per_key, nulls_last
from quoteflow.operators.pruning import prune_to_surrounding_days
from quoteflow.operators.rolling import RollingStddev, RollingMean, with_rolling
from quoteflow.operators.timeline import Timeline
from quoteflow.rules import EARLIEST_INGESTED, FRAMES, THRESHOLDS, Frames, Thresholds
from quoteflow.schemas import BRONZE, QUOTE_KEY, SILVER


def filter_valid_rows(bronze_df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Keep rows with a positive price and non-negative volume. NaN counts as positive unless ``finite_only``."""
    return bronze_df.where(labels.is_valid(finite_only))


def dedup_sort_keys(
    df: DataFrame, dedup_order: Sequence[str] = EARLIEST_INGESTED
) -> list[Column | str]:
    """Return the ascending sort keys used to rank duplicate quotes, skipping columns missing from ``df``."""
    columns = [name for name in dedup_order if name in df.columns]
    return [
        key
        for name in columns
        for key in (nulls_last(name) if name == "change_percent" else [name])
    ]


def deduplicate_quotes(
    df: DataFrame, dedup_order: Sequence[str] = EARLIEST_INGESTED
) -> DataFrame:
    """Keep one row per symbol and timestamp. Filter first, or an invalid duplicate may be kept over a valid row."""
    # Spark sorts on a prefix of the first key, and timestamp prefixes differ far more often than symbol prefixes.
    return first_per_key(df, ["timestamp", "symbol"], dedup_sort_keys(df, dedup_order))


def build_timeline(
    df: DataFrame, lookback: int = 0, dedup_order: Sequence[str] = EARLIEST_INGESTED
) -> Timeline:
    """Build a deduplicated timeline of quotes per symbol, ordered by timestamp."""
    return Timeline.of(
        df,
        ["symbol"],
        ["timestamp"],
        lookback=lookback,
        prefer=dedup_sort_keys(df, dedup_order),
    )


def with_indicators(
    timeline: Timeline, frames: Frames = FRAMES, thresholds: Thresholds = THRESHOLDS
) -> Timeline:
    """Add the seven Silver indicator columns. Columns the caller does not select are never computed.

    Window frames are row-based, include the current row, cross day boundaries and are partial at the start of a series.
    """
    timeline = with_rolling(
        timeline,
        ma_5min=RollingMean("price", frames.short),
        ma_15min=RollingMean("price", frames.medium),
        ma_1hr=RollingMean("price", frames.long),
        volume_avg_1hr=RollingMean("volume", frames.long),
        price_stddev_1hr=RollingStddev("price", frames.long),
    )
    timeline = timeline.with_columns(
        {"volatility": labels.volatility("price_stddev_1hr", "ma_1hr")}
    )
    return timeline.with_columns(
        {"data_quality_score": labels.quality_score(thresholds)}
    )


def build_silver(
    bronze_df: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    dedup_order: Sequence[str] = EARLIEST_INGESTED,
    finite_only: bool = False,
) -> DataFrame:
    """Build Silver from the given Bronze rows in a single shuffle."""
    timeline = build_timeline(
        filter_valid_rows(bronze_df, finite_only), frames.lookback, dedup_order
    )
    return with_indicators(timeline, frames, thresholds).rows()


def build_silver_for_dates(
    bronze_df: DataFrame,
    start_date: date,
    end_date: date,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    dedup_order: Sequence[str] = EARLIEST_INGESTED,
) -> DataFrame:
    """Build Silver for an inclusive ingestion date range from nearby history only. Results match a full rebuild."""
    in_range = F.col("ingestion_date").between(start_date, end_date)
    pruned_df = prune_to_surrounding_days(
        filter_valid_rows(bronze_df), in_range, before=frames.lookback, after=0
    )
    return build_silver(pruned_df, frames, thresholds, dedup_order).where(in_range)


def compute_upserts(
    silver_df: DataFrame,
    incoming_df: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
    dedup_order: Sequence[str] = EARLIEST_INGESTED,
) -> DataFrame:
    """Compute the Silver rows to upsert for incoming Bronze rows.

    ``silver_df`` only needs to cover one window frame before and after the incoming rows.

    ``action`` is 'insert' for an incoming row retained after deduplication, and 'update' for an existing row whose
    longest frame contains an insert. Existing rows take precedence on exact ties, so reprocessing is idempotent.
    """
    existing_df = silver_df.select(*BRONZE, F.lit(False).alias("is_new"))
    combined_df = existing_df.unionByName(
        filter_valid_rows(incoming_df).select(*BRONZE, F.lit(True).alias("is_new"))
    )
    timeline = build_timeline(combined_df, frames.lookback, [*dedup_order, "is_new"])
    timeline = with_indicators(
        _flag_affected_rows(timeline, F.col("is_new"), frames), frames, thresholds
    )
    action = F.when(F.col("is_new"), "insert").otherwise("update")
    return timeline.rows().where("is_disturbed").select(*SILVER, action.alias("action"))


def compute_retractions(
    silver_df: DataFrame,
    is_retracted: Column,
    duplicates_df: DataFrame,
    frames: Frames = FRAMES,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Compute the Silver changes caused by retracting rows, given their remaining duplicates in Bronze.

    ``action`` is 'replace' if a row from ``duplicates_df`` replaces a retracted quote, 'delete' (with null values) if
    none does, and 'update' for a row whose longest frame contained a retracted quote. ``old_date`` is the row's
    previous ingestion date.
    """
    existing_df = silver_df.select(*BRONZE)
    timeline = _flag_affected_rows(
        build_timeline(existing_df, frames.lookback), is_retracted, frames
    )
    affected_df = timeline.rows().where("is_disturbed")
    affected_df = affected_df.select(
        *QUOTE_KEY,
        is_retracted.alias("is_withdrawn"),
        F.col("ingestion_date").alias("old_date"),
    )
    rebuilt_df = build_silver(
        existing_df.where(~is_retracted).unionByName(duplicates_df), frames, thresholds
    )
    action = (
        F.when(F.isnull("price"), "delete")
        .when(F.col("is_withdrawn"), "replace")
        .otherwise("update")
    )
    return affected_df.join(rebuilt_df, list(QUOTE_KEY), "left").select(
        *SILVER, action.alias("action"), "old_date"
    )


def _flag_affected_rows(
    timeline: Timeline, is_changed: Column, frames: Frames
) -> Timeline:
    """Add ``is_disturbed``, which is true when a row's longest window frame contains a changed row."""
    timeline = timeline.with_columns({"nth": F.row_number().over(timeline.window)})
    last_changed_row = F.max(F.when(is_changed, F.col("nth"))).over(timeline.window)
    return timeline.with_columns(
        {"is_disturbed": F.col("nth") - last_changed_row <= frames.lookback}
    )
