"""Transform API responses and fetched batches into Bronze rows. All steps except batch validation support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import payload
from quoteflow.functions.times import timestamp_or_now, add_micros, utc_date
from quoteflow.operators.lookup import SizedTable, lookup_join
from quoteflow.rules import SOURCE
from quoteflow.schemas import BRONZE, PAYLOADS, QUOTE_KEY, QUOTES, REQUIRED_QUOTE_FIELDS

Symbols = DataFrame | Sequence[str]

REJECTION_REASONS = ("bad_json", "no_quote", "bad_field")


def filter_by_symbols(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter rows to ``symbols``, given as a list or as any DataFrame with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return lookup_join(
            df, symbols.select("symbol").distinct(), ["symbol"], "left_semi"
        ).select(*df.columns)
    return df.where(F.col("symbol").isin(list(symbols)))


def with_quote_fields(payloads_df: DataFrame) -> DataFrame:
    """Add a ``fields`` map parsed from each response's quote object, or null if there is none."""
    # The generator blocks predicate pushdown, which would make each downstream filter re-parse the body.
    return payloads_df.withColumn(
        "fields", F.explode(F.array(payload.parse_quote_fields(F.col("body"))))
    )


def decode_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``price``, ``volume``, ``change_percent`` and a rejection ``reason``, which is null for accepted quotes."""
    fields = F.col("fields")
    values = F.struct(
        payload.price(fields).alias("price"),
        payload.volume(fields).alias("volume"),
        payload.change_percent(fields).alias("change_percent"),
    )
    bad_json, no_quote, bad_field = REJECTION_REASONS
    missing_quote_reason = F.when(
        payload.is_json_object(F.col("body")), no_quote
    ).otherwise(bad_json)
    return (
        with_quote_fields(payloads_df)
        .select("*", F.inline(F.array(values)))
        .withColumn(
            "reason",
            F.when(fields.isNull(), missing_quote_reason).when(
                _has_unparseable_value(), bad_field
            ),
        )
        .drop("fields")
    )


def select_accepted_quotes(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded quotes, keyed by the requested symbol and the fetch time."""
    quotes_df = decoded_df.where(~_has_unparseable_value())
    return enforce_quote_schema(quotes_df.withColumnRenamed("fetched_at", "timestamp"))


def select_rejected_payloads(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected responses with their body and rejection reason."""
    return decoded_df.where(F.isnotnull("reason")).select(
        *PAYLOADS, "reason", utc_date("fetched_at").alias("fetch_date")
    )


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse responses into typed quotes, skipping failed responses. Missing values default to 0."""
    return select_accepted_quotes(decode_payloads(payloads_df))


def enforce_quote_schema(df: DataFrame) -> DataFrame:
    """Cast records to the five-column quote schema. A null in a required field fails the job."""

    def cast_and_validate(name: str) -> Column:
        value = F.col(name).cast(QUOTES[name])
        if name in REQUIRED_QUOTE_FIELDS:
            value = F.coalesce(
                value,
                F.raise_error(F.lit(f"A quote lacks its required field '{name}'.")),
            )
        return value.alias(name)

    return df.select(*map(cast_and_validate, QUOTES))


def validate_batches(batches_df: DataFrame) -> DataFrame:
    """Report each batch's total and invalid row counts, missing required fields and whether it is accepted."""
    missing_fields = [
        F.when(F.bool_or(F.isnull(name)), name)
        for name in sorted(REQUIRED_QUOTE_FIELDS)
    ]
    validation_df = batches_df.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(_is_missing_required_field()).alias("bad_rows"),
        F.concat_ws(",", *missing_fields).alias("missing_fields"),
    )
    return validation_df.withColumn("accepted", F.col("bad_rows") == 0)


def failed_batches(batches_df: DataFrame) -> DataFrame:
    """Return the validation results for failed batches. One row missing a required field fails its whole batch."""
    return validate_batches(batches_df).where(~F.col("accepted"))


def select_valid_batch_quotes(
    batches_df: DataFrame, failed_ids: SizedTable | None = None
) -> DataFrame:
    """Return the quotes from batches that pass validation. Pass ``failed_ids`` if they are already computed."""
    failed_ids = failed_ids or SizedTable.stored(
        failed_batches(batches_df).select("batch_id")
    )
    # Drop invalid rows first, since Spark may push a later step, along with the schema check, below the join.
    return enforce_quote_schema(
        failed_ids.join_to(
            batches_df.where(~_is_missing_required_field()), ["batch_id"], "left_anti"
        )
    )


def with_ingestion_metadata(
    quotes_df: DataFrame, run_time: datetime | None = None, source: str = SOURCE
) -> DataFrame:
    """Add the Bronze ingestion timestamp, ingestion date and source. ``run_time`` defaults to the current time."""
    ingested_at = timestamp_or_now(run_time)
    return quotes_df.withColumns(
        {
            "ingestion_timestamp": ingested_at,
            "ingestion_date": utc_date(ingested_at),
            "source": F.lit(source),
        }
    )


def with_monotonic_ingestion_metadata(
    quotes_df: DataFrame,
    existing_df: DataFrame,
    run_time: datetime,
    source: str = SOURCE,
) -> DataFrame:
    """Like :func:`with_ingestion_metadata`, but existing rows keep deduplication priority, even with clock skew.

    A quote with a duplicate in ``existing_df`` ingested at or after ``run_time`` gets an ingestion timestamp one
    microsecond after the latest such duplicate. Its ingestion date is still the run date.
    """
    future_ingestions = existing_df.where(
        F.col("ingestion_timestamp") >= timestamp_or_now(run_time)
    ).groupBy(*QUOTE_KEY)
    future_ingestions = SizedTable.of(
        future_ingestions.agg(
            add_micros(F.max("ingestion_timestamp"), 1).alias("not_before")
        )
    )
    bronze_df = with_ingestion_metadata(quotes_df, run_time, source)
    if not future_ingestions.rows:
        return bronze_df
    joined_df = future_ingestions.join_to(bronze_df, QUOTE_KEY, "left")
    return joined_df.withColumn(
        "ingestion_timestamp", F.greatest("ingestion_timestamp", "not_before")
    ).select(*BRONZE)


def known_at(
    bronze_df: DataFrame, cutoff: datetime, prune_dates: bool = False
) -> DataFrame:
    """Return a snapshot of Bronze as of ``cutoff``. Bronze is append-only, so no table versioning is needed.

    ``prune_dates`` enables partition pruning on ``ingestion_date``. This is only correct if every loader partitions
    rows by the UTC date of their ingestion timestamp, as set by :func:`with_ingestion_metadata`.
    """
    snapshot_df = bronze_df.where(
        F.col("ingestion_timestamp") <= timestamp_or_now(cutoff)
    )
    return (
        snapshot_df.where(F.col("ingestion_date") <= utc_date(timestamp_or_now(cutoff)))
        if prune_dates
        else snapshot_df
    )


def _has_unparseable_value() -> Column:
    return F.isnull("price") | F.isnull("volume") | F.isnull("change_percent")


def _is_missing_required_field() -> Column:
    return F.greatest(*map(F.isnull, REQUIRED_QUOTE_FIELDS))
