"""Quote service health checks based on raw response payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import payload
from quoteflow.functions.times import utc_date
from quoteflow.layers.bronze import decode_payloads, with_quote_fields
from quoteflow.operators.runs import find_runs
from quoteflow.operators.timeline import Timeline
from quoteflow.session import checkpoint_rows


def find_outages(payloads: DataFrame, min_polls: int = 3) -> DataFrame:
    """Find runs of at least ``min_polls`` failed polls per symbol. A poll fails if none of its bodies decodes."""
    poll_key = ["symbol", "fetched_at"]
    polls = (
        decode_payloads(payloads)
        .groupBy(*poll_key)
        .agg(F.bool_and(F.isnotnull("reason")).alias("failed"))
    )
    timeline = Timeline.of(
        polls, ["symbol"], ["fetched_at"], sample=payloads.select(*poll_key)
    )
    return (
        find_runs(timeline, ["failed"], min_length=min_polls)
        .where("failed")
        .select(
            "symbol",
            F.col("first_at").alias("first_failed"),
            F.col("last_at").alias("last_failed"),
            F.col("length").alias("failed_polls"),
            F.col("next_at").alias("recovered_at"),
        )
    )


def profile_fields(payloads: DataFrame) -> DataFrame:
    """Count how often each field of the quote object is present, null and missing per day.

    Use this to detect schema drift, since a field renamed upstream silently decodes as zero.
    """
    fields = F.col("fields")

    def build_field_entry(name: Column) -> Column:
        return F.struct(
            name.alias("field_name"),
            payload.get_field_value(fields, name).isNull().alias("is_null"),
        )

    # Append a null sentinel field name to each object to get daily object totals in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.map_keys(fields)), F.lit(None).cast("string")
    )
    counts = checkpoint_rows(
        with_quote_fields(payloads)
        .select(
            utc_date("fetched_at").alias("fetch_date"),
            F.inline(F.transform(field_names, build_field_entry)),
        )
        .groupBy("fetch_date", "field_name")
        .agg(F.count("*").alias("payloads"), F.count_if("is_null").alias("null_values"))
    )
    daily_totals = counts.where(F.isnull("field_name")).select(
        "fetch_date", F.col("payloads").alias("objects")
    )
    return (
        counts.where(F.isnotnull("field_name"))
        .join(F.broadcast(daily_totals), "fetch_date")
        .select(
            *counts.columns,
            (F.col("objects") - F.col("payloads")).alias("missing"),
            F.col("field_name").isin(*payload.USED_FIELDS).alias("is_used"),
        )
    )
