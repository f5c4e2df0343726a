"""Price reconciliation between two independent pollers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import is_finite, percent_change
from quoteflow.functions.times import MINUTE, micros_between
from quoteflow.operators.asof import asof_join
from quoteflow.operators.picks import newest_first
from quoteflow.schemas import QUOTE_KEY
from quoteflow.session import checkpoint_rows


def reconcile_quotes(
    quotes: DataFrame,
    responses: DataFrame,
    within_us: int = MINUTE,
    tolerance_pct: float = 1,
) -> DataFrame:
    """Match each quote to its symbol's nearest response in time, preferring the earlier on ties, and compare prices.

    ``status`` is 'unmatched' if no response is within ``within_us``, 'differs' if the prices differ by more than
    ``tolerance_pct`` percent, and 'agrees' otherwise. Both inputs are deduplicated by symbol and timestamp,
    keeping the lowest positive price.
    """
    response_prices = checkpoint_rows(_deduplicate_prices(responses))

    def join_nearest_response(
        df: DataFrame, output_col: str, sort_key: Column, forward: bool
    ) -> DataFrame:
        matched = asof_join(
            checkpoint_rows(df),
            response_prices,
            ["symbol"],
            probe_time="timestamp",
            probe_id=F.lit(0),
            fact_time="timestamp",
            fact_order=[sort_key, "timestamp", "price"],
            forward=forward,
        )
        distance_us = F.abs(micros_between("timestamp", "match.timestamp"))
        candidate = F.struct(
            distance_us.alias("distance"), "match.timestamp", "match.price"
        )
        return matched.withColumn(
            output_col, F.when(distance_us <= within_us, candidate)
        ).drop("match")

    joined = join_nearest_response(
        _deduplicate_prices(quotes), "before", newest_first("timestamp"), forward=False
    )
    joined = join_nearest_response(
        joined, "after", F.unix_micros("timestamp"), forward=True
    )
    nearest = F.least("before", "after")
    diff_pct = percent_change(nearest["price"], "price")
    status = F.when(nearest.isNull(), "unmatched").when(
        F.round(F.abs(diff_pct), 6) > tolerance_pct, "differs"
    )
    return joined.select(
        *QUOTE_KEY,
        "price",
        nearest["timestamp"].alias("response_ts"),
        nearest["price"].alias("response_price"),
        diff_pct.alias("difference_pct"),
        status.otherwise("agrees").alias("status"),
    )


def _deduplicate_prices(df: DataFrame) -> DataFrame:
    valid_rows = df.dropna(subset=QUOTE_KEY).where(
        is_finite("price") & (F.col("price") > 0)
    )
    return valid_rows.groupBy(*QUOTE_KEY).agg(F.min("price").alias("price"))
