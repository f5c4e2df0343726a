"""Skew-tolerant joins from a large DataFrame to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from quoteflow.session import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.quoteflow.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 16
STREAM_SALTS = 16


@dataclass(frozen=True)
class SizedTable:
    """A table with its row count and estimated size in bytes, used to decide whether to broadcast it."""

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> SizedTable:
        """Measure a table without materializing it. Use this for tables that are cheap to recompute."""
        return cls(table, *table.agg(F.count("*"), _estimate_bytes(table)).first())

    @classmethod
    def stored(cls, table: DataFrame) -> SizedTable:
        """Checkpoint a table and collect its size metrics in the same pass."""
        table, metrics = checkpoint_with_metrics(
            table, rows=F.count("*"), size=_estimate_bytes(table)
        )
        return cls(table, **metrics)

    @property
    def rows_that_fit(self) -> int:
        """The estimated number of rows that fit within the session's broadcast limit."""
        limit = int(
            self.table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)
            )
        )
        return self.rows * limit // max(1, self.size)

    @property
    def fits(self) -> bool:
        """Whether the whole table is small enough to broadcast."""
        return self.rows <= self.rows_that_fit

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast hint if it fits, or a sort-merge join hint otherwise."""
        return self.table.hint("broadcast" if self.fits else "merge")

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the table, which must be unique on ``on``. ``how`` is inner or a left join type.

        If the table is too large to broadcast, only its rows for hot keys are broadcast and the remaining
        keys use a shuffle join. In that case ``df`` is read three times. Key frequencies are not known in
        advance for a stream, so its keys are salted and the table is replicated ``STREAM_SALTS`` times.
        """
        on = list(on)
        if self.fits:
            return df.join(self.hinted, on, how)
        if df.isStreaming:
            row_hash = F.xxhash64(F.struct("*").cast("string"))
            salted_df = df.withColumn(
                "_salt", F.pmod(row_hash, F.lit(STREAM_SALTS)).cast("int")
            )
            replicated = self.table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
            )
            return salted_df.join(replicated.hint("merge"), [*on, "_salt"], how).drop(
                "_salt"
            )

        key_counts = (
            df.groupBy(*on)
            .count()
            .where(F.col("count") >= MIN_HOT_KEY_ROWS)
            .orderBy(F.desc("count"))
        )
        hot_keys = key_counts.limit(min(MAX_HOT_KEYS, self.rows_that_fit)).select(*on)
        hot_keys, metrics = checkpoint_with_metrics(hot_keys, keys=F.count("*"))
        if not metrics["keys"]:
            return df.join(self.hinted, on, how)
        hot_keys = F.broadcast(hot_keys)
        hot_lookup = F.broadcast(self.table.join(hot_keys, on, "left_semi"))
        hot_df = df.join(hot_keys, on, "left_semi").join(hot_lookup, on, how)
        remaining_df = df.join(hot_keys, on, "left_anti").join(self.hinted, on, how)
        return hot_df.unionByName(remaining_df)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with a broadcast semi join against the table.

        This is only an optimization: if the table is too large to broadcast, ``df`` is returned unchanged.
        """
        return (
            self.join_to(df, self.table.columns, "left_semi").select(*df.columns)
            if self.fits
            else df
        )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and measure ``table``, then join ``df`` to it using :meth:`SizedTable.join_to`."""
    return SizedTable.stored(table).join_to(df, on, how)


def find_missing_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``df`` absent from ``existing_df``, comparing all ``df`` columns null-safely.

    ``keys`` must be non-null columns. Their hash is used to prefilter ``existing_df`` before any shuffle.
    """
    key_hash = F.xxhash64(*keys).alias("_digest")
    candidates = (
        SizedTable.of(df.select(key_hash))
        .narrow(existing_df.select(*df.columns, key_hash))
        .drop("_digest")
    )
    combined = df.withColumn("_is_held", F.lit(False)).unionByName(
        candidates.withColumn("_is_held", F.lit(True))
    )
    deduplicated = combined.groupBy(*df.columns).agg(
        F.bool_or("_is_held").alias("_is_held")
    )
    return deduplicated.where(~F.col("_is_held")).drop("_is_held")


def _estimate_bytes(table: DataFrame) -> Column:
    """Build an aggregate size estimate: 8 bytes per row and field, plus variable-length fields as strings."""
    variable_types = (StringType, ArrayType, MapType, StructType)
    casts = [
        f"CAST(`{field.name}` AS string)"
        for field in table.schema
        if isinstance(field.dataType, variable_types)
    ]
    row_bytes = " + ".join(
        [
            str(8 * (len(table.columns) + 1)),
            *(f"nvl(octet_length({expr}), 0)" for expr in casts),
        ]
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0)")
