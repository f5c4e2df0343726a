"""Helpers for keying, deduplicating and sampling documents, and joining results to DataFrames of any schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.lookup import SizedTable, lookup_join


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def row_digest(df: DataFrame) -> Column:
    """Hash the whole row for use as a deterministic tie-breaker."""
    parts = [
        part
        for column in quoted_columns(df)
        for part in (column.isNull(), column.cast("string"))
    ]
    return F.xxhash64(*parts)


def null_safe_key(*parts: Column | str) -> Column:
    """Build a struct join key in which nulls compare equal."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.struct(
        *(column.alias(f"part{index}") for index, column in enumerate(columns))
    )


def text_key(*extra_cols: Column | str) -> Column:
    """Build a join key for per-text results. Rows share a key only if both ``doc_id`` and ``text`` match."""
    return null_safe_key("doc_id", F.xxhash64("text"), *extra_cols)


def join_findings(
    df: DataFrame, key: Column, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``findings``, which must be unique on its ``key`` column.

    The other columns of ``findings`` overwrite columns of the same name. Keys in ``df`` may be skewed.
    """
    key_col = unique_column_name(df, "_key")
    df = df.withColumn(key_col, key).drop(
        *(column for column in findings.columns if column != "key")
    )
    return lookup_join(
        df, findings.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the one whose text sorts last. Rows with a null id are dropped."""
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = SizedTable.stored(
        docs_with_id.groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
        .select("doc_id")
    )
    if not duplicate_ids.rows:
        return docs_with_id
    ranked = duplicate_ids.join_to(docs_with_id, ["doc_id"], "left_semi").select(
        "doc_id",
        F.struct(*quoted_columns(docs)).alias("row"),
        null_safe_key("text", row_digest(docs)).alias("rank"),
    )
    deduplicated = (
        ranked.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(
        duplicate_ids.join_to(docs_with_id, ["doc_id"], "left_anti")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, so the result is independent of partitioning.

    The result has a single partition and a deterministic order. Only hashes and sampled rows are shuffled.
    """
    hashed = df.select(
        row_digest(df).alias("draw"), F.struct(*quoted_columns(df)).alias("row")
    )
    (max_hash,) = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()
    )
    sampled = hashed.where(F.col("draw") <= F.lit(max_hash)).dropDuplicates(["draw"])
    return sampled.orderBy("draw").limit(max_rows).select("row.*")
