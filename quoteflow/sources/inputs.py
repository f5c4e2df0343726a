"""Readers that load the five input tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow import schemas
from quoteflow.sources.lake import Lake


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ingested quotes. If ``data_dir`` is a lake root, read that lake's Bronze table."""
    table = Lake(spark, data_dir).bronze
    return (
        table.read()
        if table.exists()
        else _read(spark, data_dir, "bronze_quotes", schemas.BRONZE)
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed service responses awaiting ingestion."""
    return _read(spark, data_dir, "quote_payloads", schemas.PAYLOADS)


def read_payloads_to_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service responses, repartitioning if there are fewer input partitions than cores.

    Responses compress well and are expensive to parse, so even a few megabytes is a heavy load for one task.
    """
    payloads = read_payloads(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        payloads.repartition(parallelism)
        if payloads.rdd.getNumPartitions() < parallelism
        else payloads
    )


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches of decoded quotes awaiting schema validation."""
    return _read(spark, data_dir, "quote_batches", schemas.BATCHES)


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the symbols on user watchlists, one row per entry."""
    return _read(spark, data_dir, "watchlists", schemas.WATCHLISTS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of user requests for watchlist quotes."""
    return _read(spark, data_dir, "board_requests", schemas.REQUESTS)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: schemas.Schema
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{data_dir}/{name}.parquet"
    )
