"""Spark session setup and helpers for checkpointing and caching intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap listing parallelism; Spark would otherwise launch one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect query results."""
    builder = SparkSession.builder.appName("quoteflow").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaulting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily set a Spark config if it is unset. Use only for settings that do not affect query results."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Every executor must reach it, so a temporary folder stands in only when Spark runs on one machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quoteflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint_rows(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return ``rows`` with observed ``metrics``, and a getter to call after the first job that reads all rows."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]

    def get_metrics() -> dict[str, Any]:
        try:
            return observation.get
        except Py4JJavaError:
            # Adaptive query execution drops empty stages along with their observed metrics.
            return rows.agg(*metric_exprs).first().asDict()

    return rows.observe(observation, *metric_exprs), get_metrics


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but disk-only, for data of any size. An already persisted DataFrame is left unchanged."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Allow AQE to coalesce small shuffle partitions in the cached plan; Spark would otherwise keep them all.
    with defaulting(rows.sparkSession, ADAPTIVE_CACHE_SETTING, "true"):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
