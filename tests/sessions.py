"""Spark session settings that exercise the large-data code paths on small inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from quoteflow.operators.lookup import BROADCAST_BYTES_SETTING
from quoteflow.operators.slicing import SLICE_ROWS_SETTING

STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "8",
    BROADCAST_BYTES_SETTING: "300",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
