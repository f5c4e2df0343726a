"""Spark session fixture that exercises the large-data code paths on small corpora."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from quoteflow.operators.lookup import BROADCAST_BYTES_SETTING
from tests.sessions import session_with


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a low broadcast threshold, no partition coalescing and small Arrow batches."""
    settings = {
        BROADCAST_BYTES_SETTING: "400",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    return session_with(spark, settings)
