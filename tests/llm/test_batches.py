"""Tests for the Arrow batch size limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from quoteflow.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    limit_arrow_batch_size,
)
from tests.sessions import session_with


def test_batch_exceeds_byte_limit_by_at_most_one_row(spark):
    session = session_with(spark, {})
    limit_arrow_batch_size(session)
    texts = session.range(100, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    row_counts = [n for (n,) in batch_sizes.collect()]
    assert sum(row_counts) == 100 and max(row_counts) <= SLICE_BYTES // 100_000 + 1


def test_preserves_explicitly_configured_batch_size(spark):
    session = session_with(spark, {BATCH_BYTES_SETTING: "12345"})
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "12345"
