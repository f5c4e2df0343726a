"""Test consistent-hash sharding for load balance, clockwise overflow and minimal reassignment."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    ring,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    conflicting_columns_preserved,
    collect_records,
    stored,
    with_conflicting_columns,
)


def count_rows_per_shard(rows: list[dict]) -> Counter:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    counts = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_skips_only_full_shards(strained, slack):
    ids = strained.range(3001).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("point")
    )
    rows = collect_records(assign_shards(ids, 7, virtual_nodes=4, slack=slack))
    counts = count_rows_per_shard(rows)
    capacities = compute_shard_capacities(3001, 7, slack)
    assert counts.total() == 3001 and all(
        counts[shard] <= capacities[shard] for shard in counts
    )
    assert slack or max(counts.values()) - min(counts.values()) == 1

    points, owners = zip(*ring(7, 4))
    skipped_shards = set()
    for row in rows:
        ring_index = bisect_right(points, row["point"])
        while owners[ring_index % len(owners)] != row["shard"]:
            skipped_shards.add(owners[ring_index % len(owners)])
            ring_index += 1
    assert skipped_shards and all(
        counts[shard] == capacities[shard] for shard in skipped_shards
    )


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def collect_assignments(num_rows: int, num_shards: int) -> dict[int, int]:
        return dict(
            assign_shards(spark.range(num_rows).toDF("doc_id"), num_shards)
            .select("doc_id", "shard")
            .collect()
        )

    before = collect_assignments(20_000, 16)
    for after, max_moved_fraction in (
        (collect_assignments(20_000, 17), 0.14),
        (collect_assignments(21_000, 16), 0.04),
    ):
        assert sum(
            after[doc_id] != shard for doc_id, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_shards_are_balanced_and_order_independent_with_edge_cases_and_hot_key(
    strained,
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x" * 1_000_000),
        *[(3, "copy")] * 40,
    ]

    def collect_sharded_rows(docs):
        result = collect_records(
            assign_shards(
                with_conflicting_columns(docs).withColumn("Shard", F.lit("old")), 4
            )
        )
        return sorted(result, key=lambda row: (row["shard"], row["slot"]))

    result = collect_sharded_rows(documents(strained, rows))
    assert sorted(count_rows_per_shard(result).values()) == [12, 12, 12, 13]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert conflicting_columns_preserved(result) and "Shard" not in result[0]
    assert (
        collect_sharded_rows(documents(strained, rows[::-1]).repartition(5)) == result
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), 4).select("shard", "slot").collect() == []
    )


def test_sample_is_written_to_balanced_shards(spark, small_dir, tmp_path):
    write_shards(queries.shard_assignment(spark, small_dir), str(tmp_path / "shards"))
    result = collect_by_doc_id(spark.read.parquet(str(tmp_path / "shards")))
    assert set(count_rows_per_shard(list(result.values())).values()) == {12, 13}
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in stored(small_dir, "documents")
    }
    digests = {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in result.items()
    }
    assert digests == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
