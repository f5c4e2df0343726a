"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise from its key's hash
whose shard has spare capacity. Rows in the same arc (the range between two adjacent nodes) share a probe sequence,
so assignments are computed from per-arc counts alone. Each row then looks up its shard by its rank on the ring.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.documents import quoted_columns, row_digest
from quoteflow.llm.expressions import array_literal, count_at_most
from quoteflow.session import checkpoint_rows

MAX_RING_POINTS = 1 << 20
# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


class SlotAssignment(NamedTuple):
    """A mapping of consecutive ring rows, starting at ``rank``, to the slots of ``shard``, starting at ``slot``."""

    rank: int
    shard: int
    slot: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: Column | str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot``, replacing existing columns with those names.

    Without ``slack``, shard sizes differ by at most one row. With it, no shard exceeds ``1 + slack`` times the
    mean size, rounded up, and even fewer rows are reassigned when rows or shards are added.

    Slots are unique and contiguous within a shard, including for duplicate rows and rows with nulls. Rows with the
    same key, including null, are colocated until their shard is full. The result does not depend on the order or
    partitioning of the input.
    """
    if (
        n_shards < 1
        or slack < 0
        or not 1 <= n_shards * virtual_nodes <= MAX_RING_POINTS
    ):
        raise ValueError(
            f"Need 1 to {MAX_RING_POINTS} ring points and no negative slack."
        )
    points, point_shards = zip(*ring(n_shards, virtual_nodes))
    ranked = checkpoint_rows(_sort_by_ring_position(df, key, points))
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    row_offset = F.col("place") % (1 << _ROW_BITS)
    # Arcs and partitions are both contiguous ring ranges, so this collects at most (arcs + partitions) rows.
    counts = ranked.groupBy(partition_id.alias("part"), "arc").count().collect()

    arc_counts = _sum_counts_by_index((arc, count) for _, arc, count in counts)
    assignments = walk_ring(
        arc_counts,
        point_shards,
        compute_shard_capacities(sum(arc_counts), n_shards, slack),
    )
    partition_starts = accumulate(
        _sum_counts_by_index(
            (partition_id, count) for partition_id, _, count in counts
        ),
        initial=0,
    )
    ranked = ranked.withColumn(
        "rank", F.get(array_literal(partition_starts), partition_id) + row_offset
    )
    assigned = ranked.withColumn(
        "landing",
        count_at_most([assignment.rank for assignment in assignments], F.col("rank"))
        - 1,
    )
    shard = F.get(
        array_literal((assignment.shard for assignment in assignments), "int"),
        "landing",
    )
    slot = F.get(
        array_literal(assignment.slot - assignment.rank for assignment in assignments),
        "landing",
    ) + F.col("rank")
    return assigned.select("row.*", shard.alias("shard"), slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the hash ring as sorted ``(point, shard)`` pairs. Adding shards leaves existing points unchanged."""
    nodes = (
        (f"{shard}/{node}".encode(), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return sorted(
        (int.from_bytes(hashlib.sha256(name).digest()[:8], signed=True), shard)
        for name, shard in nodes
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def walk_ring(
    arc_counts: Sequence[int], point_shards: Sequence[int], capacities: Sequence[int]
) -> list[SlotAssignment]:
    """Assign each arc's rows to shards by probing clockwise, where arc ``i`` ends at point ``i``.

    All unassigned rows advance one point per round, so a row is never displaced by one with a longer probe distance.
    """
    arc_ends = list(accumulate(arc_counts))
    unassigned = {arc: count for arc, count in enumerate(arc_counts) if count}
    loads = [0] * len(capacities)
    assignments = []
    probe_distance = 0
    while unassigned:
        for arc, count in unassigned.items():
            shard = point_shards[(arc + probe_distance) % len(point_shards)]
            n_assigned = min(count, capacities[shard] - loads[shard])
            if n_assigned:
                assignments.append(
                    SlotAssignment(arc_ends[arc] - count, shard, loads[shard])
                )
                loads[shard] += n_assigned
                unassigned[arc] -= n_assigned
        unassigned = {arc: count for arc, count in unassigned.items() if count}
        probe_distance += 1
    return sorted(assignments)


def _sort_by_ring_position(
    df: DataFrame, key: Column | str, points: Sequence[int]
) -> DataFrame:
    """Sort by key hash and return each ``row`` with its ``arc`` index and a monotonically increasing ``place`` id."""
    payload_df = df.drop("shard", "slot")
    hashed_df = df.select(
        F.xxhash64(key).alias("point"),
        row_digest(payload_df).alias("tie"),
        # Salt with the source partition id so that identical rows can be spread across partitions.
        F.spark_partition_id().alias("origin"),
        F.struct(*quoted_columns(payload_df)).alias("row"),
    )
    sorted_df = hashed_df.repartitionByRange(
        "point", "tie", "origin"
    ).sortWithinPartitions("point", "tie")
    arc = count_at_most(points, F.col("point"))
    return sorted_df.select(
        "row", arc.alias("arc"), F.monotonically_increasing_id().alias("place")
    )


def _sum_counts_by_index(counts: Iterable[tuple[int, int]]) -> list[int]:
    totals = Counter()
    for index, count in counts:
        totals[index] += count
    return [totals[index] for index in range(max(totals, default=-1) + 1)]
