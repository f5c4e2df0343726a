"""Connected components of an undirected graph, by randomised contraction."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.lookup import SizedTable, lookup_join
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node (``lowest``) and ``size``. Edges connect ``a`` and ``b``.

    In each iteration, every node selects its minimum-hash neighbour as its parent and is relabelled to its parent or
    grandparent, whichever has the lower hash. Reseeding the hash shrinks the graph by a constant fraction regardless
    of topology, so long chains converge in O(log n) iterations and a star in one.
    """
    labels = nodes.select("node", F.col("node").alias("label"))
    for seed in count():
        edges, metrics = checkpoint_with_metrics(
            _simplify_edges(edges), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        mapping = SizedTable.stored(_build_merge_mapping(edges, seed))
        # The non-broadcast join reads its input several times, so checkpoint that input first.
        labels = _relabel_nodes(
            labels if mapping.fits else checkpoint_rows(labels), "label", mapping
        )
        edges = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
    labels = checkpoint_rows(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _build_merge_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``old`` node to its parent (minimum-hash neighbour) or grandparent, whichever has the lower hash."""

    def hash_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("node")
        )

    directed_edges = (
        F.struct(F.col(src).alias("old"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    parents = (
        edges.select(F.inline(F.array(*directed_edges)))
        .groupBy("old")
        .agg(F.min(hash_key("neighbour"))["node"].alias("pick"))
    )
    parents = SizedTable.stored(parents)
    ancestors = replace(parents, table=parents.table.toDF("pick", "next")).join_to(
        parents.table, ["pick"]
    )
    return ancestors.select(
        "old", F.least(hash_key("pick"), hash_key("next"))["node"].alias("new")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: SizedTable) -> DataFrame:
    joined = mapping.join_to(df.withColumnRenamed(column, "old"), ["old"], "left")
    return joined.withColumn(column, F.coalesce("new", "old")).drop("new", "old")
