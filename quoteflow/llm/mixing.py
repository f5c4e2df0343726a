"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is its source's
cumulative word count divided by the source's weight. Scheduling by finish time keeps the sources in proportion
throughout the mix, and an exhausted source's share is redistributed to the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.documents import join_findings, deduplicate_by_doc_id, null_safe_key
from quoteflow.llm.expressions import array_literal, split_words, text_or_empty
from quoteflow.llm.ordering import with_running_totals
from quoteflow.operators.lookup import SizedTable
from quoteflow.session import checkpoint_rows, checkpoint_with_metrics


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    ``plan`` has one row per document: ``doc_id``, ``source``, ``size`` in words, its source's ``source_size``,
    ``weight`` and ``target``, its ``positions`` in the mix, and the total words it contributes (``taken``).
    """

    docs: DataFrame
    plan: DataFrame

    def rows(self, position_col: str = "mix_position") -> DataFrame:
        """Return one row per scheduled occurrence of a document, with its zero-based position in ``position_col``."""
        scheduled = self.plan.where(F.col("taken") > 0)
        scheduled = scheduled.select(
            F.col("doc_id").alias("key"), F.col("positions").alias(position_col)
        )
        return join_findings(self.docs, F.col("doc_id"), scheduled, "inner").withColumn(
            position_col, F.explode(position_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budget_words: float | None = None,
    budget_share: float = 1.0,
    max_passes: int = 1,
    source: str = "source",
    seed: int = 0,
) -> Mix:
    """Plan a mix of whole documents within ``budget_words`` (default: ``budget_share`` of the total word count).

    ``weights`` maps each ``source`` to its ``weight``. Each document is scheduled at most ``max_passes`` times, so
    any excess budget goes unused. The result is deterministic for a given seed, regardless of input partitioning.

    Null is treated as a regular source. Documents without words and sources without a positive weight are never
    scheduled. Rows are deduplicated by ``doc_id``, and rows with a null id are dropped. Ties in finish time are
    broken by source. Empty input produces an empty mix.
    """
    if max_passes < 1:
        raise ValueError(f"A mix needs at least one pass, got {max_passes}.")
    docs = deduplicate_by_doc_id(docs)
    word_count = F.size(split_words(text_or_empty())).cast("long")
    doc_sizes = docs.select(
        "doc_id",
        null_safe_key(F.col(source).cast("string")).alias("queue"),
        word_count.alias("size"),
    )
    doc_sizes, metrics = checkpoint_with_metrics(
        doc_sizes, words=F.coalesce(F.sum("size"), F.lit(0))
    )
    budget = float(
        budget_share * metrics["words"] if budget_words is None else budget_words
    )

    sources = SizedTable.stored(
        _with_targets(
            _compute_source_sizes_and_weights(doc_sizes, weights), budget, max_passes
        )
    )
    weighted_docs = sources.join_to(doc_sizes, ["queue"])
    scheduled = _schedule_documents(weighted_docs, budget, max_passes, seed)
    positions = scheduled.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    plan = weighted_docs.join(positions, "doc_id", "left").select(
        "doc_id",
        F.col("queue.part0").alias("source"),
        "size",
        "source_size",
        "weight",
        "target",
        F.coalesce("positions", F.array()).alias("positions"),
    )
    return Mix(docs, plan.withColumn("taken", F.col("size") * F.size("positions")))


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint_rows(
        docs.select(F.col(source).cast("string").alias("source")).distinct()
    )
    ranked = with_running_totals(sources, [F.isnull("source"), "source"], rank=F.lit(1))
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(array_literal(weights, "double"), weight_index).alias("weight")
    )


def _compute_source_sizes_and_weights(
    doc_sizes: DataFrame, weights: DataFrame | Mapping[str | None, float]
) -> DataFrame:
    if not isinstance(weights, DataFrame):
        records = (
            {"source": name, "weight": weight} for name, weight in weights.items()
        )
        weights = doc_sizes.sparkSession.range(1).select(
            F.inline(array_literal(records, "struct<source:string,weight:double>"))
        )
    by_queue = weights.groupBy(
        null_safe_key(F.col("source").cast("string")).alias("queue")
    )
    weights = by_queue.agg(F.max("weight").cast("double").alias("weight"))
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    return source_sizes.join(weights, "queue", "left").fillna({"weight": 0.0})


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add each source's ``target`` word count, ignoring document boundaries.

    Sources are exhausted in order of capacity per unit weight. Each is evaluated as the first non-exhausted source,
    with the remaining budget split by weight; the actual allocation per unit weight is the maximum of these values.
    """
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_passes
    sources, metrics = checkpoint_with_metrics(
        sources, weight=F.coalesce(F.sum(weight), F.lit(0.0))
    )
    running_totals = with_running_totals(
        sources.where(weight > 0),
        [capacity / weight, "queue"],
        given=capacity,
        spent=weight,
    )
    remaining_weight = F.greatest(metrics["weight"] - F.col("spent") + weight, weight)
    (words_per_weight,) = running_totals.agg(
        F.max((budget - F.col("given") + capacity) / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * (words_per_weight or 0.0))
    )


def _schedule_documents(
    weighted_docs: DataFrame, budget: float, max_passes: int, seed: int
) -> DataFrame:
    """Return ``position`` and ``doc_id`` for each document occurrence that fits entirely within the budget."""
    eligible = weighted_docs.where((F.col("size") > 0) & (F.col("weight") > 0))
    schedule = eligible.select(
        "doc_id",
        "queue",
        "size",
        "weight",
        F.explode(array_literal(range(max_passes))).alias("pass"),
    )
    random_order = ["pass", F.xxhash64(F.lit(seed), "pass", "doc_id"), "doc_id"]
    schedule = with_running_totals(
        schedule, random_order, ["queue"], source_words=F.col("size")
    )
    finish_time = (F.col("source_words") / F.col("weight")).alias("finish")
    schedule = checkpoint_rows(schedule.select("doc_id", "queue", "size", finish_time))
    schedule = with_running_totals(
        schedule, ["finish", "queue", "doc_id"], words=F.col("size"), served=F.lit(1)
    )
    return schedule.where(F.col("words") <= budget).select(
        (F.col("served") - 1).alias("position"), "doc_id"
    )
