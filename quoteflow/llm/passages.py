"""Detect and remove repeated passages with a sparse suffix array (based on Grabowski and Raniszewski, 2015).

One suffix is sampled from each window of ``min_words`` words: the one whose leading words (its seed) have the
lowest hash. Sampling depends only on the window's content, so all copies of a passage select the same suffixes,
while most suffixes are dropped. The sample is sorted by seed, and adjacent rows with the same seed are candidates.

Each candidate is extended left and right to its context, the union of the windows that selected it. Most candidates
match over the full context, which takes a single comparison. The rest are expanded into every ``min_words`` window
in the context, and those windows are sorted and compared in a second pass. Seeds and extensions are compared by
64-bit fingerprint rather than by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.batches import (
    RollingHash,
    TokenizedTexts,
    limit_arrow_batch_size,
    concat_ranges,
    find_run_starts,
    sliced,
)
from quoteflow.llm.documents import (
    join_findings,
    deduplicate_by_doc_id,
    unique_column_name,
)
from quoteflow.llm.expressions import merge_spans, remove_word_spans
from quoteflow.operators.lookup import lookup_join
from quoteflow.session import checkpoint_rows

MIN_WORDS = 50

# Each suffix row covers the words from ``start`` to ``end``; ``context`` is the fingerprint of that range.
_SUFFIX_SCHEMA = "seed long, context long, doc_id long, start int, end int"
_SUFFIX_SORT_KEYS = ("seed", "context", "doc_id", "start")
# Match kinds: first occurrence of a repeated context, later occurrence, or unresolved (needs another pass).
_FIRST, _LATER, _OPEN = range(3)


def with_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int | None = None
) -> DataFrame:
    """Annotate each document with the word spans of passages that occur more than once.

    A passage has at least ``min_words`` words and may repeat within or across documents. Matching is exact except
    for whitespace. ``repeated_spans`` covers every occurrence, and ``removed_spans`` all but the first, ordered by
    ``doc_id`` and position. Existing columns with those names are overwritten. ``seed_words`` defaults to a third of
    ``min_words`` and only affects performance: shorter seeds sample fewer suffixes but yield more false candidates.

    Null, empty and short texts have no spans. Rows are first deduplicated by ``doc_id``, so duplicate rows do not
    count as repeats. Rows with a null id are passed through with no spans.
    """
    docs = deduplicate_by_doc_id(docs).unionByName(docs.where(F.isnull("doc_id")))
    joined = join_findings(
        docs, F.col("doc_id"), _find_repeated_spans(docs, min_words, seed_words)
    )
    return joined.withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in ("repeated_spans", "removed_spans")
        }
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int | None = None
) -> DataFrame:
    """Remove the ``removed_spans`` of :func:`with_repeated_passages` from each text, keeping the input columns."""
    docs = deduplicate_by_doc_id(docs).unionByName(docs.where(F.isnull("doc_id")))
    spans_col = unique_column_name(docs, "_spans")
    removed_spans = _find_repeated_spans(docs, min_words, seed_words).select(
        "key", F.col("removed_spans").alias(spans_col)
    )
    cleaned_text = remove_word_spans(F.col("text"), F.col(spans_col))
    return (
        join_findings(docs, F.col("doc_id"), removed_spans)
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, seed_words: int | None
) -> DataFrame:
    """Return ``repeated_spans`` and ``removed_spans`` for each document with repeats, with its id as ``key``."""
    seed_words = max(1, min_words // 3) if seed_words is None else seed_words
    if not 1 <= seed_words <= min_words:
        raise ValueError(f"A seed needs 1 to {min_words} words, got {seed_words}.")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    suffixes = texts.mapInArrow(
        partial(_select_suffixes, min_words, seed_words), _SUFFIX_SCHEMA
    )
    full_matches, unresolved = _match_suffixes(suffixes, can_shorten=True)
    unresolved_by_doc = unresolved.groupBy("doc_id").agg(
        F.collect_set(F.struct("seed", "start", "end")).alias("suffixes")
    )
    extensions = lookup_join(texts, unresolved_by_doc, ["doc_id"]).mapInArrow(
        partial(_extend_seeds, min_words), _SUFFIX_SCHEMA
    )
    extension_matches, boundary_suffixes = _match_suffixes(
        extensions, can_shorten=False
    )

    matches = full_matches.unionByName(extension_matches).unionByName(
        _match_across_partitions(boundary_suffixes)
    )
    duplicate_bounds = (
        F.when(F.col("later"), F.col(bound)) for bound in ("start", "end")
    )
    return matches.groupBy(F.col("doc_id").alias("key")).agg(
        merge_spans("start", "end").alias("repeated_spans"),
        merge_spans(*duplicate_bounds).alias("removed_spans"),
    )


def _match_suffixes(
    suffixes: DataFrame, can_shorten: bool
) -> tuple[DataFrame, DataFrame]:
    """Sort suffixes and compare adjacent rows. Return matched spans with a ``later`` flag, and unresolved suffixes."""
    # The sort keys define a total order, so copies of a frequent passage can span partitions, which avoids skew.
    suffix_array = (
        checkpoint_rows(suffixes)
        .repartitionByRange(*_SUFFIX_SORT_KEYS)
        .sortWithinPartitions(*_SUFFIX_SORT_KEYS)
    )
    classified = checkpoint_rows(
        suffix_array.mapInArrow(
            partial(_compare_neighbours, can_shorten), f"{_SUFFIX_SCHEMA}, kind long"
        )
    )
    is_unresolved = F.col("kind") == _OPEN
    is_duplicate = (F.col("kind") == _LATER).alias("later")
    return classified.where(~is_unresolved).select(
        "doc_id", "start", "end", is_duplicate
    ), classified.where(is_unresolved)


def _match_across_partitions(suffixes: DataFrame) -> DataFrame:
    """Match the contexts at partition boundaries. Each partition contributes at most one row per context."""
    context_window = Window.partitionBy("seed", "context")
    is_duplicate = F.row_number().over(context_window.orderBy("doc_id", "start")) > 1
    ranked = suffixes.distinct().withColumns(
        {"copies": F.count("*").over(context_window), "later": is_duplicate}
    )
    return ranked.where(F.col("copies") > 1).select("doc_id", "start", "end", "later")


def _select_suffixes(
    min_words: int, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        words = TokenizedTexts.of(batch["text"])
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if len(window_starts):
            rolling_hash = RollingHash(words)
            seeds = rolling_hash.at(
                np.arange(len(words.starts) - seed_words + 1), seed_words
            )
            seed_positions = minimisers(seeds, min_words - seed_words + 1)[
                window_starts
            ]
            run_starts = find_run_starts(seed_positions)
            lengths = np.diff(run_starts, append=len(window_starts)) + min_words - 1
            yield _build_suffix_batch(
                batch,
                words,
                rolling_hash,
                seeds[seed_positions[run_starts]],
                window_starts[run_starts],
                lengths,
            )


def minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _compare_neighbours(
    can_shorten: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted suffixes that match an adjacent row, once per match kind.

    If ``can_shorten`` is set, suffixes with the same seed but different contexts are marked unresolved. The first
    and last contexts of a partition are always marked unresolved, since their neighbours are in other partitions.
    """

    def with_kind(rows: pa.RecordBatch, kind: int) -> pa.RecordBatch:
        return rows.append_column("kind", pa.repeat(kind, rows.num_rows))

    carryover_row = None
    for batch in batches:
        if carryover_row is None:
            yield with_kind(batch.slice(0, 1), _OPEN)
        else:
            batch = pa.concat_batches([carryover_row, batch])
        seeds = batch["seed"].to_numpy()
        run_starts = find_run_starts(seeds, batch["context"].to_numpy())
        partial_matches = np.flatnonzero(
            can_shorten & (seeds[run_starts[:-1]] == seeds[run_starts[1:]])
        )
        yield with_kind(
            batch.take(run_starts[np.diff(run_starts, append=len(seeds)) > 1]), _FIRST
        )
        yield with_kind(
            batch.take(np.delete(np.arange(len(seeds)), run_starts)), _LATER
        )
        yield with_kind(
            batch.take(run_starts[np.union1d(partial_matches, partial_matches + 1)]),
            _OPEN,
        )
        carryover_row = batch.take(run_starts[-1:])
    if carryover_row is not None:
        yield with_kind(carryover_row, _OPEN)


def _extend_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each suffix into every sliding window of ``min_words`` words within its context."""
    for batch in sliced(batches):
        words = TokenizedTexts.of(batch["text"])
        seeds, starts, ends = (
            field.to_numpy() for field in batch["suffixes"].flatten().flatten()
        )
        doc_indices = np.repeat(
            np.arange(batch.num_rows), batch["suffixes"].value_lengths().to_numpy()
        )
        window_counts = ends - starts - min_words + 1
        window_starts = concat_ranges(
            words.offsets[doc_indices] + starts, window_counts
        )
        yield _build_suffix_batch(
            batch,
            words,
            RollingHash(words),
            np.repeat(seeds, window_counts),
            window_starts,
            min_words,
        )


def _build_suffix_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    rolling_hash: RollingHash,
    seeds: np.ndarray,
    context_starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.offsets, context_starts, side="right") - 1
    starts = context_starts - words.offsets[doc_indices]
    return pa.record_batch(
        {
            "seed": seeds.view(np.int64),
            "context": rolling_hash.at(context_starts, lengths).view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
        }
    )
