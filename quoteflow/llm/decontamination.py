"""Detect benchmark contamination in training documents and remove the matching passages or documents.

The hashes of all benchmark windows (word n-grams) are broadcast, and each document window is looked up during the
scan: first by its prefix hash, which filters out most windows, and then by its full hash. Only the candidates are
shuffled, and each is verified against the benchmark text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.documents import join_findings, text_key, unique_column_name
from quoteflow.llm.expressions import (
    lower_ascii,
    merge_spans,
    evaluate_once,
    total_span_length,
    text_or_empty,
    remove_word_spans,
)
from quoteflow.operators.lookup import SizedTable
from quoteflow.session import checkpoint_rows

WINDOW_WORDS = 13
MIN_SHARE = 0.05
_PREFIX_WORDS = 4

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Add columns measuring each row's overlap with the ``text`` of the benchmark items.

    Matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. A word is a hit if it falls inside a matching window. The following columns are
    added or overwritten: ``n_words``, ``n_hit``, ``hit_spans`` (word positions), the matching ``item_ids``, and
    ``contaminated``, which is true if there is at least one hit and at least ``min_share`` of the words are hits.

    Null and empty texts have no words in either input. Duplicate rows each get a result, duplicate items count once,
    and items with a null ``item_id`` match but are not listed. An empty benchmark flags no rows.
    """
    matches = _find_contamination(docs, benchmark, window_words).select(
        "key", "hit_spans", "item_ids"
    )
    # Count words before the join so the text column can be pruned if the caller does not select it.
    with_word_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    )
    annotated = join_findings(with_word_counts, text_key(), matches).withColumns(
        {
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
            "n_hit": total_span_length(F.col("hit_spans")),
        }
    )
    return annotated.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), min_share)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving the rest unchanged."""
    matches = _find_contamination(docs, benchmark, window_words)
    contaminated = matches.where(
        _is_contaminated(total_span_length(F.col("hit_spans")), min_share)
    )
    return join_findings(docs, text_key(), contaminated.select("key"), "left_anti")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words from ``text``, keeping all rows. Null and unmatched texts are unchanged."""
    spans_col = unique_column_name(docs, "_spans")
    matches = _find_contamination(docs, benchmark, window_words).select(
        "key", F.col("hit_spans").alias(spans_col)
    )
    cleaned_text = remove_word_spans(F.col("text"), F.col(spans_col), _SEPARATOR_CHARS)
    return (
        join_findings(docs, text_key(), matches)
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )


def _is_contaminated(n_hit: Column, min_share: float) -> Column:
    threshold = Fraction(min_share).limit_denominator(10**6)
    return (n_hit > 0) & (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )


def _normalised_words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``hit_spans`` and ``item_ids`` for each text with a benchmark match."""
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, got {window_words}.")
    windows = SizedTable.stored(_benchmark_windows(benchmark, window_words))
    lengths = sorted(
        length for (length,) in windows.table.select("length").distinct().collect()
    ) or [window_words]
    hashes = SizedTable.of(_window_hashes(windows.table, lengths))

    # Split the hashes into chunks if they are too large for one broadcast. Each chunk rescans the documents.
    n_chunks = max(1, math.ceil(hashes.rows / max(1, hashes.rows_that_fit)))
    hash_sets = (
        hashes.table.where(F.pmod("hash", F.lit(n_chunks)) == chunk)
        for chunk in range(n_chunks)
    )
    candidates = reduce(
        DataFrame.union,
        (
            checkpoint_rows(_find_candidate_windows(docs, hash_set, lengths))
            for hash_set in hash_sets
        ),
    )

    hits = windows.join_to(candidates, ["window"])
    return hits.groupBy("key", "n_words").agg(
        merge_spans("start", F.col("start") + F.col("length")).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct space-joined ``window`` with its ``length`` and the ``item_ids`` that contain it."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    windows = benchmark.select(
        "item_id",
        F.explode(evaluate_once(_normalised_words(), build_windows)).alias("window"),
    )
    distinct = (
        windows.where(F.col("window") != "")
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    return distinct.withColumn("length", F.size(F.split("window", " ")))


def _window_hashes(windows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    words = windows.select("length", F.split("window", " ").alias("words"))
    hashes = {
        "opening": _prefix_hash(F.lit(0), min(lengths)),
        "hash": _window_hash(F.lit(0), max(lengths)),
    }
    return words.withColumns(hashes).drop("words")


def _prefix_hash(start: Column, min_length: int) -> Column:
    """Hash the first ``_PREFIX_WORDS`` words of a window, capped at ``min_length``."""
    return F.xxhash64(
        *(
            F.get("words", start + offset)
            for offset in range(min(min_length, _PREFIX_WORDS))
        )
    )


def _window_hash(start: Column, max_length: int) -> Column:
    """Hash ``length`` words from ``start``, padded to ``max_length`` with nulls, which ``xxhash64`` ignores."""
    return F.xxhash64(
        *(
            F.when(F.col("length") > offset, F.get("words", start + offset))
            for offset in range(max_length)
        )
    )


def _find_candidate_windows(
    docs: DataFrame, hash_set: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return ``key``, ``n_words``, ``start`` and ``window`` for each document window whose hash is in ``hash_set``."""
    start, n_words = F.col("start"), F.size("words")
    texts = docs.select(text_key().alias("key"), _normalised_words().alias("words"))
    # With an inner explode, Spark would tokenise every text a second time just to filter out empty arrays.
    positions = texts.select(
        "key", "words", F.posexplode_outer("words").alias("start", "word")
    ).drop("word")
    # Short items can add many window lengths, so each position probes only the lengths with a matching prefix.
    prefixes = F.broadcast(hash_set.select("opening", "length").distinct())
    prefix_matches = positions.withColumn(
        "opening", _prefix_hash(start, min(lengths))
    ).join(prefixes, "opening")
    probes = prefix_matches.where(start + F.col("length") <= n_words).withColumn(
        "hash", _window_hash(start, max(lengths))
    )
    window = F.array_join(F.slice("words", start + 1, F.col("length")), " ")
    candidates = probes.join(F.broadcast(hash_set), "hash", "left_semi")
    return candidates.select(
        "key", n_words.cast("long").alias("n_words"), "start", window.alias("window")
    ).distinct()
