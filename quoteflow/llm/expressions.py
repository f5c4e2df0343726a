"""Column expressions for words, spans and small constant arrays. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used in a higher-order function."""
    return F.transform(F.array(value), func)[0]


def array_literal(values: Iterable, element_type: str = "bigint") -> Column:
    """Build an array that appears as a single literal in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the ``sorted_values`` less than or equal to ``value`` using binary search. Return 0 for null."""
    bounds = array_literal(sorted_values)
    steps = array_literal(
        (1 << power for power in reversed(range(len(sorted_values).bit_length()))),
        "int",
    )

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds, acc + step - 1) <= value, acc + step).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


def merge_spans(start: Column | str, end: Column | str) -> Column:
    """Aggregate half-open spans into a sorted array, merging overlapping and adjacent spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts = F.filter(
            bounds.starts,
            lambda pos, index: pos > F.coalesce(F.get(bounds.ends, index - 1), pos - 1),
        )
        ends = F.filter(
            bounds.ends,
            lambda pos, index: pos
            < F.coalesce(F.get(bounds.starts, index + 1), pos + 1),
        )
        return F.zip_with(
            starts,
            ends,
            lambda lower, upper: F.struct(lower.alias("start"), upper.alias("end")),
        )

    starts, ends = (F.sort_array(F.collect_list(bound)) for bound in (start, end))
    return evaluate_once(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, or 0 for null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        zero,
    )


def remove_word_spans(text: Column, spans: Column, separators: str = r"\s") -> Column:
    """Remove the words in the merged ``spans`` from ``text``, along with each word's trailing separators.

    ``separators`` is the body of a regex character class, without brackets. The rest of the text is unchanged.
    """

    def remove_spans(tokens: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(tokens)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(tokens, start + 1, end - start), ""
            ),
        )
        return F.concat(
            F.regexp_extract(text, f"^[{separators}]*", 0), F.array_join(segments, "")
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.array_size(spans) > 0, evaluate_once(tokens, remove_spans)
    ).otherwise(text)
