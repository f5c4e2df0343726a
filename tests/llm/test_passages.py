"""Test repeated passage detection against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from quoteflow.llm import queries
from quoteflow.llm.passages import (
    remove_repeated_passages,
    minimisers,
    with_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    stored,
    with_conflicting_columns,
    split_words,
)


def brute_force_duplicate_positions(
    texts: dict[int, str | None], size: int
) -> dict[int, tuple[set[int], set[int]]]:
    """Return each document's word positions in duplicate windows, including and excluding first occurrences."""
    window_index = defaultdict(list)
    covered = {doc_id: (set(), set()) for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - size + 1):
            window_index[tuple(words[start : start + size])].append((doc_id, start))
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            for positions in covered[doc_id][: 1 + (rank > 0)]:
                positions.update(range(start, start + size))
    return covered


def spans_to_positions(spans: list[dict]) -> set[int]:
    assert all(
        first["end"] < second["start"] for first, second in zip(spans, spans[1:])
    )
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }


@pytest.mark.parametrize(("size", "seed_words"), [(12, None), (9, 9)])
def test_spans_match_brute_force(strained, size, seed_words):
    rng = random.Random(size)
    source = generate_words(rng, 60)
    hot_passage = generate_words(rng, size)
    texts = [
        replace_random_words(rng, source, rng.randrange(5))[rng.randrange(20) :]
        for _ in range(25)
    ]
    texts += [
        generate_words(rng, n % 7) + hot_passage[n % 2 :] + generate_words(rng, n % 5)
        for n in range(90)
    ]
    texts += [generate_words(rng, 40, 2) for _ in range(10)] + [
        ["echo"] * 200,
        generate_words(rng, 20) * 2,
    ]
    corpus = dict(
        enumerate([*EDGE_CASE_TEXTS, *map(" ".join, texts), "\n\t".join(source)])
    )
    result = collect_by_doc_id(
        with_repeated_passages(documents(strained, corpus.items()), size, seed_words)
    )
    actual = {
        doc_id: (
            spans_to_positions(row["repeated_spans"]),
            spans_to_positions(row["removed_spans"]),
        )
        for doc_id, row in result.items()
    }
    assert actual == brute_force_duplicate_positions(corpus, size)


def test_keeps_first_occurrence_and_handles_edge_cases(spark):
    rng = random.Random(10)
    long_text = " ".join(generate_words(rng, 150_000))
    short_text = " ".join(generate_words(rng, 49))
    passage = " ".join(long_text.split()[70_000:70_050])
    rows = [
        (1, long_text),
        (2, f" Before\n{passage}\n\nafter. "),
        (3, short_text),
        (4, short_text),
        (5, None),
        (None, passage),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[0]]))
    deduplicated = remove_repeated_passages(docs)
    result = collect_records(deduplicated)
    assert len(result) == 6 and {row["doc_id"]: row["text"] for row in result} == dict(
        rows
    ) | {2: " Before\nafter. "}
    assert deduplicated.columns == docs.columns and conflicting_columns_preserved(
        result
    )


def test_minimisers_select_leftmost_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64) << 40
    for width in (1, 2, 7, 35):
        expected = [
            start + hashes[start : start + width].argmin()
            for start in range(201 - width)
        ]
        assert minimisers(hashes, width).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_passages_match_brute_force(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small_dir, "documents")}
    result = collect_by_doc_id(queries.repeated_passages(spark, small_dir))
    for doc_id, (repeated, removed) in brute_force_duplicate_positions(
        texts, 50
    ).items():
        row = result[doc_id]
        assert (row["n_repeated_words"], row["n_removed_words"]) == (
            len(repeated),
            len(removed),
        )
        assert split_words(row["text"]) == [
            word
            for i, word in enumerate(split_words(texts[doc_id]))
            if i not in removed
        ]
