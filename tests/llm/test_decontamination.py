"""Tests for benchmark decontamination against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quoteflow.llm import queries
from quoteflow.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    with_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    run_reference_sql,
    stored,
    with_conflicting_columns,
)


def normalise_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[int]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, normalise_words(item)) for item_id, item in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    words = normalise_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_matches_brute_force_when_benchmark_needs_multiple_broadcasts(strained):
    rng = random.Random(2)
    items = [
        (index, " ".join(generate_words(rng, length, 4)))
        for index, length in enumerate((3, 4, 5, 6, 9, 20, 20))
    ]
    items += [
        items[0],
        (7, items[1][1].upper()),
        (8, None),
        (9, "?!"),
        (None, "ÉtÉ, été"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("-".join(generate_words(rng, length, 4)) for length in range(60)),
            ]
        )
    ]
    rows += [rows[-1], (None, rows[-2][1]), (20, items[2][1])]

    docs = with_conflicting_columns(documents(strained, rows))
    result = collect_records(with_contamination(docs, benchmark(strained, items), 5))
    assert len(result) == len(rows) and conflicting_columns_preserved(result)
    for row in result:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == reference_contamination(row["text"], items, 5)


@pytest.mark.parametrize("shortest", [1, 6])
def test_distinguishes_items_of_different_lengths_with_shared_prefix(spark, shortest):
    words = [f"w{index}" for index in range(15)]
    items = [(length, " ".join(words[:length])) for length in range(shortest, 16)]
    texts = [
        " ".join(["before", *words[:length], *suffix])
        for length in range(16)
        for suffix in ([], ["after"] * 13)
    ]
    result = collect_records(
        with_contamination(documents(spark, enumerate(texts)), benchmark(spark, items))
    )
    actual = {
        row["text"]: (row["n_words"], row["n_hit"], row["item_ids"]) for row in result
    }
    assert actual == {text: reference_contamination(text, items, 13) for text in texts}


def test_contamination_threshold_is_five_percent_inclusive(spark):
    rng = random.Random(3)
    item = " ".join(generate_words(rng, 13))
    rows = [
        (n_words, " ".join([*generate_words(rng, n_words - 13), item]))
        for n_words in (260, 261, 150_000)
    ]
    docs = documents(spark, [*rows, (1, item.rpartition(" ")[0]), (2, None)])
    items = benchmark(spark, [(0, item)])
    actual = {
        row["doc_id"]: (row["n_hit"], row["contaminated"])
        for row in collect_records(with_contamination(docs, items))
    }
    assert actual == {
        260: (13, True),
        261: (13, False),
        150_000: (13, False),
        1: (0, False),
        2: (0, False),
    }
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and set(
        collect_by_doc_id(clean_docs)
    ) == {261, 150_000, 1, 2}


def test_passage_removal_preserves_surrounding_text(spark):
    docs = documents(
        spark,
        [
            (1, "  Keep_this: What IS, two? And\nthis. what is two"),
            (2, None),
            (3, " what is "),
        ],
    )
    clean_docs = remove_benchmark_passages(docs, benchmark(spark, [(0, "what is two")]))
    assert clean_docs.columns == docs.columns
    assert dict(clean_docs.select("doc_id", "text").collect()) == {
        1: "  Keep_this: And\nthis. ",
        2: None,
        3: " what is ",
    }


def test_empty_tables(spark):
    assert (
        with_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_sample_data_matches_brute_force_and_reference_sql(spark, small_dir):
    items = [(item["item_id"], item["text"]) for item in stored(small_dir, "benchmark")]
    result = collect_by_doc_id(queries.benchmark_contamination(spark, small_dir))
    for doc in stored(small_dir, "documents"):
        n_words, n_hit, matched_ids = reference_contamination(doc["text"], items, 13)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected = [
            doc["doc_id"],
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            0 < n_words <= 20 * n_hit,
        ]
        assert list(result[doc["doc_id"]].values()) == expected
    assert any(row["contaminated"] for row in result.values())
    assert_same_rows(
        [row.values() for row in result.values()],
        run_reference_sql("benchmark_contamination", small_dir),
    )
