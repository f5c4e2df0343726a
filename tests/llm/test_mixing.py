"""Test source mixing against a queue simulation, and its targets against iterative budget redistribution."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quoteflow.llm import queries
from quoteflow.llm.mixing import assign_round_robin_weights, mix_sources
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    conflicting_columns_preserved,
    collect_records,
    stored,
    with_conflicting_columns,
    split_words,
)


def reference_mixture_targets(
    sizes: dict, weights: dict, budget: float, max_passes: int
) -> dict:
    targets, remaining = {}, dict(weights)
    while remaining:
        share = (budget - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: max_passes * sizes[source]
            for source in remaining
            if remaining[source] * share > max_passes * sizes[source]
        }
        targets |= capped or {
            source: weight * share for source, weight in remaining.items()
        }
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return targets


def test_schedules_documents_by_finish_time_until_budget_is_exhausted(strained):
    rng = random.Random(1)
    weights = {"hot": 1, "small": 5, "other": 2, None: 1.5}
    sources = ["hot"] * 120 + ["small"] * 6 + ["other"] * 50 + [None] * 40
    rows = [
        (index, "w " * rng.randint(1, 30), "en", source)
        for index, source in enumerate(sources)
    ]
    mix = mix_sources(
        documents(strained, rows), weights, budget_words=3000, max_passes=2
    )
    plan = collect_by_doc_id(mix.plan)

    schedule = sorted(
        (position, doc_id)
        for doc_id, row in plan.items()
        for position in row["positions"]
    )
    assert [position for position, _ in schedule] == list(range(len(schedule)))
    words_served = Counter()
    pass_counts = Counter()
    finish_times = []
    for row in (plan[doc_id] for _, doc_id in schedule):
        assert (
            pass_counts[row["doc_id"]]
            == words_served[row["source"]] // row["source_size"]
        )
        pass_counts[row["doc_id"]] += 1
        words_served[row["source"]] += row["size"]
        finish_times.append(words_served[row["source"]] / weights[row["source"]])
    assert finish_times == sorted(finish_times)
    assert 3000 - 30 < words_served.total() <= 3000

    sizes = {row["source"]: row["source_size"] for row in plan.values()}
    targets = reference_mixture_targets(sizes, weights, 3000, 2)
    assert {row["source"]: row["target"] for row in plan.values()} == pytest.approx(
        targets
    )
    assert words_served == pytest.approx(targets, abs=45)
    assert words_served["small"] == 2 * sizes["small"]
    assert (
        sorted(
            (row["mix_position"], row["doc_id"]) for row in collect_records(mix.rows())
        )
        == schedule
    )


def test_mix_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rows = [
        *[(1, "a b", "en", "x")] * 2,
        (2, None, None, "x"),
        (3, "", "en", "x"),
        (None, "a", "", "x"),
    ]
    rows += [
        (4, "w " * 200_000, "en", "unweighted"),
        *((index, "c d", "en", "y") for index in range(5, 25)),
    ]

    def collect_mix(docs):
        mix = mix_sources(
            with_conflicting_columns(docs),
            {"x": 1, "y": 1},
            budget_words=20,
            max_passes=3,
        )
        return sorted(collect_records(mix.rows()), key=lambda row: row["mix_position"])

    result = collect_mix(documents(spark, rows))
    assert [row["source"] for row in result] == list("xyxyxyyyyy")
    assert {row["doc_id"] for row in result if row["source"] == "x"} == {1}
    assert conflicting_columns_preserved(result)
    assert collect_mix(documents(spark, rows[::-1]).repartition(3)) == result


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark,
        [(0, "", "", source) for source in (None, "😀", "\uffff", "a", "Z", "", "a")],
    )
    assert dict(assign_round_robin_weights(docs, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "\uffff": 3,
        "😀": 1,
        None: 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert queries.standard_mix(documents(spark, [])).rows().collect() == []


def test_sample_mix_matches_reference_targets(spark, small_dir):
    docs = stored(small_dir, "documents")
    result = collect_by_doc_id(queries.source_mix(spark, small_dir))
    sizes, words_taken = Counter(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
        words_taken[doc["source"]] += result[doc["doc_id"]]["taken"]
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = reference_mixture_targets(sizes, weights, 1.5 * sizes.total(), 2)
    for doc in docs:
        row = result[doc["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(split_words(doc["text"])),
            sizes[doc["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[doc["source"]])
            and row["taken"] <= 2 * row["size"]
        )
    assert words_taken == pytest.approx(
        targets, abs=max(row["size"] for row in result.values())
    )
