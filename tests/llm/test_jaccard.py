"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from quoteflow.llm import jaccard, queries, shingles
from quoteflow.llm.jaccard import (
    PrefixIndex,
    choose_depth,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_table, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    run_reference_sql,
    stored,
    with_conflicting_columns,
    split_words,
)


def build_shingle_sets(texts: dict[int, str | None], size: int) -> dict[int, set]:
    tokens = {doc_id: split_words(ascii_lower(text)) for doc_id, text in texts.items()}
    starts = {
        doc_id: range(max(len(words) - size + 1, bool(words)))
        for doc_id, words in tokens.items()
    }
    return {
        doc_id: {tuple(words[i : i + size]) for i in starts[doc_id]}
        for doc_id, words in tokens.items()
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, set], threshold: str
) -> set[tuple[int, int]]:
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= Fraction(threshold)
    }


def brute_force_clusters(
    texts: dict[int, str | None], size: int, threshold: str
) -> set[tuple[int, int, int]]:
    shingle_sets = build_shingle_sets(texts, size)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for pair in brute_force_similar_pairs(shingle_sets, threshold):
        min_id, max_id = sorted(cluster_ids[member] for member in pair)
        cluster_ids = {
            doc_id: min_id if cluster == max_id else cluster
            for doc_id, cluster in cluster_ids.items()
        }
    return {
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id]) for doc_id in texts
    }


def make_near_duplicate_texts(seed: int) -> dict[int, str | None]:
    """Generate near-threshold variants, a chain of cumulative edits, growing prefixes and small-vocabulary texts."""
    rng = random.Random(seed)
    footer = generate_words(rng, 12)
    source = generate_words(rng, 90)
    chain = [generate_words(rng, 70)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        replace_random_words(rng, source, rng.randrange(4)) + footer for _ in range(40)
    ]
    texts += [
        *chain,
        *(source[:size] for size in range(1, 60, 3)),
        *(generate_words(rng, n % 9) + footer for n in range(30)),
    ]
    texts += [generate_words(rng, rng.randrange(1, 40), 2) for _ in range(40)]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, texts),
        "\n".join(chain[0]).upper(),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_clusters_match_brute_force_with_hot_shingles_tiling_and_many_lanes(
    strained, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 20)
    monkeypatch.setattr(shingles, "LANE_SHINGLES", 500)
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 5)
    texts = make_near_duplicate_texts(7)
    clusters = cluster_near_duplicates(documents(strained, texts.items()), 4, 0.85)
    assert set(clusters.collect()) == brute_force_clusters(texts, 4, "0.85")


def test_pairs_match_brute_force_over_distinct_texts(spark):
    texts = make_near_duplicate_texts(8)
    min_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    pairs = (
        PrefixIndex.of(documents(spark, texts.items()), 3, 0.6)
        .pairs()
        .select("a", "b")
        .collect()
    )
    assert sorted(pairs) == sorted(
        brute_force_similar_pairs(
            build_shingle_sets({doc_id: text for text, doc_id in min_ids.items()}, 3),
            "0.6",
        )
    )


def test_deduplication_uses_inclusive_threshold_and_handles_edge_cases(spark):
    rng = random.Random(9)
    at_threshold = generate_words(rng, 104)
    below_threshold = generate_words(rng, 104)
    long_doc = generate_words(rng, 150_000)
    texts = [
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        long_doc,
        replace_random_words(rng, long_doc, 500),
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (6, None),
        (7, None),
        (8, ""),
        *[(None, "x"), (9, "y")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    result = collect_records(deduplicated)
    assert sorted((row["doc_id"] for row in result), key=str) == [
        0,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        None,
        None,
    ]
    assert deduplicated.columns == docs.columns and conflicting_columns_preserved(
        result
    )


def test_prefix_depth_increases_with_rare_shingles():
    assert choose_depth(np.full(200, 2), 200, 170) == jaccard.MAX_DEPTH
    assert choose_depth(np.array([2] * 34 + [10_000] * 166), 200, 170) == 4
    assert choose_depth(np.array([2] * 31 + [10_000] * 169), 200, 170) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force_and_reference_sql(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small_dir, "documents")}
    clusters = queries.near_duplicates(spark, small_dir).toArrow()
    assert set(to_row_tuples(clusters)) == brute_force_clusters(texts, 4, "0.85")
    assert_same_table(clusters, run_reference_sql("near_duplicates", small_dir))
