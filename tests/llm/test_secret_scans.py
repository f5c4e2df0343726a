"""Test candidate extraction on hand-written cases, and the forest classifier on held-out findings.

All keys and passwords are made up for the tests.
"""

from __future__ import annotations

import random
import string

import pytest

from quoteflow.llm.queries import secret_report
from quoteflow.llm.redaction import redact_spans
from quoteflow.llm.secret_features import find_candidates, count_dictionary_chars
from quoteflow.llm.secret_scans import (
    SecretModel,
    find_common_words,
    find_secret_candidates,
    train_secret_model,
    with_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

DICTIONARY = ["river", "stone", "garden", "window", "silver", "market"]


def make_labelled_documents(
    rng: random.Random, count: int
) -> list[tuple[int, str, str, str, bool]]:
    """Generate documents with one candidate each. Each false positive type differs from a secret in one respect."""
    rows = []
    for doc_id in range(count):
        alphabet = rng.choice([string.hexdigits, string.ascii_lowercase])
        key = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        name, value, path, is_secret = rng.choice(
            [
                *[("api_key", key, "app/main.py", True)] * 3,
                ("commit", key, "app/main.py", False),
                ("api_key", key, "tests/main.py", False),
                ("api_key", "".join(rng.sample(DICTIONARY, 5)), "app/main.py", False),
                ("api_key", "".join(sorted(key)), "app/main.py", False),
            ]
        )
        rows.append(
            (
                doc_id,
                f'{" ".join(generate_words(rng, 9))} {name} = "{value}" and so on',
                "en",
                path,
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    rows = make_labelled_documents(random.Random(15), 700)
    labels = spark.createDataFrame(
        [(row[0], row[-1]) for row in rows[:-5]], "doc_id long, is_secret boolean"
    )
    findings = find_secret_candidates(documents(spark, rows)).join(
        labels, "doc_id", "left"
    )
    return train_secret_model(findings, DICTIONARY, max_findings=600)


def test_candidates_are_url_passwords_assigned_values_and_long_tokens_with_a_digit():
    text = f"é url=db://me:hunter2@host pw: 'opensesame' n=short https://example.org {'a' * 30} {'b' * 19}1=="
    values = [
        text[candidate.start : candidate.end] for candidate in find_candidates(text)
    ]
    assert values == ["hunter2", "opensesame", f"{'b' * 19}1=="]
    assert count_dictionary_chars("riverxxstonegard", set(DICTIONARY)) == 10


def test_classifier_filters_each_false_positive_type(spark, model):
    rows = make_labelled_documents(random.Random(16), 300)
    result = collect_by_doc_id(secret_report(documents(spark, rows), model))
    assert all(row["n_candidates"] == 1 for row in result.values())
    assert sum(result[row[0]]["n_secrets"] == row[-1] for row in rows) >= 0.98 * len(
        rows
    )


def test_redacts_secrets_and_preserves_edge_case_rows(strained, model):
    key = "9fB2c7Ee41a0D3b8F65c1dA7e2"
    long_text = f"{'word ' * 100_000}{'z' * 100_000} token={key}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(9, f"😀 key: {key}")] * 2,
    ]
    annotated = with_secrets(with_conflicting_columns(documents(strained, rows)), model)
    result = collect_records(
        annotated.withColumn("text", redact_spans("text", "secrets"))
    )
    redacted = {doc_id: text and text.replace(key, "<SECRET>") for doc_id, text in rows}
    assert (
        len(result) == len(rows)
        and {row["doc_id"]: row["text"] for row in result} == redacted
    )
    assert conflicting_columns_preserved(result)
    assert with_secrets(documents(strained, []), model).collect() == []


def test_untrained_model_flags_every_candidate(spark):
    findings = spark.createDataFrame(
        [], "value string, before string, after string, path string, is_secret boolean"
    )
    report = secret_report(
        documents(spark, [(1, "name=riverstone")]), train_secret_model(findings)
    )
    assert report.collect() == [(1, 1, 1, "5:15")]


def test_common_words_are_ranked_by_document_frequency(spark):
    docs = documents(
        spark,
        enumerate(
            ["zebra zebra zebra stone", "stone river the", "river Apple apple", None]
        ),
    )
    assert find_common_words(docs, 3) == ["river", "stone", "apple"]
