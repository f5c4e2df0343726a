"""Test PII patterns against reference regexes, CRF inference against enumeration, and the model on held-out texts.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteflow.llm.crf import Crf, Graph
from quoteflow.llm.pii import find_pii, train_pii_model, with_pii
from quoteflow.llm.pii_patterns import find_pattern_spans
from quoteflow.llm.queries import pii_report
from quoteflow.llm.redaction import redact_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


def make_annotated_example(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a text and its PII spans.

    The text contains a name after a title or in an email address, a phone number, and then the name on its own
    among other capitalised words.
    """
    name, repeated_word, other_word = (
        word.capitalize() for word in generate_words(rng, 3, 10**8)
    )
    first_mention = (
        ("Dr. ", name, "name")
        if rng.random() < 0.7
        else ("", f"{name.lower()}.7@example.org", "email")
    )
    numbers = [f"555-{rng.randrange(1000, 9999)}" for _ in range(2)]
    later_mentions = [
        ("", name, "name"),
        ("", repeated_word, None),
        ("", repeated_word, None),
        ("", other_word, None),
        ("order ", numbers[0], None),
    ]
    text, spans = "é", []
    for prefix, value, kind in [
        first_mention,
        ("call ", numbers[1], "phone"),
        *rng.sample(later_mentions, len(later_mentions)),
    ]:
        text += f" {' '.join(generate_words(rng, 8, 300))} {prefix}"
        spans += [(kind, len(text), len(text) + len(value))] * bool(kind)
        text += value + rng.choice(["", ","])
    return text, spans


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    rng = random.Random(13)
    edge_cases = [
        (None, []),
        ("x", None),
        ("", []),
        ("A b", [("unknown", 0, 1), ("name", None, 1), None]),
    ]
    return train_pii_model(
        spark.createDataFrame(
            [*(make_annotated_example(rng) for _ in range(700)), *edge_cases],
            EXAMPLES_SCHEMA,
        ),
        600,
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@.-+ 1é", "256", "007", "a@b.c", "1.2."]), max_size=25
    ).map("".join)
)
def test_email_and_ip_spans_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ips = (
        ip
        for ip in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
        if max(map(int, ip[0].split("."))) <= 255
    )
    expected = [
        *(("email", *match.span()) for match in emails),
        *(("ip", *match.span()) for match in ips),
    ]
    assert [
        span for span in find_pattern_spans(text) if span.kind in ("email", "ip")
    ] == expected


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("4111 1111-1111 1111", ["card"]),
        ("4111111111111112", []),
        ("378282246310005", []),
        ("0004111111111111111", ["card"]),
        ("0000 4111111111111111", []),
        ("+1 (202) 555-0100", ["phone"]),
        ("+1234567", []),
        ("+4111111111111111", ["card"]),
        ("+10.20.30.40", ["ip", "phone"]),
    ],
)
def test_validates_card_and_phone_numbers(text, kinds):
    assert [span.kind for span in find_pattern_spans(text)] == kinds


def test_marginals_and_gradients_are_exact_on_acyclic_graph():
    rng = np.random.default_rng(1)
    weights = np.hstack([rng.normal(size=(3, 5)), np.zeros((3, 1))])
    crf = Crf(pa.array(range(5), pa.uint64()), weights, rng.normal(size=(2, 3, 3)))
    edges = (np.array([0, 1, 3]), np.array([1, 2, 4])), (np.array([1]), np.array([4]))
    graph = Graph(np.arange(5, dtype=np.uint64)[None], edges)
    true_labels = (0, 2, 1, 1, 0)

    joint = np.zeros((3,) * 5)
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise = sum(
            table[labels[a], labels[b]].sum()
            for table, (a, b) in zip(crf.potentials, edges)
        )
        joint[tuple(labels)] = np.exp(weights[labels, range(5)].sum() + pairwise)
    joint /= joint.sum()
    assert np.allclose(
        crf.marginals(graph).T,
        [np.einsum(joint, range(5), [node]) for node in range(5)],
    )
    observed_counts = np.outer(np.eye(3)[true_labels[1]], np.eye(3)[true_labels[4]])
    assert np.allclose(
        crf.gradients(graph, np.array(true_labels))[1][1],
        observed_counts - joint.sum(axis=(0, 2, 3)),
    )


def test_skip_edges_detect_names_missed_by_linear_chain(model):
    rng = random.Random(14)
    texts, spans = zip(*(make_annotated_example(rng) for _ in range(200)))

    def compute_accuracy(crf: Crf) -> float:
        predictions = find_pii(pa.array(texts), crf)
        return np.mean(
            [
                {span[:3] for span in actual} == set(expected)
                for actual, expected in zip(predictions, spans)
            ]
        )

    assert compute_accuracy(model) >= 0.95
    assert (
        compute_accuracy(replace(model, potentials=model.potentials * [[[1]], [[0]]]))
        < 0.3
    )


def test_detects_patterns_inside_very_long_word(model):
    minified = '{"pad":"' + "x" * 300 + '","to":"a@example.org","from":"10.0.0.1"}'
    _, spans, _ = find_pii(pa.array([None, minified, "plain"]), model)
    assert [minified[start:end] for _, start, end, _ in spans] == [
        "a@example.org",
        "10.0.0.1",
    ]


def test_redacts_pii_and_preserves_edge_case_rows(strained, model):
    long_text = (
        f"{'a' * 200_000} {'1' * 200_000} {'The end. ' * 30_000} 😀 x@example.org"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        *[(9, "😀 to Dr. Tarnel, at 10.0.0.1 and so on as Tarnel wrote")] * 2,
    ]
    annotated = with_pii(with_conflicting_columns(documents(strained, rows)), model)
    result = collect_records(annotated.withColumn("text", redact_spans("text", "pii")))
    redacted = {
        None: long_text.replace("x@example.org", "<EMAIL>"),
        9: "😀 to Dr. <NAME>, at <IP> and so on as <NAME> wrote",
    }
    assert (
        len(result) == len(rows)
        and {row["doc_id"]: row["text"] for row in result} == dict(rows) | redacted
    )
    assert conflicting_columns_preserved(result)
    assert with_pii(documents(strained, []), model).collect() == []


def test_untrained_model_reports_only_pattern_matches(spark):
    untrained = train_pii_model(spark.createDataFrame([], EXAMPLES_SCHEMA))
    (row,) = pii_report(
        documents(spark, [(1, "Dr. Tarnel 1.2.3.4 é a@b.c")]), untrained
    ).collect()
    spans = "email:21:26,ip:11:18"
    assert row == (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
