"""Test metrics against plain Python, the binomial bound against exact fractions, and cutoffs on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.quality import (
    RiskBound,
    Rule,
    binomial_allowance,
    calibrate_cutoffs,
    drop_low_quality,
    apply_cutoffs,
    measure,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    stored,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(4)
    repeated = generate_words(rng, 15) * 2
    boundary_cases = [
        generate_words(rng, 49),
        generate_words(rng, 50),
        repeated + generate_words(rng, 30),
        repeated + generate_words(rng, 29),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        " ".join(generate_words(rng, 100_000, 60)),
    ]
    texts += ["".join(rng.choices("ab#<É \n\r\t", k=300)) for _ in range(30)]
    result = collect_by_doc_id(measure(documents(spark, enumerate(texts))))
    assert all(
        reference_quality_metrics(text).items() <= result[index].items()
        for index, text in enumerate(texts)
    )
    assert [
        result[len(EDGE_CASE_TEXTS) + index]["base_failed"] for index in range(4)
    ] == [True, False, False, True]


def test_allowance_matches_exact_binomial_cdf(spark):
    p = Fraction(1, 20)
    trials = spark.createDataFrame(
        [(0,), (1,), (71,), (72,), (500,), (1500,)], "n long"
    )
    for n, allowance in trials.select(
        "n", binomial_allowance(F.col("n"), 0.05, 0.025)
    ).collect():
        terms = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 10 + 1)
        )
        assert allowance == sum(cdf <= Fraction(1, 40) for cdf in accumulate(terms))


def test_greedy_cutoffs_respect_false_rejection_bound_per_stratum(spark):
    """The classes overlap and bad documents are weighted above good ones, so only the risk bound limits rejections."""
    doc_id, is_good = F.col("id"), F.col("id") % 5 > 0
    stratum = F.when(doc_id % 3 == 0, "wide").when(doc_id % 1000 == 1, "rare")
    metric_range = F.when(stratum == "wide", 600).otherwise(200)
    metrics = {
        name: F.pmod(F.xxhash64(doc_id, F.lit(name)), metric_range)
        + F.when(is_good, 0).otherwise(100)
        for name in "xy"
    }
    doc_metrics = spark.range(120_000).withColumns(
        {
            "doc_id": doc_id,
            "stratum": stratum,
            "base_failed": F.lit(False),
            "all": F.lit(1000),
            **metrics,
        }
    )
    rules = Rule("x", "x", "all"), Rule("y", "y", "all")
    calibration_labels = doc_metrics.where(doc_id < 6000).select(
        "doc_id", is_good.cast("int").alias("quality")
    )
    cutoffs = calibrate_cutoffs(
        doc_metrics,
        calibration_labels,
        rules,
        RiskBound(false_rejection=0.1, confidence=0.99, good_worth=0.01),
    )
    eval_docs = apply_cutoffs(doc_metrics, cutoffs, rules).where(
        is_good & (doc_id >= 6000)
    )
    rejection_rates = dict(
        eval_docs.groupBy("stratum").agg(F.avg((~F.col("kept")).cast("int"))).collect()
    )
    assert rejection_rates == {
        "wide": pytest.approx(0.075, abs=0.025),
        None: pytest.approx(0.075, abs=0.025),
        "rare": 0,
    }


def test_drops_low_quality_documents_and_handles_edge_cases(strained):
    rng = random.Random(5)
    rows = [
        (index, (" " if index % 10 else " | ").join(generate_words(rng, 60)))
        for index in range(300)
    ]
    rows += [rows[1], (None, rows[2][1]), (None, rows[0][1]), (3, None), (4, "")]
    label_rows = [(index, int(index % 10 > 0)) for index in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(strained, rows))
    filtered = drop_low_quality(docs, labels(strained, label_rows))
    result = collect_records(filtered)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        row for row in rows if row[1] and "|" not in row[1]
    )
    assert filtered.columns == docs.columns and conflicting_columns_preserved(result)


def test_handles_empty_document_and_label_tables(spark):
    assert (
        drop_low_quality(documents(spark, []), labels(spark, [(1, 1)])).collect() == []
    )
    docs = documents(
        spark, [(1, " | ".join(generate_words(random.Random(6), 60))), (2, "short")]
    )
    assert set(collect_by_doc_id(drop_low_quality(docs, labels(spark, [])))) == {1}


def test_sample_cutoffs_reject_only_low_quality_documents(spark, medium_dir):
    result = collect_by_doc_id(queries.quality_verdicts(spark, medium_dir))
    assert all(
        reference_quality_metrics(doc["text"]).items() <= result[doc["doc_id"]].items()
        for doc in stored(medium_dir, "documents")
    )
    rejected_by_cutoff = {
        doc_id
        for doc_id, row in result.items()
        if not row["kept"] and not row["base_failed"]
    }
    assert {
        label["quality"]
        for label in stored(medium_dir, "labels")
        if label["doc_id"] in rejected_by_cutoff
    } == {0}
