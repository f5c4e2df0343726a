"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    conflicting_columns_preserved,
    generate_words,
    collect_records,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    with_conflicting_columns(documents(spark, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(18)
    texts = {doc_id: generate_words(rng, 100) for doc_id in range(200)}
    benchmark_item = generate_words(rng, 20)
    low_quality = {
        doc_id: [f"{word}###" for word in generate_words(rng, 100)]
        for doc_id in (200, 201)
    }
    texts |= {
        **low_quality,
        300: texts[0],
        301: replace_random_words(rng, texts[1], 1),
        400: benchmark_item + generate_words(rng, 100),
    }
    texts[500] = ["long"] * 100_000
    rows = [
        (doc_id, " ".join(words), "en", "ab"[doc_id % 2])
        for doc_id, words in texts.items()
    ]
    rows += [
        rows[5],
        *((600 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id in range(201)]
    data_dir = write_tables(
        spark, tmp_path, rows, label_rows, [(0, " ".join(benchmark_item))]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )

    assert stage_id_counts[:3] == [
        Counter([*range(200), *extra_ids])
        for extra_ids in ([5, 300, 301, 400], [400], [])
    ]
    result = collect_records(docs)
    assert stage_id_counts[3] == stage_id_counts[4] and Counter(
        row["source"] for row in result
    ) == {"a": 200, "b": 100}
    assert set(Counter(row["shard"] for row in result).values()) == {18, 19}
    assert conflicting_columns_preserved(result)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
        .select("shard", "slot")
        .collect()
        == []
    )
