"""Named corpus queries. Each applies one operator to a full table in a data directory and returns per-row results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import (
    decontamination,
    jaccard,
    mixing,
    passages,
    quality,
    sharding,
    token_files,
    urls,
)
from quoteflow.llm.crf import Crf
from quoteflow.llm.expressions import (
    total_span_length,
    text_or_empty,
    remove_word_spans,
)
from quoteflow.llm.pii import with_pii
from quoteflow.llm.pii_patterns import PATTERN_KINDS
from quoteflow.llm.reputation import Reputation
from quoteflow.llm.secret_scans import SecretModel, with_secrets
from quoteflow.session import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET_SHARE, MIX_PASSES = 1.5, 2
SHARDS = 16
JOIN_SHINGLE_WORDS, JOIN_THRESHOLD = 4, 0.85
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix with a budget of 1.5x the corpus word count, round-robin weights 3, 1, 2 and at most two passes per source."""
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, budget_share=MIX_BUDGET_SHARE, max_passes=MIX_PASSES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, and the target for its source."""
    plan = standard_mix(read_table(spark, data_dir, "documents")).plan
    first_position = F.get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "weight",
        first_position,
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for loaders to verify.

    The sharding invariant (``law``) is equal row counts (``rows``). Assignments after adding a shard are therefore
    not guaranteed, and ``grown_shard`` is null.
    """
    text_bytes = text_or_empty().cast("binary")
    checksums = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        checksums.withColumn("law", F.lit("rows")), SHARDS
    )
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, and a count and digest of the matching items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.with_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language's cutoffs."""
    assessed = quality.assess_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and count repeated words per document."""
    annotated = passages.with_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return annotated.select(
        "doc_id",
        F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("n_words"),
        (F.size("repeated_spans") > 0).alias("has_repeat"),
        total_span_length(F.col("repeated_spans")).alias("n_repeated_words"),
        total_span_length(F.col("removed_spans")).alias("n_removed_words"),
        _format_spans(F.col("removed_spans"), "start", "end").alias("spans"),
        remove_word_spans(F.col("text"), F.col("removed_spans")).alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(docs, JOIN_SHINGLE_WORDS, JOIN_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules and host reputation derived from page content."""
    pages = read_table(spark, data_dir, "pages")
    classified = urls.with_url_verdicts(
        pages, Reputation.fit(urls.label_pages_by_content(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as encoded token ids, then read back each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = str(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pii_report(docs: DataFrame, model: Crf) -> DataFrame:
    """Return per-kind counts and a digest of each document's pattern matches, plus all pattern and model spans."""
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return _count(F.filter(pattern_spans, lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return with_pii(docs.select("doc_id", "text"), model).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii"), "kind", "start", "end").alias("spans"),
        (_count("pii") - _count(pattern_spans)).alias("n_added"),
    )


def secret_report(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each document's candidate count, and the count and spans of its detected secrets."""
    return with_secrets(docs, model).select(
        "doc_id",
        "n_candidates",
        _count("secrets").alias("n_secrets"),
        _format_spans(F.col("secrets"), "start", "end").alias("spans"),
    )


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
