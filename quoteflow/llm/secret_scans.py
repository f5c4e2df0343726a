"""Detect keys, tokens and passwords with high-recall regexes, then filter false positives with a random forest."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import limit_arrow_batch_size
from quoteflow.llm.documents import join_findings, bounded_sample, text_key
from quoteflow.llm.secret_features import (
    LEXICON,
    LONGEST_WORD,
    SHORTEST_WORD,
    find_candidates,
    extract_features,
)
from quoteflow.session import checkpoint_with_metrics, new_scratch_path

MAX_FINDINGS = 20_000
DICTIONARY_WORDS = 20_000
TREES, TREE_DEPTH = 40, 10

_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel | None
    dictionary: frozenset[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` of being a secret. Without a trained forest, all candidates score 1."""
        if self.forest is None:
            return candidates.withColumn("probability", F.lit(1.0))
        predictions = self.forest.transform(
            candidates.select(
                F.struct("*").alias("row"), _feature_vector(self.dictionary)
            )
        )
        return predictions.select(
            "row.*", vector_to_array(F.col("probability"))[1].alias("probability")
        )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = (),
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on at most ``max_findings`` labelled candidates.

    ``findings`` has the ``value``, ``before``, ``after`` and ``path`` columns of :func:`find_secret_candidates`, with
    nulls treated as empty strings, and an ``is_secret`` label. Rows with a null label are ignored. Unless both classes
    are present, no forest is trained and the model accepts every candidate.
    """
    vocabulary = LEXICON.union(dictionary)
    labelled = findings.select(
        *_FEATURE_INPUT_COLUMNS, F.col("is_secret").cast("double").alias("label")
    ).dropna(subset="label")
    training_data = bounded_sample(labelled, max_findings).select(
        _feature_vector(vocabulary), "label"
    )
    training_data, metrics = checkpoint_with_metrics(
        training_data, has_both=F.max("label") > F.min("label")
    )
    if not metrics["has_both"]:
        return SecretModel(None, vocabulary)
    classifier = RandomForestClassifier(
        numTrees=TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="onethird", seed=seed
    )
    # A newly fitted model references its session, which cannot be serialised for tasks. Save and reload to drop it.
    model_path = new_scratch_path(findings.sparkSession, "forest")
    classifier.fit(training_data).save(model_path)
    return SecretModel(RandomForestClassificationModel.load(model_path), vocabulary)


def with_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Scan each text in full and add ``n_candidates`` and ``secrets``, replacing existing columns with those names.

    Each secret has ``start`` and ``end`` offsets in code points, a ``kind`` and a ``probability``; its value is omitted.
    ``path`` names the source path column. Null and empty texts have no candidates, a null path is treated as empty,
    and every input row gets a result, including duplicates.
    """
    secret = F.struct("start", "end", F.lit("secret").alias("kind"), "probability")
    findings = (
        model.score(find_secret_candidates(docs, path))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_candidates"),
            F.sort_array(
                F.collect_list(F.when(F.col("probability") >= min_probability, secret))
            ).alias("secrets"),
        )
    )
    return join_findings(docs, text_key(path), findings).withColumns(
        {
            "n_candidates": F.coalesce("n_candidates", F.lit(0)),
            "secrets": F.coalesce("secrets", F.array()),
        }
    )


def find_secret_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per potential secret, for scoring or review.

    The columns are the text's ``key``, ``doc_id`` and ``path``, followed by the candidate's ``start``, ``end``,
    ``value``, ``before`` and ``after``.
    """

    @F.arrow_udf(
        "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    )
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        fields = {
            "start": pa.int32(),
            "end": pa.int32(),
            **dict.fromkeys(("value", "before", "after"), pa.string()),
        }
        return pa.array(
            (find_candidates(text.as_py()) for text in texts),
            pa.list_(pa.struct(fields)),
        )

    limit_arrow_batch_size(docs.sparkSession)
    # Safe to prefilter: every candidate contains or is preceded by one of these characters.
    prefiltered_docs = docs.where(F.col("text").rlike("[0-9=:]"))
    source_columns = (
        text_key(path).alias("key"),
        "doc_id",
        F.col(path).cast("string").alias("path"),
    )
    return (
        prefiltered_docs.select(
            *source_columns, F.inline_outer(find_candidates_udf("text"))
        )
        .dropna(subset="start")
        .distinct()
    )


def find_common_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top ``count`` lowercase ASCII words by document frequency, breaking ties alphabetically."""
    words = F.regexp_extract_all(
        "text", F.lit(rf"(?<!\S)[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?!\S)"), 0
    )
    doc_frequencies = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return [
        word
        for word, _ in doc_frequencies.orderBy(F.desc("count"), "word")
        .limit(count)
        .collect()
    ]


def _feature_vector(dictionary: frozenset[str]) -> Column:
    @F.arrow_udf("array<double>")
    def extract_features_udf(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.fill_null("").to_pylist() for column in columns))
        return pa.array(
            (extract_features(*row, dictionary) for row in rows), pa.list_(pa.float64())
        )

    return array_to_vector(extract_features_udf(*_FEATURE_INPUT_COLUMNS)).alias(
        "features"
    )
