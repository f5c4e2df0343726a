"""PII detection with a skip-chain conditional random field (CRF; Sutton and McCallum, 2004).

Regex patterns detect PII with a fixed format. The CRF adds context-dependent entities, such as names and numbers in
local formats. It links adjacent tokens as well as repeated or similar tokens across a document, so a name that is
recognised in "Dr. Okafor" or in an email address is also detected where it appears without such cues.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.batches import limit_arrow_batch_size, sliced
from quoteflow.llm.crf import Crf
from quoteflow.llm.documents import bounded_sample
from quoteflow.llm.pii_patterns import Span
from quoteflow.llm.pii_tokens import EDGE_KINDS, LABELS, Tokens

MAX_EXAMPLES = 2000
MAX_EXAMPLE_CHARS = 10_000
EPOCHS = 5
MIN_CONFIDENCE = 0.6
_TRAIN_BATCH_SIZE = 16

_FINDINGS_SCHEMA = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def train_pii_model(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
    epochs: int = EPOCHS,
) -> Crf:
    """Train the CRF on up to ``max_examples`` annotated texts, skipping any longer than ``max_example_chars``.

    Each example has a ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` structs with code point
    offsets. Pattern matches are labelled automatically. Examples with null text or spans are skipped, as are spans
    of an unknown kind. A model trained on no examples detects nothing beyond the pattern matches.
    """
    valid_examples = (
        examples.select("text", "spans")
        .dropna()
        .where(F.length("text") <= max_example_chars)
    )
    batches = []
    for batch in (
        bounded_sample(valid_examples, max_examples)
        .toArrow()
        .combine_chunks()
        .to_batches(_TRAIN_BATCH_SIZE)
    ):
        tokens = Tokens.of(batch["text"])
        spans = [
            [*_parse_annotations(annotations), *pattern_spans]
            for annotations, pattern_spans in zip(
                batch["spans"].to_pylist(), tokens.patterns
            )
        ]
        batches.append((tokens.graph, tokens.labels(spans)))
    return Crf.fit(batches, len(LABELS), len(EDGE_KINDS), epochs)


def with_pii(
    docs: DataFrame, model: Crf, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add or replace a ``pii`` column with the PII spans detected in each full text. Requires no shuffle.

    The column is an array of ``kind``, ``start``, ``end`` and ``by_pattern`` structs, sorted by kind in ``LABELS``
    order and then by start. It includes every pattern match. The model adds spans of tokens that overlap no pattern
    match and have a PII probability of at least ``min_confidence``.
    Null and empty texts get an empty array. Rows are not deduplicated.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int32(),
                "end": pa.int32(),
                "by_pattern": pa.bool_(),
            }
        )
        for texts in batches:
            chunk_results = (
                find_pii(chunk["text"], model, min_confidence)
                for chunk in sliced([pa.record_batch({"text": texts})])
            )
            yield pa.array(
                [spans for chunk in chunk_results for spans in chunk],
                pa.list_(span_type),
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("pii", detect_pii("text"))


def find_pii(
    texts: pa.Array, model: Crf, min_confidence: float = MIN_CONFIDENCE
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans for each text in a batch, as described in :func:`with_pii`."""
    tokens = Tokens.of(texts)
    marginals = model.marginals(tokens.graph)
    is_model_detection = (1 - marginals[0] >= min_confidence) & (
        tokens.labels(tokens.patterns) == 0
    )
    labels = np.where(is_model_detection, marginals.argmax(axis=0), 0)
    spans_by_text = (
        [
            *((*span, True) for span in pattern_spans),
            *((*span, False) for span in model_spans),
        ]
        for pattern_spans, model_spans in zip(tokens.patterns, tokens.spans(labels))
    )
    return [
        sorted(spans, key=lambda span: (LABELS.index(span[0]), span[1]))
        for spans in spans_by_text
    ]


def _parse_annotations(spans: list[dict | None]) -> list[Span]:
    parsed_spans = (
        Span(span["kind"], span["start"], span["end"]) for span in spans if span
    )
    return [span for span in parsed_spans if span.kind in LABELS and None not in span]
