"""Redact detected spans by replacing them with placeholders that name their kind."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span (a ``kind``, ``start`` and ``end`` struct) in ``text`` with a ``<KIND>`` placeholder.

    Overlapping spans are merged under the first span's placeholder. Null texts and texts with no spans are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans_by_text: pa.Array) -> pa.Array:
        return pa.array(
            (
                _redact(row_text.as_py(), row_spans.as_py())
                for row_text, row_spans in zip(texts, spans_by_text)
            ),
            pa.string(),
        )

    return redact(text, spans)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])
