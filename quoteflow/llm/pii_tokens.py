"""Build the skip-chain CRF graph for a batch of texts: candidate PII tokens, their features and edges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from quoteflow.llm.batches import TokenizedTexts, hash_bytes, mix64
from quoteflow.llm.crf import Graph
from quoteflow.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans

LABELS = ("other", *PATTERN_KINDS, "name")
EDGE_KINDS = ("chain", "skip")

# A token's shape is a bitmask of the character classes it contains.
_CHAR_CLASSES = (
    digits,
    "@",
    ascii_uppercase,
    ascii_lowercase,
    ".",
    "-",
    ":",
    "/",
    "()",
    "+",
    "!?",
    "#$%&*=_|",
)
_SHAPES = np.array(
    [
        sum(
            (chr(byte) in char_class) << bit
            for bit, char_class in enumerate(_CHAR_CLASSES)
        )
        for byte in range(256)
    ],
    "u2",
)
_DIGIT_OR_AT, _LETTER = 0b0011, 0b1100
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_BOUNDARY_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}<>*"))
_MAX_BOUNDARY_PUNCTUATION = 3
# The maximum length of an email address, which is also an upper bound for names and numbers.
_MAX_NODE_BYTES = 254
# Code points of up to two UTF-8 bytes cover the Latin, Greek, Cyrillic and Armenian uppercase letters.
_IS_CAPITAL = np.array([chr(code_point).isupper() for code_point in range(0x800)])


@dataclass(frozen=True)
class Tokens:
    """The nodes of ``graph``, with each node's text index (``owners``) and batch-relative code point offsets.

    Only words that are capitalised or contain a digit or ``@`` become nodes. All other words have the fixed label
    ``other``, so their edges reduce to features of the neighbouring nodes.
    """

    graph: Graph
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    patterns: list[list[Span]]

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Build the token graph for a batch of texts. Null texts produce no nodes."""
        words = TokenizedTexts.of(texts)
        starts, ends = _strip_punctuation(words)
        shapes = np.bitwise_or.reduceat(_SHAPES[words.data], words.starts).astype(
            np.uint64
        )
        classes = (shapes & _DIGIT_OR_AT) << 1 | _has_capital_at(words.data, starts)
        nodes = np.flatnonzero((classes > 0) & (ends - starts <= _MAX_NODE_BYTES))
        doc_indices = np.searchsorted(words.offsets, nodes, side="right") - 1

        pattern_spans = [[] for _ in range(len(texts))]
        # Every pattern requires a digit or ``@``. Check all words, since it may be in one too long to be a node.
        for doc_index in np.flatnonzero(
            np.diff(np.flatnonzero(classes > 1).searchsorted(words.offsets))
        ).tolist():
            pattern_spans[doc_index] = find_pattern_spans(texts[doc_index].as_py())
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
        char_offsets = [
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (starts[nodes], ends[nodes], words.text_starts)
        ]

        lowercase_bytes = _LOWER[words.data]
        word_hashes = hash_bytes(lowercase_bytes, starts, ends)
        features = _extract_features(
            words,
            nodes,
            doc_indices,
            classes,
            shapes,
            word_hashes,
            ends - starts,
            _spans_to_labels(pattern_spans, *char_offsets),
        )
        similarity_keys = _similarity_keys(
            lowercase_bytes, starts[nodes], classes[nodes], word_hashes[nodes]
        )
        chain_sources = np.flatnonzero(
            (np.diff(nodes) == 1) & (np.diff(doc_indices) == 0)
        )
        edges = (chain_sources, chain_sources + 1), _build_skip_edges(
            doc_indices, similarity_keys
        )
        return cls(Graph(features, edges), doc_indices, *char_offsets, pattern_spans)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the ``LABELS`` index of a span overlapping each node, or 0 (``other``) if there is none."""
        return _spans_to_labels(spans, self.starts, self.ends, self.text_starts)

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge adjacent nodes with the same label into spans for each text, excluding the label ``other``."""
        sources, targets = self.graph.edges[EDGE_KINDS.index("chain")]
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[targets] = labels[sources] == labels[targets]
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~is_linked)
            for is_linked in (continues_span[:-1], continues_span[1:])
        )
        spans = [[] for _ in self.patterns]
        for first, last, doc_index in zip(
            first_nodes, last_nodes, self.owners[first_nodes]
        ):
            start, end = (
                int(offset - self.text_starts[doc_index])
                for offset in (self.starts[first], self.ends[last])
            )
            spans[doc_index].append(Span(LABELS[labels[first]], start, end))
        return spans


def _strip_punctuation(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    starts = words.starts.copy()
    ends = words.ends.copy()
    for _ in range(_MAX_BOUNDARY_PUNCTUATION):
        ends -= _IS_BOUNDARY_PUNCTUATION[words.data[ends - 1]] & (ends - starts > 1)
        starts += _IS_BOUNDARY_PUNCTUATION[words.data[starts]] & (ends - starts > 1)
    return starts, ends


def _has_capital_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first_byte = data[starts].astype(np.uint16)
    second_byte = data[starts + 1]
    code_point = np.where(
        first_byte < 0x80, first_byte, (first_byte & 0x1F) << 6 | second_byte & 0x3F
    )
    return _IS_CAPITAL[code_point] & (first_byte < 0xE0)


def _spans_to_labels(
    spans: Sequence[Sequence[Span]],
    starts: np.ndarray,
    ends: np.ndarray,
    text_starts: np.ndarray,
) -> np.ndarray:
    labels = np.zeros(len(starts), np.intp)
    for offset, text_spans in zip(text_starts, spans):
        for kind, start, end in text_spans:
            overlapping = slice(
                ends.searchsorted(offset + start, side="right"),
                starts.searchsorted(offset + end),
            )
            labels[overlapping] = LABELS.index(kind)
    return labels


def _extract_features(
    words: TokenizedTexts,
    nodes: np.ndarray,
    doc_indices: np.ndarray,
    classes: np.ndarray,
    shapes: np.ndarray,
    word_hashes: np.ndarray,
    lengths: np.ndarray,
    pattern_labels: np.ndarray,
) -> np.ndarray:
    """Return one row of hashed features per template, crossed with the node's class as their meaning depends on it."""

    def get_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        in_bounds = (nodes + offset >= words.offsets[doc_indices]) & (
            nodes + offset < words.offsets[doc_indices + 1]
        )
        return values.take(nodes + offset, mode="clip") * in_bounds

    shapes_with_length = shapes << 8 | np.minimum(lengths, 20).astype(np.uint64)
    trailing_punct = words.data[words.ends - 1]
    trailing_punct = trailing_punct * _IS_BOUNDARY_PUNCTUATION[trailing_punct]
    templates = [
        (pattern_labels,),
        (get_at_offset(shapes, 0),),
        (get_at_offset(shapes_with_length, 0),),
        (get_at_offset(word_hashes, 0),),
        (get_at_offset(word_hashes, -1),),
        (get_at_offset(word_hashes, -2),),
        (get_at_offset(word_hashes, -2), get_at_offset(word_hashes, -1)),
        (get_at_offset(word_hashes, 1),),
        (get_at_offset(classes, -1), get_at_offset(trailing_punct, -1)),
        (get_at_offset(classes, 1), get_at_offset(trailing_punct, 0)),
        (
            get_at_offset(classes, -2),
            get_at_offset(classes, -1),
            get_at_offset(classes, 1),
            get_at_offset(classes, 2),
        ),
        (
            (get_at_offset(word_hashes, 0) == get_at_offset(word_hashes, -1))
            | (get_at_offset(word_hashes, 0) == get_at_offset(word_hashes, 1)),
        ),
        (get_at_offset(shapes, -1),),
        (get_at_offset(shapes, 0), get_at_offset(shapes, 1)),
    ]
    features = np.empty((len(templates), len(nodes)), np.uint64)
    for index, components in enumerate(templates):
        features[index] = mix64(classes[nodes] << 8 | index)
        for component in components:
            features[index] = mix64(features[index] ^ component.astype(np.uint64))
    return features


def _similarity_keys(
    lowercase_bytes: np.ndarray,
    starts: np.ndarray,
    classes: np.ndarray,
    word_hashes: np.ndarray,
) -> np.ndarray:
    """Return each token's similarity key: a hash of its lowercase text, or of an email address's leading letters."""
    email_nodes = np.flatnonzero(classes >> 2)
    non_letters = np.flatnonzero(_SHAPES[lowercase_bytes] & _LETTER == 0)
    keys = word_hashes.copy()
    email_starts = starts[email_nodes]
    keys[email_nodes] = hash_bytes(
        lowercase_bytes,
        email_starts,
        non_letters[non_letters.searchsorted(email_starts)],
    )
    return keys


def _build_skip_edges(
    doc_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the next with the same key in its text, at any distance, so n occurrences give n - 1 edges."""
    order = np.argsort(keys, kind="stable")
    sources, targets = order[:-1], order[1:]
    is_match = (keys[sources] == keys[targets]) & (
        doc_indices[sources] == doc_indices[targets]
    )
    return sources[is_match], targets[is_match]
