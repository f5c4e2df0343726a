"""Candidate detection and feature extraction for the random forest secret classifier."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Set
from itertools import pairwise, product
from typing import NamedTuple

CONTEXT_CHARS = 40
SHORTEST_WORD, LONGEST_WORD = 4, 16

_CANDIDATE_PATTERN = re.compile(
    r"""
      ://[^\s/:@]{1,64}:(?P<login>[^\s/@]{4,256})@
    | [=:](?!//)[ \t]{0,3}["'`]?(?![a-z+]{2,16}://)(?P<assigned>[^\s"'`,;]{8,})
    | (?<![\w+/-])(?=[\w+/-]*[0-9])(?P<bare>[\w+/-]{20,}={0,2})
    """,
    re.VERBOSE | re.ASCII,
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords that indicate a credential, a non-sensitive identifier or a placeholder.
_SECRET_WORDS = {
    "access",
    "auth",
    "bearer",
    "credential",
    "key",
    "password",
    "private",
    "pwd",
    "secret",
    "token",
}
_IDENTIFIER_WORDS = {
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "md",
    "revision",
    "sha",
    "uuid",
}
_PLACEHOLDER_WORDS = {
    "change",
    "changeme",
    "dummy",
    "example",
    "fake",
    "here",
    "placeholder",
    "sample",
    "test",
    "your",
}
# Path keywords that indicate real configuration or sample data.
_SETTINGS_PATHS = {
    "conf",
    "config",
    "credentials",
    "deploy",
    "env",
    "prod",
    "secrets",
    "settings",
}
_SAMPLE_PATHS = {
    "doc",
    "docs",
    "example",
    "examples",
    "fixtures",
    "lock",
    "readme",
    "sample",
    "test",
    "tests",
}
LEXICON = frozenset(
    _SECRET_WORDS
    | _IDENTIFIER_WORDS
    | _PLACEHOLDER_WORDS
    | _SETTINGS_PATHS
    | _SAMPLE_PATHS
)

_CHAR_CLASSES = ("digit", "lower", "upper", "other")


class Candidate(NamedTuple):
    """A potential secret, with its span in code points and its surrounding context."""

    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> list[Candidate]:
    """Find passwords in URLs, values of eight or more characters after ``=`` or ``:``, and long tokens with a digit."""
    candidates = []
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        candidates.append(Candidate(start, end, text[start:end], before, after))
    return candidates


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: Set[str]
) -> list[float]:
    """Compute a candidate's length, entropy, character transition, dictionary coverage, path and context features."""
    length = max(1, len(value))
    n_transitions = max(1, len(value) - 1)
    char_classes = [_classify_char(character) for character in value]
    transitions = Counter(pairwise(char_classes))
    preceding_words = _split_identifier(before)[-2:]
    context_words = _split_identifier(f"{before} {after}")
    value_words = _split_identifier(value)
    path_words = _split_identifier(path)
    keyword_sets = (_SECRET_WORDS, _IDENTIFIER_WORDS, _PLACEHOLDER_WORDS)
    return [
        len(value),
        sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        ),
        *(
            transitions[pair] / n_transitions
            for pair in product(_CHAR_CLASSES, repeat=2)
        ),
        sum(count for (first, second), count in transitions.items() if first != second)
        / n_transitions,
        sum(0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(value))
        / n_transitions,
        count_dictionary_chars(value.lower(), dictionary) / length,
        *(
            len(keywords.intersection(path_words))
            for keywords in (_SETTINGS_PATHS, _SAMPLE_PATHS)
        ),
        *(
            len(keywords.intersection(words))
            for keywords, words in product(
                keyword_sets, (preceding_words, context_words, value_words)
            )
        ),
        float(before.rstrip("\"'` \t").endswith(("=", ":"))),
        float(after.startswith("@")),
    ]


def count_dictionary_chars(text: str, dictionary: Set[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest match from left to right."""
    n_covered = position = 0
    while position < len(text):
        sizes = range(min(LONGEST_WORD, len(text) - position), SHORTEST_WORD - 1, -1)
        size = next(
            (size for size in sizes if text[position : position + size] in dictionary),
            0,
        )
        n_covered, position = n_covered + size, position + max(size, 1)
    return n_covered


def _classify_char(character: str) -> str:
    if character.isdigit():
        return "digit"
    return (
        "lower" if character.islower() else "upper" if character.isupper() else "other"
    )


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(text)]
