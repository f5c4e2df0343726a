"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A detected entity with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. The email and IP regexes also match their leading run on its own, which
# the validator then rejects. This consumes a long run once instead of rescanning it from every character.
_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_FORMATS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
