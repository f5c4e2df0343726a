"""Expressions for parsing quote API responses. They never raise on a malformed body."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON keys of the quote object and the three fields extracted from it.
QUOTE_OBJECT = "Global Quote"
PRICE_FIELD = "05. price"
VOLUME_FIELD = "06. volume"
CHANGE_FIELD = "10. change percent"
USED_FIELDS = (PRICE_FIELD, VOLUME_FIELD, CHANGE_FIELD)

# A cast alone would also accept Java literal formats such as "1.5d" and "0x1p3".
_DECIMAL_PATTERN = (
    r"(?i)^\s*+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf|infinity)\s*+\z"
)
_NAN_PATTERN = r"(?i)^\s*+[+-]?nan\s*+\z"
_TRAILING_PERCENT_PATTERN = r"(?<!%)%++\z"
# The JSON parser returns unquoted NaN and Infinity tokens wrapped in double quotes.
_NON_FINITE_TOKENS = ('"NaN"', '"Infinity"', '"-Infinity"')


def parse_quote_fields(body: Column) -> Column:
    """Parse the quote object into a string map; null unless ``body`` is a single JSON object containing one.

    Unlike a struct, a map distinguishes a missing field from a null one. Duplicate keys are preserved.
    """
    return _parse_single_object(body, f"`{QUOTE_OBJECT}`: map<string, string>")[
        QUOTE_OBJECT
    ]


def is_json_object(body: Column) -> Column:
    """Return whether ``body`` is exactly one complete JSON object."""
    return _parse_single_object(body).isNotNull()


def price(fields: Column) -> Column:
    """Parse the price: 0 if missing, null if unparseable."""
    return _parse_field_or_zero(fields, PRICE_FIELD, _to_double)


def volume(fields: Column) -> Column:
    """Parse the volume: 0 if missing, null if not an integer."""
    return _parse_field_or_zero(
        fields, VOLUME_FIELD, lambda text: text.try_cast("bigint")
    )


def change_percent(fields: Column) -> Column:
    """Parse the change after stripping trailing percent signs: 0 if missing, null if unparseable."""
    return _parse_field_or_zero(
        fields,
        CHANGE_FIELD,
        lambda text: _to_double(F.regexp_replace(text, _TRAILING_PERCENT_PATTERN, "")),
    )


def get_field_value(fields: Column, name: Column) -> Column:
    """Return the string value of a field, which must be present. For duplicate keys, return the last value."""
    return F.element_at(
        F.map_values(fields),
        -F.array_position(F.reverse(F.map_keys(fields)), name).cast("int"),
    )


def _parse_field_or_zero(
    fields: Column, name: str, parse: Callable[[Column], Column]
) -> Column:
    return F.when(~F.map_contains_key(fields, name), 0).otherwise(
        parse(get_field_value(fields, F.lit(name)))
    )


def _to_double(text: Column) -> Column:
    return (
        F.when(text.rlike(_DECIMAL_PATTERN), text)
        .when(text.rlike(_NAN_PATTERN), "NaN")
        .when(text.isin(*_NON_FINITE_TOKENS), F.btrim(text, F.lit('"')))
        .try_cast("double")
    )


def _parse_single_object(body: Column, *field_ddls: str) -> Column:
    """Parse ``body`` into a struct with the fields in ``field_ddls``, or null if it is not exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content, the body
    is parsed as the first of two array elements. The second is a sentinel containing the body's hash, which
    is reached only if nothing follows the body's object.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items": ['), body, F.lit(', {"seal": "'), sentinel, F.lit('"}]}')
    )
    schema = f"items array<struct<{', '.join(['seal: string', *field_ddls])}>>"
    items = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})["items"]

    def extract_valid_body(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["seal"] == sentinel, F.get(parsed, 0))

    # Bind the parsed value to a lambda variable so the JSON is parsed only once despite being referenced twice.
    return F.get(F.transform(F.array(items), extract_valid_body), 0)
