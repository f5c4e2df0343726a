"""Tests for decoding, formatting and labelling individual values."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st

from quoteflow import schemas
from quoteflow.functions import labels, text
from quoteflow.functions.payload import USED_FIELDS
from quoteflow.functions.times import HOUR, floor_to_period, utc_date, format_utc
from quoteflow.layers.bronze import (
    select_accepted_quotes,
    decode_payloads,
    select_rejected_payloads,
)
from quoteflow.quality.responses import profile_fields
from tests.comparing import assert_same_rows
from tests.markets import MARKET_OPEN, body, frame
from tests.sessions import session_with


def wrap_global_quote(fields: str) -> str:
    return '{"Global Quote": {' + fields + "}}"


# Synthetic responses, mapped to their expected values or rejection reason.
VALID_PAYLOADS = {
    body("187.4400", 5200, "-1.2500"): (187.44, 5200, -1.25),
    wrap_global_quote(""): (0.0, 0, 0.0),
    wrap_global_quote('"05. Price": "9", "nested": {"05. price": "9"}'): (0.0, 0, 0.0),
    wrap_global_quote(
        '"05. price": " +1.5e2 ", "06. volume": " -7 ", "10. change percent": " 1.5 %%"'
    ): (150.0, -7, 1.5),
    wrap_global_quote(
        '"05. price": 2.5, "06. volume": 9007199254740993, "10. change percent": 3'
    ): (2.5, 2**53 + 1, 3.0),
    wrap_global_quote('"05. price": "NaN", "10. change percent": "-Infinity%"'): (
        math.nan,
        0,
        -math.inf,
    ),
    wrap_global_quote('"05. price": NaN, "10. change percent": Infinity'): (
        math.nan,
        0,
        math.inf,
    ),
    wrap_global_quote('"05. price": ".5", "10. change percent": "-nan"'): (
        0.5,
        0,
        math.nan,
    ),
    wrap_global_quote('"05. price": null, "05. price": "4."'): (4.0, 0, 0.0),
    '\n {"seal": 1, "items": [],\n "Global Quote": {"05\\u002e price": "1"}} \n': (
        1.0,
        0,
        0.0,
    ),
}
INVALID_PAYLOADS = {
    **dict.fromkeys(
        [
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{body(1)}]",
            "<html>502</html>",
        ],
        "bad_json",
    ),
    **dict.fromkeys(
        [body(1)[:-1], body(1) + "x", body(1) * 2, f"{body(1)},{{}}", body(1) + "]}"],
        "bad_json",
    ),
    **dict.fromkeys(
        [
            body(1).replace('"', "'"),
            wrap_global_quote('"a": x'),
            wrap_global_quote('"a": 1,'),
            wrap_global_quote('"a": 01'),
        ],
        "bad_json",
    ),
    **dict.fromkeys(
        [
            "{}",
            '{"Note": "slow down"}',
            '{"global quote": {}}',
            '{"Global Quote": null}',
        ],
        "no_quote",
    ),
    **dict.fromkeys(
        ['{"Global Quote": "{}"}', '{"Global Quote": ""}', '{"Global Quote": [{}]}'],
        "no_quote",
    ),
    **{
        wrap_global_quote(f'"05. price": {value}'): "bad_field"
        for value in [
            "null",
            '""',
            '"1,5"',
            '"1.5d"',
            '"0x1p3"',
            '"1 2"',
            '"5%"',
            "true",
            "{}",
            "[1]",
        ]
    },
    **{
        wrap_global_quote(f'"06. volume": {value}'): "bad_field"
        for value in ['"12.5"', "12.0", '"1e3"', '"NaN"', "9" * 20]
    },
    **{
        wrap_global_quote(f'"10. change percent": {value}'): "bad_field"
        for value in ['"%"', '"--%"', '"%1"', "null"]
    },
}


def test_payloads_are_accepted_or_rejected_with_reason(spark):
    for ansi_enabled in ("true", "false"):
        session = session_with(spark, {"spark.sql.ansi.enabled": ansi_enabled})
        responses = [
            (repr(response), MARKET_OPEN, response)
            for response in [*VALID_PAYLOADS, *INVALID_PAYLOADS]
        ]
        decoded_df = decode_payloads(frame(session, responses, schemas.PAYLOADS))
        assert_same_rows(
            select_accepted_quotes(decoded_df).drop("timestamp"),
            [(repr(response), *values) for response, values in VALID_PAYLOADS.items()],
        )
        assert_same_rows(
            select_rejected_payloads(decoded_df).select("body", "reason"),
            INVALID_PAYLOADS.items(),
        )


def decode_with_python(response: str) -> tuple:
    try:
        fields = json.loads(response).get("Global Quote")
    except (ValueError, AttributeError, RecursionError):
        return ("bad_json",)
    if not isinstance(fields, dict):
        return ("no_quote",)
    price, volume, change = (str(fields.get(name, 0)) for name in USED_FIELDS)
    try:
        return float(price), int(volume), float(change.rstrip("%"))
    except ValueError:
        return ("bad_field",)


def test_decoding_fuzzed_payloads_matches_python(spark):
    rng = random.Random(0)
    valid_bodies = [
        body("12.50", 800, "-1.5"),
        wrap_global_quote('"05. price": 1.5, "x": [1, {"y": null}], "06. volume": 20'),
    ]
    responses = {
        "[" * 100_000,
        wrap_global_quote('"x": ' + "[" * 5000),
        "<html>" * 50_000,
    }
    while len(responses) < 20_000:
        chars = list(rng.choice(valid_bodies))
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(chars))
            chars[offset : offset + rng.randrange(3)] = rng.choices(
                '{}[]",:\\ \n.e-+%01', k=rng.randrange(3)
            )
        responses.add("".join(chars))
    decoded_df = decode_payloads(
        frame(
            spark,
            [("A", MARKET_OPEN, response) for response in responses],
            schemas.PAYLOADS,
        )
    )
    for response, reason, *values in decoded_df.select(
        "body", "reason", "price", "volume", "change_percent"
    ).collect():
        assert ((reason,) if reason else tuple(values)) == decode_with_python(
            response
        ), response


def test_profile_counts_duplicate_field_once_using_last_value(spark):
    bodies = [
        wrap_global_quote('"a": 1, "a": null, "b": null, "b": {"c": 1}'),
        wrap_global_quote(""),
        "broken",
    ]
    profile_df = profile_fields(
        frame(
            spark,
            [("A", MARKET_OPEN, response) for response in bodies],
            schemas.PAYLOADS,
        )
    )
    assert_same_rows(
        profile_df.drop("fetch_date"), [("a", 1, 1, 1, False), ("b", 1, 0, 1, False)]
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=50, max_size=200))
@example(
    [
        1234.5,
        2.675,
        0.125,
        0.0,
        -0.0,
        -0.001,
        0.995,
        0.999,
        1e15 + 0.125,
        math.nan,
        math.inf,
        -math.inf,
    ]
)
@example(
    [
        1e23,
        *(
            math.nextafter(2.0**power, direction)
            for power in range(62, 1024, 3)
            for direction in (0, math.inf)
        ),
    ]
)
@example([2.0**63, 2.0**83, -(2.0**1023), math.nextafter(math.inf, 0)])
@example([n / 1000 for n in range(-3005, 3005, 5)])
def test_number_formatting_matches_python(spark, values):
    df = frame(spark, [(value,) for value in values], {"x": "double"})
    formatted_df = df.select(
        text.format_currency("x"), text.percent("x"), text.percent("x", signed=True)
    )
    assert_same_rows(
        formatted_df,
        [(f"${value:.2f}", f"{value:.2f}%", f"{value:+.2f}%") for value in values],
    )


def test_formats_volumes_with_thousands_separators(spark):
    values = [0, 999, 1234567, -1000, 2**63 - 1, -(2**63)]
    df = frame(spark, [(value,) for value in values], {"x": "bigint"})
    assert_same_rows(
        df.select(text.format_thousands("x")), [(f"{value:,}",) for value in values]
    )


def test_truncates_timestamps_in_utc_including_pre_epoch(session):
    timestamps = [
        datetime(2024, 3, 10, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 0, 5, 7, 1),
    ]
    df = frame(session, [(timestamp,) for timestamp in timestamps], {"t": "timestamp"})
    assert_same_rows(
        df.select(utc_date("t"), floor_to_period("t", HOUR), format_utc("t")),
        [
            (date(2024, 3, 10), datetime(2024, 3, 10, 23), "2024-03-10 23:59:59"),
            (date(1969, 12, 31), datetime(1969, 12, 31), "1969-12-31 00:05:07"),
        ],
    )


def test_thresholds_are_exclusive_and_null_fails_only_its_own_condition(spark):
    cases = [
        (3.01, 9.0, "Strong Gainer", "SPIKE"),
        (3.0, 5.0, "Strong Gainer", None),
        (2.0, 3.0, "Gainer", None),
        (0.0, 5.001, "Neutral", "HIGH_VOLATILITY"),
        (-2.0, math.nan, "Loser", "HIGH_VOLATILITY"),
        (-3.0, 1.0, "Strong Loser", None),
        (-3.01, None, "Strong Loser", "DROP"),
        (math.nan, None, "Strong Gainer", "SPIKE"),
        (None, 6.0, "Neutral", "HIGH_VOLATILITY"),
        (None, None, "Neutral", None),
    ]
    df = frame(
        spark,
        [case[:2] for case in cases],
        {"change_percent": "double", "volatility": "double"},
    )
    assert_same_rows(df.select("*", labels.movement_type(), labels.alert_type()), cases)
