"""Edge-case tests for column expressions."""

from __future__ import annotations

import math
import random
import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from tests.support import at, collect_column
from tickloom.functions import display, labels, numbers, text, times
from tickloom.functions.json_values import is_object
from tickloom.operators.frames import create_local_df
from tickloom.schemas import DOUBLE, INT, TEXT, TIME, build_schema

pytestmark = pytest.mark.usefixtures("strained")


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases: list[tuple]) -> None:
        rows = [
            {"place": index, "value": value} for index, (value, _) in enumerate(cases)
        ]
        input_df = create_local_df(
            spark, rows, build_schema(place=INT, value=data_type)
        ).repartition(2)
        assert collect_column(
            input_df.withColumn("result", column_fn("value")), "result", "place"
        ) == [case[1] for case in cases]

    return assert_cases


def test_finite(check):
    check(
        numbers.finite,
        DOUBLE,
        [
            (0.0, 0.0),
            (-1e308, -1e308),
            (math.nan, None),
            (-math.inf, None),
            (None, None),
        ],
    )


def test_parse_number(check):
    valid_cases = [("1", 1.0), ("-.5", -0.5), ("+7.", 7.0), ("1.5E2", 150.0)]
    invalid_inputs = [
        "",
        "n/a",
        "inf",
        "NaN",
        "1,204.5",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        None,
    ]
    check(
        numbers.parse_number,
        TEXT,
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_parse_time(check):
    equivalent_inputs = [
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00+00:00",
        "2025-03-09T04:30:00+02:00",
    ]
    invalid_inputs = [
        "2025-03-09",
        "2025-02-30 00:00:00",
        "2025-03-09T02:30:00.5Z",
        "2025-03-09T02:30Z",
        "junk",
        None,
    ]
    check(
        times.parse_time,
        TEXT,
        [(value, at(26.5)) for value in equivalent_inputs]
        + [(value, None) for value in invalid_inputs],
    )


def test_time_functions_use_utc_regardless_of_session_timezone(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    check(times.floor_hour, TIME, [(at(26.99), at(26)), (at(27), at(27)), (None, None)])
    check(
        times.utc_date,
        TIME,
        [(at(24), at(24).date()), (before_epoch, before_epoch.date())],
    )
    check(
        times.iso_text,
        TIME,
        [
            (at(26.5, seconds=0.9), "2025-03-09T02:30:00Z"),
            (before_epoch, "1969-12-31T23:59:59Z"),
        ],
    )
    check(
        display.minute_text,
        TIME,
        [(at(26.5, seconds=59), "2025-03-09 02:30 UTC"), (None, "—")],
    )


def test_text_normalization_uses_unicode_whitespace(check):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    ]
    non_whitespace = [
        *separators,
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    check(
        text.squeeze,
        TEXT,
        [(f"{s}a{s}b {s}c{s} ", "a b c") for s in whitespace]
        + [(f"{char}a", f"{char}a") for char in non_whitespace]
        + [(None, "")],
    )
    check(
        text.symbol,
        TEXT,
        [(value, "A B") for s in whitespace for value in (f"{s}a b", f"a b{s}")]
        + [(f"a{char}", f"A{char}") for char in non_whitespace]
        + [("é~", "É~"), (" ", ""), (None, None)],
    )


def test_is_object_requires_single_complete_json_object(check):
    valid_inputs = ["{}", ' {"a": [1, {"b": null}], "a": 2}\n']
    invalid_inputs = [
        "",
        "[]",
        "null",
        "7",
        '"{}"',
        "{",
        "{}}",
        "{}]",
        "{} x",
        "{},{}",
        "[{}]",
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    check(
        is_object,
        TEXT,
        [(body, True) for body in valid_inputs]
        + [(body, False) for body in invalid_inputs],
    )


def test_labels(check):
    check(
        labels.direction,
        DOUBLE,
        [(1e-300, "UP"), (-1e-300, "DOWN"), (-0.0, "FLAT"), (None, None)],
    )
    check(
        lambda value: labels.signal_strength_label(lit(-3.0), value),
        DOUBLE,
        [
            (4.0, "High"),
            (4.1, "Medium"),
            (12.0, "Medium"),
            (12.1, "Low"),
            (0.0, "Low"),
            (None, "Low"),
        ],
    )
    check(
        labels.sentiment_bucket,
        DOUBLE,
        [
            (0.2 - 1e-12, "Positive"),
            (0.05, "Slightly positive"),
            (0.049, "Neutral"),
            (-0.05, "Slightly negative"),
            (-0.2, "Negative"),
            (None, None),
        ],
    )
    check(
        labels.sentiment_index,
        DOUBLE,
        [(0.0, 50.0), (1.5, 100.0), (-3.0, 0.0), (None, None)],
    )


@pytest.mark.parametrize("decimals", [0, 2, 3, 6])
def test_format_number_rounds_exact_binary_value(check, decimals):
    rng = random.Random(decimals)
    ties = [
        float(f"{digits}5e-{decimals + 1}")
        for digits in [*range(300), *rng.sample(range(10**10), 300)]
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    values = [
        sign * value
        for value in [*ties, *near_ties, 0.0, 1e-30, 2.0**53]
        for sign in (1, -1)
    ]
    cases = [(value, f"${value:,.{decimals}f}") for value in values]
    check(
        lambda value: display.format_number(value, decimals, prefix="$"),
        DOUBLE,
        [*cases, (None, "—")],
    )


def test_percentage_formatting(check):
    values = [n / 1e6 for n in range(-2000, 2000)] + [123.456, -1e-9]
    check(
        display.percent_text,
        DOUBLE,
        [(value, f"{value * 100:.3f}%") for value in values] + [(None, "—")],
    )
