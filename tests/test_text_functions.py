"""Tests comparing text, number and privacy expressions with Python's string handling. Identifiers are synthetic."""

from __future__ import annotations

import hashlib
import math

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from rowprose.functions import numbers, phrases, privacy, text
from tests.helpers import evaluate

batch_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
NAMES = st.text("aZé Ññßǆŉİяª'’-/.1家🏠$\\\t\n\x1c\xa0\u2003\u200b\u0301", max_size=12)


def batches_of(strategy):
    return st.lists(strategy, min_size=100, max_size=100)


@batch_settings
@given(batches_of(NAMES))
def test_strip_and_title_case_match_python(spark, names):
    results = struct(
        text.strip("value"),
        text.strip_long_text("value"),
        text.has_text("value"),
        text.title_case("value"),
    )
    expected = [
        (name.strip(), name.strip(), bool(name.strip()), name.title()) for name in names
    ]
    assert evaluate(spark, results, names) == expected


@batch_settings
@given(batches_of(st.floats(allow_nan=False, allow_infinity=False)))
@example(
    [
        2.0**63,
        -(2.0**63),
        2.0**70,
        math.nextafter(2.0**70, 0),
        -1e23,
        1.7976931348623157e308,
    ]
)
def test_number_formatting_matches_python(spark, values):
    formatted = struct(
        numbers.format_two_decimals(col("value")),
        numbers.format_integer_part(col("value")),
    )
    assert evaluate(spark, formatted, values, "double") == [
        (f"{value:.2f}", str(int(value))) for value in values
    ]


def test_format_two_decimals_rounds_near_ties_by_exact_value(spark):
    ties = [
        base + thousandths / 1000
        for base in (0, -7, 4321, 2**44, 2**46)
        for thousandths in range(5, 1000, 10)
    ]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    assert evaluate(
        spark, numbers.format_two_decimals(col("value")), values, "double"
    ) == [f"{x:.2f}" for x in values]


def test_parse_digits_supports_unicode_digits(spark):
    digits = ["07", "１０", "٤٢", "𝟗", "0" * 30 + "5", str(2**63 - 1), str(2**63), None]
    assert evaluate(spark, numbers.parse_digits(col("value")), digits) == [
        7,
        10,
        42,
        9,
        5,
        2**63 - 1,
        None,
        None,
    ]


def test_quantity_phrase_uses_fallback_when_missing_or_below_minimum(spark):
    phrase = phrases.quantity_phrase(col("value"), "m", "none", minimum=1)
    values = [20.9, 1.0, 0.5, -1.0, math.nan, math.inf, None]
    assert evaluate(spark, phrase, values, "double") == ["20 m", "1 m", *["none"] * 5]


def test_decimal_phrase_formats_minus_one_when_no_sentinel_is_set(spark):
    assert evaluate(
        spark, phrases.decimal_phrase(col("value"), "?", None), [-1.0, None], "double"
    ) == ["-1.00", "?"]


def test_pseudonym_is_truncated_sha256_of_raw_value(spark):
    card_numbers = ["1000000000000001", " 1", "", "é"]
    expected = [
        f"NKK-{hashlib.sha256(card_number.encode()).hexdigest()[:8].upper()}"
        for card_number in card_numbers
    ]
    assert evaluate(
        spark, privacy.pseudonym(col("value"), "NKK-"), [*card_numbers, None]
    ) == [*expected, "NKK-UNKNOWN"]
    salted = privacy.pseudonym(col("value"), digits=64, salt="pepper")
    assert evaluate(spark, salted, ["1"]) == [
        hashlib.sha256(b"pepper1").hexdigest().upper()
    ]


def test_mask_shows_only_trailing_characters(spark):
    meter_ids = ["123456789012", "12345", "12", None]
    expected = ["PLN-XXXXXXXX9012", "PLN-XXXX2345", "PLN-XXXX12", "PLN-UNKNOWN"]
    assert evaluate(spark, privacy.mask(col("value"), "PLN-"), meter_ids) == expected
    assert evaluate(spark, privacy.mask(col("value"), visible=0), ["123456"]) == [
        "XXXXXX"
    ]


def test_render_template_handles_escaped_braces_and_skips_nulls(spark):
    assert evaluate(spark, text.render_template("{{{value}}} 100%"), ["x", None]) == [
        "{x} 100%",
        "{} 100%",
    ]
    with pytest.raises(ValueError, match="plain"):
        text.extract_placeholders("{value:.2f}")
