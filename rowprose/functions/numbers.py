"""Column expressions for parsing and formatting numbers."""

from __future__ import annotations

import math
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    translate,
    typeof,
    when,
)

# Sentinel for "no answer" after missing values have been filled.
NO_ANSWER = -1

# At or above this magnitude, a double's shortest decimal representation is not accurate to two decimal places.
_LOW_PRECISION_THRESHOLD = 2.0**45
# Sized to fit the largest double, which has 309 digits.
_GROUP_DIGITS, _N_GROUPS = 18, 18
_GROUP_BASE = 10**_GROUP_DIGITS
# A large double is an integer of about 56 bits times a power of two, so its digits are computed by repeated doubling.
# Carries do not cascade: a digit group carries if and only if it is at least half the base. Written as a SQL string so
# that building the expression takes one JVM call.
_EXACT_DIGITS_SQL = f"""
    huge -> aggregate(
        sequence(1, floor(log2(abs(huge))) - 55),
        array_append(array_repeat(0L, {_N_GROUPS - 1}), bigint(abs(huge) / pow(2, floor(log2(abs(huge))) - 55))),
        (groups, step) -> zip_with(
            groups,
            slice(groups, 2, {_N_GROUPS}),
            (digits, below) -> digits * 2 % {_GROUP_BASE} + if(below >= {_GROUP_BASE // 2}, 1, 0)
        ),
        groups -> if(huge < 0, '-', '') || trim(
            LEADING '0' FROM array_join(transform(groups, digits -> lpad(string(digits), {_GROUP_DIGITS}, '0')), '')
        )
    )
"""


def parse_digits(digits: Column) -> Column:
    """Parse a string of Unicode decimal digits as a bigint, returning null on overflow."""
    return translate(digits, *_build_digit_translation()).try_cast("bigint")


def is_answered(number: Column, no_answer: float | None = NO_ANSWER) -> Column:
    """Check that a number is not null, NaN, infinite or the `no_answer` sentinel."""
    is_finite = F.abs(number.cast("double")) < math.inf
    return coalesce(is_finite & ~number.eqNullSafe(no_answer), lit(False))


def format_integer_part(number: Column) -> Column:
    """Format the exact integer part of a finite number, without thousands separators or scientific notation."""
    is_large = F.abs(number.cast("double")).between(2.0**63, sys.float_info.max)
    is_floating_point = typeof(number).isin("float", "double")
    formatted = coalesce(
        number.try_cast("bigint").cast("string"), _format_number(number, "0")
    )
    return when(
        is_floating_point & is_large, _format_large_double(number.cast("double"))
    ).otherwise(formatted)


def format_two_decimals(number: Column) -> Column:
    """Format a finite number to two decimal places, rounding its exact binary value half to even.

    For example, 2.675 becomes 2.67. `format_string` would round the shortest decimal representation and give 2.68.
    """
    number = number.cast("double")
    formatted_large = concat(
        format_integer_part(number), _format_number(F.abs(number % 1), ".00")
    )
    return when(
        F.abs(number) < _LOW_PRECISION_THRESHOLD, _format_number(number, "0.00")
    ).otherwise(formatted_large)


def _format_large_double(number: Column) -> Column:
    """Format a double of magnitude 2**63 or more exactly. Java would print 17 significant digits and pad with zeros."""
    return call_function("transform", array(number), expr(_EXACT_DIGITS_SQL))[0]


def _format_number(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents, as arguments for `F.translate`."""
    non_ascii_digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return non_ascii_digits, "".join(
        str(unicodedata.decimal(digit)) for digit in non_ascii_digits
    )
