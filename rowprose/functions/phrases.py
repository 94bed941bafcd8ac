"""Column expressions for rendering text: quantities, lists of owned items and conditional sentences."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, expr, lit, nullif, when

from rowprose.functions.literals import quoted
from rowprose.functions.numbers import (
    NO_ANSWER,
    is_answered,
    format_two_decimals,
    format_integer_part,
)
from rowprose.functions.text import WHITE_SPACE, has_text, equals_ignore_case

LIST_PLACEHOLDER = "{list}"


def quantity_phrase(
    number: Column,
    unit: str,
    fallback: str,
    minimum: float | None = None,
    no_answer: float | None = NO_ANSWER,
) -> Column:
    """Format a number's integer part with its unit, or return `fallback` if it is missing or below `minimum`."""
    phrase = (
        concat(format_integer_part(number), lit(f" {unit}"))
        if unit
        else format_integer_part(number)
    )
    return when(is_within(number, minimum, None, no_answer), phrase).otherwise(fallback)


def decimal_phrase(
    number: Column, fallback: str, no_answer: float | None = NO_ANSWER
) -> Column:
    """Format a number to two decimal places, or return `fallback` if it is missing."""
    return when(is_answered(number, no_answer), format_two_decimals(number)).otherwise(
        fallback
    )


def yes_flag_list(labels: Mapping[str, str], yes_value: str, separator: str) -> Column:
    """Concatenate, in order, the labels of string columns equal to `yes_value`, ignoring case. Empty if none match."""
    return concat_ws(
        separator,
        *(
            when(equals_ignore_case(quoted(name), yes_value), label)
            for name, label in labels.items()
        ),
    )


def flag_list(labels: Mapping[str, str], yes_code: int, separator: str) -> Column:
    """Concatenate, in order, the labels of columns equal to `yes_code`. Empty if none match."""
    return concat_ws(
        separator,
        *(
            when(expr(_equals_code(name, yes_code)), label)
            for name, label in labels.items()
        ),
    )


def flag_count(columns: Iterable[str], yes_code: int) -> Column:
    """Count the columns equal to `yes_code`."""
    return expr(
        " + ".join(f"int({_equals_code(name, yes_code)})" for name in columns) or "0"
    )


def count_list(labels: Mapping[str, str], unit: str, separator: str) -> Column:
    """Concatenate the count, unit and label of each column whose integer part is positive. Empty if there are none."""
    items = []
    for name, label in labels.items():
        count = expr(f"try_cast({quoted(name)} AS bigint)")
        items.append(
            when(
                count > 0,
                concat_ws(" ", count, lit(f"{unit} {label}" if unit else label)),
            )
        )
    return concat_ws(separator, *items)


def list_sentence(items: Column, template: str, fallback: str) -> Column:
    """Substitute `items` for `{list}` in `template`, or return `fallback` if `items` is null or empty."""
    prefix, _, suffix = template.partition(LIST_PLACEHOLDER)
    return coalesce(
        concat(lit(prefix), nullif(items, lit("")), lit(suffix)), lit(fallback)
    )


def first_match(cases: Sequence[tuple[Column, Column]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none match."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def is_within(
    number: Column,
    minimum: float | None,
    maximum: float | None,
    no_answer: float | None,
) -> Column:
    """Check that a number is not missing and is within the optional inclusive bounds."""
    in_range = is_answered(number, no_answer)
    if minimum is not None:
        in_range &= number >= minimum
    if maximum is not None:
        in_range &= number <= maximum
    return in_range


def matches_text(text: Column, expected: str | None) -> Column:
    """Check that text is not blank and equals `expected`, if given, ignoring case and surrounding whitespace."""
    return (
        has_text(text)
        if expected is None
        else has_text(text) & equals_ignore_case(text, expected.strip(WHITE_SPACE))
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true. Each half is summed recursively to keep the expression tree shallow."""
    if len(conditions) <= 1:
        return conditions[0].eqNullSafe(True).cast("int") if conditions else lit(0)
    mid = len(conditions) // 2
    return count_true(conditions[:mid]) + count_true(conditions[mid:])


def _equals_code(name: str, code: int) -> str:
    return f"{quoted(name)} <=> {code:d}"
