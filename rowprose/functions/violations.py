"""Validation checks for chat records. Each returns an array of `(rule, message_index, detail)` in reporting order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from rowprose.functions.chat import ROLES, all_text
from rowprose.functions.leaks import LEAK_RULES, LeakRule, find_first_leaks
from rowprose.functions.text import has_text

STRUCTURE_RULES = (
    "invalid_json",
    "messages_not_list",
    "message_count",
    "message_not_object",
    "wrong_role",
    "empty_content",
)

_VIOLATIONS_TYPE = "array<struct<rule: string, message_index: int, detail: string>>"


def find_structure_violations(
    is_json: Column, messages: Column, roles: Sequence[str] = ROLES
) -> Column:
    """Check that a record has exactly one non-empty message per role, in order, and return the violations.

    A record that is invalid JSON or has no message list reports only that violation. `is_json` is null for blank
    lines, which have no violations.
    """
    expected_roles = lit(list(roles))

    def validate_message(message: Column, index: Column) -> Column:
        wrong_role = _build_violation(
            "wrong_role", index, coalesce(message.role, lit(""))
        )
        field_violations = array(
            when(~message.role.eqNullSafe(get(expected_roles, index)), wrong_role),
            when(~has_text(message.content), _build_violation("empty_content", index)),
        )
        return when(message.is_object, field_violations).otherwise(
            array(_build_violation("message_not_object", index))
        )

    n_messages = size(messages)
    count_violation = when(
        n_messages != len(roles),
        _build_violation("message_count", detail=n_messages.cast("string")),
    )
    message_violations = flatten(
        transform(F.slice(messages, 1, len(roles)), validate_message)
    )
    return (
        when(
            messages.isNotNull(),
            array_compact(concat(array(count_violation), message_violations)),
        )
        .when(is_json, array(_build_violation("messages_not_list")))
        .when(~is_json, array(_build_violation("invalid_json")))
        .otherwise(array())
        .cast(_VIOLATIONS_TYPE)
    )


def find_leak_violations(
    messages: Column, rules: tuple[LeakRule, ...] = LEAK_RULES
) -> Column:
    """Return one violation per leak rule that matches anywhere in the messages, regardless of role."""
    rule_names = lit([rule.name for rule in rules]).cast("array<string>")
    echo_flags = lit([rule.echo for rule in rules]).cast("array<boolean>")

    def to_violation(match: Column, index: Column) -> Column:
        return when(
            match.isNotNull(),
            _build_violation(
                get(rule_names, index), detail=when(get(echo_flags, index), match)
            ),
        )

    return array_compact(
        transform(find_first_leaks(all_text(messages), rules), to_violation)
    ).cast(_VIOLATIONS_TYPE)


def _build_violation(
    rule: Column | str,
    message_index: Column | None = None,
    detail: Column | None = None,
) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(message_index).alias("message_index"),
        lit(detail).alias("detail"),
    )
