"""Find the cause and position of JSON syntax errors. Only records rejected by Spark's parsers are checked."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8

from rowprose.workspace import ship_library

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null"
)
_VALID_STRING_PREFIX = re.compile(
    r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_VALUE = "expected_value"
_KEY = "expected_key"
_COLON = "expected_colon"
_COMMA = "expected_comma"


class JsonSyntaxIssue(NamedTuple):
    """The reason for a syntax error and its 1-based character position."""

    reason: str
    position: int


def find_first_syntax_error(record: str) -> JsonSyntaxIssue | None:
    """Return the first syntax error, or `None` if the record is exactly one strict JSON value of any size or depth.

    Inside a string, the reason is `control_character`, `bad_escape` or `unterminated_string` (reported at the opening
    quote). Elsewhere it is `trailing_comma`, `extra_data` after the top-level value, or the expected token:
    `expected_value`, `expected_key`, `expected_colon` or `expected_comma`.
    """
    bracket_stack: list[str] = []
    expected, end, prev_start = _VALUE, 0, -1
    while True:
        start = _WHITESPACE.match(record, end).end()
        char, end = record[start : start + 1], start + 1
        if expected == _COMMA and not bracket_stack:
            return JsonSyntaxIssue("extra_data", start + 1) if char else None
        if bracket_stack[-1:] == [char] and (
            expected == _COMMA or record[prev_start] in "[{,"
        ):
            if record[prev_start] == ",":
                return JsonSyntaxIssue("trailing_comma", prev_start + 1)
            expected = _COMMA
            bracket_stack.pop()
        elif (expected, char) in ((_COMMA, ","), (_COLON, ":")):
            expected = _KEY if (char, bracket_stack[-1]) == (",", "}") else _VALUE
        elif expected in (_VALUE, _KEY) and char == '"':
            prefix_end = _VALID_STRING_PREFIX.match(record, start).end()
            if not record.startswith('"', prefix_end):
                return _diagnose_string_error(record, start, prefix_end)
            expected = _COLON if expected == _KEY else _COMMA
            end = prefix_end + 1
        elif expected == _VALUE and char in _CLOSING_BRACKETS:
            expected = _KEY if char == "{" else _VALUE
            bracket_stack.append(_CLOSING_BRACKETS[char])
        elif expected == _VALUE and (scalar := _SCALAR.match(record, start)):
            expected, end = _COMMA, scalar.end()
        else:
            return JsonSyntaxIssue(expected, start + 1)
        prev_start = start


def explain_syntax_errors(parsed_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols` and the `reason` and `position` of the first syntax error in each invalid JSON record."""

    def diagnose_batch(records: pa.Array) -> pa.Array:
        errors = [find_first_syntax_error(record) for record in records.to_pylist()]
        return pa.array(
            errors, pa.struct({"reason": pa.string(), "position": pa.int64()})
        )

    ship_library()
    error = arrow_udf(diagnose_batch, "reason string, position bigint")(
        make_valid_utf8("record")
    )
    return parsed_df.filter("NOT is_json").select(*keep_cols, inline(array(error)))


def _diagnose_string_error(record: str, start: int, prefix_end: int) -> JsonSyntaxIssue:
    lookahead = record[prefix_end : prefix_end + 2]
    if lookahead in ("", "\\"):
        return JsonSyntaxIssue("unterminated_string", start + 1)
    if lookahead.startswith("\\"):
        return JsonSyntaxIssue(
            "bad_escape", prefix_end + (2 if lookahead == "\\u" else 1)
        )
    return JsonSyntaxIssue("control_character", prefix_end + 1)
