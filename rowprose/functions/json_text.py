"""Strict JSON (RFC 8259) parsing: validate that a record is exactly one JSON value and extract its messages.

Spark's variant parser is fast, but rejects valid JSON with duplicate keys, 1,000 levels of nesting, numbers over 1,000
digits or keys over 50,000 characters. It also conflates keys that contain unpaired surrogates. `parse_record_fast`
handles nearly all records, and the rest fall back to `parse_record_full`, which has none of these limitations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rowprose.functions.chat import parse_messages

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_LONG_VALID_KEY = r'(?=(?:[^"\\]|\\.){1000}+)(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(?="\s*+:)'
_ANY_STRING = rf'(?s)"(?:{_LONG_VALID_KEY}|((?:[^"\\]++|\\.)*+))("?)'
# Matches an escaped surrogate that is unpaired or follows a backslash, since that could make it only appear paired.
_LONE_SURROGATE = (
    r"(?i)\\ud(?:[89ab]..(?!\\ud[c-f])|(?<!\\ud[89ab]..\\ud)[c-f]|(?<=\\\\ud))"
)

# Matches one token of valid JSON: a string (with its colon if it is a key), a bracket, a comma or any other scalar.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?+|[\[\]{},]|[^\s"\[\]{},]++'
_BOXED_PUNCTUATION = {
    "[": '{"items":[',
    "]": "]}",
    "{": '{"fields":{',
    "}": "}}",
    ",": ",",
}
_BOXED_MESSAGE = (
    "struct<fields: struct<role: struct<text: string>, content: struct<text: string>>>"
)
_BOXED_RECORD = f"fields struct<messages: struct<items: array<{_BOXED_MESSAGE}>>>"


def parse_wrapped_variant(record: Column) -> Column:
    """Parse a record as the variant `[record, hash]` for use by `parse_record_fast`.

    Spark's parser ignores anything after the first value, so the record is wrapped in an array with its own hash as a
    sentinel. Trailing content then either invalidates the array or displaces the hash. A record cannot spoof the
    sentinel, because it would have to contain its own hash.
    """
    return try_parse_json(
        concat(lit("["), record, lit(","), xxhash64(record).cast("string"), lit("]"))
    )


def parse_record_fast(record: Column, variant: Column) -> Column:
    """Return a struct of `is_json` and parsed `messages` from the output of `parse_wrapped_variant`.

    Returns null if the variant is unreliable and the record needs `parse_record_full`.
    """
    is_single_value = try_variant_get(variant, "$[1]", "bigint") == xxhash64(record)
    has_lone_surrogate = record.contains("\\u") & record.rlike(_LONE_SURROGATE)
    return when(
        is_single_value & ~has_lone_surrogate,
        _reading(lit(True), parse_messages(variant, "$[0].messages")),
    )


def parse_record_full(record: Column) -> Column:
    """Parse any record into a struct of `is_json` and `messages`. Duplicate keys resolve to the last value.

    `from_json` validates fields outside the schema at any depth without materializing them. Very long keys never match
    a field we read, so they are first replaced with empty strings. This does not affect validity.
    """

    def parse(text: Column) -> Column:
        # Only a single JSON value is valid both after an object key and inside an array.
        validation_json = concat(
            lit('{"a":'), text, lit(',"b":['), text, lit('],"whole":true}')
        )
        is_json = _parse_strict_json(validation_json, "whole boolean")[
            "whole"
        ].isNotNull()
        messages = transform(
            _parse_strict_json(box_json_values(text), _BOXED_RECORD)["fields"][
                "messages"
            ]["items"],
            _unbox_message,
        )
        return when(is_json, _reading(lit(True), messages)).otherwise(
            _reading(lit(False))
        )

    return when(
        record.isNotNull(),
        transform(array(regexp_replace(record, _ANY_STRING, '"$1$2')), parse)[0],
    )


def box_json_values(text: Column) -> Column:
    """Wrap every value in a valid JSON string in an object that identifies its type.

    Objects become `{"fields": ...}`, arrays `{"items": ...}`, strings `{"text": ...}` and other scalars `{}`. This
    lets one schema parse any record: a value of an unexpected type has none of the requested fields, so it is skipped
    instead of being copied or invalidating the enclosing array. Runs in a single pass without a stack.
    """

    def box_token(token: Column) -> Column:
        case_expr = when(token.endswith(":"), token)
        for symbol, replacement in _BOXED_PUNCTUATION.items():
            case_expr = case_expr.when(token == symbol, replacement)
        return case_expr.when(
            token.startswith('"'), concat(lit('{"text":'), token, lit("}"))
        ).otherwise("{}")

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), box_token), ""
    )


def _reading(is_json: Column, messages: Column | None = None) -> Column:
    return struct(is_json.alias("is_json"), lit(messages).alias("messages"))


def _parse_strict_json(text: Column, schema: str) -> Column:
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _unbox_message(item: Column) -> Column:
    fields = item["fields"]
    return struct(
        fields.isNotNull().alias("is_object"),
        fields["role"].isNotNull().alias("has_role"),
        *(fields[name]["text"].alias(name) for name in ("role", "content")),
    )
