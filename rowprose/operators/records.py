"""Parse the lines of a chat corpus without assuming valid JSON or a particular schema.

The input is any DataFrame with a `raw_line` column. A *record* is a non-blank line, stripped of surrounding whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    posexplode,
    substring,
    upper,
)

from rowprose.functions import chat, json_text
from rowprose.functions.chat import DECILES, LabelScheme
from rowprose.functions.text import has_text, strip_long_text
from rowprose.operators.layout import with_columns_no_pushdown
from rowprose.session import built_once

PREVIEW_LENGTH = 400


def to_records(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and replace `raw_line` with its stripped text as `record`."""
    return (
        lines_df.filter(has_text("raw_line"))
        .withColumn("record", strip_long_text("raw_line"))
        .drop("raw_line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace `raw_line` with `record`, `is_json` and the parsed `messages`. All three are null for a blank line.

    `is_json` is true for exactly one strict JSON value of any size or depth. If an object has duplicate keys, the
    last value is used.
    """
    record, variant, parse_result = _parsing_steps()
    parsed_df = with_columns_no_pushdown(
        lines_df.withColumn("record", record).withColumn("_sealed", variant),
        _reading=parse_result,
    )
    fields = {name: col("_reading")[name] for name in ("is_json", "messages")}
    return parsed_df.withColumns(fields).drop("raw_line", "_sealed", "_reading")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest with `parse_lines`."""
    return parse_lines(lines_df.filter(has_text("raw_line")))


def with_label(parsed_df: DataFrame, scheme: LabelScheme = DECILES) -> DataFrame:
    """Add `label`, the number extracted from the response, and `decile`, the label if it is a valid class."""
    labelled_df = with_columns_no_pushdown(parsed_df, label=_label(scheme))
    return labelled_df.withColumn("decile", scheme.valid(col("label")))


def with_tokens(parsed_df: DataFrame) -> DataFrame:
    """Add `n_characters` and estimated `tokens` for the first user and assistant messages, or null if unreadable."""
    lengths_df = with_columns_no_pushdown(parsed_df, n_characters=_dialogue_length())
    return lengths_df.withColumn("tokens", chat.estimate_tokens(col("n_characters")))


def with_role_texts(
    parsed_df: DataFrame, roles: Sequence[str] = chat.ROLES
) -> DataFrame:
    """Add a `<role>_text` column with the content of the first message for each role."""
    return parsed_df.withColumns(
        {f"{role}_text": chat.get_role_content(col("messages"), role) for role in roles}
    )


def message_previews(
    parsed_df: DataFrame, keep_cols: Sequence[str], max_length: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return `message_index`, upper-case `role`, `preview` and `was_cut` for each message with a role and content."""
    role = col("message.role")
    content = col("message.content")
    return (
        parsed_df.select(
            *keep_cols, posexplode("messages").alias("message_index", "message")
        )
        .filter(role.isNotNull() & content.isNotNull())
        .select(
            *keep_cols,
            "message_index",
            upper(role).alias("role"),
            substring(content, 1, max_length).alias("preview"),
            (length(content) > max_length).alias("was_cut"),
        )
    )


@built_once
def _parsing_steps() -> tuple[Column, Column, Column]:
    """Return the expressions for `record`, `_sealed` and `_reading`. Each depends on the preceding columns."""
    record = col("record")
    parse_result = coalesce(
        json_text.parse_record_fast(record, col("_sealed")),
        json_text.parse_record_full(record),
    )
    return (
        nullif(strip_long_text("raw_line"), lit("")),
        json_text.parse_wrapped_variant(record),
        parse_result,
    )


@built_once
def _label(scheme: LabelScheme) -> Column:
    return scheme.in_messages(col("messages"))


@built_once
def _dialogue_length() -> Column:
    return chat.dialogue_length(col("messages"))
