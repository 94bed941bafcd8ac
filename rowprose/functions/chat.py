"""Column expressions for building chat messages and extracting values from them.

Extraction functions expect the output of `parse_messages`: an array with one struct per element of the record's
`messages` list. `is_object` and `has_role` describe the element; `role` and `content` are null unless they are strings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    transform,
    try_variant_get,
    when,
)

from rowprose.functions.numbers import parse_digits
from rowprose.functions.text import WHITE_SPACE_CLASS

ROLES = ("system", "user", "assistant")
MESSAGES_TYPE = "array<struct<role: string, content: string>>"
CHARACTERS_PER_TOKEN = 4


@dataclass(frozen=True)
class LabelScheme:
    """Format of the class label in a response: the `marker` prefix followed by a number from 1 to `n_classes`."""

    marker: str = "Desil Nasional:"
    n_classes: int = 10

    @property
    def classes(self) -> range:
        return range(1, self.n_classes + 1)

    def valid(self, label: Column) -> Column:
        """Return the label as an int if it is a valid class, otherwise null."""
        return when(label.between(1, self.n_classes), label.cast("int"))

    def valid_or_zero(self, label: Column) -> Column:
        """Return the label if it is a valid class, otherwise 0."""
        return coalesce(self.valid(label), lit(0))

    def in_text(self, text: Column) -> Column:
        """Extract the first number following the marker (case-insensitive), or null if there is none."""
        return parse_digits(nullif(self._digits(text), lit("")))

    def in_messages(self, messages: Column) -> Column:
        """Extract the label from the first assistant message that contains one.

        Returns null if a non-object element or an assistant message without string content precedes it.
        """

        def extract_digits(message: Column) -> Column:
            return when(
                message.role == "assistant", self._digits(message.content)
            ).when(message.is_object, "")

        return parse_digits(
            get(array_remove(transform(messages, extract_digits), ""), 0)
        )

    def _digits(self, text: Column) -> Column:
        return regexp_extract(
            text, rf"(?iu){re.escape(self.marker)}{WHITE_SPACE_CLASS}*+(\p{{Nd}}+)", 1
        )


DECILES = LabelScheme()


def build_messages(system: Column, user: Column, assistant: Column) -> Column:
    """Build a `messages` array from the system, user and assistant content, in that order."""
    contents = zip(ROLES, (system, user, assistant), strict=True)
    return array(
        *(
            struct(lit(role).alias("role"), text.alias("content"))
            for role, text in contents
        )
    )


def parse_messages(variant: Column, path: str = "$.messages") -> Column:
    """Parse the array at `path` in a JSON variant into message structs, or return null if there is no such array.

    Only JSON strings can be cast to binary, so the cast both checks the type and extracts the text.
    """
    items = try_variant_get(
        variant, path, "array<struct<role: variant, content: binary>>"
    )
    return transform(
        items,
        lambda item: struct(
            item.isNotNull().alias("is_object"),
            item.role.isNotNull().alias("has_role"),
            item.role.try_cast("binary").cast("string").alias("role"),
            item.content.cast("string").alias("content"),
        ),
    )


def get_role_content(messages: Column, role: str) -> Column:
    """Return the content of the first message with the given role, or an empty string if there is none.

    Returns null if the content is not a string, or if an element without a role comes first and makes the match
    ambiguous.
    """
    candidates = F.filter(
        messages, lambda message: ~message.has_role | (message.role == role)
    )
    contents = transform(
        candidates, lambda message: when(message.has_role, message.content)
    )
    return get(concat(contents, array(lit(""))), 0)


def all_text(messages: Column) -> Column:
    """Concatenate the content of all message objects, separated by single spaces."""
    return array_join(
        F.filter(messages, lambda message: message.is_object).content, " ", ""
    )


def dialogue_length(messages: Column) -> Column:
    """Count the characters in the first user and first assistant message, or return null if either is malformed."""
    return length(get_role_content(messages, "user")).cast("bigint") + length(
        get_role_content(messages, "assistant")
    )


def estimate_tokens(n_characters: Column) -> Column:
    """Estimate the token count at four characters per token, with a minimum of 1. Nulls are preserved."""
    n_tokens = floor(n_characters / CHARACTERS_PER_TOKEN)
    return when(n_tokens < 1, 1).otherwise(n_tokens)
