"""Unicode-aware text expressions."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    initcap,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    rlike,
    when,
)

from rowprose.functions.literals import quoted

# Unicode White_Space plus the separators U+001C to U+001F. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(char):x}}}" for char in WHITE_SPACE) + "]"

_CASED = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_long_text(column: str) -> Column:
    """Strip whitespace from long strings. Right-trimming scans the whole string, so check the last byte first."""
    ends_with_visible_ascii = expr(
        f"substring(binary({column}), -1) BETWEEN X'21' AND X'7E'"
    )
    return ltrim(
        when(ends_with_visible_ascii, col(column)).otherwise(strip(column)),
        lit(WHITE_SPACE),
    )


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Returns false for null."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) != "", lit(False))


def text_or_default(text: Column | str, default: str) -> Column:
    """Return the stripped text, or `default` if the text is null or blank."""
    return coalesce(nullif(strip(text), lit("")), lit(default))


def title_case(text: Column | str) -> Column:
    """Capitalise each sequence of cased letters: `ZOR-VEK` becomes `Zor-Vek` and `vo'xal` becomes `Vo'Xal`.

    `initcap` treats only spaces as word boundaries, so a temporary space is inserted before each sequence. U+02BC is
    the only uncased character that can start a letter's capitalised form.
    """
    spaced = regexp_replace(text, f"{_CASED}+", " $0")
    return regexp_replace(initcap(spaced), rf" (?=ʼ?{_CASED})", "")


def title_or_default(text: Column | str, default: str) -> Column:
    """Return the stripped text in title case, or `default` unchanged if the text is null or blank."""
    return coalesce(title_case(nullif(strip(text), lit(""))), lit(default))


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check whether the stripped text equals `expected`, ignoring case. Returns false for null."""
    pattern = rf"(?iu)^{WHITE_SPACE_CLASS}*{re.escape(expected)}{WHITE_SPACE_CLASS}*\z"
    return coalesce(rlike(text, lit(pattern)), lit(False))


def extract_placeholders(template: str) -> list[str]:
    """Return the placeholder names used in a template."""
    names = []
    for _, name, spec, conversion in Formatter().parse(template):
        if name == "" or spec or conversion:
            raise ValueError(
                f"only plain {{name}} placeholders are supported: {template!r}"
            )
        if name is not None:
            names.append(name)
    return names


def render_template(template: str) -> Column:
    """Replace each `{name}` placeholder with the value of that column. Nulls render as empty strings."""
    parts: list[Column | str] = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(quoted(name))
    return concat_ws("", *parts)
