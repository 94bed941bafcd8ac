"""Column expressions for decoding CSV content and splitting it into records and fields.

Spark's CSV reader requires the same schema and encoding for all files and cannot read a file stored in a column.
Delivered files vary in both, so they are parsed with these expressions instead. Fields are comma-delimited. A quote
opens a quoted field only at the start of a field. Within a quoted field, commas and line breaks are literal, and
quotes are escaped by doubling.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

# All repeated groups are possessive, so Java's regex engine neither backtracks nor recurses on long fields.
_QUOTED = r'"(?:[^"]+|"")*+"'
_QUOTED_FIELD_OR_LITERAL_QUOTE = rf'(?<![^,\r\n]){_QUOTED}|(?<=[^,\r\n])"'
_RECORD = rf'(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z))(?:[^"\r\n]+|{_QUOTED_FIELD_OR_LITERAL_QUOTE}|")++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_LINE_END = r"\r\n?|\n"


def decode(
    content: Column, encoding: str, is_file_start: Column | bool = True
) -> Column:
    """Decode bytes to a string. For UTF-8, strip a BOM at the start of the file and replace invalid bytes with U+FFFD.

    Supports UTF-8 and any single-byte extension of ASCII, such as ISO-8859-1 or Windows-1252.
    """
    try:
        codec = codecs.lookup(encoding)
    except LookupError as error:
        raise ValueError(f"unknown encoding {encoding!r}") from error
    if codec.name in ("utf-8", "utf-8-sig"):
        has_bom = (
            substring(content, 1, len(codecs.BOM_UTF8)) == lit(codecs.BOM_UTF8)
        ) & is_file_start
        without_bom = when(
            has_bom, substr(content, lit(len(codecs.BOM_UTF8) + 1))
        ).otherwise(content)
        return make_valid_utf8(without_bom.cast("string"))
    decoded_chars = [
        codec.incrementaldecoder("replace").decode(bytes([byte])) for byte in range(256)
    ]
    char_map = {
        chr(byte): char for byte, char in enumerate(decoded_chars) if char != chr(byte)
    }
    if any(
        latin1_char.isascii() or len(char) != 1
        for latin1_char, char in char_map.items()
    ):
        raise ValueError(
            f"{encoding!r} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    text = F.decode(content, "ISO-8859-1")
    return (
        translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )


def split_records(text: Column | str) -> Column:
    """Split CSV text into records without line endings, skipping lines that are empty or only spaces and tabs."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def record_line_numbers(text: Column) -> Column:
    """Return the 1-based physical line number on which each record starts.

    Prefixes each record with a marker, then finds the lines that differ from the original.
    """
    marked_lines = split(regexp_replace(text, _RECORD, ">$0"), _LINE_END)
    start_flags = zip_with(
        split(text, _LINE_END),
        marked_lines,
        lambda line, marked_line: line != marked_line,
    )
    return array_compact(
        transform(
            start_flags,
            lambda is_start, index: when(is_start, index.cast("bigint") + 1),
        )
    )


def build_record_arrays(text: Column, with_line_numbers: bool) -> dict[str, Column]:
    """Build the `records` array column, plus `source_lines` if `with_line_numbers` is set."""
    return {
        "records": split_records(text),
        **({"source_lines": record_line_numbers(text)} if with_line_numbers else {}),
    }


def parse_header(record: Column) -> Column:
    """Split a header record into column names. Returns an empty array for an empty file."""
    return coalesce(split_fields(record), array())


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = regexp_replace(field, r'^"((?:[^"]+|"")*+)"', "$1")
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def count_lines(text: Column) -> Column:
    """Count physical lines terminated by LF, CRLF or CR, plus any unterminated final line."""
    has_unterminated_line = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    after_lone_cr = F.filter(
        split(text, "\r"),
        lambda segment, index: (index > 0) & ~segment.startswith("\n"),
    )
    return (
        has_unterminated_line.cast("bigint")
        + size(split(text, "\n"))
        - 1
        + size(after_lone_cr)
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a block of complete lines ends inside an unclosed quoted field."""
    return text.contains('"') & text.rlike(
        rf'^(?:[^"]+|{_QUOTED_FIELD_OR_LITERAL_QUOTE})*+"'
    )


def first_record_length(text: Column) -> Column:
    """Count the characters up to and including the first unquoted line ending.

    Returns the full length if there is no such line ending, or 0 if the first record has an unclosed quoted field.
    """
    return length(
        regexp_extract(
            text,
            rf'^(?:[^"\r\n]+|{_QUOTED_FIELD_OR_LITERAL_QUOTE})*+(?:{_LINE_END}|\z)',
            0,
        )
    )
