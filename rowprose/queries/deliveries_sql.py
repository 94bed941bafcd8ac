"""DuckDB SQL queries for parsing and profiling the source CSV files."""

from __future__ import annotations

from rowprose.functions.csv_fields import NA_VALUES
from rowprose.queries.inputs import FAMILY_SIZE, FLOOR_AREA
from rowprose.sources.tables import HOUSEHOLD

# Regexes for hex-encoded UTF-8: a continuation byte, and the first two bytes of a three- or four-byte sequence.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_CONTINUATION_BYTE})"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_CONTINUATION_BYTE})"
_VALID_UTF8 = f"(?:[0-7].|(?:C[2-9A-F]|D.|{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}){_CONTINUATION_BYTE})+"
_INVALID_UTF8 = f"{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_PREFIX}|.."

_FIELD = r"""(?:"(?:[^"]|"")*")?[^,\r\n]*"""
_LINE_END = r"(?:\r\n|\r|\n)"

_FILES = rf"""(
    WITH texts AS MATERIALIZED (
        SELECT file_id, coalesce(array_to_string(if(
            file_encoding = 'iso-8859-1',
            [if(run < '8', decode(unhex(run)), chr(('0x' || run[:2])::INT))
                FOR run IN regexp_extract_all(hex(file_bytes), '(?:[0-7].)+|..')],
            [if(regexp_full_match(run, '{_VALID_UTF8}'), decode(unhex(run)), chr(65533))
                FOR run IN regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '{_VALID_UTF8}|{_INVALID_UTF8}')]
        ), ''), '') AS text
        FROM survey_files
    )
    SELECT file_id, len(regexp_extract_all(text, '[^\r\n]*{_LINE_END}|[^\r\n]+')) AS n_lines, [
        record FOR record IN regexp_extract_all(text || chr(10), '({_FIELD}(?:,{_FIELD})*){_LINE_END}', 1)
        IF regexp_matches(record, '[^ \t]')] AS records
    FROM texts)"""

# `headers` has one row per file and column. `cells` has one per record and column, with a null `value` if missing.
_CELLS_CTE = rf"""
    WITH records AS MATERIALIZED (
        SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no,
            regexp_extract_all(unnest(records) || ',', '({_FIELD}),', 1) AS fields
        FROM {_FILES}
    ), fields AS MATERIALIZED (
        SELECT * EXCLUDE (raw),
            if(raw ^@ '"', replace(regexp_replace(raw, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), raw) AS field
        FROM (SELECT file_id, record_no, generate_subscripts(fields, 1) AS place, unnest(fields) AS raw FROM records)
    ), headers AS (
        SELECT file_id, place, field AS column_name FROM fields WHERE record_no = 0
    ), cells AS (
        SELECT file_id, record_no, column_name, if(field IN {NA_VALUES!r}, NULL, field) AS value, if(
            regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS number
        FROM records JOIN headers USING (file_id) LEFT JOIN fields USING (file_id, record_no, place)
        WHERE record_no > 0
    )"""

_VALUE_EXPR_BY_TYPE = {
    "string": "value",
    "double": "number",
    "int": "try_cast(trunc(number) AS INT)",
}
_SURVEY_COLUMNS = ", ".join(
    f"max(if(column_name = '{name}', {_VALUE_EXPR_BY_TYPE[dtype]}, NULL)) AS {name}"
    for name, dtype in HOUSEHOLD.columns.items()
)

CSV_SCAN = f"{_CELLS_CTE} SELECT file_id, record_no, {_SURVEY_COLUMNS} FROM cells GROUP BY file_id, record_no"

CSV_SCHEMA_REPORT = f"""{_CELLS_CTE}, declared AS (
        SELECT file_id, unnest({list(HOUSEHOLD.columns)!r}) AS column_name, true AS is_declared FROM survey_files
    ), found AS (
        SELECT file_id, column_name, place::INT AS position, CASE
            WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN count(number) = count(value) THEN 'decimal'
            ELSE 'text' END AS inferred_type
        FROM headers LEFT JOIN cells USING (file_id, column_name) GROUP BY file_id, column_name, place
    )
    SELECT file_id, column_name,
        CASE WHEN position IS NULL THEN 'absent' WHEN is_declared THEN 'present' ELSE 'extra' END AS status,
        position, inferred_type
    FROM found FULL JOIN declared USING (file_id, column_name)"""

SOURCE_LINE_COUNT = f"""
    SELECT file_id, greatest(n_lines - 1, 0) AS n_lines, greatest(len(records) - 1, 0) AS n_records FROM {_FILES}"""

MISSING_PROFILE = f"""{_CELLS_CTE}
    SELECT column_name, count(*) AS n_missing, count(DISTINCT file_id) AS n_files
    FROM cells WHERE value IS NULL GROUP BY column_name"""

QUARANTINE_ROWS = f"""{_CELLS_CTE}
    SELECT file_id, record_no, string_agg(column_name, ',' ORDER BY column_name = '{FLOOR_AREA}') AS bad_columns,
        max(value) FILTER (column_name = '{FAMILY_SIZE}') AS size_text,
        max(value) FILTER (column_name = '{FLOOR_AREA}') AS area_text
    FROM cells WHERE column_name IN ('{FAMILY_SIZE}', '{FLOOR_AREA}') AND value IS NOT NULL AND number IS NULL
    GROUP BY file_id, record_no"""
