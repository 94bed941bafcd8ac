"""DuckDB SQL equivalents of the validation queries."""

from __future__ import annotations

from rowprose.queries.corpus_sql import LINES
from rowprose.queries.inputs_sql import leak_columns, strip_sql

# Defines the CTEs `violations` (one row per violation) and `audited` (one row per line, with error counts).
WITH_VIOLATIONS = f"""
    WITH checked AS MATERIALIZED (SELECT *, {leak_columns("all_text")} FROM {LINES}),
    items AS (
        SELECT line_id, unnest(messages[:3]) AS m, generate_subscripts(messages[:3], 1)::INT - 1 AS place FROM checked),
    found(line_id, step, rule, message_index, detail) AS (
        SELECT line_id, 1, 'invalid_json', NULL::INT, NULL::VARCHAR FROM checked WHERE NOT is_json
        UNION ALL SELECT line_id, 1, 'messages_not_list', NULL, NULL FROM checked WHERE is_json AND messages IS NULL
        UNION ALL SELECT line_id, 1, 'message_count', NULL, len(messages)::VARCHAR FROM checked WHERE len(messages) <> 3
        UNION ALL SELECT line_id, 2 + 2 * place, 'message_not_object', place, NULL FROM items WHERE NOT m.is_object
        UNION ALL SELECT line_id, 2 + 2 * place, 'wrong_role', place, coalesce(m.role, '') FROM items
            WHERE m.is_object AND m.role IS DISTINCT FROM ['system', 'user', 'assistant'][place + 1]
        UNION ALL SELECT line_id, 3 + 2 * place, 'empty_content', place, NULL FROM items
            WHERE m.is_object AND coalesce({strip_sql("m.content")}, '') = ''
        UNION ALL SELECT line_id, 8, 'leak_region_code', NULL, region_code FROM checked WHERE region_code IS NOT NULL
        UNION ALL SELECT line_id, 9, 'leak_card_number', NULL, NULL FROM checked WHERE has_card_number
        UNION ALL SELECT line_id, 10, 'leak_long_number', NULL, long_number FROM checked WHERE long_number IS NOT NULL),
    violations AS (
        SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY step)::INT AS seq, file_name, line_no, rule,
            message_index, detail
        FROM found JOIN checked USING (line_id)),
    audited AS (
        SELECT line_id, checked.file_name, record, tokens, count(rule) AS errors,
            count(*) FILTER (rule LIKE 'leak%') AS leaks, string_agg(rule, ',' ORDER BY seq) AS reasons
        FROM checked LEFT JOIN violations USING (line_id) GROUP BY ALL)"""


def _select_violations(columns: str, condition: str) -> str:
    return f"{WITH_VIOLATIONS} SELECT {columns} FROM violations WHERE {condition}"


VALIDATE_RECORDS = _select_violations("*", "true")
CHECK_STRUCTURE = _select_violations(
    "line_id, seq, rule, message_index, detail", "rule NOT LIKE 'leak%'"
)
CHECK_JSON = _select_violations("line_id", "rule = 'invalid_json'")
CHECK_MESSAGES_ARRAY = _select_violations("line_id", "rule = 'messages_not_list'")
CHECK_MESSAGE_COUNT = _select_violations(
    "line_id, detail::INT AS n_messages", "rule = 'message_count'"
)
CHECK_ROLES = _select_violations(
    "line_id, rule, message_index, detail",
    "rule IN ('message_not_object', 'wrong_role')",
)
CHECK_CONTENT = _select_violations("line_id, message_index", "rule = 'empty_content'")
SCAN_LEAKS = _select_violations("line_id, rule, detail", "rule LIKE 'leak%'")
LEAK_REGION_CODE = _select_violations(
    "line_id, detail AS region_code", "rule = 'leak_region_code'"
)
LEAK_CARD_NUMBER = _select_violations("line_id", "rule = 'leak_card_number'")
LEAK_LONG_NUMBER = _select_violations(
    "line_id, detail AS long_number", "rule = 'leak_long_number'"
)

VALIDATE_DATASET = f"""{WITH_VIOLATIONS}
    SELECT count(record) AS n_records, coalesce(sum(errors), 0)::BIGINT AS n_errors, count(tokens) AS n_measured,
        avg(tokens) AS avg_tokens, min(tokens) AS min_tokens, max(tokens) AS max_tokens,
        count(*) FILTER (tokens > 500) AS n_over_limit, 100 * n_over_limit / nullif(n_records, 0) AS pct_over_limit,
        n_errors = 0 AS passed
    FROM audited"""

VALIDATION_SUMMARY = f"""{WITH_VIOLATIONS}
    SELECT file_name, count(*) AS n_lines, count(record) AS n_records, sum(errors)::BIGINT AS n_errors,
        count(*) FILTER (errors > 0) AS n_bad_records, n_errors = 0 AS passed
    FROM audited GROUP BY file_name"""

VIOLATION_COUNTS = f"""{WITH_VIOLATIONS}
    SELECT rule, count(line_id) AS n_errors, count(DISTINCT line_id) AS n_records, count(DISTINCT file_name) AS n_files,
        min(line_id) AS first_line_id
    FROM (SELECT unnest(['invalid_json', 'messages_not_list', 'message_count', 'message_not_object', 'wrong_role',
        'empty_content', 'leak_region_code', 'leak_card_number', 'leak_long_number']) AS rule)
    LEFT JOIN violations USING (rule) GROUP BY rule"""

ERROR_DIGEST = f"""{WITH_VIOLATIONS}
    SELECT row_number() OVER (ORDER BY line_id, seq)::INT AS position, line_id, seq, rule, message_index, detail
    FROM violations WHERE seq <= 3 QUALIFY position <= 20"""

QUARANTINE_INVALID_RECORDS = f"""{WITH_VIOLATIONS}
    SELECT line_id, errors = 0 AS accepted, errors::INT AS n_errors, reasons FROM audited WHERE record IS NOT NULL"""

SCAN_DOCUMENT_LEAKS = f"""
    SELECT * FROM (SELECT doc_id, {leak_columns("text")} FROM documents)
    WHERE region_code IS NOT NULL OR has_card_number OR long_number IS NOT NULL"""
