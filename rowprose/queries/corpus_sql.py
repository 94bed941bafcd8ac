"""DuckDB SQL queries for parsing the chat corpus."""

from __future__ import annotations

from rowprose.queries.inputs_sql import parse_digits, extract_label_digits, strip_sql


def _json_string_sql(key: str) -> str:
    return f"if(json_type(item, '$.{key}') = 'VARCHAR', json_extract_string(item, '$.{key}'), NULL)"


def _role_text_sql(role: str) -> str:
    candidates = f"[if(m.has_role, m.content, NULL) FOR m IN messages IF NOT m.has_role OR m.role = '{role}']"
    return f"if(messages IS NOT NULL, list_append({candidates}, '')[1], NULL)"


# One row per corpus line, with its parsed fields. DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so
# `is_json` explicitly rejects those outside of string literals.
LINES = rf"""(
    WITH lines AS MATERIALIZED (
        SELECT line_id, file_name, nullif({strip_sql("raw_line")}, '') AS record,
            row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
        FROM chat_lines
    ), tested AS MATERIALIZED (
        SELECT *, json_valid(record) AND NOT regexp_matches(
            regexp_replace(record, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') AS is_json
        FROM lines
    ), parsed AS MATERIALIZED (
        SELECT * EXCLUDE (list), if(json_type(list) = 'ARRAY', [
            struct_pack(
                is_object := coalesce(json_type(item) = 'OBJECT', false),
                has_role := json_type(item, '$.role') IS NOT NULL,
                role := {_json_string_sql("role")},
                content := {_json_string_sql("content")})
            FOR item IN json_extract(list, '$[*]')], NULL) AS messages
        FROM (SELECT *, json_extract(if(is_json, record, NULL), '$.messages') AS list FROM tested)
    ), texts AS MATERIALIZED (
        SELECT *, {_role_text_sql("system")} AS system_text, {_role_text_sql("user")} AS user_text,
            {_role_text_sql("assistant")} AS assistant_text,
            array_to_string([coalesce(m.content, '') FOR m IN messages IF m.is_object], ' ') AS all_text,
            [{extract_label_digits("m.content")} FOR m IN messages IF NOT m.is_object OR m.role = 'assistant'] AS stated
        FROM parsed
    )
    SELECT *, length(user_text || assistant_text) AS n_characters,
        if(n_characters < 4, 1, n_characters // 4) AS tokens,
        {parse_digits("[digits FOR digits IN stated IF digits IS DISTINCT FROM ''][1]")} AS label,
        if(label BETWEEN 1 AND 10, label, NULL)::INT AS decile
    FROM texts)"""

RECORDS = f"(SELECT * FROM {LINES} WHERE record IS NOT NULL)"

JSONL_SCAN = f"SELECT file_name, line_no, record, is_json, len(messages)::INT AS n_messages FROM {RECORDS}"
MESSAGE_BY_ROLE = (
    f"SELECT line_id, system_text, user_text, assistant_text FROM {RECORDS}"
)
EXTRACT_LABEL = f"SELECT line_id, label FROM {RECORDS}"
ESTIMATE_TOKENS = f"SELECT line_id, n_characters, tokens, coalesce(tokens > 500, false) AS over_limit FROM {RECORDS}"

TOKEN_STATS = f"""
    SELECT decile, token_limit, count(*) AS n_records, count(tokens) AS n_measured, avg(tokens) AS avg_tokens,
        min(tokens) AS min_tokens, max(tokens) AS max_tokens, count(*) FILTER (tokens > token_limit) AS n_over_limit,
        100 * n_over_limit / n_records AS pct_over_limit
    FROM (SELECT coalesce(decile, 0) AS decile, tokens, unnest([400, 500, 1024]) AS token_limit FROM {RECORDS})
    GROUP BY decile, token_limit"""

MESSAGE_PREVIEW = f"""
    SELECT line_id, (place - 1)::INT AS message_index, upper(m.role) AS role, left(m.content, 400) AS preview,
        length(m.content) > 400 AS was_cut
    FROM (SELECT line_id, unnest(messages) AS m, generate_subscripts(messages, 1) AS place FROM {RECORDS})
    WHERE m.role IS NOT NULL AND m.content IS NOT NULL"""
