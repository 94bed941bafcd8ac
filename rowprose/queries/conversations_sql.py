"""DuckDB reference SQL for the conversation queries."""

from __future__ import annotations

from rowprose.queries.inputs_sql import leak_columns, strip_sql

JSONL_SINK = """
    SELECT conv_id,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)::INT
            AS position,
        role, text AS content
    FROM conversations"""

CHAT_PACK = f"""
    WITH pairs AS (
        SELECT conv_id, arg_min(content, position) FILTER (role = 'user') AS prompt,
            arg_min(content, position) FILTER (role = 'assistant') AS reply,
            (SELECT prompt_text FROM system_prompts WHERE prompt_name = 'household') AS instructions
        FROM ({JSONL_SINK}) WHERE content IS NOT NULL GROUP BY conv_id)
    SELECT conv_id, unnest([1, 2, 3]) AS position, unnest(['system', 'user', 'assistant']) AS role,
        {strip_sql("unnest([instructions, prompt, reply])")} AS content
    FROM pairs WHERE prompt IS NOT NULL AND reply IS NOT NULL"""

VALIDATE_CONVERSATIONS = f"""
    WITH chats AS (
        SELECT conv_id, count(*)::INT AS n_messages,
            count(*) FILTER (role <> ['system', 'user', 'assistant'][position])::INT AS n_wrong_roles,
            count(*) FILTER (position <= 3 AND {strip_sql("content")} = '')::INT AS n_empty,
            string_agg(content, ' ' ORDER BY position) AS all_text,
            concat(arg_min(content, position) FILTER (role = 'user'),
                arg_min(content, position) FILTER (role = 'assistant')) AS exchange
        FROM (SELECT conv_id, position, coalesce(role, '') AS role, coalesce(content, '') AS content
            FROM ({JSONL_SINK}))
        GROUP BY conv_id)
    SELECT conv_id, n_messages, n_wrong_roles, n_empty,
        (region_code IS NOT NULL)::INT + has_card_number::INT + (long_number IS NOT NULL)::INT AS n_leaks,
        n_wrong_roles + n_empty + n_leaks + (n_messages <> 3)::INT AS n_errors,
        greatest(length(exchange) // 4, 1) AS tokens
    FROM (SELECT *, {leak_columns("all_text")} FROM chats)"""
