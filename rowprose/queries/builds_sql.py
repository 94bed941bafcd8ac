"""DuckDB reference SQL for the table builds."""

from __future__ import annotations

from rowprose.queries.inputs_sql import (
    LATEST_UPDATES,
    parse_digits,
    extract_label_digits,
    leak_columns,
    strip_sql,
    title_case_sql,
    format_two_decimals,
)
from rowprose.queries.prose_sql import build_narration_subquery


def _system_prompt_sql(name: str) -> str:
    return f"(SELECT {strip_sql('prompt_text')} FROM system_prompts WHERE prompt_name = '{name}')"


_RECORDS = f"(SELECT *, {_system_prompt_sql('household')} AS system_content FROM {build_narration_subquery('households')})"

BUILD_CHAT_DATASET_FROM_TABLE = f"SELECT household_id, system_content, user_content, assistant_content FROM {_RECORDS}"

BUILD_ORDER_CHAT_DATASET = f"""
    SELECT o_orderkey, {_system_prompt_sql("order")} AS system_content,
        printf('Segment: %s. Status: %s. Total: %s.',
            coalesce(nullif({title_case_sql("c_mktsegment")}, ''), 'unknown'),
            CASE o_orderstatus WHEN 'O' THEN 'open' WHEN 'F' THEN 'finished' WHEN 'P' THEN 'pending' ELSE 'unknown' END,
            {format_two_decimals("o_totalprice", "unknown")}) AS user_content,
        'Priority: ' || coalesce(nullif({title_case_sql("o_orderpriority")}, ''), 'unknown') AS assistant_content
    FROM orders LEFT JOIN customer ON c_custkey = o_custkey"""

AUDIT_BUILT_RECORDS = f"""
    SELECT household_id, greatest(length(user_content || assistant_content) // 4, 1) AS tokens,
        {parse_digits(extract_label_digits("assistant_content"))} AS label,
        coalesce(desil_nasional BETWEEN 1 AND 10 AND label = desil_nasional, false) AS label_ok,
        {leak_columns("concat_ws(' ', system_content, user_content, assistant_content)")},
        region_code IS NULL AND NOT has_card_number AND long_number IS NULL AS passed
    FROM {_RECORDS}"""

BUILD_VALIDATE_AND_SAMPLE = f"""
    SELECT decile::INT AS decile, count(household_id) AS n_built,
        count(region_code) + count(*) FILTER (has_card_number) + count(long_number) AS n_errors,
        count(*) FILTER (tokens > 500) AS n_over_limit,
        if(decile = 0, 0, least(n_built, 100)) AS n_sampled
    FROM range(11) AS deciles(decile)
    LEFT JOIN ({AUDIT_BUILT_RECORDS}) ON decile = if(label BETWEEN 1 AND 10, label, 0)
    GROUP BY deciles.decile"""

RESUME_CHAT_BUILD = f"""
    SELECT coalesce(kode_provinsi, 'Tidak Diketahui') AS province, count(*) AS n_records,
        sum(length(user_content))::BIGINT AS user_characters,
        sum(length(assistant_content))::BIGINT AS assistant_characters
    FROM {build_narration_subquery("households")} GROUP BY province"""

REFRESH_CHAT_DATASET = f"""
    SELECT household_id, update_id,
        CASE WHEN earlier.household_id IS NULL THEN 'inserted'
            WHEN later.user_content <> earlier.user_content OR later.assistant_content <> earlier.assistant_content
            THEN 'changed' ELSE 'unchanged' END AS status,
        coalesce(later.user_content, earlier.user_content) AS user_content,
        coalesce(later.assistant_content, earlier.assistant_content) AS assistant_content
    FROM {build_narration_subquery("households")} AS earlier
    FULL JOIN {build_narration_subquery(f"({LATEST_UPDATES})")} AS later USING (household_id)"""
