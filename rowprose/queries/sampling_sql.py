"""DuckDB SQL equivalents of the decile counts. Random samples are omitted because their rows depend on the seed."""

from __future__ import annotations

from rowprose.queries.corpus_sql import LINES

FILTER_VALID_LABEL = (
    f"SELECT line_id, decile, record FROM {LINES} WHERE decile IS NOT NULL"
)

STRATA_COUNTS = f"""
    SELECT coalesce(decile::VARCHAR, if(record IS NULL, 'blank', 'skipped')) AS stratum, count(*) AS n_lines
    FROM {LINES} GROUP BY stratum"""

STRATA_SHORTFALL = f"""
    SELECT wanted::INT AS decile, count(line_id) AS n_records, n_records < 100 AS is_short,
        greatest(100 - n_records, 0) AS shortfall, least(n_records, 100) AS n_drawable
    FROM range(1, 11) AS deciles(wanted) LEFT JOIN {LINES} AS lines ON lines.decile = wanted GROUP BY wanted"""

BALANCE_CHECK = f"""
    SELECT file_name, sum(n)::BIGINT AS n_labelled, (10 - count(decile))::INT AS n_absent,
        min(nullif(n, 0)) AS min_count, max(nullif(n, 0)) AS max_count,
        coalesce(min_count = max_count, false) AS is_balanced
    FROM (SELECT file_name, decile, count(decile) AS n FROM {LINES} GROUP BY file_name, decile) GROUP BY file_name"""

FIRST_PER_STRATUM = f"""
    SELECT decile, line_id, [m.content FOR m IN messages IF m.role = 'assistant'][1] AS assistant_text
    FROM {LINES} WHERE decile IS NOT NULL QUALIFY line_id = min(line_id) OVER (PARTITION BY decile)"""
