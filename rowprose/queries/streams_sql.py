"""DuckDB SQL for the final results of the streaming jobs after all input has been processed."""

from __future__ import annotations

from rowprose.queries.inputs_sql import LATEST_UPDATES, expand_template, missing_counts
from rowprose.queries.privacy_sql import NUMBERS_IN_RECORDS
from rowprose.queries.prose_sql import build_narration_subquery
from rowprose.queries.validation_sql import WITH_VIOLATIONS
from rowprose.sources.tables import HOUSEHOLD

STREAM_REFRESH_CHAT_DATASET = f"""
    SELECT household_id, update_id, make_timestamp(epoch_us(surveyed_at)) AS surveyed_at,
        user_content, assistant_content
    FROM {build_narration_subquery(f"({LATEST_UPDATES})")}"""

STREAM_MISSING_PROFILE = f"""
    SELECT survey_day, column_name, n_missing, n_updates
    FROM (
        SELECT make_timestamp(epoch_us(coalesce(surveyed_at, received_at)))::DATE AS survey_day, count(*) AS n_updates,
            {missing_counts()}
        FROM (SELECT DISTINCT * FROM household_updates) GROUP BY survey_day
    ) UNPIVOT (n_missing FOR column_name IN ({expand_template("@", HOUSEHOLD.columns)}))
    WHERE n_missing > 0"""

STREAM_STRATA_COUNTS = f"""
    SELECT wanted::INT AS decile, count(household_id) AS n_households,
        if(wanted > 0, greatest(100 - n_households, 0), NULL) AS shortfall
    FROM range(11) AS deciles(wanted)
    LEFT JOIN ({LATEST_UPDATES}) ON wanted = if(desil_nasional BETWEEN 1 AND 10, desil_nasional, 0)
    GROUP BY wanted"""

STREAM_VALIDATE_DATASET = f"""{WITH_VIOLATIONS}
    SELECT file_name, count(record) AS n_records, sum(errors - leaks)::BIGINT AS n_structure_errors,
        sum(leaks)::BIGINT AS n_leak_errors, count(*) FILTER (tokens > 500) AS n_over_limit, max(tokens) AS max_tokens,
        sum(errors) = 0 AS passed
    FROM audited GROUP BY file_name"""

STREAM_LEAK_ALERTS = f"""
    SELECT line_id, file_name,
        count(*) FILTER (word IN (SELECT nomor_kartu_keluarga FROM households))::INT AS n_cards,
        count(*) FILTER (word IN (SELECT id_pelanggan_pln FROM households))::INT AS n_meters
    FROM {NUMBERS_IN_RECORDS} GROUP BY line_id, file_name HAVING n_cards + n_meters > 0"""
