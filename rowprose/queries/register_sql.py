"""DuckDB SQL equivalents of the register reports."""

from __future__ import annotations

from rowprose.queries.inputs_sql import expand_template, missing_counts, flag_equals
from rowprose.queries.prose_sql import build_narration_subquery
from rowprose.sources.tables import HOUSEHOLD

_COLUMNS = expand_template("@", HOUSEHOLD.columns)
_CODES = f"(SELECT * FROM households UNPIVOT (code FOR survey_column IN ({expand_template('@', HOUSEHOLD.coded_columns)})))"

MISSING_REPORT = f"""
    WITH counts AS (
        SELECT * FROM (SELECT {missing_counts()} FROM households) UNPIVOT (n FOR column_name IN ({_COLUMNS}))
        WHERE n > 0)
    SELECT 1 AS line_no, '=== LAPORAN MISSING VALUES (PER KOLOM) ===' AS report_line
    UNION ALL SELECT 2, ''
    UNION ALL SELECT 3, 'Tidak ada missing values yang ditemukan.' WHERE NOT EXISTS (FROM counts)
    UNION ALL SELECT
        2 + row_number() OVER (ORDER BY n DESC, list_position([{expand_template("'@'", HOUSEHOLD.columns)}], column_name))::INT,
        printf('  %-45s: %8d baris', column_name, n)
    FROM counts"""

MISSING_PROFILE_BY_REGION = f"""
    SELECT regency, column_name, n_missing, n_households, n_missing / n_households AS missing_share
    FROM (
        SELECT coalesce(households.kode_kabupaten_kota, 'Tidak Diketahui') AS regency, count(*) AS n_households,
            {missing_counts()}
        FROM households GROUP BY regency
    ) UNPIVOT (n_missing FOR column_name IN ({_COLUMNS}))
    WHERE n_missing > 0"""

UNKNOWN_CODE_REPORT = f"""
    SELECT survey_column, code, count(*) AS n_households, count(DISTINCT kode_kabupaten_kota) AS n_regencies,
        min(household_id) AS first_household_id
    FROM {_CODES} ANTI JOIN codebook USING (survey_column, code) GROUP BY survey_column, code"""

CODE_SHARES_BY_DECILE = f"""
    SELECT survey_column, code, desil_nasional::INT AS decile, label_text, coalesce(n, 0) AS n_households,
        n_households / total AS share
    FROM (SELECT *, unnest(range(1, 11)) AS desil_nasional FROM codebook)
    LEFT JOIN (SELECT survey_column, code, desil_nasional, count(*) AS n FROM {_CODES} GROUP BY ALL)
        USING (survey_column, code, desil_nasional)
    LEFT JOIN (SELECT desil_nasional, count(*) AS total FROM households GROUP BY ALL) USING (desil_nasional)"""

REASONING_BY_DECILE = f"""
    SELECT *, n_households / sum(n_households) OVER (PARTITION BY decile) AS share
    FROM (
        SELECT if(desil_nasional BETWEEN 1 AND 10, desil_nasional, 0) AS decile, size_band, subsidised, asset_band,
            count(*) AS n_households
        FROM {build_narration_subquery("households")} GROUP BY ALL)"""


def _build_negation_counts_sql(
    topic: str, negation_condition: str, explicit_no_condition: str
) -> str:
    return f"""
        SELECT '{topic}' AS topic, count(*) AS n_denied, count(*) FILTER (({explicit_no_condition}) IS NOT TRUE) AS n_unfounded
        FROM texts WHERE {negation_condition}"""


UNKNOWN_TOLD_AS_NO = f"WITH texts AS {build_narration_subquery('households')}" + " UNION ALL ".join(
    [
        _build_negation_counts_sql(
            "electricity",
            "lighting_sentence LIKE 'Penerangan utama bukan%'",
            "sumber_penerangan_utama = 4",
        ),
        _build_negation_counts_sql(
            "subsidy",
            "NOT subsidised",
            f"{flag_equals('pbi_nas', 'TIDAK')} AND {flag_equals('pbi_pemda', 'TIDAK')}",
        ),
        _build_negation_counts_sql(
            "movable_assets",
            "movables IS NULL",
            expand_template("@ = 2", HOUSEHOLD.group("movable_assets"), " AND "),
        ),
        _build_negation_counts_sql(
            "fixed_assets",
            "properties IS NULL",
            expand_template("@ = 2", HOUSEHOLD.group("fixed_assets"), " AND "),
        ),
        _build_negation_counts_sql(
            "livestock",
            "animals IS NULL",
            expand_template("@ = 0", HOUSEHOLD.group("livestock"), " AND "),
        ),
    ]
)

SCORE_DECILE_CONSISTENCY = """
    WITH scored AS (
        SELECT desil_nasional AS decile, skor FROM households
        WHERE desil_nasional BETWEEN 1 AND 10 AND isfinite(skor) AND skor <> -1
    ), medians AS (SELECT decile, list_sort(list(skor))[(count(*) + 1) // 2] AS middle FROM scored GROUP BY decile)
    SELECT scored.decile, count(*) AS n_households, min(skor) AS min_score, min(own.middle) AS median_score,
        max(skor) AS max_score, count(*) FILTER (skor < below.middle) AS n_too_low,
        count(*) FILTER (skor > above.middle) AS n_too_high
    FROM scored JOIN medians AS own ON own.decile = scored.decile
    LEFT JOIN medians AS below ON below.decile = scored.decile - 1
    LEFT JOIN medians AS above ON above.decile = scored.decile + 1
    GROUP BY scored.decile"""
