"""DuckDB SQL fragments shared across the `_sql` modules."""

from __future__ import annotations

from collections.abc import Iterable

from rowprose.sources.tables import HOUSEHOLD

SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_NON_WORD_CHAR = r"[^\pL\pN_]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    segments = rf"regexp_extract_all({strip_sql(expr)}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"array_to_string(list_transform({segments}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def flag_equals(flag: str, value: str) -> str:
    return f"coalesce(upper({strip_sql(flag)}) = '{value}', false)"


def format_two_decimals(expr: str, fallback: str) -> str:
    return f"CASE WHEN isfinite({expr}) AND {expr} <> -1 THEN printf('%.2f', {expr}) ELSE '{fallback}' END"


def missing_counts() -> str:
    """Build one aggregate per survey column that counts nulls and NaNs, aliased to the column name."""
    nan_checks = {
        name: f" OR isnan({name})" if dtype == "double" else ""
        for name, dtype in HOUSEHOLD.columns.items()
    }
    return ", ".join(
        f"count(*) FILTER ({name} IS NULL{nan_check}) AS {name}"
        for name, nan_check in nan_checks.items()
    )


def leak_columns(expr: str) -> str:
    """Build the PII detection columns `region_code`, `has_card_number` and `long_number` for a text expression.

    Numbers prefixed with `PLN-` are excluded from `long_number` by replacing the hyphen with a word character.
    """

    def first_word_match(pattern: str, source: str) -> str:
        return f"nullif(regexp_extract({source}, '(?:^|{_NON_WORD_CHAR})({pattern})(?:{_NON_WORD_CHAR}|$)', 1), '')"

    region_code = first_word_match(r"\p{Nd}{2}\.\p{Nd}{2}(?:\.\p{Nd}{2,5})?", expr)
    card_number = first_word_match(r"\p{Nd}{16}", expr)
    long_number = first_word_match(r"\p{Nd}{8,}", f"replace({expr}, 'PLN-', 'PLN_')")
    return f"{region_code} AS region_code, {card_number} IS NOT NULL AS has_card_number, {long_number} AS long_number"


def extract_label_digits(expr: str) -> str:
    return rf"regexp_extract({expr}, '(?i)Desil Nasional:{SPACE}*(\p{{Nd}}+)', 1)"


def parse_digits(digits: str) -> str:
    """Build SQL that casts a string of ASCII or full-width digits to BIGINT."""
    return (
        f"try_cast(translate({digits}, '０１２３４５６７８９', '0123456789') AS BIGINT)"
    )


LATEST_UPDATES = """
    SELECT * FROM household_updates
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY surveyed_at DESC NULLS LAST, update_id DESC) = 1"""
