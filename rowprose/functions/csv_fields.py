"""Missing-value checks, type checks and casts for raw CSV fields.

These functions take and return SQL strings rather than Columns. They are applied to dozens of columns at once, and a
SQL select list needs one JVM call instead of thousands.
"""

from __future__ import annotations

NUMERIC_TYPES = ("int", "bigint", "double")

# Strings treated as missing values, whether quoted or not.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Above this value, a double cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def has_value(field: str) -> str:
    """Check whether a field is neither null nor in `NA_VALUES`."""
    return f"coalesce({field} NOT IN {NA_VALUES!r}, false)"


def is_integer(field: str) -> str:
    """Check whether a field is an ASCII integer of any length, with an optional sign and surrounding spaces."""
    return f"{field} RLIKE r'{_INTEGER}'"


def is_number(field: str) -> str:
    """Check whether a field is a finite ASCII decimal. `inf`, `1e999`, `36,5` and `1d` are rejected."""
    return f"{cast_field(field, 'double')} IS NOT NULL"


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to a Spark SQL type, or to null if it is missing or invalid. Integer casts truncate toward zero."""
    if data_type not in NUMERIC_TYPES:
        return f"try_cast(if({has_value(field)}, {field}, NULL) AS {data_type})"
    is_decimal = f"{field} RLIKE r'{_DECIMAL}'"
    double_expr = f"try_cast({field} AS double)"
    if data_type == "double":
        return f"if({is_decimal} AND abs({double_expr}) < double('inf'), {double_expr}, NULL)"
    int_expr = f"try_cast({double_expr} AS {data_type})"
    if data_type == "bigint":
        exact_expr = f"try_cast(try_cast({field} AS decimal(38, 18)) AS bigint)"
        int_expr = f"if(abs({double_expr}) BETWEEN {_MAX_EXACT_DOUBLE_INT}D AND 1e19D, {exact_expr}, {int_expr})"
    # Fast path: nearly all codes are a single digit and can skip the regex.
    single_digit_case = (
        f"WHEN octet_length({field}) = 1 THEN try_cast({field} AS {data_type})"
    )
    return f"CASE {single_digit_case} WHEN {is_decimal} THEN {int_expr} END"
