"""Count and report missing values. A table value is missing if it is null or NaN."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    format_string,
    lit,
    map_from_arrays,
    negative,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from rowprose.functions.literals import constant_array, quoted

# Static report text and the format string for each column's line.
REPORT_TITLE = "=== LAPORAN MISSING VALUES (PER KOLOM) ==="
NOTHING_MISSING = "Tidak ada missing values yang ditemukan."
COLUMN_LINE = "  %-45s: %8d baris"


def missing_counts(df: DataFrame, columns: Collection[str]) -> Column:
    """Return the aggregate expression `counts`, an array with the number of missing values in each column."""
    counts_sql = ", ".join(
        f"count_if({predicate})"
        for predicate in _missing_predicates(df, columns).values()
    )
    return expr(f"CAST(array({counts_sql}) AS array<bigint>) AS counts")


def counts_by_column(counts_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Explode `counts` into one row of `column_name` and `n_missing` per column that has missing values."""
    per_column = explode(map_from_arrays(constant_array(columns), "counts")).alias(
        "column_name", "n_missing"
    )
    exploded_df = counts_df.select(
        *(per_column if name == "counts" else name for name in counts_df.columns)
    )
    return exploded_df.filter("n_missing > 0")


def missing_profile(
    df: DataFrame, columns: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `column_name`, `n_missing` and the group's `n_rows` for each group and column with missing values.

    All columns are counted in one aggregation, so only one row per group and task is shuffled.
    """
    counts_df = df.groupBy(*by).agg(
        missing_counts(df, columns), count("*").alias("n_rows")
    )
    return counts_by_column(counts_df, columns)


def to_presence_flags(
    df: DataFrame, columns: Collection[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select `keep_cols` and replace each of `columns` with a compact flag: true if present, null if missing."""
    flags = (
        f"if({predicate}, NULL, true) AS {quoted(name)}"
        for name, predicate in _missing_predicates(df, columns).items()
    )
    return df.selectExpr(*map(quoted, keep_cols), *flags)


def report_lines(profile_df: DataFrame, column_order: Collection[str]) -> DataFrame:
    """Format a profile with one row per column as a text report, with ordered rows of `line_no` and `report_line`.

    Lines are sorted by descending missing count. Ties follow `column_order`, with unlisted columns last, by name.
    """
    position = nullif(
        array_position(constant_array(column_order), col("column_name")), lit(0)
    )
    entry = struct(
        negative("n_missing"),
        coalesce(position, lit(len(column_order) + 1)),
        format_string(COLUMN_LINE, "column_name", "n_missing").alias("line"),
    )
    body_df = profile_df.agg(sort_array(collect_list(entry)).line.alias("lines"))
    lines = when(size("lines") > 0, col("lines")).otherwise(
        constant_array([NOTHING_MISSING])
    )
    report_df = body_df.select(
        posexplode(concat(constant_array([REPORT_TITLE, ""]), lines))
    )
    return report_df.selectExpr("pos + 1 AS line_no", "col AS report_line")


def _missing_predicates(df: DataFrame, columns: Collection[str]) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when its value is missing."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return {
        name: f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if name in float_cols else "")
        for name in columns
    }
