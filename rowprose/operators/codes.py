"""Decode category codes and compare the codes in use with the codebook."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    try_element_at,
)

from rowprose.functions.literals import constant_array, constant_map, quoted
from rowprose.operators.joins import lookup_join
from rowprose.workspace import store

# Either column -> code -> label, or a table of (survey_column, code, label_text) with one row per column and code.
Codebook = Mapping[str, Mapping[int, str]] | DataFrame

# A lookup in a literal map is a linear scan in Spark, so larger codebooks are joined instead.
MAX_INLINE_CODES = 1000


class Decoding(NamedTuple):
    """The column to decode and the fallback label for null or unknown codes."""

    column: str
    fallback: str


def inline_if_small(codebook_df: DataFrame) -> Codebook:
    """Collect a codebook into dicts if it is small enough to inline in the query plan, else return it unchanged."""
    rows = codebook_df.select("survey_column", "code", "label_text").take(
        MAX_INLINE_CODES + 1
    )
    if len(rows) > MAX_INLINE_CODES:
        return codebook_df
    codebook: dict[str, dict[int, str]] = {}
    for column, code, label in sorted(rows):
        codebook.setdefault(column, {})[code] = label
    return codebook


def upsert_codes(
    codebook: Codebook, entries: Mapping[str, Mapping[int, str]]
) -> Codebook:
    """Return the codebook with `entries` upserted by column and code."""
    if not isinstance(codebook, DataFrame):
        return {
            column: {**codebook.get(column, {}), **entries.get(column, {})}
            for column in {**codebook, **entries}
        }
    rows = [
        (column, code, label)
        for column, labels in entries.items()
        for code, label in labels.items()
    ]
    updates = codebook.sparkSession.createDataFrame(
        rows, "survey_column string, code int, label_text string"
    )
    return codebook.join(updates, ["survey_column", "code"], "left_anti").unionByName(
        updates
    )


def decode_codes(
    df: DataFrame, codebook: Codebook, outputs: Mapping[str, Decoding]
) -> DataFrame:
    """Add or replace one label column per entry of `outputs`. The row count is preserved."""
    if not isinstance(codebook, DataFrame):
        return df.withColumns(
            {
                name: _inline_label(codebook, decoding)
                for name, decoding in outputs.items()
            }
        )
    salt_cols = [quoted(name) for name in df.columns]
    for name, (column, fallback) in outputs.items():
        labels = codebook.filter(col("survey_column") == column).selectExpr(
            "code AS _code", "label_text AS _label"
        )
        labelled = lookup_join(
            df.withColumn("_code", _code(column)),
            store(labels, "codes"),
            ["_code"],
            salt_cols,
        )
        df = labelled.withColumn(name, coalesce("_label", lit(fallback))).drop(
            "_code", "_label"
        )
    return df


def find_unknown_codes(
    df: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str],
    key_col: str,
    region_col: str,
) -> DataFrame:
    """Return the codes missing from the codebook: `survey_column`, `code`, `n_rows`, `n_regions`, `first_key`."""
    per_region = (
        _unpivot_codes(df, [key_col, region_col], columns)
        .groupBy("survey_column", "code", region_col)
        .agg(count("*").alias("n_rows"), F.min(key_col).alias("first_key"))
    )
    per_code = per_region.groupBy("survey_column", "code").agg(
        F.sum("n_rows").alias("n_rows"),
        count(region_col).alias("n_regions"),
        F.min("first_key").alias("first_key"),
    )
    return per_code.join(codebook, ["survey_column", "code"], "left_anti")


def code_shares(
    df: DataFrame,
    codebook: DataFrame,
    columns: Sequence[str],
    stratum_col: str,
    strata: Sequence[int],
) -> DataFrame:
    """Return the row count (`n_rows`) and `share` of the stratum for each codebook entry and stratum."""
    df = df.filter(col(stratum_col).isin(list(strata)))
    counts = (
        _unpivot_codes(df, [stratum_col], columns)
        .groupBy("survey_column", "code", stratum_col)
        .count()
    )
    sizes = df.groupBy(stratum_col).agg(count("*").alias("size"))
    n_rows = coalesce("count", lit(0))
    return (
        codebook.withColumn(stratum_col, explode(constant_array(strata, "int")))
        .join(counts, ["survey_column", "code", stratum_col], "left")
        .join(sizes, stratum_col, "left")
        .select(
            "survey_column",
            "code",
            stratum_col,
            "label_text",
            n_rows.alias("n_rows"),
            "size",
        )
        .withColumn("share", col("n_rows") / col("size"))
        .drop("size")
    )


def _code(column: str) -> Column:
    return expr(f"try_cast({quoted(column)} AS int)")


def _inline_label(
    codebook: Mapping[str, Mapping[int, str]], decoding: Decoding
) -> Column:
    labels = constant_map(codebook.get(decoding.column, {}), "int", "string")
    return coalesce(
        try_element_at(labels, _code(decoding.column)), lit(decoding.fallback)
    )


def _unpivot_codes(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "survey_column", "code").filter(
        col("code").isNotNull()
    )
