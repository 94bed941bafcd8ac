"""Audit identifier exposure: weak pseudonyms and masks, identifiers leaked into a corpus, and shared identifiers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    when,
)

from rowprose.functions.chat import all_text
from rowprose.functions.leaks import LONG_NUMBER, REGION_CODE
from rowprose.operators.clean import ColumnPolicy
from rowprose.operators.components import connected_components
from rowprose.operators.joins import lookup_join
from rowprose.workspace import SizedTable, materialize, store

_ANY_LONG_NUMBER = replace(LONG_NUMBER, exempt_prefixes=())
_NOT_ALL_ZEROS = "[^0]"


def find_hash_collisions(
    df: DataFrame, column: str, key_col: str, policy: ColumnPolicy
) -> DataFrame:
    """Return each `pseudonym` shared by distinct identifiers, with `n_identifiers`, `n_rows` and `first_key`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_rows"), F.min(key_col).alias("first_key"))
        .groupBy(policy.pseudonym_of(col(column)).alias("pseudonym"))
        .agg(
            count("*").alias("n_identifiers"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_key").alias("first_key"),
        )
        .filter(col("n_identifiers") > 1)
    )


def mask_exposure(df: DataFrame, column: str, policy: ColumnPolicy) -> DataFrame:
    """Count hidden characters, rows, distinct numbers and masks, and uniquely identifying masks per `id_length`."""
    identifier = col(column)
    per_mask = (
        df.filter(identifier.isNotNull())
        .groupBy(column)
        .count()
        .groupBy(
            policy.mask_of(identifier).alias("mask"),
            length(identifier).alias("id_length"),
        )
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_numbers"))
    )
    # A mask can be shared across only a few short identifier lengths, so each window partition is small.
    is_unique = F.sum("n_numbers").over(Window.partitionBy("mask")) == 1
    n_hidden = greatest(col("id_length") - policy.mask_visible, lit(0)).alias(
        "n_hidden"
    )
    return (
        per_mask.withColumn("alone", is_unique)
        .groupBy("id_length", n_hidden)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_numbers").alias("n_numbers"),
            count("*").alias("n_masks"),
            count_if("alone").alias("n_singled_out"),
        )
    )


def identifiers(
    df: DataFrame, cols_by_kind: Mapping[str, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the identifier columns into `kind` and `number`, keeping only well-formed, non-zero identifiers."""
    by_kind = df.select(
        *keep_cols, *(col(column).alias(kind) for kind, column in cols_by_kind.items())
    )
    number = col("number")
    is_valid = number.rlike(rf"(?U)^{LONG_NUMBER.pattern}\z") & number.rlike(
        _NOT_ALL_ZEROS
    )
    return by_kind.unpivot(
        list(keep_cols), list(cols_by_kind), "kind", "number"
    ).filter(is_valid)


def extract_long_numbers(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per record and distinct non-zero long `number` in its messages, regardless of prefix."""
    text = col("_text")
    numbers = when(
        _ANY_LONG_NUMBER.may_match(text),
        array_distinct(_ANY_LONG_NUMBER.all_matches(text)),
    )
    exploded = parsed.withColumn("_text", all_text(col("messages"))).select(
        *keep_cols, explode(numbers).alias("number")
    )
    return exploded.filter(col("number").rlike(_NOT_ALL_ZEROS))


def find_exposed_rows(
    parsed: DataFrame,
    register: DataFrame,
    key_col: str,
    cols_by_kind: Mapping[str, str],
) -> DataFrame:
    """Return `n_records` and `first_line_id` for each register row and `kind` whose identifier is in the corpus."""
    occurrences = extract_long_numbers(parsed, ["line_id"]).groupBy("number")
    leaked = store(
        occurrences.agg(
            count("*").alias("n_records"), F.min("line_id").alias("first_line_id")
        ),
        "numbers",
    )
    return lookup_join(
        identifiers(register, cols_by_kind, [key_col]),
        leaked,
        ["number"],
        [key_col],
        "inner",
    ).drop("number")


def build_identifier_index(
    register: DataFrame, cols_by_kind: Mapping[str, str]
) -> SizedTable:
    """Build a lookup table with one row per distinct `number` in the register and a flag per identifier kind."""
    flags = (bool_or(col("kind") == kind).alias(kind) for kind in cols_by_kind)
    return store(
        identifiers(register, cols_by_kind).groupBy("number").agg(*flags), "identifiers"
    )


def count_registered_numbers(
    numbers: DataFrame, index: SizedTable, key_cols: Sequence[str]
) -> DataFrame:
    """Inner-join `extract_long_numbers` to `build_identifier_index` output and count matches per record as `n_<kind>s`."""
    counts = (
        count_if(kind).cast("int").alias(f"n_{kind}s")
        for kind in index.frame.columns
        if kind != "number"
    )
    return (
        lookup_join(numbers, index, ["number"], key_cols, "inner")
        .groupBy(*key_cols)
        .agg(*counts)
    )


def triage_region_codes(
    parsed: DataFrame,
    register: DataFrame,
    code_columns: Sequence[str],
    score_marker: str,
) -> DataFrame:
    """Return every match of the region-code pattern with its `match_no`, `matched_text` and `verdict`.

    The verdict is `score` directly after `score_marker`, `region` for a code in the register, and `other` otherwise.
    """
    codes = register.select(
        explode(array(*code_columns)).alias("matched_text")
    ).distinct()
    known_codes = store(
        codes.filter(REGION_CODE.may_match(col("matched_text"))).withColumn(
            "known", lit(True)
        ),
        "regions",
    )
    text, match = col("_text"), col("match")
    pattern = f"(?:{re.escape(score_marker)})?{REGION_CODE.regex}"
    matches = when(
        REGION_CODE.may_match(text), regexp_extract_all(text, lit(pattern), 0)
    )
    exploded = (
        parsed.withColumn("_text", all_text(col("messages")))
        .select("line_id", posexplode(matches).alias("index", "match"))
        .withColumns(
            {
                "match_no": col("index") + 1,
                "matched_text": F.replace(match, lit(score_marker)),
            }
        )
    )
    verdict = (
        when(match.startswith(score_marker), "score")
        .when(col("known"), "region")
        .otherwise("other")
    )
    joined = lookup_join(
        exploded, known_codes, ["matched_text"], ["line_id", "match_no"]
    )
    return joined.select(
        "line_id", "match_no", "matched_text", verdict.alias("verdict")
    )


def link_rows(df: DataFrame, key_col: str, patterns: Mapping[str, str]) -> DataFrame:
    """Group rows transitively linked by shared identifiers, returning `group_id` (the smallest key) and `group_size`.

    `patterns` maps each identifier column to a regex for valid values; all-zero values are placeholders and are
    ignored. Each row links only to the smallest key with its identifier, so a shared identifier adds one edge per row.
    """
    valid_ids = [
        when(col(name).rlike(rf"^(?:{pattern})\z"), col(name)).alias(name)
        for name, pattern in patterns.items()
    ]
    numbers = df.select(key_col, *valid_ids).unpivot(
        key_col, list(patterns), "kind", "number"
    )
    numbers = numbers.filter(col("number").rlike(_NOT_ALL_ZEROS))
    id_stats = numbers.groupBy("kind", "number").agg(
        F.min(key_col).alias("a"), count("*").alias("n_rows")
    )
    shared_ids = store(
        id_stats.filter(col("n_rows") > 1).drop("n_rows"), "shared-numbers"
    )
    edges = lookup_join(
        numbers, shared_ids, ["kind", "number"], [key_col], "inner"
    ).select("a", col(key_col).alias("b"))

    members = materialize(
        connected_components(edges).withColumnRenamed("node", key_col), "members"
    )
    groups = members.groupBy("component").agg(
        F.min(key_col).alias("group_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(members, store(groups, "groups"), ["component"], [key_col])
    all_rows = (
        df.select(key_col).join(grouped, key_col, "left").fillna(1, ["group_size"])
    )
    return all_rows.select(
        key_col, coalesce("group_id", key_col).alias("group_id"), "group_size"
    )
