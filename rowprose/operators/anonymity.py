"""Measure the re-identification risk of text after all identifiers have been removed.

Rows with identical text form an *equivalence class*. A row is singled out if its class covers only one individual
(k-anonymity; Sweeney, 2002), and its sensitive value is disclosed if the whole class shares it (l-diversity;
Machanavajjhala et al., 2007).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import run_concurrently
from rowprose.workspace import materialize, store


def individual_id(id_col: str, pattern: str, key_col: str) -> Column:
    """Identify a row's individual by `id_col` if it matches `pattern` and is not all zeros, else by the row key."""
    identifier = col(id_col)
    return when(identifier.rlike(rf"^(?!0*\z)(?:{pattern})\z"), identifier).otherwise(
        concat(lit("row "), key_col)
    )


def anonymity_report(
    df: DataFrame,
    key_col: str,
    individual_col: str,
    text_col: str,
    extra_text_col: str,
    sensitive_col: str,
) -> DataFrame:
    """Return each row's unique `key_col` with the privacy metrics of its equivalence class on `text_col`.

        n_individuals        distinct `individual_col` values in the class, which includes the row itself
        n_individuals_alike  the same count, limited to rows that also match on `extra_text_col`
        singled_out          whether `n_individuals` is 1
        n_secrets            distinct non-null `sensitive_col` values in the class
        secret_disclosed     whether the row has a sensitive value and it is the only one in the class

    `individual_col` must not be null. Null text is treated as empty. Only digests of the texts are shuffled, and
    skewed classes are handled with partial aggregation and a salted join.
    """
    digests = (
        _digest(text_col).alias("peers"),
        _digest(extra_text_col).alias("further"),
    )
    hashed = materialize(
        df.select(
            key_col,
            col(individual_col).alias("about"),
            col(sensitive_col).alias("secret"),
            *digests,
        ),
        "told",
    )
    members = hashed.groupBy("peers", "about").agg(count("*").alias("n_rows"))
    class_sizes = members.groupBy("peers").agg(
        count("*").alias("n_individuals"), F.sum("n_rows").alias("n_rows")
    )
    sensitive_counts = hashed.groupBy("peers").agg(
        count_distinct("secret").alias("n_secrets")
    )
    subclass_sizes = hashed.groupBy("peers", "further").agg(
        count_distinct("about").alias("n_individuals_alike")
    )
    # Most rows are in singleton classes, so filtering those out keeps both lookup tables small.
    class_stats, subclass_stats = run_concurrently(
        df.sparkSession,
        lambda: store(
            class_sizes.filter("n_rows > 1")
            .drop("n_rows")
            .join(sensitive_counts, "peers"),
            "peers",
        ),
        lambda: store(subclass_sizes.filter("n_individuals_alike > 1"), "close-peers"),
    )
    joined = lookup_join(
        lookup_join(hashed, class_stats, ["peers"], [key_col]),
        subclass_stats,
        ["peers", "further"],
        [key_col],
    )
    has_sensitive_value = isnotnull("secret")
    n_sensitive_values = coalesce("n_secrets", has_sensitive_value.cast("bigint"))
    return joined.fillna(1, ["n_individuals", "n_individuals_alike"]).select(
        key_col,
        "n_individuals",
        "n_individuals_alike",
        (col("n_individuals") == 1).alias("singled_out"),
        n_sensitive_values.alias("n_secrets"),
        (has_sensitive_value & (n_sensitive_values == 1)).alias("secret_disclosed"),
    )


def _digest(text_col: str) -> Column:
    return unhex(substring(sha2(coalesce(text_col, lit("")), 256), 1, 32))
