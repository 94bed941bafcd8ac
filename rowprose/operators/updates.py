"""Deduplicate survey updates by recency. Each feed row has `update_id`, `surveyed_at` and the key it updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from rowprose.functions.literals import quoted
from rowprose.operators.joins import likely_matches
from rowprose.workspace import store


def recency_key() -> Column:
    """Return the sort key for updates: `surveyed_at` with nulls as oldest, then `update_id` to break ties."""
    return struct("surveyed_at", "update_id")


def get_latest_updates(updates_df: DataFrame, key_col: str) -> DataFrame:
    """Return the full latest row per key, regardless of arrival order or duplicate delivery.

    This uses an aggregation, so hot keys are partially aggregated before the shuffle, and a streaming query keeps
    one row of state per key.
    """
    fields_sql = ", ".join(
        quoted(name) for name in updates_df.columns if name != key_col
    )
    latest = max_by(F.expr(f"struct({fields_sql})"), recency_key())
    return (
        updates_df.groupBy(key_col)
        .agg(latest.alias("_winner"))
        .select(key_col, "_winner.*")
    )


def filter_newer_updates(
    updates_df: DataFrame, target_df: DataFrame, key_col: str, **target_exprs: Column
) -> DataFrame:
    """Return the latest updates that are new or newer than their target row, plus `target_exprs` from that row.

    The target table is first prefiltered map-side to approximately the updated keys. The expressions are evaluated
    only on those rows, so the join shuffles their results instead of full rows.
    """
    candidates_df = likely_matches(
        target_df,
        store(updates_df.select(key_col).distinct(), "updated-keys"),
        salt_by=(),
    )
    existing_df = candidates_df.select(
        key_col,
        recency_key().alias("_stored"),
        *(expr.alias(name) for name, expr in target_exprs.items()),
    )
    joined_df = get_latest_updates(updates_df, key_col).join(
        existing_df, key_col, "left"
    )
    return joined_df.filter(
        col("_stored").isNull() | (recency_key() > col("_stored"))
    ).drop("_stored")
