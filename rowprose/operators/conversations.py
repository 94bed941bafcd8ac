"""Operators for chats stored as one row per turn: `conv_id`, `turn`, `role`, `text`.

Turns are ordered by turn number, then role, then text, with nulls first, so ties break deterministically. Only
`nest_turns` collects a whole conversation; the other operators aggregate it to a few values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    length,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from rowprose.functions.chat import MESSAGES_TYPE, build_messages, estimate_tokens
from rowprose.functions.leaks import find_first_leaks
from rowprose.functions.text import has_text, strip
from rowprose.operators.layout import with_columns_no_pushdown
from rowprose.operators.validate import DEFAULT_CHECKS, Checks

NESTED_SCHEMA = f"conv_id bigint, messages {MESSAGES_TYPE}"

_TURN_SORT_COLUMNS = ("turn", "role", "text")


def nest_turns(turns: DataFrame) -> DataFrame:
    """Collect turns into one `NESTED_SCHEMA` row per conversation. Each is one JSON line and must fit in a task."""
    ordered = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    messages = transform(
        ordered,
        lambda turn: struct(turn.role.alias("role"), turn.text.alias("content")),
    )
    return turns.groupBy("conv_id").agg(messages.alias("messages"))


def unnest_messages(chats: DataFrame) -> DataFrame:
    """Explode chats into one row per message: `conv_id`, 1-based `position`, `role` and `content`."""
    exploded = chats.select("conv_id", posexplode("messages").alias("index", "message"))
    return exploded.select("conv_id", (col("index") + 1).alias("position"), "message.*")


def pack_first_exchange(turns: DataFrame, system_prompt: str) -> DataFrame:
    """Build `messages` from the system prompt and each conversation's first user and assistant text, all stripped.

    Turns with null text are ignored, and conversations missing either role are dropped.
    """
    valid_turns = turns.filter(
        col("role").isin("user", "assistant") & col("text").isNotNull()
    )
    pairs = valid_turns.groupBy("conv_id").agg(
        _first_text("user").alias("prompt"), _first_text("assistant").alias("reply")
    )
    messages = build_messages(
        strip(lit(system_prompt)), strip("prompt"), strip("reply")
    )
    return pairs.dropna(subset=["prompt", "reply"]).select(
        "conv_id", messages.alias("messages")
    )


def validate_turns(turns: DataFrame, checks: Checks = DEFAULT_CHECKS) -> DataFrame:
    """Return `n_messages`, `n_wrong_roles`, `n_empty`, `n_leaks`, `n_errors` and `tokens` for each conversation.

    Each turn is scanned for leaks separately. This is equivalent to scanning the joined text: no identifier spans a space.
    """
    scanned = with_columns_no_pushdown(
        turns, matches=find_first_leaks(col("text"), checks.leak_rules)
    )
    leak_flags = (
        F.max(col("matches")[index].isNotNull().cast("int"))
        for index in range(len(checks.leak_rules))
    )
    lengths = (
        coalesce(length(_first_text(role)), lit(0)) for role in ("user", "assistant")
    )
    conversation_stats = scanned.groupBy("conv_id").agg(
        count("*").cast("int").alias("n_messages"),
        sum(leak_flags, lit(0)).alias("n_leaks"),
        estimate_tokens(sum(lengths, lit(0).cast("bigint"))).alias("tokens"),
    )
    count_mismatch = (col("n_messages") != len(checks.roles)).cast("int")
    n_errors = count_mismatch + col("n_wrong_roles") + col("n_empty") + col("n_leaks")
    return conversation_stats.join(
        _count_opening_errors(turns, checks), "conv_id"
    ).select(
        "conv_id",
        "n_messages",
        "n_wrong_roles",
        "n_empty",
        "n_leaks",
        n_errors.alias("n_errors"),
        "tokens",
    )


def _count_opening_errors(turns: DataFrame, checks: Checks) -> DataFrame:
    """Count wrong roles and empty texts in the leading turns. Each task shuffles only that many per conversation."""
    position = row_number().over(
        Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    )
    leading_turns = turns.withColumn("place", position).filter(
        col("place") <= len(checks.roles)
    )
    expected_role = element_at(lit(list(checks.roles)), col("place"))
    return leading_turns.groupBy("conv_id").agg(
        count_if(~col("role").eqNullSafe(expected_role))
        .cast("int")
        .alias("n_wrong_roles"),
        count_if(~has_text("text")).cast("int").alias("n_empty"),
    )


def _first_text(role: str) -> Column:
    return F.min(when(col("role") == role, struct("turn", "text"))).text
