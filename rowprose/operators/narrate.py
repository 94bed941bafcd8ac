"""Render rows as text using a profile. Every step is a projection, so nothing is shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rowprose.functions.chat import build_messages
from rowprose.functions.csv_fields import cast_field
from rowprose.functions.literals import quoted
from rowprose.functions.text import WHITE_SPACE, strip_long_text
from rowprose.operators.clean import clean_table
from rowprose.operators.codes import Decoding, decode_codes
from rowprose.profiles import Profile
from rowprose.profiles.slots import Code
from rowprose.session import enable_codegen_method_splitting

TEXT_COLUMNS = ("user_content", "assistant_content")
CONTENT_COLUMNS = ("system_content", *TEXT_COLUMNS)


def narrate(
    df: DataFrame, profile: Profile, outputs: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Apply the profile's cleaning policy and add the slots named in `outputs`, returning one row per input row.

    Declared columns that are missing from the input or dropped by the policy are treated as null. Undeclared
    columns pass through without imputation.
    """
    enable_codegen_method_splitting(df.sparkSession)
    cleaned_df = clean_table(
        _with_declared_types(df, profile), profile.policy, list(profile.columns)
    )
    input_cols = cleaned_df.columns
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}"
        for name, dtype in profile.columns.items()
        if name not in input_cols
    ]
    result_df = cleaned_df.selectExpr("*", *null_exprs)
    for batch in _slot_batches(profile, outputs):
        result_df = _add_slots(result_df, profile, batch, input_cols)
    return result_df.selectExpr(*map(quoted, [*input_cols, *outputs]))


def chat_records(
    df: DataFrame, profile: Profile, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `key_cols` and the stripped system, user and assistant content for each row."""
    text_cols = (strip_long_text(name).alias(name) for name in TEXT_COLUMNS)
    return narrate(df, profile).select(
        *key_cols, lit(system_content(profile)).alias("system_content"), *text_cols
    )


def system_content(profile: Profile) -> str:
    """Return the stripped system prompt. Raises `ValueError` if it is blank."""
    if content := profile.system_prompt.strip(WHITE_SPACE):
        return content
    raise ValueError("a chat build needs a system prompt")


def messages_column() -> Column:
    """Build the `messages` field of a corpus line from the content columns of `chat_records`."""
    return build_messages(*map(col, CONTENT_COLUMNS)).alias("messages")


def _with_declared_types(df: DataFrame, profile: Profile) -> DataFrame:
    """Cast columns to the types declared in the profile. Values that cannot be cast become null."""
    casts = {}
    for name, dtype in df.dtypes:
        declared_type = profile.columns.get(name, dtype)
        if declared_type != dtype:
            column = quoted(name)
            casts[name] = (
                expr(cast_field(column, declared_type))
                if dtype == "string"
                else col(column).try_cast(declared_type)
            )
    return df.withColumns(casts) if casts else df


def _slot_batches(profile: Profile, outputs: Sequence[str]) -> Iterator[Sequence[str]]:
    """Yield the slots needed for `outputs` in batches that depend only on input columns and earlier batches."""
    sorter = TopologicalSorter(profile.slot_dependencies(outputs))
    sorter.prepare()
    while ready := sorter.get_ready():
        yield sorted(ready)
        sorter.done(*ready)


def _add_slots(
    df: DataFrame,
    profile: Profile,
    slot_names: Sequence[str],
    input_cols: Sequence[str],
) -> DataFrame:
    decodings, slot_exprs = {}, {}
    for name in slot_names:
        slot = profile.slots[name]
        if isinstance(slot, Code):
            decodings[name] = Decoding(slot.column, slot.fallback)
        else:
            slot_exprs.update(profile.slot_expressions(name))
    if conflicts := [
        name for name in input_cols if name in decodings or name in slot_exprs
    ]:
        raise ValueError(f"input columns have the names of slots: {conflicts}")
    if decodings:
        df = decode_codes(df, profile.codebook, decodings)
    return df.withColumns(slot_exprs)
