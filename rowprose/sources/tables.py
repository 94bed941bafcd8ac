"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from rowprose.functions.literals import constant_array
from rowprose.operators.codes import inline_if_small
from rowprose.operators.layout import repartition_if_small
from rowprose.profiles import Profile, load_profile
from rowprose.sources.deliveries import DELIVERIES_SCHEMA

HOUSEHOLD = load_profile("household")

SCHEMAS = {
    "households": f"household_id bigint, {HOUSEHOLD.schema}",
    "household_updates": (
        f"update_id bigint, household_id bigint, surveyed_at timestamp, received_at timestamp, {HOUSEHOLD.schema}"
    ),
    "survey_files": DELIVERIES_SCHEMA,
    "chat_lines": "line_id bigint, file_name string, raw_line string",
    "codebook": "survey_column string, code int, label_text string",
    "asset_labels": "survey_column string, label_text string",
    "system_prompts": "prompt_name string, prompt_text string",
    "chat_profiles": (
        "profile_name string, source_table string, system_text string, user_template string, "
        "assistant_template string, missing_text string"
    ),
    "profile_policies": "profile_name string, source_column string, treatment string, policy_text string",
    "profile_slots": "profile_name string, slot_name string, joiner string, fallback_text string",
    "profile_rules": (
        "profile_name string, slot_name string, rule_no bigint, subject string, min_value double, max_value double, "
        "match_text string, phrase string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table with its declared schema, if any.

    Pass its key as `spread_by` to repartition a small table ahead of expensive per-row work.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    table = reader.parquet(table_path(data_dir, name))
    return repartition_if_small(table, spread_by) if spread_by else table


def read_system_prompt(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the text of the named prompt from `system_prompts`."""
    row = (
        read_table(spark, data_dir, "system_prompts")
        .filter(col("prompt_name") == name)
        .first()
    )
    if row is None:
        raise ValueError(f"there is no system prompt named {name!r}")
    return row.prompt_text


def with_codebook(profile: Profile, codebook: DataFrame) -> Profile:
    """Return a copy of the profile with its codebook replaced by a table of `survey_column`, `code` and `label_text`."""
    return replace(profile, codebook=inline_if_small(codebook))


def with_labels(profile: Profile, labels: DataFrame) -> Profile:
    """Return a copy of the profile with its labels updated from a table with one `label_text` per `survey_column`."""
    is_declared = array_contains(constant_array(profile.columns), col("survey_column"))
    matching_labels = labels.filter(is_declared).select("survey_column", "label_text")
    return replace(
        profile,
        labels={**profile.labels, **dict(matching_labels.take(len(profile.columns)))},
    )
