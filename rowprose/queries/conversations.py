"""Queries over conversations stored as one row per turn."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rowprose.operators import conversations
from rowprose.sources.jsonl import write_objects
from rowprose.sources.tables import read_system_prompt, read_table
from rowprose.workspace import output_path

log = logging.getLogger(__name__)


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON line per conversation, then read the output back and return its messages."""
    path = output_path(spark, "conversations")
    write_metrics = write_objects(
        conversations.nest_turns(read_table(spark, data_dir, "conversations")), path
    )
    log.info("Wrote %d lines to %s", write_metrics["n_written"], path)
    return conversations.unnest_messages(
        spark.read.schema(conversations.NESTED_SCHEMA).json(path, mode="FAILFAST")
    )


def chat_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three messages per conversation: the household system prompt, the first prompt and the first response."""
    turns_df = read_table(spark, data_dir, "conversations")
    system_prompt = read_system_prompt(spark, data_dir, "household")
    return conversations.unnest_messages(
        conversations.pack_first_exchange(turns_df, system_prompt)
    )


def validate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corpus structure, leak and length checks on each conversation."""
    return conversations.validate_turns(read_table(spark, data_dir, "conversations"))
