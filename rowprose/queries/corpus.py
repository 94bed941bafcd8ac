"""Queries for inspecting a chat corpus: lines, messages, labels and token counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from rowprose.operators import quantiles, records, sample, validate
from rowprose.operators.validate import TOKEN_LIMIT
from rowprose.queries.inputs import read_parsed_records
from rowprose.sources import jsonl
from rowprose.sources.tables import read_table
from rowprose.workspace import materialize, output_path

log = logging.getLogger(__name__)

_TOKEN_LIMITS = (400, 500, 1024)
_PERCENTILES = (50, 90, 95, 99)


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to JSONL and read back every record, including malformed ones, with its file line number."""
    path = output_path(spark, "corpus-files")
    jsonl.export_lines(read_table(spark, data_dir, "chat_lines"), path, by_file=True)
    parsed_df = records.parse_lines(jsonl.scan_lines(spark, path))
    lines_df = materialize(
        parsed_df.withColumn("n_messages", array_size("messages")).drop("messages"),
        "scanned",
    )
    log.info(
        "%d lines of %s are malformed", lines_df.filter("NOT is_json").count(), path
    )
    numbered_df = jsonl.with_line_numbers(lines_df, path).filter(
        col("record").isNotNull()
    )
    return numbered_df.select("file_name", "line_no", "record", "is_json", "n_messages")


def message_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content of the first system, user and assistant message in each record."""
    role_texts_df = records.with_role_texts(read_parsed_records(spark, data_dir))
    return role_texts_df.select("line_id", "system_text", "user_text", "assistant_text")


def extract_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the decile label from each record's response, including out-of-range values."""
    return records.with_label(read_parsed_records(spark, data_dir)).select(
        "line_id", "label"
    )


def estimate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's character count, estimated token count and whether it exceeds the token limit."""
    over_limit = coalesce(col("tokens") > TOKEN_LIMIT, lit(False)).alias("over_limit")
    return records.with_tokens(read_parsed_records(spark, data_dir)).select(
        "line_id", "n_characters", "tokens", over_limit
    )


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token stats per decile at three limits to show which classes each affects. Decile 0 is "no label"."""
    return validate.token_stats(
        _tokens_by_decile(spark, data_dir), "decile", _TOKEN_LIMITS
    )


def approx_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token count percentiles per decile, to help choose a token limit for a very large corpus."""
    return quantiles.percentiles_by_group(
        _tokens_by_decile(spark, data_dir), "decile", "tokens", _PERCENTILES
    )


def message_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages, truncated to 400 characters for manual review."""
    return records.message_previews(read_parsed_records(spark, data_dir), ["line_id"])


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random records from the first 1,000."""
    sampled_df = sample.sample_head(
        records.to_records(read_table(spark, data_dir, "chat_lines")), ["line_id"]
    )
    return sampled_df.select("sample_no", "line_id", "record", "pool_size")


def _tokens_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    token_counts_df = records.with_tokens(
        records.with_label(read_parsed_records(spark, data_dir))
    )
    return token_counts_df.select(coalesce("decile", lit(0)).alias("decile"), "tokens")
