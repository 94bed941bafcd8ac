"""Validation queries for a chat corpus, from individual rules to the full audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowprose.functions import leaks
from rowprose.operators import validate
from rowprose.operators.json_faults import explain_syntax_errors
from rowprose.operators.ranking import rank_by_id
from rowprose.operators.records import parse_lines
from rowprose.operators.validate import DEFAULT_CHECKS, Checks
from rowprose.plans.audit import audit_corpus, split_by_validity
from rowprose.queries.inputs import chat_lines, read_parsed_records
from rowprose.sources.jsonl import export_lines
from rowprose.sources.tables import read_table
from rowprose.workspace import output_path


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the corpus as JSON-lines files, and return a one-row summary of error and length metrics."""
    path = output_path(spark, "audited-corpus")
    export_lines(read_table(spark, data_dir, "chat_lines"), path)
    return audit_corpus(spark, path).summary


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all structure violations. Records must be valid JSON with system, user and assistant texts, in order."""
    return validate.explode_violations(
        read_parsed_records(spark, data_dir), ["line_id"], DEFAULT_CHECKS.structure
    )


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that do not parse as exactly one strict JSON value."""
    return _get_structure_violations(spark, data_dir, "invalid_json").select("line_id")


def explain_invalid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first syntax error in each invalid JSON record, with its file, line and character position."""
    syntax_errors = explain_syntax_errors(
        read_parsed_records(spark, data_dir), ["line_id"]
    )
    return _read_line_numbers(spark, data_dir).join(syntax_errors, "line_id")


def check_messages_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON records where `messages` is missing or is not an array."""
    return _get_structure_violations(spark, data_dir, "messages_not_list").select(
        "line_id"
    )


def check_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that do not have exactly three messages, and return their message counts."""
    return _get_structure_violations(spark, data_dir, "message_count").selectExpr(
        "line_id", "int(detail) AS n_messages"
    )


def check_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that are not objects or have the wrong role, checking the first three per record."""
    return _get_structure_violations(
        spark, data_dir, "message_not_object", "wrong_role"
    ).drop("seq")


def check_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with empty content, checking the first three per record."""
    return _get_structure_violations(spark, data_dir, "empty_content").select(
        "line_id", "message_index"
    )


def scan_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and matching leak rule: region code, family-card number or raw meter number."""
    return _get_leak_violations(spark, data_dir, *leaks.LEAK_RULES)


def leak_region_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that match the dotted region code pattern, and return the first match in each."""
    return _get_leak_violations(spark, data_dir, leaks.REGION_CODE).selectExpr(
        "line_id", "detail AS region_code"
    )


def leak_card_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that contain a 16-digit number. The number itself is omitted from the output."""
    return _get_leak_violations(spark, data_dir, leaks.CARD_NUMBER).select("line_id")


def leak_long_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a number of 8 or more digits outside a meter mask, and return the first match in each."""
    return _get_leak_violations(spark, data_dir, leaks.LONG_NUMBER).selectExpr(
        "line_id", "detail AS long_number"
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations in the corpus, each with its sequence number, file name and line number."""
    violations = validate.explode_violations(
        _read_validated_lines(spark, data_dir), ["line_id"]
    )
    joined_df = violations.join(_read_line_numbers(spark, data_dir), "line_id")
    return joined_df.select(
        "line_id", "seq", "file_name", "line_no", "rule", "message_index", "detail"
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's pass/fail status to identify shards that need rebuilding."""
    return validate.file_summary(_read_validated_lines(spark, data_dir))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations, affected records and affected files per rule."""
    return validate.rule_summary(_read_validated_lines(spark, data_dir))


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 violations in the corpus, at most three per record."""
    return validate.first_violations(
        _read_validated_lines(spark, data_dir), ["line_id"]
    )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records separately, and return each record's status and rejection reasons."""
    folder = output_path(spark, "sorted-corpus")
    return split_by_validity(
        chat_lines(spark, data_dir), f"{folder}/accepted", f"{folder}/rejected"
    )


def scan_document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plain-text documents that match a leak rule before they are used in prompts."""
    scanned_df = validate.with_leak_columns(
        read_table(spark, data_dir, "documents", "doc_id"), col("text")
    )
    return scanned_df.filter("NOT passed").select(
        "doc_id", "region_code", "has_card_number", "long_number"
    )


def _read_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "chat_lines").select("line_id", "file_name")
    return rank_by_id(lines, ["file_name"], "line_id", "line_no")


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.with_violations(parse_lines(chat_lines(spark, data_dir)))


def _get_structure_violations(
    spark: SparkSession, data_dir: str, *rules: str
) -> DataFrame:
    return check_structure(spark, data_dir).filter(col("rule").isin(*rules))


def _get_leak_violations(
    spark: SparkSession, data_dir: str, *rules: leaks.LeakRule
) -> DataFrame:
    violations = validate.explode_violations(
        read_parsed_records(spark, data_dir),
        ["line_id"],
        Checks(leak_rules=rules).leaks,
    )
    return violations.select("line_id", "rule", "detail")
