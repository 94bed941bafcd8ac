"""Audit job: check a corpus for structure errors, leaked identifiers and token length, and report pass or fail."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    count,
    lit,
    size,
    when,
)

from rowprose.functions.chat import LabelScheme
from rowprose.operators import records, validate
from rowprose.operators.json_faults import explain_syntax_errors
from rowprose.operators.layout import run_concurrently
from rowprose.operators.sample import SEED, sample_head
from rowprose.operators.validate import DEFAULT_CHECKS, Checks
from rowprose.sources import jsonl
from rowprose.workspace import materialize

log = logging.getLogger(__name__)

N_PREVIEWS = 5
PREVIEW_POOL = 1000


@dataclass(frozen=True)
class AuditReport:
    """The result of a corpus audit.

    Attributes:
        path: Path to the corpus.
        lines: The scanned lines that were audited.
        findings: One narrow row per line with `line_hash`, `violations` and `tokens`, stored in scratch space.
        summary: The single-row DataFrame that `figures` is collected from.
        figures: Record and error counts, token statistics and `passed`.
        errors: The first 20 errors, at most 3 per record, with file name and line number.
        json_faults: Syntax error descriptions for the invalid JSON lines in `errors`, keyed by `line_hash`.
        previews: Truncated messages from a small random sample of records.
    """

    path: str
    lines: DataFrame
    findings: DataFrame
    summary: DataFrame
    figures: Row
    errors: Sequence[Row]
    json_faults: Mapping[int, str]
    previews: Sequence[Row]

    @property
    def passed(self) -> bool:
        return self.figures.passed

    def __str__(self) -> str:
        metrics = {
            name: round(value, 1)
            for name, value in self.figures.asDict().items()
            if value is not None
        }
        lines = [
            f"{name}: {value:,}" for name, value in metrics.items() if name != "passed"
        ]
        for error in self.errors:
            location = (
                ""
                if error.message_index is None
                else f" in message {error.message_index}"
            )
            detail = "" if error.detail is None else f": {error.detail!r}"
            if error.line_hash in self.json_faults:
                detail = f": {self.json_faults[error.line_hash]}"
            file = (
                self.path if error.file_name == jsonl.WHOLE_FOLDER else error.file_name
            )
            lines.append(f"{file}:{error.line_no}: {error.rule}{location}{detail}")
        for message in self.previews:
            lines.append(f"--- sample {message.sample_no}, {message.role}")
            lines.append(message.preview + (" [cut]" if message.was_cut else ""))
        return "\n".join([*lines, "PASSED" if self.passed else "FAILED"])


def audit_corpus(
    spark: SparkSession,
    path: str,
    checks: Checks = DEFAULT_CHECKS,
    n_previews: int = N_PREVIEWS,
    seed: int = SEED,
    labels: LabelScheme | None = None,
) -> AuditReport:
    """Audit the JSONL corpus at `path`. Malformed lines never abort the job; a missing path raises `FileNotFoundError`.

    Raises `ValueError` if Spark would skip a file because of its name, so unread data cannot pass the audit. The corpus
    is read and parsed once, and all metrics are computed from the resulting narrow findings table. If `labels` is
    given, the findings also include each record's `decile`.
    """
    lines_df = jsonl.with_line_hash(jsonl.scan_lines(spark, path))
    validated_df = check_lines(lines_df, checks)
    if labels is not None:
        validated_df = records.with_label(validated_df, labels)
    findings_df = materialize(validated_df.drop("record", "messages"), "findings")
    summary_df = validate.corpus_summary(findings_df, checks.token_limit)
    metrics = summary_df.first()
    (errors, syntax_errors), previews = run_concurrently(
        spark,
        lambda: (
            _collect_first_errors(findings_df, path) if metrics.n_errors else ([], {})
        ),
        lambda: (
            _sample_previews(findings_df, path, n_previews, seed)
            if metrics.n_records and n_previews > 0
            else []
        ),
    )
    report = AuditReport(
        path,
        lines_df,
        findings_df,
        summary_df,
        metrics,
        errors,
        syntax_errors,
        previews,
    )
    log.info("Audit of %s\n%s", path, report)
    if not report.passed:
        log.warning("%s failed its audit with %d errors", path, metrics.n_errors)
    return report


def check_lines(lines_df: DataFrame, checks: Checks = DEFAULT_CHECKS) -> DataFrame:
    """Parse all lines, including blank ones, and add the `violations` and `tokens` columns."""
    return records.with_tokens(
        validate.with_violations(records.parse_lines(lines_df), checks)
    )


def split_by_validity(
    lines_df: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checks: Checks = DEFAULT_CHECKS,
) -> DataFrame:
    """Write valid records to `accepted_path`, and invalid ones with their `line_id` and reasons to `rejected_path`.

    Audits the written accepted corpus, then returns `line_id`, `accepted`, `n_errors` and `reasons` per record.
    """
    n_errors = size("violations")
    validated_df = validate.with_violations(
        records.parse_records(lines_df), checks
    ).select(
        "line_id",
        (n_errors == 0).alias("accepted"),
        n_errors.alias("n_errors"),
        when(n_errors > 0, array_join("violations.rule", ",")).alias("reasons"),
        "record",
    )
    validated_df = materialize(validated_df, "judged")
    jsonl.write_records(validated_df.filter("accepted"), accepted_path)
    rejected = jsonl.write_objects(
        validated_df.filter("NOT accepted"),
        rejected_path,
        ["line_id", "reasons", "record"],
    )
    report = audit_corpus(lines_df.sparkSession, accepted_path, checks, n_previews=0)
    if not report.passed:
        raise RuntimeError(
            f"the accepted corpus at {accepted_path} does not pass its audit:\n{report}"
        )
    log.info(
        "Accepted %d records and rejected %d",
        report.figures.n_records,
        rejected["n_written"],
    )
    return validated_df.drop("record")


def _collect_first_errors(
    findings_df: DataFrame, path: str
) -> tuple[list[Row], dict[int, str]]:
    """Collect the errors to report and diagnose the invalid JSON ones, rereading only the files that contain those."""
    invalid_df = jsonl.with_line_numbers(findings_df, path).filter(
        size("violations") > 0
    )
    errors = validate.first_violations(
        invalid_df, ["file_name", "line_no", "path", "line_hash"]
    ).collect()
    json_errors = [e for e in errors if e.rule == "invalid_json"]
    if not json_errors:
        return errors, {}
    df = jsonl.with_line_hash(
        jsonl.scan_lines(
            findings_df.sparkSession, path, only=[e.path for e in json_errors]
        )
    )
    corrupt_df = records.to_records(
        df.filter(col("line_hash").isin([e.line_hash for e in json_errors]))
    )
    rows = (
        explain_syntax_errors(
            corrupt_df.withColumn("is_json", lit(False)), ["line_hash"]
        )
        .distinct()
        .dropna()
        .collect()
    )
    return errors, {
        line_hash: f"{reason.replace('_', ' ')} at character {pos}"
        for line_hash, reason, pos in rows
    }


def _sample_previews(findings_df: DataFrame, path: str, n: int, seed: int) -> list[Row]:
    """Preview a random sample from the start of the corpus, rereading only the files in the sampling pool."""
    paths = _preview_pool_files(findings_df, path)
    lines_df = jsonl.scan_lines(findings_df.sparkSession, path, only=paths)
    order_by = [array_position(lit(paths), col("path")), "split", "line_id"]
    sample_df = sample_head(
        records.to_records(lines_df), order_by, n, PREVIEW_POOL, seed
    )
    parsed_df = records.parse_lines(sample_df.withColumnRenamed("record", "raw_line"))
    return sorted(records.message_previews(parsed_df, ["sample_no"]).collect())


def _preview_pool_files(findings_df: DataFrame, path: str) -> list[str]:
    """Return the paths of the physical files that contain the preview sampling pool, in corpus order."""
    counts_df = (
        findings_df.filter(col("is_json").isNotNull())
        .groupBy("path")
        .agg(count("*").alias("n_records"))
    )
    paths, n_records = [], 0
    for part in counts_df.orderBy(
        jsonl.file_name(findings_df.sparkSession, path), *jsonl.part_order()
    ).take(PREVIEW_POOL):
        if n_records < PREVIEW_POOL:
            paths.append(part.path)
        n_records += part.n_records
    return paths
