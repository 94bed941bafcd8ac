"""Sampling jobs: draw a balanced, shuffled subset of a corpus, shuffle a full corpus, or split it by class."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    min_by,
    regexp_extract,
    row_number,
    size,
    struct,
    when,
)

from rowprose.functions.chat import DECILES, LabelScheme, get_role_content
from rowprose.functions.text import strip_long_text
from rowprose.operators import records, sample
from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import MAX_ORDERED_PARTS, shuffle_partition_count
from rowprose.operators.validate import Checks, with_violations
from rowprose.plans.audit import AuditReport, check_lines
from rowprose.sources import files, jsonl
from rowprose.workspace import materialize, store

log = logging.getLogger(__name__)

_RECORDS_PER_FILE = 50_000


class _Keys(NamedTuple):
    """Key columns: `identity` uniquely identifies a record for sampling, and `text` is the join key for its text."""

    identity: tuple[str, ...]
    text: tuple[str, ...]


_FILE_KEYS = _Keys(identity=("file_name", "line_no"), text=("path", "line_hash"))
_TABLE_KEYS = _Keys(identity=("line_id",), text=("line_id",))


@dataclass(frozen=True)
class SubsetSettings:
    """Subset size and seed. If `checks` is set, only valid records within its token limit are sampled."""

    total: int = 1000
    labels: LabelScheme = DECILES
    seed: int = sample.SEED
    checks: Checks | None = None

    def __post_init__(self) -> None:
        if self.total < 0 or self.labels.n_classes < 1:
            raise ValueError(
                "a subset needs a total of at least 0 and at least one class"
            )

    @property
    def quota(self) -> int:
        """Target record count per class. Remainders and shortfalls are not redistributed to other classes."""
        return self.total // self.labels.n_classes


@dataclass(frozen=True)
class Subset:
    """The result of writing a sampled subset.

    Attributes:
        path: The JSONL output directory.
        drawn: `decile`, `slot` and `position` of each sampled record, plus `line_id` if the source was a table.
        available: Eligible record count for each class present in the input.
        written: Record count per class, read back from the output files.
        part_size: Number of records in each part file except the last.
    """

    path: str
    drawn: DataFrame
    available: Mapping[int, int]
    written: Mapping[int, int]
    part_size: int

    @property
    def is_balanced(self) -> bool:
        return len(set(self.written.values())) == 1

    def read(self) -> DataFrame:
        """Read the output files and join each `record` to `drawn` on `position`."""
        part_index = regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("bigint")
        position = part_index * self.part_size + row_number().over(
            Window.partitionBy("path").orderBy("split", "line_id")
        )
        lines_df = jsonl.scan_lines(self.drawn.sparkSession, self.path)
        return self.drawn.join(
            lines_df.select(
                position.alias("position"), col("raw_line").alias("record")
            ),
            "position",
        )


def sample_corpus(
    spark: SparkSession, input_path: str, output_path: str, settings: SubsetSettings
) -> Subset:
    """Sample a balanced subset from JSONL files. Records are identified by file name and line number."""
    files.require_disjoint_paths(spark, input_path, output_path)
    files.require_safe_to_overwrite(spark, output_path, "txt")
    lines_df = jsonl.with_line_hash(jsonl.scan_lines(spark, input_path))
    index_df = jsonl.with_line_numbers(_build_index(lines_df, settings), input_path)
    return _write_subset(lines_df, index_df, _FILE_KEYS, output_path, settings)


def sample_audited_corpus(
    audit: AuditReport, output_path: str, settings: SubsetSettings
) -> Subset:
    """Like `sample_corpus`, without re-parsing. The audit must have used the labels and any checks in `settings`."""
    files.require_disjoint_paths(audit.lines.sparkSession, audit.path, output_path)
    index_df = jsonl.with_line_numbers(
        audit.findings.withColumn("decile", _eligible_decile(settings)), audit.path
    )
    return _write_subset(audit.lines, index_df, _FILE_KEYS, output_path, settings)


def sample_lines(
    lines_df: DataFrame, output_path: str, settings: SubsetSettings
) -> Subset:
    """Sample a balanced subset from a DataFrame with `line_id` and `raw_line` columns."""
    return _write_subset(
        lines_df, _build_index(lines_df, settings), _TABLE_KEYS, output_path, settings
    )


def shuffle_corpus(
    lines_df: DataFrame, output_path: str, seed: int = sample.SEED
) -> DataFrame:
    """Write all records in random order, and return the remaining columns with each record's `position`."""
    corpus_df = records.to_records(lines_df)
    keyed_df = corpus_df.withColumn("key", sample.shuffle_key(["line_id"], seed))
    key_fraction = sample.as_fraction(col("key"))
    jsonl.write_records_in_order(
        keyed_df,
        output_path,
        ["key", "line_id"],
        key_fraction,
        shuffle_partition_count(lines_df),
    )
    return sample.shuffle(
        materialize(corpus_df.drop("record"), "line-ids"), ["line_id"], seed
    )


def split_by_label(
    lines_df: DataFrame, output_path: str, labels: LabelScheme = DECILES
) -> DataFrame:
    """Write the records that have a valid label, partitioned by `decile`, and return them with their `line_id`."""
    labelled_df = records.with_label(records.parse_records(lines_df), labels).select(
        "line_id", "decile", "record"
    )
    observation = Observation()
    observed_df = labelled_df.observe(
        observation, count_if(col("decile").isNull()).alias("n_skipped")
    )
    valid_df = materialize(observed_df.filter(col("decile").isNotNull()), "labelled")
    jsonl.write_records(valid_df, output_path, folders_by=["decile"])
    log.info(
        "Wrote %s; skipped %d records without a valid label",
        output_path,
        observation.get["n_skipped"],
    )
    return valid_df


def _build_index(lines_df: DataFrame, settings: SubsetSettings) -> DataFrame:
    """Parse each line once and materialize only its location, `is_json` flag and eligible `decile`."""
    location_cols = [name for name in lines_df.columns if name != "raw_line"]
    parsed_df = (
        records.parse_lines(lines_df)
        if settings.checks is None
        else check_lines(lines_df, settings.checks)
    )
    labelled_df = records.with_label(parsed_df, settings.labels)
    return materialize(
        labelled_df.select(
            *location_cols, "is_json", _eligible_decile(settings).alias("decile")
        ),
        "index",
    )


def _eligible_decile(settings: SubsetSettings) -> Column:
    if settings.checks is None:
        return col("decile")
    return when(
        (size("violations") == 0) & (col("tokens") <= settings.checks.token_limit),
        col("decile"),
    )


def _write_subset(
    lines_df: DataFrame,
    index_df: DataFrame,
    keys: _Keys,
    path: str,
    settings: SubsetSettings,
) -> Subset:
    """Write and verify a subset. Sampling and ordering run on the index, so only the sampled text is shuffled."""
    eligible_counts = _report_strata(index_df, settings)
    eligible_df = index_df.filter(col("decile").isNotNull()).select(
        "decile", *dict.fromkeys(keys.identity + keys.text)
    )
    sampled_df = sample.sample_per_stratum(
        eligible_df, ["decile"], keys.identity, settings.quota, settings.seed
    )
    shuffled_df = sample.shuffle(
        sampled_df, keys.identity, settings.seed, at_most=max(settings.total, 1)
    )
    sample_index = store(
        shuffled_df.select(*keys.text, "decile", "slot", "position"), "drawn"
    )

    matched_df = lookup_join(
        lines_df, sample_index, keys.text, salt_by=(), how="left_semi"
    ).dropDuplicates(list(keys.text))
    records_df = matched_df.join(sample_index.frame, list(keys.text)).withColumn(
        "record", strip_long_text("raw_line")
    )
    part_size = max(
        _RECORDS_PER_FILE, math.ceil(sample_index.n_rows / MAX_ORDERED_PARTS)
    )
    part_index = expr(f"(position - 1) DIV {part_size:d}")
    jsonl.write_records_in_parts(
        records_df,
        path,
        ["position"],
        part_index,
        math.ceil(sample_index.n_rows / part_size) or 1,
    )

    class_stats = _summarise_output(lines_df.sparkSession, path, settings)
    subset = Subset(
        path,
        sample_index.frame,
        eligible_counts,
        {row.decile: row.n_records for row in class_stats},
        part_size,
    )
    expected_counts = {
        label: min(count, settings.quota)
        for label, count in eligible_counts.items()
        if settings.quota
    }
    if subset.written != expected_counts or any(row.n_errors for row in class_stats):
        raise RuntimeError(
            f"the subset at {path} is not what was drawn; did the corpus change during the run?"
        )
    n_bytes = files.size_in_bytes(lines_df.sparkSession, path)
    log.info(
        "Wrote %d records, %d bytes, to %s", sum(subset.written.values()), n_bytes, path
    )
    log.info(
        "The subset is %s: %s",
        "balanced" if subset.is_balanced else "not balanced",
        subset.written,
    )
    for row in class_stats:
        log.info("First response of decile %s:\n%s", row.decile, row.first_response)
    return subset


def _report_strata(index_df: DataFrame, settings: SubsetSettings) -> dict[int, int]:
    strata = (
        index_df.groupBy("decile")
        .agg(F.count("*").alias("n_lines"), F.count("is_json").alias("n_records"))
        .collect()
    )
    eligible_counts = dict(
        sorted((row.decile, row.n_records) for row in strata if row.decile is not None)
    )
    n_skipped = sum(row.n_records for row in strata if row.decile is None)
    n_lines = sum(row.n_lines for row in strata)
    class_counts = {
        label: eligible_counts.get(label, 0) for label in settings.labels.classes
    }
    log.info(
        "Read %d lines and skipped %d records; per decile: %s",
        n_lines,
        n_skipped,
        class_counts,
    )
    if below_quota := {
        label: count for label, count in class_counts.items() if count < settings.quota
    }:
        log.warning(
            "Deciles below the quota of %d are taken whole: %s",
            settings.quota,
            below_quota,
        )
    return eligible_counts


def _summarise_output(
    spark: SparkSession, path: str, settings: SubsetSettings
) -> list[Row]:
    """Return the record count, error count (0 without checks) and first response per class in the output files."""
    output_df = records.with_label(
        records.parse_lines(jsonl.scan_lines(spark, path)), settings.labels
    )
    n_errors = lit(0)
    if settings.checks is not None:
        output_df = with_violations(output_df, settings.checks)
        n_errors = size("violations")
    sort_key = struct("path", "split", "line_id")
    class_stats_df = output_df.groupBy("decile").agg(
        F.count("*").alias("n_records"),
        F.sum(n_errors).alias("n_errors"),
        min_by(get_role_content(col("messages"), "assistant"), sort_key).alias(
            "first_response"
        ),
    )
    return sorted(class_stats_df.collect(), key=lambda row: row.decile or 0)
