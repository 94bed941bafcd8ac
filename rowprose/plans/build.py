"""Build job: convert survey rows into an anonymised JSONL chat corpus and write its reports."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_if,
    expr,
    length,
    struct,
)

from rowprose.config import BuildConfig
from rowprose.functions.literals import constant_array
from rowprose.operators import csv_records, missing
from rowprose.operators.csv_records import RECORD_KEY
from rowprose.operators.joins import lookup_join
from rowprose.operators.layout import (
    sort_globally,
    run_concurrently,
    repartition_if_small,
)
from rowprose.operators.narrate import (
    CONTENT_COLUMNS,
    TEXT_COLUMNS,
    chat_records,
    messages_column,
    system_content,
)
from rowprose.operators.ranking import number_rows
from rowprose.plans.ingest import SurveyStore
from rowprose.profiles import Profile
from rowprose.sources import deliveries, files, jsonl
from rowprose.workspace import PROSE_TABLE_OPTIONS, materialize, store

log = logging.getLogger(__name__)

MISSING_REPORT = "missing_report"
QUARANTINE = "quarantine"
RUN_METRICS = "run_metrics"
LINE_INDEX = "line_index"

_REPORT_KINDS = {
    MISSING_REPORT: "txt",
    QUARANTINE: "json",
    RUN_METRICS: "json",
    LINE_INDEX: "parquet",
}
_RECORDS_PER_SPAN = 1024


@dataclass(frozen=True)
class BuildResult:
    """The written `records` with their keys, the run metrics (`figures`), and the `line_index` of an ordered build.

    Rendered text is many times larger than its source rows, so it is materialized only if the caller requests it.
    Otherwise, evaluating `records` recomputes the text from the source rows.
    """

    records: DataFrame
    figures: Mapping[str, int]
    line_index: DataFrame | None = None


def run_build(
    spark: SparkSession, config: BuildConfig, materialize_records: bool = False
) -> BuildResult:
    """Build the corpus described by `config`. An invalid configuration raises before anything is written.

    With `materialize_records`, an unordered CSV build renders each row once for both the corpus and the returned
    records.
    """
    system_content(config.profile)
    files.require_input(spark, config.input_path)
    outputs = [
        (config.corpus_path, "json"),
        *((f"{config.report_dir}/{name}", fmt) for name, fmt in _REPORT_KINDS.items()),
    ]
    files.require_disjoint_paths(
        spark, config.input_path, *(path for path, _ in outputs)
    )
    for path, file_format in outputs:
        files.require_safe_to_overwrite(spark, path, file_format)
    if config.input_format in ("table", "store"):
        return build_from_table(
            *read_rows(spark, config), config.corpus_path, config.report_dir
        )
    return _build_from_csv(spark, config, materialize_records)


def read_rows(spark: SparkSession, config: BuildConfig) -> tuple[DataFrame, Profile]:
    """Read typed rows from the configured table or store, and return them with the profile still to be applied."""
    if config.input_format == "table":
        return (
            repartition_if_small(spark.read.parquet(config.input_path)),
            config.profile,
        )
    if config.input_format == "store":
        survey_store = SurveyStore(spark, config.input_path, config.profile)
        if not survey_store.records.exists():
            raise FileNotFoundError(f"nothing has been loaded into {config.input_path}")
        return (
            repartition_if_small(survey_store.records.read()),
            survey_store.stored_profile,
        )
    raise ValueError(f"expected a table or a store, not {config.input_format!r}")


def read_blocks(spark: SparkSession, config: BuildConfig) -> DataFrame:
    """Read the configured CSV input as blocks of records."""
    if config.input_format == "csv":
        return deliveries.read_csv_files(
            spark, config.input_path, config.encoding, config.keep_order
        )
    if config.input_format == "deliveries":
        df = spark.read.schema(deliveries.DELIVERIES_SCHEMA).parquet(config.input_path)
        return deliveries.read_deliveries(df, config.encoding, config.keep_order)
    if config.input_format == "pieces":
        df = spark.read.schema(deliveries.PIECES_SCHEMA).parquet(config.input_path)
        return deliveries.split_pieces(df, config.encoding, config.keep_order)
    raise ValueError(
        f"expected CSV files or a table of deliveries or pieces, not {config.input_format!r}"
    )


def parse_for_chat(blocks_df: DataFrame, profile: Profile) -> DataFrame:
    """Parse the columns required for rendering and quarantine checks. Text columns absent from a file are blank."""
    required_cols = {
        name: profile.columns[name]
        for name in (*profile.columns_behind(TEXT_COLUMNS), *profile.strict)
    }
    return csv_records.parse_csv_blocks(
        blocks_df, required_cols, profile.strict, blank_if_absent=True
    )


def csv_chat_records(parsed_df: DataFrame, profile: Profile) -> DataFrame:
    """Return the record key and chat content of every parsed record that is not quarantined."""
    return chat_records(csv_records.kept_records(parsed_df), profile, RECORD_KEY)


def build_from_table(
    df: DataFrame,
    profile: Profile,
    corpus_path: str,
    report_dir: str,
    keys: Sequence[str] = (),
) -> BuildResult:
    """Build a corpus from typed rows, one record per row, in a single pass without a shuffle.

    `keys` are not written to the corpus. If given, the records are materialized with those columns, so each row is
    still rendered only once.
    """
    start_time = time.perf_counter()
    columns = [name for name in df.columns if name not in keys]
    observation = Observation()
    observed_df = df.observe(observation, missing.missing_counts(df, columns))
    records_df = chat_records(observed_df, profile, keys)
    if keys:
        records_df = materialize(records_df, "records", **PROSE_TABLE_OPTIONS)
    write_metrics = write_corpus(records_df, corpus_path, df)
    counts_df = _one_row(df.sparkSession).select(
        constant_array(observation.get["counts"], "bigint").alias("counts")
    )
    missing_df = missing.counts_by_column(counts_df, columns)
    metrics = {
        **write_metrics,
        "n_columns_missing": write_missing_report(missing_df, columns, report_dir),
    }
    metrics = _record_run_metrics(
        df.sparkSession, metrics, corpus_path, report_dir, start_time
    )
    return BuildResult(records_df, metrics)


def write_corpus(
    records_df: DataFrame, path: str, *inputs: DataFrame, **metrics: Column
) -> dict[str, int]:
    """Write chat content as JSONL with a single `messages` field. Returns `n_written` and any extra `metrics`.

    Part files are compressed unless the input is small; see `rowprose.sources.jsonl.corpus_options`. For materialized
    records, pass the DataFrames they were rendered from as `inputs`.
    """
    options = jsonl.corpus_options(records_df.sparkSession, *(inputs or [records_df]))
    return jsonl.write_objects(
        records_df, path, [messages_column()], options, **metrics
    )


def write_quarantine(parsed_df: DataFrame, path: str) -> int:
    """Write the source location and rejection reason of each quarantined record, and return the record count."""
    return jsonl.write_objects(csv_records.rejected_records(parsed_df), path)[
        "n_written"
    ]


def write_missing_report(
    missing_df: DataFrame, column_order: Collection[str], report_dir: str
) -> int:
    """Write the missing-value report as text, and return the number of columns it lists."""
    obs = Observation()
    lines_df = missing.report_lines(missing_df, column_order).withColumnRenamed(
        "report_line", "record"
    )
    is_entry = ~col("record").isin(missing.REPORT_TITLE, "", missing.NOTHING_MISSING)
    jsonl.write_records(
        lines_df.observe(obs, count_if(is_entry).alias("n_columns")),
        f"{report_dir}/{MISSING_REPORT}",
    )
    return obs.get["n_columns"]


def _build_from_csv(
    spark: SparkSession, config: BuildConfig, materialize_records: bool
) -> BuildResult:
    """Build a corpus from CSV input, quarantining records with an unparseable strict field.

    The input is decoded and split once, into a compact table of the required columns that feeds all outputs. An
    ordered build sorts files by name, or by ID if the input is a table.
    """
    start_time = time.perf_counter()
    input_obs = Observation()
    profile = config.profile
    report_dir = config.report_dir
    blocks_df = csv_records.with_input_totals(read_blocks(spark, config), input_obs)
    parsed_df = materialize(parse_for_chat(blocks_df, profile), "parsed")
    valid_df, order_by = csv_records.kept_records(parsed_df), RECORD_KEY
    if config.keep_order and config.input_format == "csv":
        files_df = deliveries.list_csv_files(spark, config.input_path).select(
            "file_id", "file_name"
        )
        valid_df, order_by = lookup_join(
            valid_df, store(files_df, "file-names"), ["file_id"], ["record_no"]
        ), ("file_name", "record_no")

    def write_records() -> tuple[DataFrame, dict[str, int]]:
        if config.keep_order:
            chat_df = _chat_records_in_order(valid_df, order_by, profile)
        else:
            chat_df = chat_records(valid_df, profile, RECORD_KEY)
            chat_df = (
                materialize(chat_df, "records", **PROSE_TABLE_OPTIONS)
                if materialize_records
                else chat_df
            )
        return chat_df, write_corpus(
            chat_df, config.corpus_path, parsed_df, n_characters=_total_characters()
        )

    (records_df, write_metrics), index_df, n_quarantined, n_columns_missing = (
        run_concurrently(
            spark,
            write_records,
            lambda: (
                _write_line_index(valid_df, order_by, f"{report_dir}/{LINE_INDEX}")
                if config.keep_order
                else None
            ),
            lambda: write_quarantine(parsed_df, f"{report_dir}/{QUARANTINE}"),
            lambda: write_missing_report(
                csv_records.missing_fields(parsed_df), profile.columns, report_dir
            ),
        )
    )
    if index_df is not None:
        records_df = chat_records(
            _with_line_no(valid_df, index_df), profile, (*RECORD_KEY, "line_no")
        )
    metrics = {
        **input_obs.get,
        "n_quarantined": n_quarantined,
        **write_metrics,
        "n_columns_missing": n_columns_missing,
    }
    return BuildResult(
        records_df,
        _record_run_metrics(spark, metrics, config.corpus_path, report_dir, start_time),
        index_df,
    )


def _write_line_index(df: DataFrame, order_by: Sequence[str], path: str) -> DataFrame:
    """Write and return an index from corpus `line_no` to source location. Only these columns are sorted and stored."""
    lineage_cols = [
        name for name in ("file_name", *RECORD_KEY, "source_line") if name in df.columns
    ]
    index_df = number_rows(df.select(*lineage_cols), order_by, "line_no").select(
        "line_no", *lineage_cols
    )
    index_df.write.parquet(
        files.require_safe_to_overwrite(df.sparkSession, path, "parquet"),
        mode="overwrite",
    )
    return index_df


def _with_line_no(df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add `line_no` without joining the full index, which would shuffle and sort the wide rows again.

    Within a file, the offset `line_no - record_no` changes only after a quarantined record. Only those change points
    are joined, as one short array per span of records.
    """
    span = expr(f"record_no DIV {_RECORDS_PER_SPAN:d}")
    grouped_by_offset = index_df.groupBy(
        "file_id", span.alias("_span"), expr("line_no - record_no AS shift")
    )
    starts_df = grouped_by_offset.agg(F.min("record_no").alias("start"))
    offsets_df = starts_df.groupBy("file_id", "_span").agg(
        collect_list(struct("start", "shift")).alias("_steps")
    )
    joined_df = lookup_join(
        df.withColumn("_span", span),
        store(offsets_df, "line-steps"),
        ["file_id", "_span"],
        salt_by=(),
    )
    latest_offset = array_max(
        F.filter("_steps", lambda offset: offset["start"] <= col("record_no"))
    )
    return joined_df.withColumn(
        "line_no", col("record_no") + latest_offset["shift"]
    ).drop("_span", "_steps")


def _chat_records_in_order(
    df: DataFrame, order_by: Sequence[str], profile: Profile
) -> DataFrame:
    """Render sorted chat records. Sort the smaller input rows first, unless the codebook join would reshuffle them."""
    if isinstance(profile.codebook, DataFrame):
        return sort_globally(chat_records(df, profile, order_by), order_by)
    return chat_records(sort_globally(df, order_by), profile)


def _total_characters() -> Column:
    return F.sum(sum(map(length, CONTENT_COLUMNS)))


def _one_row(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _record_run_metrics(
    spark: SparkSession,
    metrics: Mapping[str, int],
    corpus_path: str,
    report_dir: str,
    start_time: float,
) -> dict[str, int]:
    """Add output size and elapsed time to the run metrics, log them and write them to `report_dir` as one JSON line."""
    elapsed = time.perf_counter() - start_time
    metrics = {
        **metrics,
        "n_bytes": files.size_in_bytes(spark, corpus_path),
        "elapsed_ms": round(elapsed * 1000),
    }
    metrics_df = _one_row(spark).selectExpr(
        *(f"{value:d}L AS {name}" for name, value in metrics.items())
    )
    jsonl.write_objects(metrics_df, f"{report_dir}/{RUN_METRICS}")
    log.info(
        "Built %s: %s",
        corpus_path,
        ", ".join(f"{name}={value:,}" for name, value in metrics.items()),
    )
    if n_columns := metrics["n_columns_missing"]:
        log.warning(
            "%d columns have missing values; see %s/%s",
            n_columns,
            report_dir,
            MISSING_REPORT,
        )
    return metrics
