"""Queries for ingesting and profiling the source CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowprose.operators import csv_records
from rowprose.plans.ingest import SurveyStore
from rowprose.queries.inputs import FAMILY_SIZE, FLOOR_AREA, read_delivery_blocks
from rowprose.sources import files
from rowprose.sources.tables import HOUSEHOLD, table_path
from rowprose.workspace import materialize, output_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV records into the 50 typed survey columns, regardless of file encoding and layout."""
    return csv_records.kept_records(_parse_deliveries(spark, data_dir))


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the survey schema and infer each column's type from its values."""
    return csv_records.schema_report(
        read_delivery_blocks(spark, data_dir), list(HOUSEHOLD.columns)
    )


def source_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physical lines and records per file."""
    return csv_records.line_counts(read_delivery_blocks(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per source column across all files, before any dropping or filling."""
    return csv_records.missing_fields(_parse_deliveries(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return records with an unparseable family size or floor area; write valid records separately."""
    output_dir = output_path(spark, "sorted-records")
    parsed_df = materialize(
        _parse_deliveries(spark, data_dir, HOUSEHOLD.strict).drop("_missing"), "parsed"
    )
    for name, filter_fn in {
        "kept": csv_records.kept_records,
        "quarantine": csv_records.rejected_records,
    }.items():
        filter_fn(parsed_df).write.parquet(
            files.require_safe_to_overwrite(spark, f"{output_dir}/{name}", "parquet"),
            mode="overwrite",
        )
    return spark.read.parquet(f"{output_dir}/quarantine").select(
        *csv_records.RECORD_KEY,
        "bad_columns",
        col("bad_values")[FAMILY_SIZE].alias("size_text"),
        col("bad_values")[FLOOR_AREA].alias("area_text"),
    )


def ingest_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a persisted, anonymised table, replacing earlier loads of those files, and return it."""
    store = SurveyStore(
        spark,
        output_path(spark, "survey-store", table_path(data_dir, "survey_files")),
        HOUSEHOLD,
    )
    store.load(read_delivery_blocks(spark, data_dir))
    return store.records.read()


def _parse_deliveries(
    spark: SparkSession, data_dir: str, strict_columns: Sequence[str] = ()
) -> DataFrame:
    return csv_records.parse_csv_blocks(
        read_delivery_blocks(spark, data_dir), HOUSEHOLD.columns, strict_columns
    )
