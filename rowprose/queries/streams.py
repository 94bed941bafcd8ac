"""Streaming queries, each backfilled from a stored table in several batches with a restart between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowprose.plans.subset import SubsetSettings
from rowprose.queries.inputs import (
    DECILE,
    IDENTIFIERS,
    build_profile,
    chat_lines,
    households,
    with_label_tables,
)
from rowprose.sources.tables import HOUSEHOLD, read_table, table_path
from rowprose.streaming.corpus import LeakAlertJob, CorpusAuditJob, StratifiedSampleJob
from rowprose.streaming.deliveries import CorpusBuildJob
from rowprose.streaming.interviews import (
    StrataCountsJob,
    TextUpsertJob,
    DailyMissingValuesJob,
)
from rowprose.streaming.replay import replay
from rowprose.workspace import progress_path

_QUOTA = SubsetSettings().quota


def stream_build_chat_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records of each CSV delivery to the corpus exactly once."""
    job = CorpusBuildJob(
        spark,
        _get_job_folder(spark, data_dir, "corpus-build", "survey_files"),
        build_profile(spark, data_dir),
    )
    return replay(job, read_table(spark, data_dir, "survey_files"))


def stream_refresh_chat_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prompt and response per household from a feed with late and duplicate interviews."""
    job = TextUpsertJob(
        spark,
        _get_job_folder(spark, data_dir, "current-texts", "household_updates"),
        with_label_tables(spark, data_dir),
    )
    return replay(job, read_table(spark, data_dir, "household_updates"))


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track missing values per survey day and column as interviews arrive."""
    folder = _get_job_folder(spark, data_dir, "daily-missing", "household_updates")
    job = DailyMissingValuesJob(spark, folder, list(HOUSEHOLD.columns))
    return replay(job, read_table(spark, data_dir, "household_updates"))


def stream_strata_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each decile's household count and its shortfall against the sampling quota."""
    job = StrataCountsJob(
        spark,
        _get_job_folder(spark, data_dir, "current-strata", "household_updates"),
        DECILE,
        _QUOTA,
    )
    return replay(job, read_table(spark, data_dir, "household_updates"))


def stream_validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a corpus as it is written, maintaining running metrics per file."""
    job = CorpusAuditJob(
        spark, _get_job_folder(spark, data_dir, "running-audit", "chat_lines")
    )
    return replay(job, chat_lines(spark, data_dir))


def stream_leak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming record that contains a registered card or meter number."""
    folder = _get_job_folder(spark, data_dir, "leak-alerts", "chat_lines", "households")
    job = LeakAlertJob(spark, folder, households(spark, data_dir), IDENTIFIERS)
    return replay(job, chat_lines(spark, data_dir))


def stream_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a balanced sample of 100 records per decile as the corpus grows."""
    job = StratifiedSampleJob(
        spark, _get_job_folder(spark, data_dir, "running-sample", "chat_lines"), _QUOTA
    )
    return replay(job, chat_lines(spark, data_dir))


def _get_job_folder(
    spark: SparkSession, data_dir: str, job_name: str, *tables: str
) -> str:
    return progress_path(
        spark, job_name, *(table_path(data_dir, table) for table in tables)
    )
