"""Tests that restarts and retries neither lose nor duplicate data. All household and chat data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from rowprose import workspace
from rowprose.plans.refresh import ChatTable
from rowprose.profiles import Profile
from rowprose.sources import byte_chunks, files
from rowprose.sources.deliveries import DELIVERIES_SCHEMA
from rowprose.sources.tables import SCHEMAS
from rowprose.streaming.corpus import LeakAlertJob, CorpusAuditJob, StratifiedSampleJob
from rowprose.streaming.deliveries import CorpusBuildJob
from rowprose.streaming.interviews import (
    StrataCountsJob,
    TextUpsertJob,
    DailyMissingValuesJob,
)
from rowprose.streaming.job import STATE_STORE_SETTING
from rowprose.streaming.replay import watch_folder
from tests.helpers import chat_line, frame, list_scratch_tables, read_output_lines

PROFILE = Profile.from_settings(
    {
        "system_prompt": "Count.",
        "columns": {"n": "int"},
        "strict": ["n"],
        "slots": {"user_content": "How many?", "assistant_content": "{n}"},
    }
)
UPDATES_SCHEMA = "household_id bigint, update_id bigint, surveyed_at timestamp, n int"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
MARCH = datetime(2025, 3, 1, tzinfo=UTC)
APRIL = datetime(2025, 4, 1, tzinfo=UTC)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def run_with_crash_and_restart(job, schema, first_batch, second_batch):
    """Process two micro-batches, crash after writing the second but before Spark commits it, then restart the job."""
    input_dir = f"{job.folder}/inbox"
    original_store = job.store

    def process_available():
        job.start(watch_folder(job.spark, input_dir, schema)).awaitTermination()

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("power cut")

    frame(job.spark, first_batch, schema).coalesce(1).write.parquet(f"{input_dir}/1")
    process_available()
    first_batch_mtimes = get_part_file_mtimes(job.folder)
    frame(job.spark, second_batch, schema).coalesce(1).write.parquet(f"{input_dir}/2")
    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        process_available()
    job.store = original_store
    process_available()
    assert first_batch_mtimes.items() <= get_part_file_mtimes(job.folder).items()
    return sorted(job.result().collect())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [path] = workspace.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_merge_compares_with_initial_snapshot_and_is_idempotent(spark, tmp_path):
    table = ChatTable(spark, str(tmp_path), PROFILE)
    table.start_from(
        frame(spark, [(1, 1), (2, 2), (3, 3)], "household_id bigint, n int")
    )
    table.merge(
        frame(
            spark,
            [(1, 10, MARCH, 5), (2, 11, APRIL, 6), (4, 12, None, 7)],
            UPDATES_SCHEMA,
        )
    )
    updates_df = frame(
        spark, [(1, 13, APRIL, 1), (2, 14, MARCH, 8), (4, 9, MARCH, 9)], UPDATES_SCHEMA
    )
    expected = [
        (1, 13, "unchanged", "1"),
        (2, 11, "changed", "6"),
        (3, None, "unchanged", "3"),
        (4, 9, "inserted", "9"),
    ]
    for _ in range(2):
        table.merge(updates_df)
        assert (
            sorted(table.read().drop("surveyed_at", "user_content").collect())
            == expected
        )


def test_streaming_build_appends_each_file_exactly_once(spark, tmp_path):
    first_batch = [(1, "a.csv", None, b"n\n1\nmany\n")]
    second_batch = [(2, "a.csv", None, b"n\n1\n2\nfew")]
    rows = run_with_crash_and_restart(
        CorpusBuildJob(spark, str(tmp_path), PROFILE),
        DELIVERIES_SCHEMA,
        first_batch,
        first_batch + second_batch,
    )
    assert [(*row[:2], row.assistant_content) for row in rows] == [
        (1, 1, "1"),
        (2, 1, "1"),
        (2, 2, "2"),
    ]
    assert (
        len(read_output_lines(tmp_path / "corpus")),
        len(read_output_lines(tmp_path / "quarantine")),
    ) == (3, 2)


def test_streaming_build_splits_large_file_across_tasks_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    original_split = byte_chunks._cut_at_line_ends

    def split_spy(chunks_df):
        task_counts.append(
            chunks_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_split(chunks_df)

    monkeypatch.setattr(byte_chunks, "_cut_at_line_ends", split_spy)
    large_csv = (
        b"n,note\r"
        + b"".join(b'%d,"two\rlines"\r' % n for n in range(1, 2001))
        + b"many"
    )
    first_batch = [(1, "a.csv", None, b"n\n7")]
    second_batch = [(2, "b.csv", None, large_csv)]
    initial_tables = list_scratch_tables(spark)
    job = CorpusBuildJob(
        spark, str(tmp_path), PROFILE, whole_file_bytes=1000, chunk_bytes=500
    )
    rows = run_with_crash_and_restart(
        job, DELIVERIES_SCHEMA, first_batch, first_batch + second_batch
    )
    expected = [(1, 1, "7"), *((2, n, str(n)) for n in range(1, 2001))]
    assert [(*row[:2], row.assistant_content) for row in rows] == expected
    assert (
        len(read_output_lines(tmp_path / "corpus")),
        len(read_output_lines(tmp_path / "quarantine")),
    ) == (2001, 1)
    assert min(task_counts) > 1 and list_scratch_tables(spark) == initial_tables


def test_late_arriving_interview_does_not_overwrite_newer_record(spark, tmp_path):
    first_batch = [(1, 10, APRIL, 1), (2, 11, MARCH, 2)]
    second_batch = [
        (1, 12, MARCH, 3),
        (2, 13, MARCH, 4),
        (2, 11, MARCH, 2),
        (3, 14, None, 99),
    ]
    texts = run_with_crash_and_restart(
        TextUpsertJob(spark, str(tmp_path / "texts"), PROFILE),
        UPDATES_SCHEMA,
        first_batch,
        second_batch,
    )
    assert [(row.update_id, row.assistant_content) for row in texts] == [
        (10, "1"),
        (13, "4"),
        (14, "99"),
    ]
    counts = run_with_crash_and_restart(
        StrataCountsJob(spark, str(tmp_path / "strata"), "n", quota=1),
        UPDATES_SCHEMA,
        first_batch,
        second_batch,
    )
    assert counts[:5] == [(0, 1, None), (1, 1, 0), (2, 0, 1), (3, 0, 1), (4, 1, 0)]


def test_missing_value_counts_ignore_replayed_batches_and_duplicate_interviews(
    spark, tmp_path
):
    first_batch = [(1, 10, MARCH, None, APRIL), (2, 11, MARCH, 2, APRIL)]
    second_batch = [
        first_batch[0],
        (1, 12, MARCH, None, APRIL),
        (3, 13, None, None, APRIL),
    ]
    job = DailyMissingValuesJob(spark, str(tmp_path), ["n"])
    counts = run_with_crash_and_restart(
        job, f"{UPDATES_SCHEMA}, received_at timestamp", first_batch, second_batch
    )
    assert counts == [(MARCH.date(), "n", 2, 3), (APRIL.date(), "n", 1, 1)]


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path):
    job = LeakAlertJob(
        spark,
        str(tmp_path),
        frame(spark, [("12345678",)], "meter string"),
        {"meter": "meter"},
    )
    first_batch = [
        (1, "a", chat_line(user="12345678")),
        (2, "a", chat_line(user="87654321")),
    ]
    second_batch = [(3, "b", chat_line("PLN-12345678"))]
    assert run_with_crash_and_restart(
        job, SCHEMAS["chat_lines"], first_batch, second_batch
    ) == [(1, "a", 1), (3, "b", 1)]


@pytest.mark.parametrize("chosen", [None, HDFS_STATE_STORE_PROVIDER])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, spark_settings, tmp_path, chosen
):
    spark_settings({STATE_STORE_SETTING: chosen})
    frame(spark, [(1, 10, MARCH, 1)], UPDATES_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    query = TextUpsertJob(spark, str(tmp_path), PROFILE).start(
        watch_folder(spark, str(tmp_path / "inbox"), UPDATES_SCHEMA), 1
    )
    query.awaitTermination()
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (chosen is None)
    assert spark.conf.get(STATE_STORE_SETTING, None) == chosen


def test_replayed_batch_does_not_double_count_lines(spark, tmp_path):
    first_batch = [(1, "a", chat_line()), (2, "a", "{bad"), (3, "b", "")]
    second_batch = [(4, "a", chat_line(user="41.01")), (5, "c", chat_line())]
    audit_job = CorpusAuditJob(spark, str(tmp_path / "audit"))
    assert run_with_crash_and_restart(
        audit_job, SCHEMAS["chat_lines"], first_batch, second_batch
    ) == [
        ("a", 3, 1, 1, 0, 6, False),
        ("b", 0, 0, 0, 0, None, True),
        ("c", 1, 0, 0, 0, 6, True),
    ]
    assert sorted(row.line_id for row in audit_job.violations().collect()) == [2, 4]
    sampled_rows = run_with_crash_and_restart(
        StratifiedSampleJob(spark, str(tmp_path / "sample"), 2),
        SCHEMAS["chat_lines"],
        first_batch,
        second_batch,
    )
    assert [(row.decile, row.slot, row.n_seen) for row in sampled_rows] == [
        (3, 1, 3),
        (3, 2, 3),
    ]
