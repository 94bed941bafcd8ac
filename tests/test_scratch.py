"""Tests for the scratch table lifecycle and for cleaning up and resuming multi-stage pipelines."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, raise_error

from rowprose.operators.layout import run_concurrently
from rowprose.plans.stages import run_stages
from rowprose.workspace import materialize, scratch_scope, store
from tests.helpers import list_scratch_tables


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the name prefixes of scratch tables created by the test that still exist."""
    initial_tables = list_scratch_tables(spark)
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in list_scratch_tables(spark) - initial_tables
    )


def make_add_stage(amount, calls):
    def stage(table):
        calls.append(amount)
        return materialize(table, "work").select((col("id") + amount).alias("id"))

    return f"add{amount}", stage


def failing(table):
    return materialize(table, "work").select(
        raise_error("the stage failed").cast("bigint").alias("id")
    )


def ids(table):
    return sorted(row.id for row in table.collect())


def test_scratch_scope_deletes_only_its_own_tables(spark, new_tables):
    materialize(spark.range(2), "before")
    with scratch_scope(spark) as app_scope:
        with scratch_scope(spark) as outer_scope:
            run_concurrently(spark, lambda: store(spark.range(2), "threaded"))
            outer_df = outer_scope.materialize(
                materialize(spark.range(3), "inner"), "passed-on"
            )
            assert new_tables() == ["before", "inner", "passed-on", "threaded"]
        assert new_tables() == ["before", "passed-on"]
        result_df = app_scope.materialize(outer_df, "result")
    assert (new_tables(), ids(result_df)) == (["before", "result"], [0, 1, 2])


def test_pipeline_retains_only_latest_stage_output(spark, new_tables):
    snapshots = []
    spy_stage = ("look", lambda table: snapshots.append(new_tables()) or table)
    with scratch_scope(spark):
        result_df = run_stages(
            spark.range(2),
            [
                make_add_stage(1, []),
                make_add_stage(10, []),
                spy_stage,
                make_add_stage(100, []),
            ],
        )
        assert (snapshots, new_tables(), ids(result_df)) == (
            [["add10"]],
            ["add100"],
            [111, 112],
        )
    assert new_tables() == []


def test_failed_pipeline_cleans_up_scratch_tables(spark, new_tables):
    with pytest.raises(Exception, match="the stage failed"):
        run_stages(spark.range(2), [make_add_stage(1, []), ("fail", failing)])
    assert new_tables() == []


def test_checkpointed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, new_tables
):
    calls = []
    checkpoint_dir = str(tmp_path / "kept [1]")
    with pytest.raises(Exception, match="the stage failed"):
        run_stages(
            spark.range(2),
            [make_add_stage(1, calls), ("add10", failing)],
            checkpoint_dir,
        )
    stages = [
        make_add_stage(1, calls),
        make_add_stage(10, calls),
        make_add_stage(100, calls),
    ]
    assert [
        ids(run_stages(spark.range(2), stages, checkpoint_dir)) for _ in range(2)
    ] == [[111, 112]] * 2
    assert (calls, new_tables()) == ([1, 10, 100], [])
    assert ids(
        run_stages(
            spark.range(2), [make_add_stage(2, calls), *stages[1:]], checkpoint_dir
        )
    ) == [112, 113]
    assert ids(run_stages(spark.range(2), stages, checkpoint_dir)) == [111, 112]


def test_missing_completion_marker_reruns_stage_and_downstream_without_deleting_files(
    spark, tmp_path
):
    calls = []
    stages = [make_add_stage(1, calls), make_add_stage(10, calls)]
    run_stages(spark.range(2), stages, str(tmp_path))
    next(tmp_path.glob("1-add1-*/_COMPLETE")).unlink()
    initial_paths = set(tmp_path.rglob("*"))
    assert (ids(run_stages(spark.range(2), stages, str(tmp_path))), calls) == (
        [11, 12],
        [1, 10, 1, 10],
    )
    assert initial_paths < set(tmp_path.rglob("*"))
