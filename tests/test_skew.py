"""Tests for operators that handle skewed keys and large groups, checked against plain Python."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from rowprose.operators import sample
from rowprose.operators.components import connected_components
from rowprose.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    likely_matches,
    lookup_join,
    sparse_lookup_join,
)
from rowprose.operators.quantiles import lower_medians
from rowprose.operators.ranking import rank_by_id
from rowprose.operators.records import parse_records, with_label
from rowprose.session import smallest_heap
from rowprose.sources.tables import read_table
from rowprose.workspace import store
from tests.helpers import assert_same_rows, frame, physical_plan, count_shuffled_rows

NO_BROADCASTS = {BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_distributes_hot_key_and_preserves_rows(
    spark, spark_settings, how
):
    spark_settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": False})
    facts_df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN 7 WHEN id < 8990 THEN id END AS key"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(
        facts_df, store(lookup_df, "test"), ["key"], ["id"], how
    ).withColumn("task", spark_partition_id())
    rows = joined_df.collect()
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(
        [row[:-1] for row in rows], facts_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_uniform_keys_are_not_salted_and_each_side_is_shuffled_once(
    spark, spark_settings
):
    spark_settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": False})
    lookup_table = store(
        spark.range(900).selectExpr("id AS key", "-id AS value"), "test"
    )
    plan = physical_plan(
        lookup_join(
            spark.range(9000).selectExpr("id", "id % 900 AS key"),
            lookup_table,
            ["key"],
            ["id"],
        )
    )
    assert (plan.count("Exchange"), "_salt" in plan) == (2, False)


def test_table_with_few_wide_rows_is_not_broadcast(spark, spark_settings):
    spark_settings({**NO_BROADCASTS, BROADCAST_SETTING: 10_000})
    tables = [
        store(spark.range(2).selectExpr("id", f"repeat('x', {n}) AS text"), "test")
        for n in (10, 10_000)
    ]
    plans = [
        physical_plan(lookup_join(spark.range(9), table, ["id"], salt_by=()))
        for table in tables
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_broadcast_size_estimate_includes_hash_table_overhead(spark, spark_settings):
    spark_settings({BROADCAST_SETTING: 50_000})
    assert [fits_broadcast(store(spark.range(n), "test")) for n in (300, 1000)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("is_local", "executor_mb", "expected_mb"),
    [(True, 1, 64), (False, 1, 1), (False, 99, 64)],
)
def test_smallest_heap_limits_broadcast_size(spark, is_local, executor_mb, expected_mb):
    assert spark.sparkContext._jsc.sc().executorMemory() > 0
    context = Mock()
    context._jvm.java.lang.Runtime.getRuntime().maxMemory.return_value = 64 * 2**20
    context._jsc.sc().configure_mock(
        **{"isLocal.return_value": is_local, "executorMemory.return_value": executor_mb}
    )
    assert smallest_heap(context) == expected_mb * 2**20


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_join_reduces_shuffle_and_preserves_rows(
    spark, spark_settings, how
):
    spark_settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": False})
    facts_df = spark.range(20_000).selectExpr(
        "id", "if(id > 9, struct(id AS n), NULL) AS key"
    )
    lookup_df = spark.range(0, 40_000, 20).selectExpr(
        "struct(id AS n) AS key", "-id AS value"
    )
    joined_df = sparse_lookup_join(
        facts_df, store(lookup_df, "test"), ["key"], ["id"], how
    )
    assert_same_rows(
        joined_df.collect(), facts_df.join(lookup_df, "key", how).collect()
    )
    assert 2999 <= count_shuffled_rows(joined_df) < 3400


@pytest.mark.parametrize(
    ("affordable_bytes", "most_shuffled"), [(10**6, 0), (5000, 8000), (1000, 52_000)]
)
def test_likely_matches_has_no_false_negatives_at_any_broadcast_limit(
    spark, spark_settings, monkeypatch, affordable_bytes, most_shuffled
):
    spark_settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(
        "rowprose.operators.joins._MOST_BROADCAST_BYTES", affordable_bytes
    )
    candidates_df = likely_matches(
        spark.range(50_000), store(spark.range(0, 50_000, 25), "test"), ["id"]
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 50_000, 25)) and len(candidate_ids) < 2020
    assert count_shuffled_rows(candidates_df) <= most_shuffled


def test_rank_by_id_sorts_nulls_first_and_applies_tiebreakers(spark):
    rows = [(None, "a"), (None, "b"), (-(2**63), "a"), (0, "a"), (0, "b"), (2**50, "a")]
    df = frame(
        spark, [(1, *row) for row in reversed(rows)], "file int, id bigint, name string"
    )
    ranked_df = rank_by_id(df, ["file"], "id", "rank", ties=["name"])
    assert_same_rows(
        ranked_df.collect(), [(1, *row, rank) for rank, row in enumerate(rows, 1)]
    )


def test_rank_by_id_is_exact_for_dense_sparse_and_negative_ids(spark):
    rng = random.Random(1)
    ids = {*range(2**20 - 50, 2**20 + 50), -(2**63), 2**63 - 1}
    ids |= {
        rng.randrange(-(2**bits), 2**bits) for bits in (22, 44, 63) for _ in range(200)
    }
    rows = [(rng.choice("aaab"), line_id) for line_id in sorted(ids)]
    expected = [
        (*row, rank)
        for group in "ab"
        for rank, row in enumerate((r for r in rows if r[0] == group), 1)
    ]
    ranked_df = rank_by_id(
        frame(spark, rows, "file string, id bigint").repartition(5),
        ["file"],
        "id",
        "rank",
    )
    assert_same_rows(ranked_df.collect(), expected)


def test_small_and_large_quotas_select_rows_with_smallest_sampling_keys(spark):
    df = spark.range(6000, numPartitions=7).selectExpr(
        "id", "if(id < 40, 0, 1 + id % 2) AS stratum"
    )
    rows_by_stratum = defaultdict(list)
    for row in df.orderBy(sample.sampling_key(["id"])).collect():
        rows_by_stratum[row.stratum].append(row)
    for quota in (0, 100, 1500):
        expected = [
            (*row, slot)
            for rows in rows_by_stratum.values()
            for slot, row in enumerate(rows[:quota], 1)
        ]
        assert_same_rows(
            sample.sample_per_stratum(df, ["stratum"], ["id"], quota).collect(),
            expected,
        )


def test_small_quota_is_applied_before_shuffle(spark):
    plan = physical_plan(
        sample.sample_per_stratum(
            spark.range(99).withColumn("s", expr("id % 2")), ["s"], ["id"], 5
        )
    )
    assert "row_number(), 5, Partial" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("settings", "length", "edges_per_task"),
    [({}, 2000, 50), ({}, 2000, 10**6), (NO_BROADCASTS, 12, 0)],
)
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, spark_settings, settings, length, edges_per_task
):
    spark_settings(settings)
    cycle = random.Random(1).sample(range(-500, -100), 9)
    edges = [(n, n + 1) for n in range(length)] + [
        (9500, leaf) for leaf in range(9000, 10_000)
    ]
    edges += [(cycle[n - 1], cycle[n]) for n in range(9)] + [(0, 1), (-1, -1)]
    members = defaultdict(list)
    for node, component in connected_components(
        frame(spark, edges, "a bigint, b bigint"), edges_per_task
    ).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        sorted(cycle),
        list(range(length + 1)),
        list(range(9000, 10_000)),
    ]


def test_lower_medians_are_exact_beyond_sketch_accuracy(spark):
    rng = random.Random(1)
    groups = {
        1: [rng.gauss(0, 1) for _ in range(120_000)],
        2: [0.5] * 20_000 + [rng.random() for _ in range(9999)],
        3: [2.0, 1.0],
        4: [-3.5],
    }
    pairs = [(label, value) for label, values in groups.items() for value in values]
    df = frame(spark, pairs, "label int, value double").repartition(4)
    medians = lower_medians(
        df, "label", "value", {label: len(values) for label, values in groups.items()}
    )
    assert medians == {
        label: statistics.median_low(values) for label, values in groups.items()
    }


def test_label_filter_does_not_parse_json_twice(spark, data_dir):
    labelled_df = with_label(
        parse_records(read_table(spark, data_dir, "chat_lines"))
    ).filter("decile > 3 AND is_json")
    assert physical_plan(labelled_df).count("parseJson") == 1
