"""Tests for sampling and shuffling: exact counts, membership, lack of bias and determinism across partitionings."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from rowprose.operators import sample
from rowprose.plans.subset import shuffle_corpus
from rowprose.queries import corpus, sampling, streams
from rowprose.queries.corpus_sql import RECORDS
from rowprose.queries.validation_sql import WITH_VIOLATIONS
from rowprose.sources.tables import read_table
from rowprose.workspace import output_path
from tests.helpers import assert_same_rows, connect, read_table_rows, read_output_lines


@pytest.fixture(scope="module")
def records(larger_data_dir):
    """Map line_id to (record, decile), in corpus order."""
    rows = (
        connect(larger_data_dir)
        .sql(f"SELECT line_id, record, decile FROM {RECORDS} ORDER BY line_id")
        .fetchall()
    )
    return {line_id: (record, decile) for line_id, record, decile in rows}


@pytest.fixture(scope="module")
def households(larger_data_dir):
    """Map household_id to (regency, decile) for households with a valid decile."""
    return {
        row["household_id"]: (
            row["kode_kabupaten_kota"] or "Tidak Diketahui",
            row["desil_nasional"],
        )
        for row in read_table_rows(larger_data_dir, "households")
        if row["desil_nasional"] in range(1, 11)
    }


def assert_slots_fill_quota(strata_and_slots, stratum_sizes, quota):
    slots = defaultdict(list)
    for stratum, slot in sorted(strata_and_slots):
        slots[stratum].append(slot)
    assert slots == {
        stratum: list(range(1, min(size, quota) + 1))
        for stratum, size in stratum_sizes.items()
    }
    assert min(stratum_sizes.values()) <= quota < max(stratum_sizes.values())


def test_balanced_subset(spark, larger_data_dir, records):
    rows = sorted(
        sampling.build_balanced_subset(spark, larger_data_dir).collect(),
        key=lambda row: row.position,
    )
    stratum_sizes = Counter(decile for _, decile in records.values() if decile)
    assert_slots_fill_quota(
        [(row.decile, row.slot) for row in rows], stratum_sizes, 100
    )
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.slot for row in rows if row.decile == 1] == list(range(1, 101))
    assert Counter((row.record, row.decile) for row in rows) <= Counter(
        records.values()
    )
    assert abs(
        statistics.correlation(range(len(rows)), [row.decile for row in rows])
    ) < 5 / math.sqrt(len(rows))


def test_validated_subset(spark, larger_data_dir, records):
    valid_records = connect(larger_data_dir).sql(
        f"{WITH_VIOLATIONS} FROM audited WHERE errors = 0 AND tokens <= 1024"
    )
    eligible = {
        line_id: records[line_id]
        for line_id, *_ in valid_records.fetchall()
        if records[line_id][1]
    }
    stratum_sizes = Counter(decile for _, decile in eligible.values())
    rows = sampling.build_validated_subset(spark, larger_data_dir).collect()
    assert_slots_fill_quota(
        [(row.decile, row.slot) for row in rows], stratum_sizes, 100
    )
    assert all(eligible.pop(row.line_id) == (row.record, row.decile) for row in rows)
    assert {row.decile: row.n_eligible for row in rows} == stratum_sizes


def test_streaming_sample_matches_batch_sample(spark, larger_data_dir, records):
    stratum_sizes = Counter(decile for _, decile in records.values() if decile)
    batch_df = sample.sample_per_stratum(
        sampling.filter_valid_label(spark, larger_data_dir),
        ["decile"],
        ["line_id"],
        100,
    )
    expected = [
        (row.decile, row.slot, row.line_id, row.record, stratum_sizes[row.decile])
        for row in batch_df.collect()
    ]
    assert_slots_fill_quota([row[:2] for row in expected], stratum_sizes, 100)
    assert_same_rows(
        streams.stream_balanced_sample(spark, larger_data_dir).collect(), expected
    )
    for decile, size in stratum_sizes.items():
        assert (
            len(
                read_output_lines(
                    f"{output_path(spark, 'corpus-by-decile')}/decile={decile}"
                )
            )
            == size
        )


def test_shuffle(spark, larger_data_dir, records, spark_settings, tmp_path):
    positions = dict(
        sampling.seeded_shuffle(spark, larger_data_dir)
        .select("line_id", "position")
        .collect()
    )
    in_corpus_order = [positions[line_id] for line_id in records]
    assert sorted(positions.values()) == list(range(1, len(records) + 1))
    assert abs(
        statistics.correlation(range(len(records)), in_corpus_order)
    ) < 5 / math.sqrt(len(records))
    shuffled = [records[line_id][0] for line_id in sorted(positions, key=positions.get)]
    assert read_output_lines(output_path(spark, "shuffled-corpus")) == shuffled

    spark_settings({"spark.sql.shuffle.partitions": 37})
    lines_df = (
        read_table(spark, larger_data_dir, "chat_lines")
        .drop("file_name")
        .repartition(3)
    )
    assert dict(shuffle_corpus(lines_df, str(tmp_path / "same")).collect()) == positions
    assert read_output_lines(tmp_path / "same") == shuffled
    assert (
        dict(shuffle_corpus(lines_df, str(tmp_path / "other"), seed=7).collect())
        != positions
    )


def test_preview_samples_from_first_records(spark, larger_data_dir, records):
    head = dict(list(records.items())[:1000])
    rows = sorted(corpus.preview_sample(spark, larger_data_dir).collect())
    assert [(row.sample_no, row.pool_size) for row in rows] == [
        (sample_no, 1000) for sample_no in range(1, 6)
    ]
    assert all(head.pop(row.line_id)[0] == row.record for row in rows)
    assert [
        row.pool_size for row in sample.sample_head(spark.range(2), ["id"]).collect()
    ] == [2, 2]


def test_largest_balanced_sample(spark, larger_data_dir, households):
    stratum_sizes = Counter(decile for _, decile in households.values())
    rows = sampling.balanced_sample(spark, larger_data_dir).collect()
    assert_slots_fill_quota(
        [(row.decile, row.slot) for row in rows],
        stratum_sizes,
        min(stratum_sizes.values()),
    )
    assert len(
        {
            row.household_id
            for row in rows
            if households[row.household_id][1] == row.decile
        }
    ) == len(rows)
    n_below_median = sum(
        row.household_id < statistics.median(households) for row in rows
    )
    assert abs(n_below_median - len(rows) / 2) < 2.5 * math.sqrt(len(rows))


def test_balanced_sample_by_region(spark, larger_data_dir, households):
    stratum_sizes = Counter(households.values())
    rows = sampling.balanced_sample_by_region(spark, larger_data_dir).collect()
    assert_slots_fill_quota([(row[:2], row.slot) for row in rows], stratum_sizes, 100)
    assert len(
        {row.household_id for row in rows if households[row.household_id] == row[:2]}
    ) == len(rows)
    assert {row[:2]: row.n_available for row in rows} == stratum_sizes


def test_approx_balanced_sample_downsamples_to_smallest_decile(
    spark, larger_data_dir, households
):
    stratum_sizes = Counter(decile for _, decile in households.values())
    smallest_decile, min_size = stratum_sizes.most_common()[-1]
    rows = sampling.approx_balanced_sample(spark, larger_data_dir).collect()
    expected = [
        (key, decile, min_size / stratum_sizes[decile])
        for key, (_, decile) in households.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    sampled_counts = Counter(row.decile for row in rows if row.sampled)
    assert sampled_counts[smallest_decile] == min_size
    assert all(
        abs(sampled_counts[decile] - min_size) <= 5 * math.sqrt(min_size)
        for decile in stratum_sizes
    )
