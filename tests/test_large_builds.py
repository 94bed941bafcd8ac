"""Test the output, shuffle volume and memory use of large builds. Household records and chat turns are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5, udf

from rowprose.config import BuildConfig
from rowprose.operators.joins import BROADCAST_SETTING
from rowprose.operators.updates import filter_newer_updates
from rowprose.plans.build import build_from_table, run_build
from rowprose.plans.catalogue import Source, build_catalogue
from rowprose.plans.refresh import ChatTable
from rowprose.plans.release import prepare_release
from rowprose.plans.subset import SubsetSettings
from rowprose.profiles import Profile
from rowprose.profiles.stored import StoredProfile
from rowprose.sources import byte_chunks, jsonl
from rowprose.sources.deliveries import PIECES_SCHEMA, split_pieces
from rowprose.sources.tables import SCHEMAS
from rowprose.streaming.deliveries import CorpusBuildJob
from tests.helpers import (
    frame,
    list_scratch_tables,
    count_shuffled_rows,
    read_output_lines,
)

N_ROWS = 60_000
FIXED_PLANS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
PROFILE = Profile.from_settings(
    {
        "system_prompt": "Assess the family in Étox, and say why. " * 3,
        "columns": {"n": "int", "band": "int"},
        "slots": {"user_content": "{n}", "assistant_content": "Desil Nasional: {band}"},
    }
)


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    """Return a DataFrame backed by a single Parquet file of about 2 MB."""
    path = str(tmp_path_factory.mktemp("register") / "rows")
    n = col("id").cast("int")
    columns = {
        "n": n,
        "band": n % 10 + 1,
        "region": n % 3,
        "note": md5(n.cast("string")),
    }
    spark.range(N_ROWS, numPartitions=1).withColumns(columns).write.parquet(path)
    return spark.read.parquet(path)


def parts(directory):
    return sorted(Path(directory).rglob("part-*"))


def read_gzip_lines(directory):
    """Read lines from a directory's part files in name order. Every part file must be gzip-compressed."""
    return [
        line.decode()
        for part in parts(directory)
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]


def numbers(lines):
    return [int(json.loads(line)["messages"][1]["content"]) for line in lines]


def make_random_code_export(spark):
    """Return the records of a 600 KB CSV of random codes and a DataFrame of its 6,001 unordered pieces with uneven ID gaps."""
    rng = random.Random(0)
    records = [",".join(rng.choices("1234", k=30)) for _ in range(10_000)]
    content = "\n".join(["n,band", *records]).encode()
    pieces = [
        (start**3 - 10**9, content[start : start + 100])
        for start in range(0, len(content), 100)
    ]
    rng.shuffle(pieces)
    return records, frame(spark, pieces, PIECES_SCHEMA)


def test_large_build_compresses_corpus_and_records_and_is_idempotent(
    register, tmp_path
):
    for _ in range(2):
        result = build_from_table(
            register,
            PROFILE,
            str(tmp_path / "corpus"),
            str(tmp_path / "reports"),
            ["id"],
        )
    lines = read_gzip_lines(tmp_path / "corpus")
    assert sorted(numbers(lines)) == list(range(N_ROWS))
    assert "Étox" in lines[0]
    assert result.figures["n_bytes"] < sum(map(len, lines)) / 10
    assert (
        result.records.filter("string(id) = user_content").count()
        == result.figures["n_written"]
        == N_ROWS
    )
    assert {path.partition("-c000")[2] for path in result.records.inputFiles()} == {
        ".zstd.parquet"
    }


def test_session_config_overrides_size_based_compression(
    spark, spark_settings, register, tmp_path
):
    corpus = tmp_path / "corpus"
    small_df = frame(spark, [(7, 1)], "n int, band int")

    def build(df, codec):
        spark_settings({jsonl.COMPRESSION_SETTING: codec})
        build_from_table(df, PROFILE, str(corpus), str(tmp_path / "reports"))
        return corpus

    assert (
        numbers(read_output_lines(build(small_df, "auto")))
        == numbers(read_gzip_lines(build(small_df, "gzip")))
        == [7]
    )
    assert sorted(numbers(read_output_lines(build(register, "none")))) == list(
        range(N_ROWS)
    )
    with pytest.raises(ValueError, match="auto, gzip or none"):
        build(small_df, "zip")


def test_large_release_is_audited_and_sampled_from_row_limited_gzip_files(
    register, tmp_path
):
    counts_df = prepare_release(register, PROFILE, str(tmp_path), SubsetSettings())
    assert sorted(counts_df.collect()) == [
        (0, 0, 0, 0, 0),
        *((band, N_ROWS // 10, 0, 0, 100) for band in range(1, 11)),
    ]
    assert [
        gzip.decompress(part.read_bytes()).count(b"\n")
        for part in parts(tmp_path / "corpus")
    ] == [50_000, 10_000]
    assert (
        len(
            set(read_output_lines(tmp_path / "subset"))
            & set(read_gzip_lines(tmp_path / "corpus"))
        )
        == 1000
    )


@pytest.mark.parametrize("broadcast_bytes", [None, 1])
def test_merge_and_read_shuffle_only_updated_rows(
    spark, spark_settings, register, tmp_path, broadcast_bytes
):
    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    spark_settings({**static_plan_conf, BROADCAST_SETTING: broadcast_bytes})
    table = ChatTable(spark, str(tmp_path), PROFILE, key="id")
    table.start_from(register)
    schema = "id bigint, update_id bigint, surveyed_at timestamp, n int, band int"
    updates_df = frame(
        spark, [(1, 10, None, 1, 2), (2, 11, None, 5, 3), (-1, 12, None, 6, 1)], schema
    )
    newer_updates_df = filter_newer_updates(
        updates_df, table.read(), "id", earlier=col("user_content")
    )
    assert {row.id: row.earlier for row in newer_updates_df.collect()} == {
        1: "1",
        2: "2",
        -1: None,
    }
    assert count_shuffled_rows(newer_updates_df) < 100

    table.merge(updates_df)
    merged_df = table.read().select("id", "status", "user_content")
    unchanged = [(n, "unchanged", str(n)) for n in range(N_ROWS) if n != 2]
    assert sorted(merged_df.collect()) == sorted(
        [(-1, "inserted", "6"), (2, "changed", "5"), *unchanged]
    )
    assert count_shuffled_rows(merged_df) < 100


def test_large_ordered_build_preserves_order_across_compressed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jsonl, "_LINES_PER_GZIP_FILE", 2000)
    expected = [n * 7919 % 200_000 for n in range(200_000)]
    (tmp_path / "export.csv").write_text(
        "n,band\n" + "".join(f"{n},1\n" for n in expected)
    )
    paths = (str(tmp_path / name) for name in ("export.csv", "corpus", "reports"))
    result = run_build(spark, BuildConfig(*paths, PROFILE, keep_order=True))
    assert numbers(read_gzip_lines(tmp_path / "corpus")) == expected
    assert len(parts(tmp_path / "corpus")) >= 100
    lines_df = jsonl.read_lines(spark, str(tmp_path / "corpus")).join(
        result.records, "line_no"
    )
    assert lines_df.filter(
        "get_json_object(raw_line, '$.messages[1].content') = user_content"
    ).count() == len(expected)


def test_pieces_above_broadcast_threshold_are_shuffled_once_into_bounded_chunks(
    spark, spark_settings, monkeypatch
):
    spark_settings({**FIXED_PLANS, BROADCAST_SETTING: 1})
    monkeypatch.setattr(
        byte_chunks,
        "_cut_at_line_ends",
        lambda df: df.withColumn("starts_file", lit(False)),
    )
    records, pieces_df = make_random_code_export(spark)
    chunks_df = byte_chunks.chunk_pieces(pieces_df, chunk_bytes=10_000)
    contents = [chunk.content for chunk in sorted(chunks_df.collect())]
    assert b"".join(contents).decode().split("\n") == ["n,band", *records]
    assert max(map(len, contents)) == 10_000
    assert count_shuffled_rows(chunks_df) == pieces_df.count()


def test_split_pieces_scratch_usage_is_under_a_third_of_input_size(spark):
    records, pieces_df = make_random_code_export(spark)
    tables_before = list_scratch_tables(spark)
    blocks = (
        split_pieces(pieces_df, traced=True)
        .select("records_before", "records", "source_lines")
        .collect()
    )
    actual = [
        pair
        for block in sorted(blocks)
        for pair in zip(block.source_lines, block.records, strict=True)
    ]
    assert actual == list(enumerate(records, 2))
    scratch_bytes = sum(
        part.stat().st_size
        for table in list_scratch_tables(spark) - tables_before
        for part in parts(table)
    )
    assert scratch_bytes < sum(map(len, records)) / 3


@pytest.mark.parametrize("broadcast_bytes", [None, 1])
def test_ordered_build_line_numbers_exclude_invalid_records(
    spark, spark_settings, tmp_path, broadcast_bytes
):
    spark_settings({**FIXED_PLANS, BROADCAST_SETTING: broadcast_bytes})
    invalid = {
        1,
        2,
        500,
        1023,
        1024,
        *range(2000, 3200),
        5000,
        5001,
        *range(6000, 7000, 2),
        10_000,
    }
    (tmp_path / "in").mkdir()
    for name, start in (("a", 1), ("b", 5001)):
        lines = ("many" if n in invalid else str(n) for n in range(start, start + 5000))
        (tmp_path / "in" / f"{name}.csv").write_text("\n".join(["n", *lines]))
    paths = (str(tmp_path / name) for name in ("in", "corpus", "reports"))
    result = run_build(
        spark, BuildConfig(*paths, replace(PROFILE, strict=("n",)), keep_order=True)
    )
    records_df = result.records.selectExpr("line_no", "int(user_content)")
    valid = sorted(set(range(1, 10_001)) - invalid)
    assert numbers(read_output_lines(tmp_path / "corpus")) == valid
    assert sorted(records_df.collect()) == list(enumerate(valid, 1))
    assert (count_shuffled_rows(records_df) == 0) == (broadcast_bytes is None)


def test_stored_profile_corpora_are_written_without_buffering_all_rows(
    spark, register, tmp_path
):
    corpora = tmp_path / "corpora"
    last_id = N_ROWS - 1

    @udf("string")
    def probe_write_progress(n):
        # Pad all rows except the last so that no buffer between Python and the writer can hold them all.
        return "x" * 500 if n < last_id else f"writing: {any(corpora.rglob('part-*'))}"

    profiles_df = frame(
        spark,
        [(name, "rows", "Assess.", "{n}", "{state}", "?") for name in "ab"],
        SCHEMAS["chat_profiles"],
    )
    profiles = [StoredProfile(row, [], [], []) for row in profiles_df.collect()]
    source_df = register.select("id", "n", probe_write_progress("n").alias("state"))
    build_catalogue(spark, profiles, {"rows": Source(source_df, "id")}, str(corpora))
    output_df = spark.read.json(str(corpora)).selectExpr(
        "profile_name", "messages[2].content AS state"
    )
    assert sorted(output_df.filter("state LIKE 'writing%'").collect()) == [
        ("a", "writing: True"),
        ("b", "writing: True"),
    ]
    assert numbers(read_gzip_lines(corpora)) == [*range(N_ROWS)] * 2


def test_large_micro_batch_compresses_corpus_and_records(spark, tmp_path):
    expected = [n * n % 2_147_483_647 for n in range(200_000)]
    content = b"n,band\n" + b"".join(b"%d,1\n" % n for n in expected)
    job = CorpusBuildJob(spark, str(tmp_path), PROFILE)
    for _ in range(2):
        job.store(
            frame(spark, [(1, "a.csv", None, content)], SCHEMAS["survey_files"]),
            batch_id=0,
        )
    assert sorted(numbers(read_gzip_lines(tmp_path / "corpus"))) == sorted(expected)
    assert {tuple(part.suffixes) for part in parts(tmp_path / "records")} == {
        (".zstd", ".parquet")
    }
    assert job.result().count() == len(expected)
