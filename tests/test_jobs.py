"""Test job configuration, audits and sampling with files on disk. Household records and chat turns are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import logging
from pathlib import Path

import pytest
from rowprose.config import load_config
from rowprose.functions.chat import LabelScheme
from rowprose.operators.validate import Checks
from rowprose.plans.audit import audit_corpus, split_by_validity
from rowprose.plans.subset import SubsetSettings, sample_audited_corpus, sample_corpus
from rowprose.sources import jsonl
from rowprose.sources.tables import HOUSEHOLD
from tests.helpers import (
    assert_same_rows,
    chat_line,
    frame,
    list_scratch_tables,
    read_output_lines,
)

SURVEY_CSV = (
    "nomor_kartu_keluarga,kecamatan,provinsi,jumlah_anggota_keluarga,desil_nasional\n"
    "9900000000000017,ZORVEK,\xc9TOX,4,1\n"
    ",HUXVEK,,2,2\n"
    ",XALVEK,,lima,2\n"
)


def write_config(directory, paths=(), **settings):
    paths = {
        "input_csv": "survey.csv",
        "output_file": "out/corpus",
        "log_dir": "out/logs",
        **dict(paths),
    }
    paths = {key: str(directory / name) for key, name in paths.items() if name}
    config_path = directory / "build.json"
    config_path.write_text(
        json.dumps(
            {"paths": paths, "chatml": {"system_prompt": " Assess it.\n"}, **settings}
        )
    )
    return str(config_path)


def test_loads_and_validates_config(tmp_path):
    assert (
        load_config(
            Path(__file__).parent.parent / "examples" / "build.toml"
        ).profile.policy
        == HOUSEHOLD.policy
    )
    with pytest.raises(ValueError, match="unknown keys.*masked"):
        load_config(write_config(tmp_path, pii_columns={"masked": ["alamat"]}))
    with pytest.raises(ValueError, match="exactly one"):
        load_config(write_config(tmp_path, {"input_table": "rows"}))


def test_loads_yaml_config(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "build.yaml").write_text(
        "paths: {input_csv: in.csv, output_dir: out, log_dir: logs}\n"
        "processing: {chunk_size: 5}\n"
        "pii_columns: {redact: [kecamatan]}\n"
    )
    config = load_config(tmp_path / "build.yaml")
    assert (config.corpus_path, config.profile.policy.redact) == (
        "out/corpus",
        ["kecamatan"],
    )
    assert config.profile.policy.hash == HOUSEHOLD.policy.hash


def test_empty_corpus_passes_audit(spark, tmp_path):
    (tmp_path / "empty.jsonl").touch()
    assert audit_corpus(spark, str(tmp_path)).figures == (
        0,
        0,
        0,
        None,
        None,
        None,
        0,
        None,
        True,
    )


def test_each_record_is_either_accepted_or_rejected(spark, tmp_path):
    lines_df = frame(
        spark,
        enumerate([f" {chat_line()} ", "", "{bad"]),
        "line_id bigint, raw_line string",
    )
    split_by_validity(lines_df, str(tmp_path / "accepted"), str(tmp_path / "rejected"))
    assert read_output_lines(tmp_path / "accepted") == [chat_line()]
    rejected = [json.loads(line) for line in read_output_lines(tmp_path / "rejected")]
    assert rejected == [{"line_id": 2, "reasons": "invalid_json", "record": "{bad"}]


def test_line_numbers_are_consistent_across_splits_part_files_and_compression(
    spark, spark_settings, tmp_path
):
    lines = [
        "" if line_no % 7 == 0 else f"line\u2028{line_no}" for line_no in range(1, 901)
    ]
    (tmp_path / "parts").mkdir()
    (tmp_path / "one file.jsonl").write_text("\r\n".join(lines))
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    for name, start in (("part-00007", 0), ("part-99999", 300), ("part-100000", 600)):
        (tmp_path / "parts" / name).write_text(
            "\n".join(lines[start : start + 300]) + "\n"
        )
    spark_settings(
        {
            "spark.sql.files.maxPartitionBytes": 2500,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    names = ("one file.jsonl", "packed.jsonl.gz", "parts")
    expected = [
        (name, line_no, line) for name in names for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(jsonl.read_lines(spark, str(tmp_path)).collect(), expected)


def test_subset_depends_on_seed_but_not_file_layout(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "rowprose")
    lines = [
        json.dumps({"n": n, **json.loads(chat_line(f"Class {1 + n % 2}"))})
        for n in range(200)
    ]
    for directory, size in (("whole", 200), ("cut", 30)):
        (tmp_path / directory).mkdir()
        for start in range(0, 200, size):
            (tmp_path / directory / f"part-{start:05d}").write_text(
                "\n".join(lines[start : start + size])
            )

    def sample_lines(directory, seed):
        settings = SubsetSettings(total=21, labels=LabelScheme("class", 2), seed=seed)
        subset = sample_corpus(
            spark, str(tmp_path / directory), str(tmp_path / "subset"), settings
        )
        assert (subset.available, subset.written, subset.is_balanced) == (
            {1: 100, 2: 100},
            {1: 10, 2: 10},
            True,
        )
        return read_output_lines(tmp_path / "subset")

    sampled_lines = sample_lines("whole", 1)
    assert set(sampled_lines) < set(lines)
    assert sampled_lines == sample_lines("cut", 1) != sample_lines("cut", 2)
    assert "First response of decile 2:\nClass 2" in caplog.text


def test_multi_file_subset_is_read_in_order_without_scratch_tables(
    spark, spark_settings, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowprose.plans.subset._RECORDS_PER_FILE", 9)
    (tmp_path / "corpus.jsonl").write_text(
        "\n".join(chat_line("Class 1", user=f"family {n}") for n in range(120))
    )
    settings = SubsetSettings(total=100, labels=LabelScheme("class", 1))
    subset = sample_corpus(
        spark, str(tmp_path / "corpus.jsonl"), str(tmp_path / "part-7"), settings
    )
    spark_settings({"spark.sql.files.maxPartitionBytes": 700})
    tables_before = list_scratch_tables(spark)
    actual = sorted(subset.read().select("position", "record").collect())
    assert (actual, list_scratch_tables(spark)) == (
        list(enumerate(read_output_lines(tmp_path / "part-7"), 1)),
        tables_before,
    )


def test_subset_is_correct_when_input_splits_change_between_scans(
    spark, spark_settings, tmp_path
):
    lines = [chat_line("Class 1", user=f"family {n % 150}") for n in range(200)]
    (tmp_path / "corpus.jsonl").write_text("\n".join(lines))
    settings = SubsetSettings(total=200, labels=LabelScheme("class", 1))
    conf_before = spark.conf.getAll
    audit = audit_corpus(spark, str(tmp_path / "corpus.jsonl"), labels=settings.labels)
    assert spark.conf.getAll == conf_before
    spark_settings({"spark.sql.files.maxPartitionBytes": 3000})
    sample_audited_corpus(audit, str(tmp_path / "subset"), settings)
    assert sorted(read_output_lines(tmp_path / "subset")) == sorted(lines)


def test_large_validated_subset_is_identical_with_or_without_prior_audit(
    spark, tmp_path
):
    valid_lines = [
        chat_line(f"Class {1 + n % 2}", user=f"family {n}") for n in range(3000)
    ]
    pii_line = chat_line("Class 1", user="12345678")
    oversized_line = chat_line("Class 2", user="x" * 100)
    corpus = tmp_path / "corpus.jsonl"
    corpus.write_text("\n".join(valid_lines + [pii_line, oversized_line] * 500))
    settings = SubsetSettings(
        total=2400, labels=LabelScheme("class", 2), checks=Checks(token_limit=20)
    )

    sample_corpus(spark, str(corpus), str(tmp_path / "direct"), settings)
    audit = audit_corpus(
        spark, str(corpus), settings.checks, n_previews=0, labels=settings.labels
    )
    sample_audited_corpus(audit, str(tmp_path / "audited"), settings)
    sampled_lines = read_output_lines(tmp_path / "direct")
    assert sampled_lines == read_output_lines(tmp_path / "audited")
    assert len(set(sampled_lines) & set(valid_lines)) == len(sampled_lines) == 2400
