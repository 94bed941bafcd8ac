"""Test the pipeline end to end on a corpus with injected defects. The only toxic term is a made-up word."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rowprose.llm import queries
from rowprose.workspace import OUTPUT_SETTING, materialize
from tests.helpers import assert_same_rows, frame, list_scratch_tables
from tests.llm.corpus import documents, edge_case_documents, prose
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_toxicity import make_text_with_phrases


def write_data_folder(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(n, 200), "xx", "web" if n < 80 else "rare") for n in range(90)]
    toxic = [
        (n, make_text_with_phrases(n, ["grubnik"]), "xx", "web")
        for n in range(100, 130)
    ]
    duplicate = (200, clean[0][1].replace(" ", "\t"))
    partial_duplicate = (201, f"Own words {prose(1, 60)} remain.")
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic[:25]]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*clean, *toxic, duplicate, partial_duplicate, *edge_case_documents(300)],
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, trimmed, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert_same_rows(
        non_toxic, [row for row in raw if row.doc_id not in range(100, 130)]
    )
    assert_same_rows(
        deduped, {row for row in non_toxic if row.doc_id not in (200, 301, 302)}
    )
    [changed] = set(trimmed) - set(deduped)
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        201,
        "Own words remain.",
        17,
    )
    assert len(trimmed) == len(deduped)
    assert set(mixed) <= set(trimmed)
    assert sorted(row.doc_id for row in mixed if row.source == "rare") == sorted(
        [*range(80, 90)] * 2
    )
    encode = build_tiktoken_encoding(queries.vocabulary().ranks).encode_ordinary
    expected = [
        (row.doc_id, *encode(row.text), hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed
    ]
    assert_same_rows(
        [(row.doc_id, *row.token_ids, row.decoded_sha256) for row in encoded], expected
    )


def test_handles_empty_corpus_and_cleans_up_intermediate_tables(spark, tmp_path):
    tables_before = list_scratch_tables(spark)
    tokens_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded_sha256"],
        [],
    )
    assert [table.name for table in list_scratch_tables(spark) - tables_before] == [
        Path(tokens_df.inputFiles()[0]).parent.name
    ]


def test_rerun_skips_completed_stages(spark, spark_settings, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        raise RuntimeError("the machine went away")

    def inject_failures(stage_numbers):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                (name, failing_stage if n in stage_numbers else stage)
                for n, (name, stage) in stages
            ],
        )

    stages = list(enumerate(corpus_pipeline.STAGES, 1))
    data_dir = write_data_folder(
        spark, tmp_path, [(n, prose(n, 20)) for n in range(5)], []
    )
    spark_settings({OUTPUT_SETTING: str(tmp_path / "kept")})
    tables_before = list_scratch_tables(spark)
    inject_failures({3})
    with pytest.raises(RuntimeError, match="went away"):
        corpus_pipeline.run(spark, data_dir)
    inject_failures({1, 2})
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    ) == [*range(5)]
    assert list_scratch_tables(spark) == tables_before
