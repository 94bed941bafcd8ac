"""Pipeline that converts raw documents to training tokens: toxicity filtering, deduplication, mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the table
directory. All stages except the last preserve their input columns, including any extra ones. Every stage processes
text of any length without truncation and accepts an empty DataFrame.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from rowprose.llm import bpe, mixing, passages, queries, simhash, toxicity
from rowprose.plans.stages import run_stages
from rowprose.session import get_session
from rowprose.sources.tables import read_table, table_path
from rowprose.workspace import OUTPUT_SETTING, output_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents it scores as toxic.

    Rows with null or empty text are kept. Duplicate rows count once in training and are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest ID in each group.

    Exact duplicates are reduced to one row. All texts that are null or contain no words form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and recompute `n_chars` if present.

    A document is dropped only if all its words are removed. Null and empty texts are unchanged. Rows with the same ID
    and text are treated as one document and get the same result.
    """
    cleaned = passages.remove_duplicate_passages(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target weights. Upsampling produces duplicate rows.

    A null language or source is treated as a distinct value, and null or empty text has zero tokens. Duplicate rows
    are counted individually but are kept or dropped together.
    """
    return mixing.mix_documents(docs, queries.MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE, returning `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text.

    Null or empty text produces no token IDs. Duplicate rows are all encoded.
    """
    encoded = bpe.encode(
        docs, queries.vocabulary(), ["n_tokens", "token_ids", "decoded"]
    )
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, which may be empty.

    Intermediate results are checkpointed to the shared directory, so losing an executor recomputes only part of one
    stage. Only the checkpoint backing the returned DataFrame is retained. If `spark.rowprose.outputDir` is set,
    checkpoints are kept there instead, and a rerun with unchanged documents and labels resumes after the last
    completed stage.
    """
    *upstream_stages, (_, final_stage) = [
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES
    ]
    inputs = (table_path(sf_dir, name) for name in ("documents", "labels"))
    checkpoint_dir = (
        output_path(spark, "corpus-pipeline", *inputs)
        if spark.conf.get(OUTPUT_SETTING, None)
        else None
    )
    return final_stage(
        run_stages(
            read_table(spark, sf_dir, "documents", spread_by="doc_id"),
            upstream_stages,
            checkpoint_dir,
        )
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
