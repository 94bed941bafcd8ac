"""Document keys and bounded sampling of training texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, struct, xxhash64

from rowprose.operators.joins import lookup_join
from rowprose.operators.sample import sample_per_stratum
from rowprose.workspace import materialize, store


def document_key() -> Column:
    """Return a key that identifies and sorts documents even if ids repeat: `doc_id` (nulls last), then a text hash."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the key as `document` and all input columns in a `row` struct, avoiding clashes with operator columns."""
    return docs.select(document_key().alias("document"), struct("*").alias("row"))


def sample_texts(
    docs: DataFrame, max_per_label: int, labels: DataFrame | Column
) -> DataFrame:
    """Sample up to `max_per_label` distinct, non-empty texts per non-null label, returning `label` and `text`.

    `labels` is either a per-row label column or a DataFrame of `doc_id` and `label` that applies to every row with that
    id. Sampling is by text hash, so duplicate texts count once and only the sampled texts are shuffled.
    """
    columns = ("doc_id", "text", xxhash64("text").alias("text_hash"))
    non_empty_docs = docs.filter(col("text") != "")
    texts = non_empty_docs.select(*columns)
    if isinstance(labels, DataFrame):
        labelled = texts.join(labels.select("doc_id", "label").distinct(), "doc_id")
    else:
        labelled = non_empty_docs.select(*columns, labels.alias("label"))
    candidates = materialize(
        labelled.select("label", "text_hash").dropna().distinct(), "labelled-texts"
    )
    sampled_hashes = sample_per_stratum(
        candidates, ["label"], ["text_hash"], max_per_label
    )
    labels_by_hash = store(
        sampled_hashes.groupBy("text_hash").agg(collect_list("label").alias("labels")),
        "drawn-texts",
    )
    sampled_texts = lookup_join(
        texts, labels_by_hash, ["text_hash"], ["doc_id"], "inner"
    ).dropDuplicates(["text_hash"])
    return sampled_texts.select(explode("labels").alias("label"), "text")
