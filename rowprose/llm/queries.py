"""Queries that run the corpus operators with production settings on the full tables in a data directory.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic; binary (0 or 1) labels for a subset of the documents
embeddings  vec_id, embedding
pages       page_id, url
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, when

from rowprose.llm import (
    alignment,
    bpe,
    cross_entropy,
    exact_search,
    language,
    mixing,
    neighbours,
    passages,
    quality,
    simhash,
    toxicity,
    urls,
    vectors,
)
from rowprose.llm.merges import Vocabulary
from rowprose.llm.tokenizer_pair import TokenizerPair
from rowprose.sources.tables import read_table
from rowprose.workspace import materialize

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
QUERY_ID_STEP = 50
EXACT_QUERY_ID_STEP = 20
QUANTIZATION_STEPS = 64

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

# Keep the corpus's total token count, downsampling the largest source and language and upsampling the small ones.
MIXTURE = mixing.MixtureConfig(
    domains={
        "web": [f"src{i}" for i in range(0, 10)],
        "books": [f"src{i}" for i in range(10, 16)],
        "science": [f"src{i}" for i in range(16, 20)],
    },
    weights={
        "domain": {"web": 5, "books": 3, "science": 2},
        "lang": {"en": 9, "de": 4, "fr": 4, "es": 3},
        "source": {"src0": 4},
    },
    max_epochs=2,
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, base check result and outlier checks for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch in which it is selected."""
    return mixing.select_mixture(_read_documents(spark, data_dir), MIXTURE)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding self-matches, of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.find_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out(),
        "score",
        predicted,
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = bpe.encode(
        _read_documents(spark, data_dir),
        vocabulary(),
        ["n_tokens", "packed_ids", "decoded"],
    )
    digests = (
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to similarity to URLs that match a rule."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen paragraphs and passages removed, along with the removed spans."""
    return passages.find_duplicate_passages(_read_documents(spark, data_dir))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the documents labelled high quality, relative to the whole corpus."""
    high_quality_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy.score_cross_entropy(
        _read_documents(spark, data_dir), high_quality_labels
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid, flagging matches that are too distant as rejected.

    The centroids are trained without the held-out set.
    """
    docs = _read_documents(spark, data_dir)
    predictions_df = language.identify_languages(
        docs, language.train_languages(docs.filter(~_is_held_out()))
    )
    return predictions_df.select(
        "doc_id", _is_held_out(), col("nearest").alias("lang_pred"), "score", "rejected"
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner product matches for each quantized embedding whose id is divisible by 20."""
    quantized_df = vectors.quantize(
        read_table(spark, data_dir, "embeddings"), QUANTIZATION_STEPS
    )
    return exact_search.search(
        quantized_df,
        quantized_df.filter(col("vec_id") % EXACT_QUERY_ID_STEP == 0),
        k=20,
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and return the sizes, link frequency scores and a digest of the groups."""
    tokenizers = tokenizer_pair()
    aligned_df = alignment.align(
        _read_documents(spark, data_dir),
        tokenizers,
        [*alignment.SIZE_COLUMNS, *alignment.LINK_COLUMNS, "notation"],
    )
    digest = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    materialized_df = materialize(
        aligned_df.withColumn("groups_sha256", digest).drop("notation"), "alignments"
    )
    scored_df = alignment.score_links(
        materialized_df, alignment.count_links(materialized_df, tokenizers)
    )
    return scored_df.select(
        "doc_id", *alignment.SIZE_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity models on `docs` using the labels in `data_dir`, excluding the held-out labels."""
    return toxicity.train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return TokenizerPair.read(
        *(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
            for name in ALIGNED_FILES
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents whose labels are excluded from training and used for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
