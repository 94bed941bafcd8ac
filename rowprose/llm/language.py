"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of its character n-grams (n = 1 to 3), hashed into a fixed
number of features. Each language's training texts are clustered with spherical k-means, so that different registers
and scripts get their own centroids instead of being averaged together. A text is assigned the language of the centroid
with the highest cosine similarity, unless its distance exceeds that of nearly all of that language's training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, explode, when, xxhash64

from rowprose.llm.arrays import run_start_mask
from rowprose.llm.documents import sample_texts
from rowprose.llm.tasks import fields, flatten_lists, map_texts
from rowprose.llm.text import LETTER, case_folding, character_classes, code_points
from rowprose.workspace import materialize

UNDETERMINED = "und"
MAX_DOCUMENTS = 2000

_FEATURE_BITS = 16
_N_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_SIZE = 3
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 10

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """`centroids` has one unit-norm column per centroid; `languages` and `max_distances` have one entry per column."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    max_distances: np.ndarray


def train_languages(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    centroids_per_language: int = 4,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit centroids on each row's text and `lang` label, regardless of its id. Rows missing either are ignored.

    Uses at most `max_documents` distinct texts per language, without truncation. Each language's rejection threshold
    is the `coverage` quantile of its training distances. A model holds at most 1,024 centroids of 256 KiB each; if the
    languages would need more, `ValueError` is raised before any centroid is computed.
    """
    sample = sample_texts(docs, max_documents, col("lang").cast("string"))
    ngrams = map_texts(_count_ngrams, "features array<int>, counts array<int>")
    featurized = sample.select(
        "label", xxhash64("text").alias("draw"), fields(ngrams)
    ).filter("size(features) > 0")
    texts = materialize(featurized, "language-sample")
    n_texts, n_languages = texts.agg(count("*"), count_distinct("label")).first()
    if n_languages * centroids_per_language > _MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages need over {_MAX_CENTROIDS} centroids; lower centroids_per_language"
        )
    idf = _compute_idf(texts, n_texts)

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        pairs = zip(
            group["features"].to_numpy(), group["counts"].to_numpy(), strict=True
        )
        vectors = [
            (features, _compute_normalized_tfidf(features, counts, idf))
            for features, counts in pairs
        ]
        centroids, distances = _fit_spherical_kmeans(vectors, centroids_per_language)
        metadata = {
            "label": group["label"][0].as_py(),
            "max_distance": float(np.quantile(distances, coverage)),
        }
        return pa.Table.from_pylist(
            [{**metadata, "centroid": centroid} for centroid in centroids.T.copy()]
        )

    schema = "label string, max_distance double, centroid array<float>"
    fitted = (
        texts.groupBy("label")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("label")
    )
    centroids = np.ascontiguousarray(
        flatten_lists(fitted["centroid"])[0].reshape(-1, _N_FEATURES).T
    )
    return LanguageModel(
        idf,
        centroids,
        tuple(fitted["label"].to_pylist()),
        fitted["max_distance"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `nearest` language, cosine similarity `score`, `rejected` flag and `language`.

    `language` equals `nearest`, or `und` if the match is rejected as too distant. Both are `und`, with score 0, if the
    text is null or has no letters, or if the model is empty. Ties go to the language that sorts first. Predictions
    depend only on the text, which is never truncated, so duplicate rows get the same result and extra columns are
    ignored. Empty input returns no rows.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        lambda text: _predict_language(text, model_bc.value),
        "nearest string, score double, rejected boolean",
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return docs.select("doc_id", fields(prediction)).withColumn("language", language)


def _count_ngrams(text: bytes) -> _SparseVector:
    """Return a text's hashed n-gram features and their counts. Separators between words collapse to one space."""
    codes = code_points(b" %b " % text)
    if LETTER not in character_classes().take(codes):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    casefolded = case_folding(keep_numbers=False).take(codes)
    chars = casefolded[(casefolded != ord(" ")) | run_start_mask(casefolded)]
    hashes = [chars * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_SIZE):
        hashes.append((hashes[-1][:-1] + chars[offset:]) * _HASH_MULTIPLIER)
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), counts.astype(np.int32)


def _compute_idf(texts: DataFrame, n_texts: int) -> np.ndarray:
    feature_counts = (
        texts.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(_N_FEATURES)
    doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)


def _compute_normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.linalg.norm(weights)


def _fit_spherical_kmeans(
    vectors: list[_SparseVector], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` unit-norm centroids and each vector's leave-one-out cosine distance to the nearest one."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        _, cluster_ids = np.unique(assignments, return_inverse=True)
        sums = np.zeros((_N_FEATURES, cluster_ids.max() + 1))
        for (features, weights), cluster_id in zip(vectors, cluster_ids, strict=True):
            sums[features, cluster_id] += weights
        norms = np.linalg.norm(sums, axis=0)
        dot_products = np.array(
            [weights @ sums[features] for features, weights in vectors]
        )
        assignments = (dot_products / norms).argmax(axis=1)
        if np.array_equal(assignments, cluster_ids):
            break
    is_member = cluster_ids[:, None] == np.arange(len(norms))
    leave_one_out_norms = np.sqrt(
        np.maximum(norms**2 - is_member * (2 * dot_products - 1), 1)
    )
    return (sums / norms).astype(np.float32), 1 - (
        (dot_products - is_member) / leave_one_out_norms
    ).max(axis=1)


def _predict_language(text: bytes, model: LanguageModel) -> tuple[str, float, bool]:
    features, counts = _count_ngrams(text)
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0, True
    similarities = _compute_normalized_tfidf(
        features, counts, model.idf
    ) @ model.centroids.take(features, axis=0)
    best_idx = similarities.argmax()
    score = min(float(similarities[best_idx]), 1.0)
    return (
        model.languages[best_idx],
        score,
        bool(1 - score > model.max_distances[best_idx]),
    )
