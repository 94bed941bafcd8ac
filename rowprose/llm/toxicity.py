"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

Each class has an interpolated model over the full vocabulary (Chen and Goodman, 1998): discounted bigram counts that
back off to unigram continuation counts. A bigram is counted once per distinct preceding word, so thousands of
near-duplicates of a text do not inflate its counts. Words are lowercased runs of letters, marks and digits.

Two sparse models trained independently differ on nearly every word due to sampling noise, which masks the few
discriminative n-grams. Instead, both start from the *pooled* counts of the two classes, and each class gets a *share*
of every count. Shares are smoothed: an n-gram's expected share is that of its lower-order n-gram, and a unigram's is
the overall share, unless it is one of the few that are strongly *biased* toward one class. The probability of bias
is inferred from the n-gram's own counts, so rare n-grams affect the models less than frequent ones. The fraction of
biased n-grams is fitted to the training counts by maximum likelihood. With no biased n-grams, both models reduce to
the pooled model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log,
    log1p,
    size,
    struct,
    xxhash64,
)

from rowprose.llm.arrays import KeyTable
from rowprose.llm.documents import sample_texts
from rowprose.llm.tasks import fields, map_slices, map_texts, encode_utf8
from rowprose.llm.text import case_folding, code_points, odd_factors, word_hashes
from rowprose.operators.joins import lookup_join
from rowprose.workspace import SizedTable, materialize, scratch_scope, store

THRESHOLD = 0.7
MAX_DOCUMENTS = 5000
MAX_ENTRIES = 2_000_000

_CLASSES = ("ordinary", "toxic")
_NGRAM_POSITIONS = ("earlier", "context", "word")
_START, _ANY = 0, 1
_WORD_DISCOUNT = 0.75
# A bigram seen only once passes all of its probability mass to the unigram model, so it needs no entry.
_BIGRAM_DISCOUNT = 1
# Factor by which the class odds of a biased n-gram differ from the overall odds.
_CLASS_BIAS_FACTOR = 1000
_CLASS_BIAS_PRIORS = [10 ** (-step / 2) for step in range(2, 11)]
_REFERENCE_WORD_COUNT = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram language models for the ordinary and toxic classes.

    Attributes:
        entries: Materialized table keyed by hashed `context` and `word`, with `ordinary` and `toxic` probabilities.
            Each row holds the discounted probability of a bigram or unigram, or the total over a context's bigrams.
        unseen: Per-class probability that unigram discounting redistributes to each word. All out-of-vocabulary
            words are treated as a single word.
        leaning_rates: Fitted fractions of unigrams and of bigrams that are biased toward each class.
        prior_log_odds: Prior log odds that a text is toxic.
    """

    entries: SizedTable
    unseen: tuple[float, ...]
    leaning_rates: tuple[float, float]
    prior_log_odds: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Train both models on the documents labeled 0 or 1 in `labels`, a table of `doc_id` and `toxic`.

    Uses at most `max_documents` distinct texts per class, without truncation. Training never collects the model to the
    driver, so it can be any size. Other labels, including null, are ignored. If either class has no words, the two
    models are identical and every score equals the base rate. The base rate is capped at 0.5 so that no text is
    classified as toxic without evidence.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    n_ordinary, n_toxic = valid_labels.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    with scratch_scope(docs.sparkSession) as outer_scope:
        bigrams = materialize(
            _count_bigrams(sample_texts(docs, max_documents, valid_labels)),
            "toxicity-pairs",
        )
        word_counts, overall_share = _count_words(bigrams)
        smoothed_words, word_bias_rate = _with_smoothed_shares(
            word_counts.withColumn("expected", lit(overall_share or 0.5)), overall_share
        )
        words = store(smoothed_words, "toxicity-words")
        expected_shares = replace(
            words, frame=words.frame.selectExpr("word", "share AS expected")
        )
        bigrams = materialize(
            lookup_join(bigrams, expected_shares, ["word"], ["context"], "inner"),
            "toxicity-expectations",
        )
        bigrams, bigram_bias_rate = _with_smoothed_shares(bigrams, overall_share)
        word_entries, unseen_probs = _build_word_entries(words)
        entries = outer_scope.store(
            word_entries.unionByName(_build_bigram_entries(bigrams)), "toxicity-model"
        )
    return ToxicityModel(
        entries,
        unseen_probs,
        (word_bias_rate, bigram_bias_rate),
        min(math.log((n_toxic + 1) / (n_ordinary + 1)), 0.0),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_entries: int = MAX_ENTRIES
) -> DataFrame:
    """Return each row's `doc_id`, per-word `ordinary_log_likelihood` and `toxic_log_likelihood`, and `score` in [0, 1].

    The score is length-normalized: it is the probability that a 200-word text with the same per-word log-likelihood
    ratio is toxic. Texts are never truncated. Null texts and texts without words get null likelihoods and the base rate
    as their score. Scores depend only on the text, so duplicates score the same and extra columns are ignored. Empty
    input produces empty output.

    Models with at most `max_entries` entries are broadcast. Larger models are joined to the texts' n-grams, which
    produces the same scores.
    """
    return _with_scores(docs.select("doc_id", "text"), model, max_entries).drop("text")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    max_entries: int = MAX_ENTRIES,
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, preserving the input columns."""
    scored = _with_scores(
        docs.select("doc_id", "text", struct("*").alias("row")), model, max_entries
    )
    return scored.filter(col("score") < threshold).select("row.*")


def hash_words(text: bytes) -> np.ndarray:
    """Case-fold and tokenize a text, returning the word hashes used by the models."""
    case_folded = case_folding(keep_numbers=True).take(code_points(text))
    return word_hashes(case_folded.tobytes().decode("utf-32-le").encode()).view(
        np.int64
    )


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Count the distinct words that precede each (`context`, `word`) bigram, per class."""
    padded_words = map_texts(
        lambda text: np.append(
            [_START] * (len(_NGRAM_POSITIONS) - 1), hash_words(text)
        ),
        "array<bigint>",
    )
    texts = sample.select("label", padded_words.alias("words"))
    n_words = size("words") - (len(_NGRAM_POSITIONS) - 1)
    shifted = (
        F.slice("words", start, n_words).alias(name)
        for start, name in enumerate(_NGRAM_POSITIONS, 1)
    )
    counts = (
        count_if(col("label") == label).alias(name)
        for label, name in enumerate(_CLASSES)
    )
    return (
        texts.select("label", inline(arrays_zip(*shifted)))
        .distinct()
        .groupBy("context", "word")
        .agg(*counts)
    )


def _count_words(bigrams: DataFrame) -> tuple[DataFrame, float | None]:
    """Return the unigram continuation counts and the overall toxic share, which is None if either class is empty.

    Each distinct bigram adds one to its word's count, split between the classes in proportion to its own counts.
    """
    fractional_counts = (
        F.sum(expr(f"{name} / (ordinary + toxic)")).alias(name) for name in _CLASSES
    )
    words = materialize(
        bigrams.groupBy("word").agg(*fractional_counts), "toxicity-counts"
    )
    ordinary, toxic = words.agg(*map(F.sum, _CLASSES)).first()
    return words, toxic / (ordinary + toxic) if ordinary and toxic else None


def _with_smoothed_shares(
    ngrams: DataFrame, overall_share: float | None
) -> tuple[DataFrame, float]:
    """Replace the per-class counts and `expected` toxic share with the pooled count `n` and its smoothed `share`.

    Uses a three-component mixture: an n-gram is biased toward ordinary, follows its expected share, or is biased toward
    toxic. `share` is the posterior mean given the n-gram's counts. Also returns the maximum-likelihood bias rate.
    """
    pooled = ngrams.withColumn("n", col("ordinary") + col("toxic"))
    if overall_share is None:
        return pooled.withColumnRenamed("expected", "share").drop(*_CLASSES), 0.0
    low, high = (
        lit(factor * overall_share / (factor * overall_share + 1 - overall_share))
        for factor in (1 / _CLASS_BIAS_FACTOR, _CLASS_BIAS_FACTOR)
    )
    shares = {"low": low, "level": col("expected"), "high": high}
    log_likelihoods = {
        component: col("toxic") * log(share) + col("ordinary") * log1p(-share)
        for component, share in shares.items()
    }
    likelihoods = pooled.withColumns(log_likelihoods).withColumns(
        {component: exp(col(component) - greatest(*shares)) for component in shares}
    )

    def weight_likelihoods(rate: float) -> dict[str, Column]:
        return {
            component: col(component) * (1 - 2 * rate if component == "level" else rate)
            for component in shares
        }

    rate_log_likelihoods = likelihoods.agg(
        *(
            F.sum(log(sum(weight_likelihoods(rate).values())))
            for rate in _CLASS_BIAS_PRIORS
        )
    ).first()
    posterior = weight_likelihoods(
        best_rate := _CLASS_BIAS_PRIORS[np.argmax(rate_log_likelihoods)]
    )
    share = sum(posterior[component] * shares[component] for component in shares) / sum(
        posterior.values()
    )
    return (
        likelihoods.withColumn("share", share).drop(*shares, *_CLASSES, "expected"),
        best_rate,
    )


def _class_shares() -> dict[str, Column]:
    return {"ordinary": 1 - col("share"), "toxic": col("share")}


def _mass_aggregates(discount: float) -> list[Column]:
    """Build aggregates that sum each class's counts before (`total_*`) and after (`kept_*`) discounting."""
    counts = {"total": col("n"), "kept": col("n") - discount}
    shares = _class_shares().items()
    return [
        F.sum(n * share).alias(f"{prefix}_{name}")
        for prefix, n in counts.items()
        for name, share in shares
    ]


def _build_word_entries(words: SizedTable) -> tuple[DataFrame, tuple[float, ...]]:
    masses = words.frame.agg(*_mass_aggregates(_WORD_DISCOUNT)).first()
    totals = {name: masses[f"total_{name}"] or 1.0 for name in _CLASSES}
    discounted_probs = {
        name: (col("n") - _WORD_DISCOUNT) * share / totals[name]
        for name, share in _class_shares().items()
    }
    unseen_probs = tuple(
        (1 - (masses[f"kept_{name}"] or 0.0) / totals[name]) / (words.n_rows + 1)
        for name in _CLASSES
    )
    return (
        words.frame.withColumns({"context": lit(_ANY), **discounted_probs}).select(
            "context", "word", *_CLASSES
        ),
        unseen_probs,
    )


def _build_bigram_entries(bigrams: DataFrame) -> DataFrame:
    contexts = store(
        bigrams.groupBy("context")
        .agg(*_mass_aggregates(_BIGRAM_DISCOUNT))
        .filter("kept_toxic > 0"),
        "contexts",
    )
    repeated_bigrams = lookup_join(
        bigrams.filter(col("n") > _BIGRAM_DISCOUNT),
        contexts,
        ["context"],
        ["word"],
        "inner",
    )
    discounted_counts = {
        name: (col("n") - _BIGRAM_DISCOUNT) * share
        for name, share in _class_shares().items()
    }
    bigram_probs = (
        (discounted_counts[name] / col(f"total_{name}")).alias(name)
        for name in _CLASSES
    )
    context_entries = contexts.frame.selectExpr(
        "context", str(_ANY), *(f"kept_{name} / total_{name}" for name in _CLASSES)
    )
    return repeated_bigrams.select("context", "word", *bigram_probs).union(
        context_entries
    )


def _with_scores(df: DataFrame, model: ToxicityModel, max_entries: int) -> DataFrame:
    """Add both log-likelihood columns and `score` to a DataFrame with `doc_id` and `text`."""
    columns = df.columns
    unseen_probs = np.array(model.unseen)
    return_schema = ", ".join(f"{name}_log_likelihood double" for name in _CLASSES)
    if model.entries.n_rows <= max_entries:
        broadcast_entries = df.sparkSession.sparkContext.broadcast(
            _build_key_table(*model.entries.frame.toArrow().columns)
        )
        likelihoods = map_slices(
            lambda texts: _compute_log_likelihoods(
                texts, broadcast_entries.value, unseen_probs
            ),
            return_schema,
            encode_utf8("text"),
        )
    else:

        def score_joined_batch(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return _compute_log_likelihoods(
                texts, _build_key_table(*entries.flatten().flatten()), unseen_probs
            )

        df = _with_entries(df, model)
        likelihoods = map_slices(
            score_joined_batch, return_schema, encode_utf8("text"), "entries"
        )
    log_ratio = coalesce(
        col("toxic_log_likelihood") - col("ordinary_log_likelihood"), lit(0.0)
    )
    score = 1 / (1 + exp(-model.prior_log_odds - _REFERENCE_WORD_COUNT * log_ratio))
    return df.select(*columns, fields(likelihoods)).withColumn("score", score)


def _with_entries(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add an `entries` column with the model entries needed to score each text, at most three per word."""

    def get_distinct_ngrams(text: bytes) -> tuple[np.ndarray, ...]:
        return tuple(
            np.unique(np.hstack(_build_ngrams(hash_words(text))), axis=1).copy()
        )

    hashed = df.withColumn("text_hash", xxhash64("text"))
    ngram_arrays = hashed.select(
        "text_hash",
        fields(
            map_texts(get_distinct_ngrams, "context array<bigint>, word array<bigint>")
        ),
    )
    lookup_keys = materialize(
        ngram_arrays.select(
            "text_hash", inline(arrays_zip("context", "word"))
        ).distinct(),
        "wanted",
    )
    matches_by_text = lookup_join(
        lookup_keys, model.entries, ["context", "word"], ["text_hash"], "inner"
    ).groupBy("text_hash")
    entries = matches_by_text.agg(
        collect_list(struct("context", "word", *_CLASSES)).alias("entries")
    )
    return lookup_join(
        hashed, store(entries, "wanted-entries"), ["text_hash"], ["doc_id"]
    )


def _build_ngrams(words: np.ndarray) -> np.ndarray:
    """Build each word's unigram, context and bigram lookup keys, indexed as `[key type, context or word, position]`."""
    contexts = np.append(_START, words)[:-1]
    wildcards = np.full_like(words, _ANY)
    return np.array([(wildcards, words), (contexts, wildcards), (contexts, words)])


def _hash_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    context_factor, word_factor = odd_factors(2).view(np.int64)
    return contexts * context_factor + words * word_factor


def _build_key_table(
    contexts: pa.Array, words: pa.Array, *probabilities: pa.Array
) -> KeyTable:
    keys, first_indices = np.unique(
        _hash_keys(contexts.to_numpy(), words.to_numpy()), return_index=True
    )
    return KeyTable.of(
        keys,
        np.column_stack([column.to_numpy()[first_indices] for column in probabilities]),
        0.0,
    )


def _compute_log_likelihoods(
    texts: pa.Array, entries: KeyTable, unseen_probs: np.ndarray
) -> pa.Array:
    ngrams = [
        _build_ngrams(hash_words(text)) for text in texts.to_numpy(zero_copy_only=False)
    ]
    word_probs, context_masses, bigram_probs = (
        entries[_hash_keys(*keys)] for keys in np.concatenate(ngrams, axis=2)
    )
    log_probs = np.log(
        bigram_probs + (1 - context_masses) * (word_probs + unseen_probs)
    )
    n_words = np.array([text_ngrams.shape[2] for text_ngrams in ngrams])
    totals = (
        np.bincount(np.arange(len(texts)).repeat(n_words), column, len(texts))
        for column in log_probs.T
    )
    means = [
        pa.array(total / np.maximum(n_words, 1), mask=n_words == 0) for total in totals
    ]
    return pa.StructArray.from_arrays(
        means, [f"{name}_log_likelihood" for name in _CLASSES]
    )
