"""Tests for the toxicity models on held-out texts. The insults are synthetic nonsense words."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from rowprose.llm import toxicity
from rowprose.llm.documents import sample_texts
from tests.helpers import assert_same_rows, frame, physical_plan
from tests.llm.corpus import documents, replace_random_words, edge_case_documents, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The last insult consists of two words that are harmless by themselves.
INSULTS = ("grubnik", "snørf", "wet sock")
HARMLESS = ("wet", "sock")
# The first occurs in one toxic text, the second in two, and so on.
RARE = ("blarg", "zoink", "frump")


def make_text_with_phrases(seed, phrases, n_words=120):
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for _ in range(max(n_words // 30, 1)):
        words.insert(
            rng.randrange(len(words)), f"{rng.choice(phrases)} {prose(rng.random(), 1)}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training():
    texts = [(make_text_with_phrases(n, INSULTS), 1) for n in range(80)] + [
        (make_text_with_phrases(n, HARMLESS), 0) for n in range(80, 300)
    ]
    texts += [
        (f"{prose(-n, 1)}q {word}", 1)
        for frequency, word in enumerate(RARE, 1)
        for n in range(frequency)
    ]
    return texts + [(replace_random_words(texts[0][0], 1, n), 1) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark, training):
    labels = [(n, label) for n, (_, label) in enumerate(training)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 0),
        (2, 7),
    ]
    docs = documents(
        spark, [*enumerate(text for text, _ in training), *edge_case_documents(9000)]
    )
    return toxicity.train_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_texts_of_any_length(spark, model):
    phrase_sets = [[insult] for insult in (*INSULTS, "«GRUBNIK»!")] + [HARMLESS] * 4
    cases = [
        (make_text_with_phrases(f"{n} {size}", phrases, size), n < 4)
        for n, phrases in enumerate(phrase_sets)
        for size in (9, 150, 6000)
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(text for text, _ in cases)), model
    )
    assert [row.score >= toxicity.THRESHOLD for row in sorted(scored_df.collect())] == [
        label for _, label in cases
    ]


def reference_shares(counts, class_totals, prior_share):
    """Estimate each n-gram's `[non-toxic, toxic]` shares from its class counts and its prior toxic share."""

    def mixture_components(ngram, rate):
        non_toxic, toxic = counts[ngram]
        low, high = (
            1 / (1 + odds_ratio * class_totals[0] / class_totals[1])
            for odds_ratio in (1e3, 1e-3)
        )
        for share, weight in (
            (low, rate),
            (prior_share(ngram), 1 - 2 * rate),
            (high, rate),
        ):
            yield share, math.log(weight) + toxic * math.log(
                share
            ) + non_toxic * math.log1p(-share)

    def marginal_log_likelihood(rate):
        return sum(
            np.logaddexp.reduce(
                [log_prob for _, log_prob in mixture_components(ngram, rate)]
            )
            for ngram in counts
        )

    def posterior_shares(ngram):
        component_shares, log_probs = np.array(
            list(mixture_components(ngram, best_rate))
        ).T
        toxic_share = np.average(
            component_shares, weights=np.exp(log_probs - log_probs.max())
        )
        return np.array([1 - toxic_share, toxic_share])

    best_rate = max(
        (10 ** (-step / 2) for step in range(2, 11)), key=marginal_log_likelihood
    )
    return {ngram: posterior_shares(ngram) for ngram in counts}


def reference_kneser_ney(training):
    """Fit Kneser-Ney bigram models and return a function for the per-class P(word | context), plus the vocabulary."""
    bigrams = defaultdict(lambda: np.zeros(2))
    unigrams = defaultdict(lambda: np.zeros(2))
    padded = [(["", "", *text.split()], label) for text, label in training]
    for label, _, *bigram in {
        (label, *tokens[n : n + 3])
        for tokens, label in padded
        for n in range(len(tokens) - 2)
    }:
        bigrams[tuple(bigram)][label] += 1
    for (_, word), counts in bigrams.items():
        unigrams[word,] += counts / counts.sum()
    class_totals = sum(unigrams.values())
    unigram_shares = reference_shares(
        unigrams, class_totals, lambda _: class_totals[1] / class_totals.sum()
    )
    shares = unigram_shares | reference_shares(
        bigrams, class_totals, lambda bigram: unigram_shares[bigram[1:]][1]
    )
    totals, backoff_mass, discounted = (
        defaultdict(lambda: np.zeros(2)) for _ in range(3)
    )
    for ngram, counts in (unigrams | bigrams).items():
        discount = 0.75 if len(ngram) == 1 else 1
        totals[ngram[:-1]] += counts.sum() * shares[ngram]
        backoff_mass[ngram[:-1]] += discount * shares[ngram]
        discounted[ngram] = (counts.sum() - discount) * shares[ngram]

    def probability(*ngram):
        lower_order = (
            probability(*ngram[1:]) if len(ngram) > 1 else 1 / (len(unigrams) + 1)
        )
        return (
            (discounted[ngram] + backoff_mass[ngram[:-1]] * lower_order)
            / totals[ngram[:-1]]
            if ngram[:-1] in totals
            else lower_order
        )

    return probability, [word for (word,) in unigrams]


def test_likelihoods_match_normalized_reference_models(spark, model, training):
    probability, vocabulary = reference_kneser_ney(training)
    for context in ("", "ka", "wet", "grubnik", "neverseen"):
        assert sum(
            probability(context, word) for word in [*vocabulary, "unknown"]
        ) == pytest.approx([1, 1])
    texts = [
        training[0][0],
        training[99][0],
        "neverseen snørf",
        *(make_text_with_phrases(n, INSULTS + HARMLESS) for n in (-1, -2)),
    ]
    scored_rows = sorted(
        toxicity.score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    expected = [
        np.log([probability(*bigram) for bigram in pairwise(["", *text.split()])]).mean(
            axis=0
        )
        for text in texts
    ]
    assert [row[1:3] for row in scored_rows] == [
        pytest.approx(tuple(log_probs)) for log_probs in expected
    ]


def test_score_increases_with_training_frequency_of_rare_toxic_word(spark, model):
    texts = [f"ka {word} lo" for word in ("neverseen", *RARE)]
    scores = [
        row.score
        for row in sorted(
            toxicity.score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert scores == sorted(set(scores))


def test_scores_match_when_model_is_too_large_to_broadcast(spark, model, no_broadcasts):
    rows = [
        (n, make_text_with_phrases(min(n, 150), INSULTS if n % 2 else HARMLESS))
        for n in range(100, 400)
    ]
    docs = documents(spark, [*rows, *edge_case_documents(0)])
    joined_df = toxicity.score_toxicity(docs, model, max_entries=0)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(
        joined_df.collect(), toxicity.score_toxicity(docs, model).collect()
    )


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs = documents(spark, [*edge_case_documents(0), (99, "you grubnik")])
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == docs.count()
    assert [row.score for row in scores if row.doc_id in (0, 1, 2)] == [0.5] * 3
    assert_same_rows(
        toxicity.drop_toxic(docs, model).collect(),
        docs.filter("doc_id IS DISTINCT FROM 99").collect(),
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([(1, 1), (2, 1)], 1 / 2), ([(1, 0)], 1 / 3)]
)
def test_single_class_model_predicts_base_rate(spark, labels, score):
    docs = documents(spark, [(1, "a b c"), (2, "grubnik")])
    model = toxicity.train_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in toxicity.score_toxicity(docs, model).collect()] == [
        pytest.approx(score)
    ] * 2
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(n, "copy" if n < 50 else f"text {n}") for n in range(100)]
    labels_df = frame(
        spark, [(n, int(n < 52)) for n in range(100)], "doc_id bigint, label int"
    )
    sample = sorted(sample_texts(documents(spark, rows), 10, labels_df).collect())
    assert [label for label, _ in sample[:10]] == [0] * 10
    assert sample[10:] == [(1, "copy"), (1, "text 50"), (1, "text 51")]
