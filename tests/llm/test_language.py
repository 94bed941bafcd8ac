"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from rowprose.llm.language import UNDETERMINED, identify_languages, train_languages
from tests.llm.corpus import documents, edge_case_documents, prose

# The second language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", ("ka", "lo", "mi", "ren", "tu", "zé", "vo", "shi", "an", "ep", "dor", "wu")),
    ("bb", ("pra", "sko", "vić", "ne", "lje", "go", "stva", "ič")),
    ("bb", ("пра", "ско", "вић", "не", "ље", "го", "ства", "ич")),
    ("cc", ("山", "川", "の", "は", "日本", "です", "人", "を")),
]


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (prose(n, 10 + 3 * n, syllables), lang, "web")
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in range(30)
    ]
    invalid_rows = [
        (900, prose(1, 50), None, "web"),
        (901, "12 34", "dd", "web"),
        (902, None, "ee", "web"),
    ]
    return train_languages(
        documents(
            spark, [(n, *sample) for n, sample in enumerate(samples)] + invalid_rows
        )
    )


def identify(spark, model, texts):
    return [
        row[1:]
        for row in sorted(
            identify_languages(documents(spark, enumerate(texts)), model).collect()
        )
    ]


def test_identifies_held_out_texts_regardless_of_script_or_case(spark, model):
    cases = [
        (prose(n, 80, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES
        for n in (98, 99)
    ]
    cases += [(text.upper(), lang) for text, lang in cases]
    predictions = identify(spark, model, [text for text, _ in cases])
    assert [language for *_, language in predictions] == [lang for _, lang in cases]
    assert all(0.8 < score <= 1 for _, score, *_ in predictions)
    assert set(model.languages) == {"aa", "bb", "cc"} and len(model.languages) > 3


def test_rejects_unknown_languages(spark, model):
    for nearest, score, rejected, language in identify(
        spark, model, [prose(1, 80, ("qh", "xy", "ak", "ffj")), "αβγ"]
    ):
        assert (nearest in model.languages, score < 0.3, rejected, language) == (
            True,
            True,
            True,
            UNDETERMINED,
        )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " 12 ½ 🏠 _\u0301"]
    assert (
        identify(spark, model, texts) == [(UNDETERMINED, 0.0, True, UNDETERMINED)] * 3
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = edge_case_documents(0)
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert (
        sorted(row.nearest for row in predictions)
        == ["aa"] * (len(rows) - 3) + [UNDETERMINED] * 3
    )


def test_training_preserves_labels_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "the house is there", "en", "web"),
        (1, "къщата е там", "bg", "web"),
        (None, "το σπίτι", "el", "web"),
    ]
    model = train_languages(documents(spark, rows))
    assert [
        nearest for nearest, *_ in identify(spark, model, [row[1] for row in rows])
    ] == ["en", "bg", "el"]


def test_cosine_similarities_match_reference_tf_idf(spark):
    def count_ngrams(text):
        return Counter(
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )

    def normalize(vector):
        return Counter(
            {
                ngram: weight / math.hypot(*vector.values())
                for ngram, weight in vector.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(train_rows)) / (1 + doc_freqs[ngram]))
            for ngram in count_ngrams(text)
        }
        return normalize(
            {
                ngram: (1 + math.log(n)) * idf[ngram]
                for ngram, n in count_ngrams(text).items()
            }
        )

    lang_syllables = {"aa": ("ka", "lo", "é"), "bb": ("ko", "la", "ć")}
    train_rows = [
        (prose(n, 5 + n, syllables), lang)
        for lang, syllables in lang_syllables.items()
        for n in range(6)
    ]
    doc_freqs = Counter(ngram for text, _ in train_rows for ngram in count_ngrams(text))
    centroids = {
        lang: normalize(
            sum((vectorize(t) for t, label in train_rows if label == lang), Counter())
        )
        for lang in lang_syllables
    }
    texts = [
        prose(n, 12, syllables)
        for n in (98, 99)
        for syllables in (*lang_syllables.values(), ("ka", "ko", "x"))
    ]
    expected = [
        max(
            (
                sum(
                    weight * centroids[lang][ngram] for ngram, weight in vector.items()
                ),
                lang,
            )
            for lang in centroids
        )
        for vector in map(vectorize, texts)
    ]
    model = train_languages(
        documents(spark, [(0, *row, "web") for row in train_rows]),
        centroids_per_language=1,
    )
    assert [row[:2] for row in identify(spark, model, texts)] == [
        (lang, pytest.approx(score, 1e-5)) for score, lang in expected
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    model = train_languages(
        documents(spark, [(1, "same", "zz", "web"), (2, "same", "yy", "web")])
    )
    assert identify(spark, model, ["same"]) == [("yy", pytest.approx(1), False, "yy")]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_languages(documents(spark, []))
    assert identify(spark, model, ["word"]) == [(UNDETERMINED, 0.0, True, UNDETERMINED)]
    assert identify(spark, model, []) == []
