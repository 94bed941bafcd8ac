"""Test cross-entropy scores against pure-Python reference bigram models."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowprose.llm.block_totals import BlockRouter
from rowprose.llm.cross_entropy import score_cross_entropy
from tests.helpers import frame, count_shuffled_rows
from tests.llm.corpus import documents, edge_case_documents, prose


def reference_losses(rows, target_ids):
    doc_words = [(row[1] or "").encode().lower().split() for row in rows]
    vocabulary = {
        word
        for word, n in Counter(word for words in doc_words for word in words).items()
        if n >= 2
    }
    doc_tokens = [
        [word if word in vocabulary else "unknown" for word in words] + ["end"]
        for words in doc_words
    ]
    doc_bigrams = [
        list(zip(["end", *tokens], tokens, strict=False)) for tokens in doc_tokens
    ]
    ngram_counts = [
        Counter(ngram for bigram in bigrams for ngram in ((), bigram[1:], bigram))
        for bigrams in doc_bigrams
    ]
    target, background = Counter(), Counter()
    for row, doc_counts in zip(rows, ngram_counts, strict=True):
        background.update(doc_counts)
        target.update(doc_counts if row[0] in target_ids else {})

    def compute_loss(bigrams, model, held_out):
        def scaled_count(*ngram):
            return (model[ngram] - held_out[ngram]) * target[()] / model[()]

        def bigram_prob(prev_word, word):
            unigram_prob = (scaled_count(word) + 0.5) / (
                scaled_count() + 0.5 * (len(vocabulary) + 2)
            )
            return (scaled_count(prev_word, word) + 500 * unigram_prob) / (
                scaled_count(prev_word) + 500
            )

        return -sum(math.log(bigram_prob(*bigram)) for bigram in bigrams) / len(bigrams)

    for row, bigrams, doc_counts in zip(rows, doc_bigrams, ngram_counts, strict=True):
        target_held_out = doc_counts if row[0] in target_ids else Counter()
        yield len(bigrams) - 1, compute_loss(
            bigrams, target, target_held_out
        ), compute_loss(bigrams, background, doc_counts)


def ids(spark, doc_ids):
    return frame(spark, zip(doc_ids), "doc_id bigint")


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_codes": 300, "max_fan_in": 4},
        {"max_codes": 0, "block_words": 11_000, "max_fan_in": 3},
    ],
)
def test_losses_match_leave_one_out_reference(spark, no_broadcasts, limits):
    rows = [
        (n, f"Ka lo {prose(n, 5 + n)} rare{n}") for n in range(60)
    ] + edge_case_documents(100)
    target_ids = [*range(20), 100, 105, 105, 777]
    actual = score_cross_entropy(
        documents(spark, rows), ids(spark, [*target_ids, None]), **limits
    ).collect()
    expected = [
        (row[0] or 0, *losses)
        for row, losses in zip(
            rows, reference_losses(rows, set(target_ids)), strict=True
        )
    ]
    assert sorted((row.doc_id or 0, *row[1:4]) for row in actual) == [
        pytest.approx(row) for row in sorted(expected)
    ]
    assert all(row.score == row.target_loss - row.background_loss for row in actual)


def measure_shuffle(spark, n_blocks):
    """Return the maximum first-level fan-in and the rows per shuffle when every block counts each of 500 keys once."""
    router = BlockRouter.among(n_blocks, ("n",), max_fan_in=4)
    keys = np.arange(500) * 2**54 - 2**62
    requests = pa.concat_tables(
        router.requests(block, keys, {"n": np.ones_like(keys)})
        for block in range(n_blocks)
    )
    responses_df = router.answers(
        spark.createDataFrame(requests, router.request_schema)
    )
    rows = [row.asDict() for row in responses_df.collect()]
    for block in range(n_blocks):
        block_responses = pa.Table.from_pylist(
            [row for row in rows if row["sender"] == block]
        )
        assert router.totals(keys, block_responses)["n"].tolist() == [n_blocks] * len(
            keys
        )
    return max(Counter(requests["receiver"].to_pylist()).values()), count_shuffled_rows(
        responses_df
    ) / (2 * router.n_levels - 1)


def test_rows_per_shuffle_scale_linearly_with_blocks_at_constant_fan_in(
    spark, spark_settings
):
    spark_settings({"spark.sql.adaptive.enabled": False})
    assert [measure_shuffle(spark, n_blocks) for n_blocks in (16, 64)] == [
        (4, 4 * 16),
        (4, 4 * 64),
    ]


def test_fan_in_stays_below_block_count_at_any_scale():
    routers = [
        BlockRouter.among(n_blocks, ("n",)) for n_blocks in (3, 36, 181, 10**4, 10**8)
    ]
    assert [(router.radix, router.n_levels) for router in routers] == [
        (2, 2),
        (6, 2),
        (14, 2),
        (100, 2),
        (100, 4),
    ]


def test_duplicate_documents_are_outliers_only_under_background_model(spark):
    rows = [(n, prose(n % 95, 200)) for n in range(100)]
    scored_rows = sorted(
        score_cross_entropy(documents(spark, rows), ids(spark, range(40, 90))).collect()
    )
    duplicate_rows = scored_rows[:5]
    unique_rows = scored_rows[5:40]
    assert max(row.score for row in unique_rows) < min(
        row.score for row in duplicate_rows
    )
    assert min(row.target_loss for row in unique_rows) < max(
        row.target_loss for row in duplicate_rows
    )


def test_unlabelled_in_domain_texts_score_lowest(spark):
    rows = [
        (n, prose(n, 200) if n < 40 else prose(n, 200, ("buy", "now", "$$", "|")))
        for n in range(100)
    ]
    scored_df = score_cross_entropy(documents(spark, rows), ids(spark, range(20)))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        max(scores[n] for n in range(40)) < 0 < min(scores[n] for n in range(40, 100))
    )


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark):
    scored_df = score_cross_entropy(
        documents(spark, [(1, "a a b"), (2, None)]), ids(spark, [])
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]
    assert score_cross_entropy(documents(spark, []), ids(spark, [1])).collect() == []
