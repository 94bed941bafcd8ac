"""Test exact k-NN search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rowprose.llm.exact_search import search
from rowprose.llm.segment_scan import (
    INNER_PRODUCT,
    SQUARED_DISTANCE,
    VectorBlock,
    TopKScanner,
    segment_statistics,
    compute_tightening_shift,
)
from rowprose.llm.vectors import quantize
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows, element_type="bigint"):
    return with_clashing_columns(
        frame(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def brute_force_knn(rows, is_query, k, measure=INNER_PRODUCT):
    def compute_cost(query, candidate):
        pairs = zip(query, candidate, strict=True)
        return sum(
            (x - y) ** 2 if measure == SQUARED_DISTANCE else -x * y for x, y in pairs
        )

    for index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:index] + rows[index + 1 :]
            costs = sorted(
                (compute_cost(query, candidate), vec_id)
                for vec_id, candidate in candidates
                if len(candidate) == len(query)
            )
            for rank, (cost, vec_id) in enumerate(costs[:k], 1):
                yield query_id, rank, vec_id, (
                    cost if measure == SQUARED_DISTANCE else -cost
                )


def make_random_walks(n_vectors, dim):
    return np.random.default_rng(1).standard_normal((n_vectors, dim)).cumsum(axis=1)


@pytest.mark.parametrize("length", [1, 2, 7, 64, 100])
def test_distance_lower_bounds_hold_and_tighten_from_coarse_to_fine(length):
    vectors = make_random_walks(200, length)
    bounds = [
        ((level[:100] - level[100:]) ** 2).sum(axis=1)
        for level in (*segment_statistics(vectors), vectors)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()


@pytest.mark.parametrize("measure", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_prunes_most_pairs_without_losing_matches(measure):
    vectors = make_random_walks(6000, 128)
    scanner = TopKScanner(5, measure)
    block = VectorBlock.of(np.arange(6000), vectors)
    _, top_k_indices, _ = scanner.best(block[:50], np.full(50, -np.inf), block)
    scores = (
        vectors[:50] @ vectors.T - (measure == SQUARED_DISTANCE) * block.squares / 2
    )
    assert top_k_indices.tolist() == np.argsort(-scores)[:, :5].ravel().tolist()
    assert scanner.n_scored < 0.02 * 50 * 6000


@pytest.mark.parametrize("measure", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_shift_improves_pruning_on_iid_components_without_changing_results(measure):
    vectors = np.floor(8 * np.random.default_rng(3).standard_normal((6000, 64))).astype(
        np.int8
    )
    results, scored_fractions = [], []
    for shift in (0.0, compute_tightening_shift(vectors)):
        scanner = TopKScanner(20, measure)
        block = VectorBlock.of(np.arange(6000), vectors, shift)
        results.append(
            np.array(scanner.best(block[:50], np.full(50, -(2**63)), block)).tolist()
        )
        scored_fractions.append(scanner.n_scored / (50 * 6000))
    assert results[0] == results[1]
    assert scored_fractions[1] < 0.04 and scored_fractions[0] > 0.2


@pytest.mark.parametrize("measure", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_shifted_bounds_preserve_ties_across_dimensions_and_scales(measure):
    rng = np.random.default_rng(4)
    for _ in range(300):
        n_vectors = rng.integers(1, 80)
        dim = rng.integers(0, 12)
        k = rng.integers(1, 6)
        vectors = rng.integers(-2, 3, (n_vectors, dim)) * rng.choice(
            [1, 1, 1, 10**7], (n_vectors, 1)
        )
        block = VectorBlock.of(
            np.arange(n_vectors), vectors, compute_tightening_shift(vectors)
        )
        _, top_k_indices, _ = TopKScanner(k, measure).best(
            block, np.full(n_vectors, -(2**63)), block
        )
        scores = 2 * vectors @ vectors.T - (measure == SQUARED_DISTANCE) * (
            vectors**2
        ).sum(axis=1)
        assert (
            top_k_indices.tolist()
            == np.argsort(-scores, kind="stable")[:, :k].ravel().tolist()
        )


@pytest.mark.parametrize("measure", [INNER_PRODUCT, SQUARED_DISTANCE])
def test_three_round_search_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, no_broadcasts, measure
):
    vectors = np.random.default_rng(2).integers(-3, 4, (900, 9))
    vectors[::3] = 3
    rows = list(enumerate(vectors.tolist(), -40))
    df = embeddings(spark, rows)
    result_df = search(
        df, df.filter("vec_id % 20 = 0"), k=7, measure=measure, block_values=300
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_knn(rows, lambda vec_id: vec_id % 20 == 0, 7, measure),
    )


def test_search_includes_duplicate_rows_duplicate_ids_and_mixed_dimensions(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [5, -1]),
        (2, [0, 0]),
        (3, [-200, 70_000]),
        (4, []),
        (5, []),
        (6, [9]),
    ]
    rows += [
        (7, [2**30 + 1, 2**30 - 1, 1]),
        (8, [2**30 + 3, 2**30, 1]),
        (9, [2**30 + 3, 2**30, 2]),
    ]
    df = embeddings(spark, [*rows, (None, [1, 2]), (10, None), (11, [1, None])])
    result_df = search(df, df, k=3, block_values=8)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), brute_force_knn(rows, lambda _: True, 3))


def test_external_float_query_skips_self_exclusion_and_returns_double_scores(spark):
    df = embeddings(spark, [(1, [1, 0]), (2, [0, 1]), (3, [-1, 0])], "int")
    result_df = search(df, embeddings(spark, [(1, [0.5, 0.25])], "float"), k=2)
    assert sorted(result_df.collect()) == [(1, 1, 1, 0.5), (1, 2, 2, 0.25)]


def test_quantize_rounds_down_and_drops_non_finite_vectors(spark):
    rows = enumerate(
        [[0.99, -0.001], [1.0, math.nan], [-math.inf, 0.0], [None, 1.0], None]
    )
    assert quantize(embeddings(spark, rows, "float"), 64).collect() == [(0, [63, -1])]


def test_empty_corpus_or_queries_return_no_rows(spark):
    non_empty_df = embeddings(spark, [(1, [1])])
    empty_df = embeddings(spark, [])
    assert (
        search(empty_df, non_empty_df).collect()
        == search(non_empty_df, empty_df).collect()
        == []
    )


def test_raises_when_score_overflows_int64():
    block = VectorBlock.of(np.arange(2), np.full((2, 2), 2**32))
    with pytest.raises(OverflowError):
        TopKScanner(1, INNER_PRODUCT).best(block, np.zeros(2, np.int64), block)
