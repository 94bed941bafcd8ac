"""Test approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rowprose.llm.neighbours import (
    build_index,
    calibrate_probes,
    find_neighbours,
    measure_recall,
    search,
)
from rowprose.llm.vector_scan import (
    TopKScan,
    Vectors,
    column_blocks,
    random_rotation,
    unit,
)
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        frame(spark, rows, "vec_id bigint, embedding array<double>")
    )


def make_clustered_vectors(n_vectors, dimension):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, dimension))
    return centroids[rng.integers(40, size=n_vectors)] + 0.5 * rng.standard_normal(
        (n_vectors, dimension)
    )


def exact_neighbours(vectors, query_ids, k=5):
    """Map each exact top-k `(query, neighbour)` pair to its cosine similarity. IDs are row indices."""
    cosines = unit(vectors)[query_ids] @ unit(vectors).T
    cosines[np.arange(len(query_ids)), query_ids] = -2
    top_k = np.argsort(-cosines.round(12), axis=1, kind="stable")[:, :k]
    return {
        (query, neighbour): cosines[row, neighbour]
        for row, query in enumerate(query_ids)
        for neighbour in top_k[row]
    }


def test_recall_stays_high_with_many_duplicate_vectors(spark, no_broadcasts):
    vectors = make_clustered_vectors(3000, 40)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_size=1000, cell_values=40 * 16)
    assert index.lists.selectExpr("sum(size(ids))", "max(size(ids)) < 48").first() == (
        3000,
        True,
    )
    n_probes = calibrate_probes(index)
    assert n_probes < len(index.directory.centroids) / 4
    actual = sorted(
        search(index, vectors_df.filter("vec_id % 50 = 0"), n_probes=n_probes).collect()
    )
    expected = exact_neighbours(vectors, list(range(0, 3000, 50)))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 3000, 50) for rank in range(1, 6)
    ]
    hits = {
        (row.query_id, row.vec_id): row.score
        for row in actual
        if (row.query_id, row.vec_id) in expected
    }
    assert len(hits) >= 0.95 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, abs=1e-14)
    assert [row.vec_id for row in actual if row.query_id in (0, 150)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_recall_stays_high_with_unclustered_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((1000, 64))
    assert (
        measure_recall(build_index(embeddings(spark, enumerate(vectors.tolist()))))
        >= 0.95
    )


def test_scan_prunes_most_candidates_without_losing_recall():
    vectors = make_clustered_vectors(4000, 256)
    blocks = column_blocks(vectors, random_rotation(256, seed=1))
    scan = TopKScan(
        Vectors(np.arange(20), vectors[:20], blocks[:, :20]),
        np.full(20, -np.inf),
        k=6,
        tolerance=2.1,
    )
    scan.visit(np.arange(20), Vectors(np.arange(4000), vectors, blocks))
    actual = {
        (row["query_id"], row["vec_id"])
        for row in scan.best(np.arange(20)).to_pylist()
        if not row["is_own"]
    }
    assert actual == set(exact_neighbours(vectors, range(20)))
    assert scan.n_blocks_read < 0.2 * 20 * 4000 * len(blocks)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (2, [3e200, 4e200]), (3, [-1e-200, 0.0])]
    vectors_df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(
        search(
            build_index(vectors_df), vectors_df.filter("vec_id IS DISTINCT FROM 2")
        ).collect()
    )
    assert actual == [
        pytest.approx(row)
        for row in [(1, 1, 2, 0.6), (1, 2, 3, -1), (3, 1, 2, -0.6), (3, 2, 1, -1)]
    ]


def test_find_neighbours_handles_duplicate_ids_and_mixed_dimensions(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (1, [4.0, 3.0]),
        *[(100, [-3.0, 4.0])] * 2,
    ]
    vectors_df = embeddings(
        spark, [*rows, (50, [1.0, 2.0, 2.0]), (51, [1.0, 2.0, 2.0]), (7, [5.0])]
    )
    result_df = find_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=2)
    expected = [
        (0, 1, 1, 0.8),
        (0, 2, 1, 0.0),
        (50, 1, 51, 1.0),
        *[(100, 1, 100, 1.0), (100, 2, 1, 0.8)] * 2,
    ]
    assert_same_rows(result_df.collect(), expected)
    with pytest.raises(ValueError, match="one length"):
        build_index(vectors_df)
    with pytest.raises(ValueError, match="length 2"):
        search(build_index(embeddings(spark, rows)), vectors_df)


def test_distributes_identical_rows_across_cells(spark):
    index = build_index(
        embeddings(spark, [(0, [1.0, 2.0])] * 3000), sample_size=1, cell_values=200
    )
    assert index.lists.selectExpr("sum(size(ids))", "max(size(ids)) < 200").first() == (
        3000,
        True,
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        search(
            build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )
