"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from rowprose.llm import simhash
from rowprose.workspace import store
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import documents, replace_random_words, edge_case_documents, prose


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def group_near_duplicates(fingerprints, max_distance):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, pairs)


def reference_groups(rows):
    doc_hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    groups = group_near_duplicates({value for _, value in doc_hashes}, 4)
    member_ids = {
        value: [n for n, other in doc_hashes if other in group and n is not None]
        for value, group in groups.items()
    }
    return [
        (doc_id, value, min(member_ids[value], default=None))
        for doc_id, value in doc_hashes
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        replace_random_words(prose(seed, 400), n_edits, n_edits)
        for seed in range(5)
        for n_edits in range(8)
    ]
    texts = [
        *near_duplicates,
        *[prose("hot", 30)] * 100,
        prose("hot", 30).replace("a", "A"),
        "one",
        "ONE\ttwo  three",
        "É",
        "é",
    ]
    return [
        *enumerate(random.Random(1).sample(texts, len(texts))),
        *edge_case_documents(2**40),
        (None, "one"),
    ]


def test_groups_match_brute_force(spark, no_broadcasts, rows):
    actual = simhash.group_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, group) for doc_id, value, group in actual],
        reference_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = {
        (doc_id, value)
        for doc_id, value, group in reference_groups(rows)
        if doc_id == group
    }
    assert_same_rows(
        [(row.doc_id, reference_fingerprint(row.text)) for row in deduped_df.collect()],
        expected,
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_dense_fingerprint_cluster_yields_exact_components_with_few_edges(
    spark, max_distance
):
    rng = random.Random(max_distance)
    bit_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(300)
    )
    fingerprints = {(0x9234_5678_9ABC_DEF0 ^ mask) - 2**63 for mask in bit_masks}
    fingerprints_df = store(
        frame(spark, zip(fingerprints), "fingerprint bigint"), "test"
    )
    edges = (
        simhash.link_fingerprints(fingerprints_df, max_distance).distinct().collect()
    )
    assert reference_components(fingerprints, edges) == group_near_duplicates(
        fingerprints, max_distance
    )
    assert len(edges) < 20 * len(fingerprints)


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).collect() == []
