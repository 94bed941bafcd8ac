"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance `d` only if flipping at most `ceil(d / 2)` bits of each can make them
equal. Each distinct fingerprint is therefore expanded into all its *variants* within that radius (2,081 for `d = 4`).
Equal variants are grouped, and fingerprints that share a variant are verified and linked.

A variant's *shard* is the XOR of its bit groups. This hash is linear, so a fingerprint's variants map to only a few
dozen shards. Only one row per fingerprint and shard is shuffled, and the variants are enumerated after the shuffle.
Exact duplicates share a fingerprint and are processed once. Every bit affects the shard id, which spreads near
duplicates across shards.
"""

from __future__ import annotations

import math
from functools import cache, partial, reduce
from itertools import combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from rowprose.functions.literals import constant_array
from rowprose.llm.arrays import run_start_indices, run_start_mask
from rowprose.llm.documents import document_key, with_document_key
from rowprose.llm.tasks import map_texts
from rowprose.llm.text import words
from rowprose.operators.components import component_roots, connected_components
from rowprose.operators.joins import lookup_join
from rowprose.workspace import SizedTable, materialize, ship_library, store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_MAX_SUPPORTED_DISTANCE = 6
_MIN_SHARD_BITS = 10
_VARIANTS_PER_SHARD = 2**21
_VARIANTS_PER_TASK = 2**24
_MAX_TASKS = 100_000
_HASH_BATCH_SIZE = 2**16


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased, and each shingle of `shingle_words` space-joined words is hashed with XXH64 (seed 42).
    A bit is set if it is set in more than half of the hashes. A shorter text is treated as a single shingle, and null
    or blank text returns zero.
    """
    return map_texts(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Null and empty texts have a zero
    fingerprint and are linked as usual. Duplicate rows are preserved. Rows with null ids are linked too, but
    `component_id` is null only if every id in the component is null. Empty input produces empty output.
    """
    grouped_df = _with_canonical_documents(docs, shingle_words, max_distance)
    return grouped_df.select(
        "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by `group_near_duplicates`, preserving the input columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the text. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    grouped_df = _with_canonical_documents(docs, shingle_words, max_distance).filter(
        "has_company"
    )
    key_counts = grouped_df.groupBy(
        "document", (col("document") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = store(
        key_counts.filter("NOT stays OR count > 1").drop("count"), "duplicates"
    )
    flagged_df = lookup_join(
        with_document_key(docs), duplicate_keys, ["document"], salt_by=()
    )
    deduplicated_df = flagged_df.filter("stays IS NULL")
    if not duplicate_keys.frame.filter("stays").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("stays").dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def link_fingerprints(
    distinct_fingerprints: SizedTable, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges `(a, b)` that yield the same connected components as linking all pairs within `max_distance` bits."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}, not {max_distance}"
        )
    radius = (max_distance + 1) // 2
    bits = _choose_shard_bits(distinct_fingerprints, len(_hamming_ball_masks(radius)))
    deltas = constant_array(_group_masks_by_shard_delta(radius, bits), "bigint")
    exploded_df = distinct_fingerprints.frame.select(
        "fingerprint", _shard_column(bits).alias("home"), explode(deltas).alias("move")
    )
    sharded_df = exploded_df.select(
        col("home").bitwiseXOR(col("move")).alias("shard"), "fingerprint"
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
        variants, sources = _enumerate_variants(
            fingerprints, shard["shard"][0].as_py(), radius, bits
        )
        a, b = _build_verified_edges(variants, sources, max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    ship_library()
    # Each row is small but expensive to process, so derive the partition count from the variant count, not shuffle size.
    target_tasks = math.ceil(
        distinct_fingerprints.n_rows
        * len(_hamming_ball_masks(radius))
        / _VARIANTS_PER_TASK
    )
    n_tasks = max(
        min(target_tasks, _MAX_TASKS),
        sharded_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        sharded_df.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "a bigint, b bigint")
    )


def _with_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `keeper`, the canonical (smallest) document key in its group.

    `has_company` is true if the group contains more than one row.
    """
    hashed_df = docs.select(
        document_key().alias("document"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(hashed_df, "fingerprints")
    grouped_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("n_rows")
    )
    distinct_fingerprints = store(grouped_df, "distinct-fingerprints")
    components_df = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = distinct_fingerprints.frame.join(
        components_df, "fingerprint", "left"
    ).filter("n_rows > 1 OR component IS NOT NULL")
    members_df = materialize(
        duplicates_df.withColumn("component", coalesce("component", "fingerprint")),
        "linked-fingerprints",
    )
    canonical_docs = store(
        members_df.groupBy("component").agg(F.min("first").alias("keeper")), "keepers"
    )
    lookup_df = lookup_join(
        members_df, canonical_docs, ["component"], ["fingerprint"]
    ).select("fingerprint", "keeper")
    joined_df = lookup_join(
        fingerprints_df,
        store(lookup_df, "fingerprint-keepers"),
        ["fingerprint"],
        ["document"],
    )
    return joined_df.withColumns(
        {"has_company": isnotnull("keeper"), "keeper": coalesce("keeper", "document")}
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    text = text.lower()
    offset_streams = (
        islice(stream, offset, None)
        for offset, stream in enumerate(tee(words(text), shingle_words))
    )
    shingles = map(b" ".join, zip(*offset_streams, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    if not len(hashes):
        shingle = b" ".join(words(text))
        hashes = np.array([xxh64_intdigest(shingle, _SEED) if shingle else 0], "<u8")
    bit_counts = sum(
        np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(0, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def _shard_column(bits: int) -> Column:
    bit_groups = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, bits)
    )
    return reduce(lambda acc, group: acc.bitwiseXOR(group), bit_groups).bitwiseAND(
        2**bits - 1
    )


def _compute_shard_ids(values: np.ndarray, bits: int) -> np.ndarray:
    return reduce(np.bitwise_xor, (values >> shift for shift in range(0, 64, bits))) & (
        2**bits - 1
    )


def _choose_shard_bits(distinct_fingerprints: SizedTable, ball_size: int) -> int:
    """Choose enough shard id bits to bound the number of variants per shard.

    A shard receives at most `ball_size` variants for each fingerprint in the largest shard.
    """
    bits = max(
        _MIN_SHARD_BITS,
        (
            2 * distinct_fingerprints.n_rows * ball_size // _VARIANTS_PER_SHARD
        ).bit_length(),
    )
    max_shard_size = distinct_fingerprints.n_rows
    while max_shard_size * ball_size > _VARIANTS_PER_SHARD:
        max_shard_size = (
            distinct_fingerprints.frame.groupBy(_shard_column(bits))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        bits = min(
            bits
            + ((max_shard_size * ball_size - 1) // _VARIANTS_PER_SHARD).bit_length(),
            63,
        )
    return bits


@cache
def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bit_masks = [1 << bit for bit in range(64)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bit_masks, size)
        ],
        np.uint64,
    )


@cache
def _group_masks_by_shard_delta(radius: int, bits: int) -> dict[int, np.ndarray]:
    """Group the Hamming ball masks by the XOR delta they apply to a shard id."""
    masks = _hamming_ball_masks(radius)
    deltas = _compute_shard_ids(masks, bits)
    return {delta: masks[deltas == delta] for delta in np.unique(deltas).tolist()}


def _enumerate_variants(
    fingerprints: np.ndarray, shard_id: int, radius: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants of the fingerprints that map to this shard, and the source fingerprint of each."""
    deltas = _compute_shard_ids(fingerprints, bits) ^ shard_id
    groups = [
        (
            fingerprints[deltas == delta],
            _group_masks_by_shard_delta(radius, bits)[delta],
        )
        for delta in np.unique(deltas).tolist()
    ]
    variants = np.concatenate(
        [np.bitwise_xor.outer(sources, masks).ravel() for sources, masks in groups]
    )
    return variants, np.concatenate(
        [sources.repeat(len(masks)) for sources, masks in groups]
    )


def _build_verified_edges(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the fingerprints that share a variant and are within `max_distance` bits.

    A variant's source fingerprints are compared only with the source nearest to it. This preserves connectivity: every
    matching pair has a variant halfway between them, and the source nearest to that variant matches both.
    """
    sorted_variants = np.sort(variants)
    has_collision = np.asarray(
        pc.is_in(variants, pa.array(sorted_variants[~run_start_mask(sorted_variants)]))
    )
    variants = variants[has_collision]
    sources = sources[has_collision]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    nodes, node_ids = np.unique(sources[order], return_inverse=True)
    nearest_ids = node_ids[run_start_indices(variants[order])]
    is_match = np.bitwise_count(nodes[node_ids] ^ nodes[nearest_ids]) <= max_distance
    roots = nodes[
        component_roots(len(nodes), node_ids[is_match], nearest_ids[is_match])
    ]
    return roots[roots != nodes], nodes[roots != nodes]
