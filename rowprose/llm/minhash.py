"""MinHash LSH (Broder, 1997) with exact verification, for clustering texts by their word shingles.

Texts whose signatures match in a band share a *bucket*. Clustering only needs a spanning forest rather than all similar
pairs, so each bucket is verified in *tiles* of bounded size, each emitting at most one edge per text:

1. A small bucket is a single tile. An oversized bucket is split into several, and its most representative text, the
   *pivot*, is replicated to each. This connects all texts that reach the pivot within their tile, at any bucket size.
2. *Unmatched* texts (`is_stray`), which do not reach the pivot, may still be similar to a text in another tile. Prefix
   filtering (Xiao et al., 2008) finds these pairs by regrouping texts by their rarest shingles, with no false
   negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rowprose.llm.arrays import KeyTable, run_start_mask
from rowprose.llm.tasks import flatten_lists, map_texts
from rowprose.llm.text import ngram_hashes, odd_factors, word_hashes
from rowprose.operators.components import component_roots
from rowprose.operators.joins import lookup_join
from rowprose.workspace import materialize, store

TILE_TEXTS = 512

_TILE_SHINGLES = 2**20
_VERIFY_BATCH_SHINGLES = 2**16
_SHINGLE_CHUNK_SIZE = 4096
_MAX_RANKED_SHINGLES = 2**20
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LshConfig:
    """Similarity and recall settings for MinHash LSH.

    Texts are similar if the Jaccard similarity of their shingle sets (`shingle_words` consecutive words per shingle) is
    at least `threshold`. A pair at the threshold collides with probability at least `recall`, and the probability
    increases with similarity.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and shingle_words must be positive"
            )
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(
                f"this recall needs at least {self._bands_needed(1)} hashes"
            )

    @cached_property
    def shape(self) -> tuple[int, int]:
        """`(bands, hashes per band)`, using the longest bands that meet the target recall to reduce false positives."""
        rows_per_band = 1
        while (rows_per_band + 1) * self._bands_needed(
            rows_per_band + 1
        ) <= self.max_hashes:
            rows_per_band += 1
        return self._bands_needed(rows_per_band), rows_per_band

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return one bucket id per band for a text of at least `shingle_words` hashed words."""
        shingles = ngram_hashes(words, self.shingle_words)
        n_hashes = math.prod(self.shape)
        signature = np.full(n_hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_CHUNK_SIZE):
            permuted = (
                odd_factors(n_hashes, "permutation")[:, None]
                * shingles[start : start + _SHINGLE_CHUNK_SIZE]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
        return (
            (signature * odd_factors(n_hashes, "band")).reshape(self.shape).sum(axis=1)
        )

    def shingle_set(self, words: np.ndarray) -> np.ndarray:
        sorted_shingles = np.sort(
            ngram_hashes(words, self.shingle_words).view(np.int64)
        )
        return sorted_shingles[run_start_mask(sorted_shingles)]

    def _bands_needed(self, rows_per_band: int) -> int:
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**rows_per_band))
        )


def build_similarity_edges(
    texts: DataFrame, config: LshConfig, tile_texts: int = TILE_TEXTS
) -> DataFrame:
    """Return edges `(a, b)` between `content` hashes, connecting all similar texts that share a bucket.

    `texts` is a materialized table with one row per distinct `text`, along with its hash `content`, `n_copies`, shingle
    set `size` and `buckets`. Texts are connected only through pairs whose exact similarity meets the threshold.
    """
    pivot_priority = struct(
        "n_copies", F.size("buckets").alias("n_buckets"), "content"
    ).alias("typicality")
    members = texts.select(
        "content", "size", pivot_priority, explode("buckets").alias("group")
    )
    pivot = F.max("typicality")["content"].alias("pivot")
    min_size = F.min("size").alias("smallest")
    buckets = _aggregate_distinct_groups(
        members, pivot, min_size, _n_tiles(col("size"), tile_texts).alias("n_tiles")
    )
    tiles = when(col("content") == col("pivot"), _all_tiles("n_tiles")).otherwise(
        array(_assigned_tile("n_tiles"))
    )
    assignments = _assign_tiles(members.drop("typicality"), buckets, tiles)
    shingles = map_texts(
        lambda text: config.shingle_set(word_hashes(text.lower())), "array<bigint>"
    ).alias("shingles")
    shingle_sets = materialize(
        texts.join(assignments, "content", "left_semi").select("content", shingles),
        "shingle-sets",
    )
    verified = materialize(
        _verify_tiles(assignments, shingle_sets, config.threshold), "verified-tiles"
    )
    edges = verified.select("content", "root")
    multi_tile_members = verified.filter("n_tiles > 1")
    if not multi_tile_members.filter("root <> pivot").isEmpty():
        text_stats = multi_tile_members.groupBy("content", "size").agg(
            expr("any(root <> pivot) AS is_stray"), F.min("smallest").alias("smallest")
        )
        assignments = _assign_unmatched_tiles(
            materialize(text_stats.join(shingle_sets, "content"), "crowded-sets"),
            config.threshold,
            tile_texts,
        )
        edges = edges.union(
            _verify_tiles(assignments, shingle_sets, config.threshold).select(
                "content", "root"
            )
        )
    return edges.toDF("a", "b")


def _n_tiles(size: Column, tile_texts: int) -> Column:
    """Return an aggregate expression for the number of tiles needed by the texts with a non-null size."""
    required_tiles = ceil(
        greatest(count(size) / tile_texts, F.sum(size) / _TILE_SHINGLES)
    )
    return least(required_tiles, count(size))


def _assigned_tile(n_tiles_col: str) -> Column:
    return pmod("content", n_tiles_col)


def _all_tiles(n_tiles_col: str) -> Column:
    return sequence(lit(0), col(n_tiles_col) - 1)


def _aggregate_distinct_groups(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate each `group` with at least two members, deduplicating groups that have the same members."""
    groups = members.groupBy("group").agg(
        count("*").alias("n"), bit_xor("content").alias("roster"), *agg_exprs
    )
    return (
        groups.filter("n > 1")
        .groupBy(*groups.columns[1:])
        .agg(F.min("group").alias("group"))
        .drop("n", "roster")
    )


def _assign_tiles(members: DataFrame, groups: DataFrame, tiles: Column) -> DataFrame:
    """Join members to the given groups and materialize one row per member and assigned `tile`."""
    joined = lookup_join(
        members, store(groups, "groups"), ["group"], ["content"], "inner"
    )
    return materialize(joined.withColumn("tile", explode(tiles)), "seats")


def _assign_unmatched_tiles(
    candidates: DataFrame, threshold: float, tile_texts: int
) -> DataFrame:
    """Assign tiles so that each unmatched text is compared with every potentially similar text in its buckets."""
    prefix_shingle = explode(_prefix_shingles(candidates, threshold)).alias("group")
    members = materialize(
        candidates.select("content", "size", "is_stray", prefix_shingle), "prefixes"
    )
    n_unmatched_tiles = _n_tiles(when(col("is_stray"), col("size")), tile_texts).alias(
        "n_stray_tiles"
    )
    groups = _aggregate_distinct_groups(
        members, n_unmatched_tiles, _n_tiles(col("size"), tile_texts).alias("n_tiles")
    )
    member_tiles = transform(
        _all_tiles("n_stray_tiles"),
        lambda row: row * col("n_tiles") + _assigned_tile("n_tiles"),
    )
    unmatched_tiles = transform(
        _all_tiles("n_tiles"),
        lambda column: _assigned_tile("n_stray_tiles") * col("n_tiles") + column,
    )
    tiles = when(col("is_stray"), array_union(member_tiles, unmatched_tiles)).otherwise(
        member_tiles
    )
    return _assign_tiles(members, groups.filter("n_stray_tiles > 0"), tiles)


def _prefix_shingles(shingle_sets: DataFrame, threshold: float) -> Column:
    """Return each text's rarest shingles for prefix filtering.

    The prefix is long enough that the remaining shingles cannot reach the required overlap, even with the `smallest`
    candidate, so similar texts always share a prefix shingle. This holds for any consistent shingle ordering, so counts
    are only needed for a bounded number of the most frequent shingles.
    """
    frequencies = _count_frequent_shingles(shingle_sets)

    def select_rarest(shingle_arrays: pa.Array, prefix_lengths: pa.Array) -> pa.Array:
        pairs = zip(
            shingle_arrays.to_numpy(zero_copy_only=False),
            prefix_lengths.to_pylist(),
            strict=True,
        )
        return pa.array(
            [
                shingles[frequencies[shingles].argsort(kind="stable")[:length]]
                for shingles, length in pairs
            ],
            shingle_arrays.type,
        )

    size = col("size")
    min_overlap = ceil(
        threshold / (1 + threshold) * (size + greatest("smallest", threshold * size))
        - _EPSILON
    )
    return arrow_udf(select_rarest, "array<bigint>")("shingles", size - min_overlap + 1)


def _count_frequent_shingles(shingle_sets: DataFrame) -> KeyTable:
    """Return a lookup table of counts for the most frequent shingles. All other shingles default to 1.

    The minimum count starts at 2 and doubles until at most `_MAX_RANKED_SHINGLES` shingles qualify.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique_counts(flatten_lists(batch["shingles"])[0])),
                ["shingle", "n"],
            )

    partial_counts = shingle_sets.select("shingles").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    totals = store(
        partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1"),
        "shingle-counts",
    )
    min_count, n_frequent = 2, totals.n_rows
    while n_frequent > _MAX_RANKED_SHINGLES:
        min_count *= 2
        n_frequent = totals.frame.filter(col("n") >= min_count).count()
    frequent = totals.frame.filter(col("n") >= min_count).toArrow()
    return KeyTable.of(frequent["shingle"].to_numpy(), frequent["n"].to_numpy(), 1)


def _verify_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Add the `root` of each row's connected component within its tile. A `pivot`, if present, is always a root.

    Most tiles hold only two or three texts, so they are sent to Python in batches.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        groups, tiles, hashes = (
            batch[name].to_numpy() for name in ("group", "tile", "content")
        )
        pivots = batch["pivot"].to_numpy() if "pivot" in batch.column_names else hashes
        order = np.lexsort((hashes, hashes != pivots, tiles, groups))
        starts = np.flatnonzero(
            run_start_mask(groups[order]) | run_start_mask(tiles[order])
        )
        shingle_arrays = batch["shingles"].to_numpy()
        roots = hashes.copy()
        for tile in np.split(order, starts[1:]):
            roots[tile] = hashes[tile][
                component_roots(
                    len(tile), *_find_similar_pairs(shingle_arrays[tile], threshold)
                )
            ]
        return batch.drop_columns(["lot", "shingles"]).append_column(
            "root", pa.array(roots)
        )

    n_batches = (
        1 + (assignments.agg(F.sum("size")).first()[0] or 0) // _VERIFY_BATCH_SHINGLES
    )
    batched = assignments.join(shingle_sets, "content").withColumn(
        "lot", pmod(xxhash64("group", "tile"), lit(n_batches))
    )
    return batched.groupBy("lot").applyInArrow(
        verify_batch, assignments.withColumn("root", col("content")).schema.toNullable()
    )


def _find_similar_pairs(
    shingle_sets: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the index pairs of similar sets in a tile, computing overlaps as a product of incidence matrices."""
    n_sets = len(shingle_sets)
    sizes = np.fromiter(map(len, shingle_sets), int)
    set_indices = np.arange(n_sets).repeat(sizes)
    _, columns, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    rows = set_indices[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    n_shared = np.count_nonzero(counts > 1)
    overlaps = np.zeros((n_sets, n_sets))
    for start in range(0, n_shared, _SHINGLE_CHUNK_SIZE):
        incidence = np.zeros(
            (n_sets, min(_SHINGLE_CHUNK_SIZE, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLE_CHUNK_SIZE)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return np.nonzero(
        overlaps + _EPSILON >= threshold * (np.add.outer(sizes, sizes) - overlaps)
    )
