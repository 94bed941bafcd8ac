"""Lookup joins that handle key skew and minimise shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowprose.session import smallest_heap
from rowprose.workspace import SizedTable, materialize, store

BROADCAST_SETTING = "spark.rowprose.broadcastBytes"
_MOST_BROADCAST_BYTES = 128 * 1024 * 1024
# A hash table and its serialised copies use several times the size of the raw rows.
_HEAP_BYTES_PER_BROADCAST_BYTE = 16
# Per-row hash table overhead: a copy of the key, a header, and up to four 16-byte slots.
_HASH_TABLE_BYTES_PER_ROW = 96
# A hot key holds more than 1 / `_SHARES` of the rows, so there are always fewer than `_SHARES` hot keys.
_SHARES = 1024
_MIN_HOT_KEY_ROWS = 64
# Number of 64-bit words per Bloom filter block; a key sets one bit in each word (Putze et al., 2007). The false
# positive rate is 1 in 10,000 at 20 keys per block, and 50% at 160.
_BLOOM_WORDS = 8
_KEYS_PER_BLOOM_BLOCK = 20
_MAX_KEYS_PER_BLOOM_BLOCK = 160


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes: the session setting, or a default based on the smallest heap."""
    return int(
        spark.conf.get(BROADCAST_SETTING, None) or _broadcast_budget_bytes(spark)
    )


def fits_broadcast(table: SizedTable) -> bool:
    """Return whether the table's measured size plus hash table overhead is within the broadcast threshold."""
    return table.n_bytes + _HASH_TABLE_BYTES_PER_ROW * table.n_rows <= broadcast_limit(
        table.frame.sparkSession
    )


def lookup_join(
    facts: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `facts` to a lookup table. Its keys must be unique for `left` and `inner` joins, but not for `left_semi`.

    A small table is broadcast. Otherwise the join keys in `facts` are counted to detect skew, and the fact rows are
    shuffled once. Hot keys are salted with a hash of the `salt_by` columns, which must vary within a key, and only
    the lookup rows for hot keys are replicated. Leave `salt_by` empty to skip skew detection if no key can be hot.
    """
    if fits_broadcast(table):
        return facts.join(broadcast(table.frame), list(on), how)
    hot_hashes, n_salts = _find_hot_keys(facts, on) if salt_by else ([], 1)
    if not hot_hashes:
        return facts.join(table.frame, list(on), how)
    is_hot = _key_hash(facts, on).isin(hot_hashes)
    salt_count = when(is_hot, n_salts).otherwise(1).cast("bigint")
    salted_df = facts.withColumn("_salt", pmod(xxhash64(*salt_by), salt_count))
    replicated_df = table.frame.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def sparse_lookup_join(
    facts: DataFrame,
    table: SizedTable,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a `left` or `inner` `lookup_join`, optimised for the case where most fact rows have no match.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass it are shuffled; a left join then scans `facts` twice. The filter's size is limited by heap size, and it is
    skipped if the table would saturate it. The result is the same in every case.
    """
    if fits_broadcast(table) or not _fits_bloom_filter(
        table, _MAX_KEYS_PER_BLOOM_BLOCK
    ):
        return lookup_join(facts, table, on, salt_by, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(facts, table, on)
    joined_df = lookup_join(candidates_df, table, on, salt_by, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def likely_matches(
    facts: DataFrame, distinct_keys: SizedTable, salt_by: Sequence[str]
) -> DataFrame:
    """Return all fact rows whose key is in `distinct_keys`, with a false positive rate of up to about 1 in 10,000.

    Intended for callers that verify the matches anyway. `facts` is not shuffled if a Bloom filter can meet that rate.
    """
    on = distinct_keys.frame.columns
    if fits_broadcast(distinct_keys) or not _fits_bloom_filter(
        distinct_keys, _KEYS_PER_BLOOM_BLOCK
    ):
        return sparse_lookup_join(facts, distinct_keys, on, salt_by, "inner")
    return _split_by_bloom_filter(facts, distinct_keys, on)[0]


def _max_bloom_blocks(spark: SparkSession) -> int:
    return _broadcast_budget_bytes(spark) // (
        _HASH_TABLE_BYTES_PER_ROW + 8 * (_BLOOM_WORDS + 1)
    )


def _fits_bloom_filter(table: SizedTable, keys_per_block: int) -> bool:
    return table.n_rows <= keys_per_block * _max_bloom_blocks(table.frame.sparkSession)


def _split_by_bloom_filter(
    facts: DataFrame, table: SizedTable, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into possible matches and definite non-matches using a Bloom filter of the table's keys."""
    n_blocks = min(
        table.n_rows // _KEYS_PER_BLOOM_BLOCK + 1, _max_bloom_blocks(facts.sparkSession)
    )
    hash_cols = {"_key": _key_hash(facts, on)}
    block = pmod("_key", lit(n_blocks))
    masks = {f"_bloom_{word}": _bloom_bit(word) for word in range(_BLOOM_WORDS)}
    keys_df = (
        table.frame.withColumns(hash_cols)
        .select("_key", block.alias("_block"))
        .repartition("_block")
    )
    bloom_df = materialize(
        keys_df.groupBy("_block").agg(
            *(bit_or(mask).alias(name) for name, mask in masks.items())
        ),
        "bloom",
    )
    probed_df = (
        facts.withColumns(hash_cols)
        .withColumn("_block", block)
        .join(broadcast(bloom_df), "_block", "left")
    )
    may_match = reduce(
        and_,
        (col(name).bitwiseAND(mask).eqNullSafe(mask) for name, mask in masks.items()),
    )
    return probed_df.filter(may_match).drop("_key", "_block", *masks), probed_df.filter(
        ~may_match
    ).drop("_key", "_block", *masks)


def _key_hash(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key using the types in `facts`, so both sides agree even if their key types differ."""
    schema = facts.schema.toNullable()
    return xxhash64(*(col(name).try_cast(schema[name].dataType) for name in on))


def _bloom_bit(word: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(xxhash64(_key), {6 * word}) & 63))")


def _broadcast_budget_bytes(spark: SparkSession) -> int:
    return min(
        _MOST_BROADCAST_BYTES,
        smallest_heap(spark.sparkContext) // _HEAP_BYTES_PER_BROADCAST_BYTE,
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> tuple[list[int], int]:
    """Return the hashes of the hot keys and the number of salt buckets needed for the most frequent one."""
    observation = Observation()
    counts_df = (
        facts.groupBy(xxhash64(*on).alias("hash"))
        .count()
        .observe(observation, F.sum("count").alias("total"))
    )
    frequent_keys = store(
        counts_df.filter(col("count") > _MIN_HOT_KEY_ROWS), "key-counts"
    )
    if not frequent_keys.n_rows:
        return [], 1
    threshold = max(observation.get["total"] / _SHARES, _MIN_HOT_KEY_ROWS)
    hot_key_counts = dict(
        frequent_keys.frame.filter(col("count") > threshold).collect()
    )
    return list(hot_key_counts), math.ceil(
        max(hot_key_counts.values(), default=threshold) / threshold
    )
