"""Deterministic sampling and shuffling.

Randomness comes from a hash of the seed and the row's id columns. Samples are therefore reproducible across runs,
task retries and partitionings, and different rows with identical text are sampled independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, shiftright, xxhash64

from rowprose.operators.ranking import (
    first_rows,
    rank_by_hash,
    top_k_candidates,
    top_per_group,
)
from rowprose.operators.strata import map_class_values, stratum_sizes

SEED = 42

# The largest per-group limit that Spark applies before the shuffle (its default windowGroupLimitThreshold).
_SMALL_QUOTA = 1000
_SMALL_SHUFFLE = 100_000


def sampling_key(id_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash per row. Sampling selects the rows with the smallest hashes."""
    return xxhash64(lit(f"draw:{seed}"), *id_cols)


def shuffle_key(id_cols: Sequence[str], seed: int = SEED) -> Column:
    """Return the sort key for shuffling: a uniform 64-bit hash per row, independent of `sampling_key`."""
    return xxhash64(lit(f"shuffle:{seed}"), *id_cols)


def as_fraction(key: Column) -> Column:
    """Scale a 64-bit key to the interval [0, 1), preserving order."""
    return shiftright(key, 11) / 2.0**53 + 0.5


def sample_per_stratum(
    df: DataFrame,
    stratum_cols: Sequence[str],
    id_cols: Sequence[str],
    quota: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly `min(quota, size)` rows from each stratum, numbered in `slot`. Strata must not be null.

    Small quotas use a single-pass top-k. For large quotas that would overload one task per stratum, so rows are ranked
    by hash range instead. Both select the same rows, and a larger quota yields a superset of a smaller one.
    """
    keyed_df = df.withColumn("_draw", sampling_key(id_cols, seed))
    order_by = ["_draw", *id_cols]
    if quota <= _SMALL_QUOTA:
        return top_per_group(keyed_df, stratum_cols, order_by, quota, "slot").drop(
            "_draw"
        )
    return rank_by_hash(keyed_df, stratum_cols, order_by, "slot", quota).drop("_draw")


def largest_balanced_sample(
    df: DataFrame,
    stratum_col: str,
    classes: Sequence[int],
    id_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Downsample each class to exactly the size of the smallest non-empty class."""
    quota = min(stratum_sizes(df, stratum_col, classes).values(), default=0)
    return sample_per_stratum(
        df.filter(col(stratum_col).isin(list(classes))),
        [stratum_col],
        id_cols,
        quota,
        seed,
    )


def downsample_to_smallest(
    df: DataFrame,
    stratum_col: str,
    classes: Sequence[int],
    id_cols: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add `keep_probability` and `sampled` to approximate the smallest class's size. Rows are not shuffled."""
    sizes = stratum_sizes(df, stratum_col, classes)
    min_size = min(sizes.values(), default=0)
    return (
        df.filter(col(stratum_col).isin(list(classes)))
        .withColumn(
            "keep_probability",
            map_class_values(
                stratum_col, {label: min_size / size for label, size in sizes.items()}
            ),
        )
        .withColumn(
            "sampled",
            as_fraction(sampling_key(id_cols, seed)) < col("keep_probability"),
        )
    )


def shuffle(
    df: DataFrame, id_cols: Sequence[str], seed: int = SEED, at_most: int | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number when sorted by `shuffle_key`.

    `at_most` is a known upper bound on the row count. If it is small, rows are ranked directly, not by hash range.
    """
    keyed_df = df.withColumn("_shuffle", shuffle_key(id_cols, seed))
    order_by = ["_shuffle", *id_cols]
    if at_most is not None and at_most <= _SMALL_SHUFFLE:
        ranked_df = first_rows(keyed_df, order_by, at_most, "position").withColumn(
            "position", col("position").cast("bigint")
        )
    else:
        ranked_df = rank_by_hash(keyed_df, [], order_by, "position")
    return ranked_df.drop("_shuffle")


def sample_head(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int = 5,
    pool_size: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Sample `n` of the first `pool_size` rows by `order_by`, adding `sample_no` and the actual `pool_size`."""
    pool_df = first_rows(
        top_k_candidates(df, [], order_by, pool_size), order_by, pool_size, "_place"
    )
    pool_df = pool_df.withColumn("pool_size", count("*").over(Window.partitionBy()))
    return first_rows(
        pool_df, [sampling_key(["_place"], seed), "_place"], max(n, 0), "sample_no"
    ).drop("_place")
