"""DDSketch (Masson, Rim and Lee, 2019), a mergeable quantile sketch, stored as a DataFrame.

A sketch is a set of `(bucket, n)` rows. Bucket widths grow geometrically, so a few thousand cover any ratio of counts,
and every quantile is accurate to within `RELATIVE_ERROR`. Sketches are merged by summing `n`. They are deterministic:
neither partitioning nor task retries affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, lit, log, when

RELATIVE_ERROR = 0.002

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of `value_col` per group. Values must be finite and non-negative; nulls are ignored."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per group. The result is identical to a sketch built from all the underlying values."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float | Column],
) -> DataFrame:
    """Return each group's count `n` and one quantile estimate per named probability.

    The quantile is the smallest value whose cumulative fraction is at least the probability. A probability may be an
    expression over the grouping columns and `total`, the number of values in the group.
    """
    window = Window.partitionBy(*group_cols)
    total = F.sum("n").over(window)
    value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    cumulative_df = sketches.withColumns(
        {"total": total, "share": F.sum("n").over(window.orderBy("bucket")) / total}
    )
    estimates = (
        F.min(when(col("share") >= prob, value)).alias(name)
        for name, prob in probabilities.items()
    )
    return cumulative_df.groupBy(*group_cols).agg(F.sum("n").alias("n"), *estimates)
