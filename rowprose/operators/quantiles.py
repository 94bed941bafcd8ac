"""Approximate and exact quantiles of large groups, without sorting a group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from rowprose.functions.literals import constant_array
from rowprose.operators.layout import with_partition_bucket
from rowprose.operators.strata import map_class_values

# A KLL sketch of this size has a rank error of about 1 in 2,500, and is exact for inputs smaller than the sketch.
_SKETCH_SIZE = 8000
_RANK_ERROR = 1 / 2500


class _RankSearch(NamedTuple):
    """Search state: the target is at position `rank` among the `size` values strictly between `low` and `high`."""

    low: float
    high: float
    rank: int
    size: int


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a KLL sketch. Build one per partition bucket and merge with `merged_quantiles`."""
    return kll_sketch_agg_double(value, _SKETCH_SIZE)


def merged_quantiles(sketch: Column | str, probabilities: Sequence[float]) -> Column:
    """Merge sketches and return an observed value approximating each quantile, or null if there are no values."""
    merged = kll_merge_agg_double(sketch, _SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(merged, array(*map(lit, probabilities)))
    return when(kll_sketch_get_n_double(merged) > 0, quantiles)


def percentiles_by_group(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the non-null count `n_measured` and the nearest-rank value for each group and `percentile`.

    Intended for low-cardinality values such as lengths, where a histogram is smaller than a sketch and gives
    exact results.
    """
    histogram_df = (
        df.filter(col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    window = Window.partitionBy(group_col)
    ranked_df = histogram_df.select(
        group_col,
        value_col,
        F.sum("count").over(window.orderBy(value_col)).alias("rank"),
        F.sum("count").over(window).alias("n_measured"),
    )
    candidates_df = ranked_df.withColumn(
        "percentile", explode(constant_array(percentiles, "int"))
    )
    candidates_df = candidates_df.filter("rank * 100 >= percentile * n_measured")
    return candidates_df.groupBy(group_col, "percentile", "n_measured").agg(
        F.min(value_col).alias(value_col)
    )


def lower_medians(
    df: DataFrame, stratum_col: str, value_col: str, sizes: Mapping[int, int]
) -> dict[int, float]:
    """Return the exact lower median for each of a few classes, given their `sizes`. Values must be finite.

    A sketch estimates two pivots that closely bracket the median. Exact counts around them show whether the median
    equals a pivot or lies in an interval with a few hundred times fewer rows, which is searched next. Every pass is
    a plain aggregation, and 100 billion rows take about four iterations.
    """
    searches = {
        label: _RankSearch(-math.inf, math.inf, (size + 1) // 2, size)
        for label, size in sizes.items()
    }
    medians: dict[int, float] = {}
    value = col(value_col)
    while searches:
        low = map_class_values(
            stratum_col, {label: search.low for label, search in searches.items()}
        )
        high = map_class_values(
            stratum_col, {label: search.high for label, search in searches.items()}
        )
        remaining_df = df.filter((value > low) & (value < high))
        pivots = _estimate_pivots(remaining_df, stratum_col, value, searches)
        left, right = (
            map_class_values(
                stratum_col, {label: pair[side] for label, pair in pivots.items()}
            )
            for side in (0, 1)
        )
        predicates = (value < left, value <= left, value < right, value <= right)
        for label, *counts in (
            remaining_df.groupBy(stratum_col).agg(*map(count_if, predicates)).collect()
        ):
            result = _narrow_search(searches.pop(label), *pivots[label], *counts)
            if isinstance(result, _RankSearch):
                searches[label] = result
            else:
                medians[label] = result
    return medians


def _estimate_pivots(
    df: DataFrame, stratum_col: str, value: Column, searches: Mapping[int, _RankSearch]
) -> dict[int, list[float]]:
    sketches, pivots = [], []
    for index, (label, search) in enumerate(searches.items()):
        centre = (search.rank - 0.5) / search.size
        margin = 2 * _RANK_ERROR if search.size > _SKETCH_SIZE else 0
        sketches.append(
            quantile_sketch(when(col(stratum_col) == label, value)).alias(
                f"sketch_{index}"
            )
        )
        pivots.append(
            merged_quantiles(
                f"sketch_{index}",
                [max(centre - margin, 0.0), min(centre + margin, 1.0)],
            )
        )
    return dict(
        zip(
            searches,
            with_partition_bucket(df)
            .groupBy("_lane")
            .agg(*sketches)
            .agg(*pivots)
            .first(),
            strict=True,
        )
    )


def _narrow_search(
    search: _RankSearch,
    left: float,
    right: float,
    n_lt_left: int,
    n_le_left: int,
    n_lt_right: int,
    n_le_right: int,
) -> _RankSearch | float:
    if search.rank <= n_lt_left:
        return _RankSearch(search.low, left, search.rank, n_lt_left)
    if search.rank <= n_le_left:
        return left
    if search.rank <= n_lt_right:
        return _RankSearch(left, right, search.rank - n_le_left, n_lt_right - n_le_left)
    if search.rank <= n_le_right:
        return right
    return _RankSearch(
        right, search.high, search.rank - n_le_right, search.size - n_le_right
    )
