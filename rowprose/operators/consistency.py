"""Check that a dataset is consistent both internally and with its source survey."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from rowprose.functions.numbers import is_answered
from rowprose.operators.layout import with_partition_bucket
from rowprose.operators.quantiles import (
    lower_medians,
    merged_quantiles,
    quantile_sketch,
)
from rowprose.operators.strata import map_class_values, stratum_sizes


class Denial(NamedTuple):
    """Two conditions: the text says a family has none of something (`denied`), and the survey confirms it (`clear`)."""

    denied: Column
    clear: Column


def combination_shares(
    df: DataFrame, stratum_col: str, band_cols: Sequence[str]
) -> DataFrame:
    """Return the row count (`n_rows`) and `share` of the stratum for each stratum and combination of bands."""
    counts = df.groupBy(stratum_col, *band_cols).agg(count("*").alias("n_rows"))
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy(stratum_col))
    )


def unfounded_denials(df: DataFrame, topics: Mapping[str, Denial]) -> DataFrame:
    """Count denials (`n_denied`) and those the survey does not confirm (`n_unfounded`) per `topic`, in one pass."""
    topic_stats = (
        struct(
            lit(topic).alias("topic"),
            count_if(denied).alias("n_denied"),
            count_if(denied & ~confirmed.eqNullSafe(True)).alias("n_unfounded"),
        )
        for topic, (denied, confirmed) in topics.items()
    )
    return df.agg(array(*topic_stats).alias("topics")).select(inline("topics"))


def score_overlap(
    df: DataFrame, stratum_col: str, score_col: str, classes: Sequence[int]
) -> DataFrame:
    """Return each class's score range, exact median, and counts of scores beyond an adjacent class's median."""
    score = col(score_col)
    scored = df.filter(is_answered(score) & col(stratum_col).isin(list(classes)))
    medians = lower_medians(
        scored, stratum_col, score_col, stratum_sizes(scored, stratum_col, classes)
    )

    def get_class_median(offset: int) -> Column:
        return map_class_values(
            stratum_col, {label - offset: median for label, median in medians.items()}
        )

    return scored.groupBy(stratum_col).agg(
        count("*").alias("n_rows"),
        F.min(score).alias("min_score"),
        get_class_median(0).alias("median_score"),
        F.max(score).alias("max_score"),
        count_if(score < get_class_median(-1)).alias("n_too_low"),
        count_if(score > get_class_median(+1)).alias("n_too_high"),
    )


def score_cutpoints(
    df: DataFrame, stratum_col: str, score_col: str, n_classes: int
) -> DataFrame:
    """Return the score quantiles that give equal-sized classes, with the share of rows labelled below each cut."""
    cuts = range(1, n_classes)
    partial_aggs = (
        with_partition_bucket(df.filter(is_answered(col(score_col))))
        .groupBy("_lane")
        .agg(
            count("*").alias("n_scores"),
            quantile_sketch(score_col).alias("sketch"),
            *(
                count_if(col(stratum_col).between(1, cut)).alias(f"stated_{cut}")
                for cut in cuts
            ),
        )
    )
    stats = partial_aggs.agg(
        F.sum("n_scores").alias("n_scores"),
        merged_quantiles("sketch", [cut / n_classes for cut in cuts]).alias(
            "cut_scores"
        ),
        array(*(F.sum(f"stated_{cut}") for cut in cuts)).alias("stated"),
    )
    return stats.select(
        "*", posexplode("cut_scores").alias("index", "cut_score")
    ).selectExpr(
        "index + 1 AS cut_no",
        "n_scores",
        "cut_score",
        "stated[index] / n_scores AS stated_share",
    )
