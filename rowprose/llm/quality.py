"""Document quality filters with adaptive thresholds per language and source.

Fixed thresholds do not generalize: a word length limit tuned for English rejects German, and a symbol limit rejects
every page of a programming source. Instead, each ratio gets a quantile sketch per language and source, and a document
fails if it is an outlier in its group: several *spreads* beyond the *tail* quantile, where the spread is the distance
from the median to that quantile. No rule hard-codes a threshold, and a group without outliers loses no documents.

Most texts have no symbols or repetition, so even the tail quantile may be zero. Ratios of counts are discrete, however,
so the spread has a lower bound: the *step* by which one more occurrence changes the ratio in the group's shorter texts.
The step is also estimated from a sketch.

Texts are scanned once. Sketching, computing limits and joining them back use only a few metrics per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    min_by,
    size,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rowprose.llm import sketch
from rowprose.llm.tasks import fields, map_texts
from rowprose.llm.text import words
from rowprose.operators.joins import lookup_join
from rowprose.workspace import materialize, store

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITE_SPACE_AND_CONTINUATION_BYTES = bytes(
    [*range(0x09, 0x0E), 0x20, *range(0x80, 0xC0)]
)
_GROUP, _LANGUAGE, _CORPUS = range(3)
# A small group may contain extra outliers by chance, so move its tail quantile inward by this many standard errors.
_SAFETY_FACTOR = 2
_STEP_FRACTION = 0.75


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two `COUNT_COLUMNS`. Flags high values, and also low ones if `two_sided`.

    `tail` is the fraction of a group assumed to be clean. Defects more frequent than `1 - tail` are treated as normal
    for that group.
    """

    name: str
    count: str
    per: str
    tail: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.9, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.9),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.99),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.99),
)


@dataclass(frozen=True)
class QualityConfig:
    """Settings for the document quality checks.

    Attributes:
        rules: The ratios to check against adaptive limits.
        reach: Distance from the tail quantile to the limit, in spreads.
        min_documents: Minimum group size. Smaller groups fall back to language-level limits, and smaller languages
            to corpus-level limits.
        min_words: Minimum word count, regardless of group.
        max_repeat_percent: Maximum percentage of repeated words, regardless of group.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_documents: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_QUALITY_CONFIG = QualityConfig()


def measure(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `group` (a struct of `lang` and `source`) and these counts over the full text.

        n_words, word_chars  words, and the code points in them
        n_symbols            characters among # * $ % & | < >
        n_lines              non-blank lines, split on LF
        n_dup_lines          non-blank lines that duplicate an earlier line
        n_repeat_words       words covered by a trigram that occurs more than once

    All counts are zero for null or blank text.
    """
    return docs.select("doc_id", *_metric_columns())


def sketch_ratios(
    metrics_df: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Build ratio and step sketches per `group` and `rule` from the documents that pass the base checks.

    Sketches from multiple batches can be combined with a union.
    """
    values = (
        struct(
            lit(rule.name),
            lit(is_step),
            try_divide(lit(1) if is_step else rule.count, rule.per),
        )
        for rule in config.rules
        for is_step in (False, True)
    )
    values_df = metrics_df.filter(~_fails_base_checks(config)).select(
        "group", inline(array(*values))
    )
    return sketch.build(
        values_df.toDF("group", "rule", "is_step", "value"),
        ["group", "rule", "is_step"],
        "value",
    )


def compute_adaptive_limits(
    sketches: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return one row per `group` with `limits`, a map from rule name to its `low` and `high` bounds."""
    pools = array(
        _group_key(_GROUP, "group.lang", "group.source"),
        _group_key(_LANGUAGE, "group.lang"),
        _group_key(_CORPUS),
    )
    keys = ["pool", "rule", "is_step"]
    rules = config.rules
    merged_df = sketch.merge(sketches.withColumn("pool", explode(pools)), keys)
    base_tail = _lookup_by_rule(rules, lambda rule: lit(rule.tail))
    tail = greatest(
        base_tail - _SAFETY_FACTOR * sqrt(base_tail * (1 - base_tail) / col("total")),
        lit(0.5),
    )
    quantiles_df = sketch.estimate_quantiles(
        merged_df,
        keys,
        {"lower": 1 - tail, "median": 0.5, "upper": tail, "step": _STEP_FRACTION},
    )
    ratio_aggs = (
        min_by(name, "is_step").alias(name)
        for name in ("n", "lower", "median", "upper")
    )
    rule_stats = quantiles_df.groupBy("pool", "rule").agg(
        *ratio_aggs, max_by("step", "is_step").alias("step")
    )
    bounds = struct(
        "rule",
        _lookup_by_rule(rules, lambda rule: _outlier_bounds(rule, config.reach)).alias(
            "fences"
        ),
    )
    pool_limits = rule_stats.groupBy("pool").agg(
        F.max("n").alias("n"), collect_list(bounds).alias("limits")
    )
    eligible_pools = pool_limits.filter(
        (col("n") >= config.min_documents) | (col("pool.level") == _CORPUS)
    )
    group_pools = sketches.select("group").distinct().withColumn("pool", explode(pools))
    candidates_df = lookup_join(
        group_pools,
        store(eligible_pools, "pooled-limits"),
        ["pool"],
        ["group"],
        "inner",
    )
    return candidates_df.groupBy("group").agg(
        map_from_entries(min_by("limits", "pool.level")).alias("limits")
    )


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS` (see `measure`) and check results. Requires `lang` and `source`.

    `base_failed` flags texts that fail the group-independent checks, including null and empty texts. For all others,
    `failed_rules` lists the adaptive rules violated. Limits are inclusive, and a single occurrence always passes.
    `kept` is true if the text passes both kinds of check.

    Texts are never truncated. A null language or source is treated as a distinct value. Duplicate rows are all counted
    and returned, extra columns are ignored, and empty input produces empty output.
    """
    metrics_df = materialize(measure(docs), "quality-counts")
    return _apply_quality_limits(metrics_df, metrics_df, config).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "failed_rules", "kept"
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = DEFAULT_QUALITY_CONFIG
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input columns. Scans the texts twice."""
    docs_with_metrics = docs.select(
        "doc_id", struct("*").alias("row"), *_metric_columns()
    )
    return (
        _apply_quality_limits(docs_with_metrics, measure(docs), config)
        .filter("kept")
        .select("row.*")
    )


def _metric_columns() -> tuple[Column, Column]:
    group = struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    return group.alias("group"), fields(
        map_texts(_count, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    )


def _apply_quality_limits(
    metrics_df: DataFrame, corpus_metrics_df: DataFrame, config: QualityConfig
) -> DataFrame:
    """Compute limits from the corpus metrics, join them to `metrics_df` and add the check result columns."""
    sketches = materialize(sketch_ratios(corpus_metrics_df, config), "quality-sketches")
    limits = store(compute_adaptive_limits(sketches, config), "quality-limits")
    violations = (
        when(~_fails_base_checks(config) & _violates_rule(rule), rule.name)
        for rule in config.rules
    )
    result_cols = {
        "base_failed": _fails_base_checks(config),
        "failed_rules": array_compact(array(*violations)),
    }
    evaluated_df = lookup_join(metrics_df, limits, ["group"], ["doc_id"]).withColumns(
        result_cols
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _group_key(
    level: int, lang: str = "string(NULL)", source: str = "string(NULL)"
) -> Column:
    return expr(f"struct({level} AS level, {lang} AS lang, {source} AS source)")


def _fails_base_checks(config: QualityConfig) -> Column:
    n_words = col("n_words")
    return (n_words < config.min_words) | (
        100 * col("n_repeat_words") > config.max_repeat_percent * n_words
    )


def _lookup_by_rule(
    rules: Sequence[QualityRule], value_fn: Callable[[QualityRule], Column]
) -> Column:
    return coalesce(*(when(col("rule") == rule.name, value_fn(rule)) for rule in rules))


def _outlier_bounds(rule: QualityRule, spread_multiplier: float) -> Column:
    lower, median, upper = map(col, ("lower", "median", "upper"))
    margin = spread_multiplier * greatest(
        upper - median, median - lower if rule.two_sided else lit(0.0), "step"
    )
    return struct(
        (lower - margin if rule.two_sided else lit(0.0)).alias("low"),
        (upper + margin).alias("high"),
    )


def _violates_rule(rule: QualityRule) -> Column:
    limits = try_element_at("limits", lit(rule.name))
    return (col(rule.count) != 1) & ~try_divide(rule.count, rule.per).between(
        limits["low"], limits["high"]
    )


def _count(text: bytes) -> tuple[int, ...]:
    # Use the position of each word's first occurrence as its id.
    word_ids = np.fromiter(map({}.setdefault, words(text), count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _WHITE_SPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(word_ids),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(lines),
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    if len(word_ids) <= 3:
        return 0
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:],
        return_inverse=True,
        return_counts=True,
    )
    return np.count_nonzero(np.convolve(counts[trigram_ids] > 1, np.ones(3, bool)))
