"""Weighted data mixing, with token budgets allocated top-down over a hierarchy of domain, language and source.

Each node splits its budget among its children by weight. If a child's share exceeds its token capacity, the shortfall
is redistributed to its siblings. It only moves up to the parent's siblings once all children are exhausted.

Each leaf is then sampled as a sequence of *epochs*, each a differently seeded permutation of its documents, by taking
the shortest prefix that meets the budget. This needs only two values per leaf, the number of full epochs and a cutoff
in the next one, so texts are never sorted or grouped. The module uses only built-in DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rowprose.functions.literals import constant_map
from rowprose.operators.joins import lookup_join
from rowprose.workspace import SizedTable, materialize, store

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

_LEAF_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and sampling limits for a data mixture.

    `domains` maps each domain to its sources; unlisted sources belong to the `unknown` domain. `weights` holds, per
    level, each node's weight relative to its siblings, keyed by name (`"de"`) or by path (`"web/de"`). Paths take
    precedence. Unlisted nodes use `default_weight`, and a weight of zero excludes a node. `total_tokens` defaults to
    the corpus size. No document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, Collection[str]] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            self.default_weight,
            *(weight for level in self.weights.values() for weight in level.values()),
        ]
        sources = [
            source
            for domain_sources in self.domains.values()
            for source in domain_sources
        ]
        if not set(self.weights) <= set(LEVELS):
            raise ValueError(
                f"weights are given per level, and the levels are {', '.join(LEVELS)}"
            )
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite and not negative")
        if len(sources) != len(set(sources)):
            raise ValueError("a source can belong to one domain only")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and total_tokens must not be negative"
            )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null. This is the default token count."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def select_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample documents by their `lang` and `source` columns, returning one row per sampled occurrence.

    The output columns are `doc_id`, the leaf's `domain`, `lang` and `source`, the zero-based `epoch`, `draw` (the sort
    key within the leaf and epoch), and `n_tokens` (`tokens` if given, otherwise `word_count`).

    Documents are never truncated, so a leaf can exceed its budget, by less than the size of its last document. If the
    corpus cannot fill the total budget, all of it is sampled `max_epochs` times. A null language or source becomes
    `unknown`. Null and empty texts count as zero tokens and are included if they fall within the prefix; a leaf with no
    tokens produces no rows. Within a leaf, rows with the same id, or with a null id, tie in every epoch and are sampled
    together. Texts are counted in full at any length, extra columns are ignored, and empty input returns no rows.
    """
    token_counts = _sizes(docs, tokens)
    sampled = _apply_sampling_plan(
        token_counts, _build_sampling_plan(token_counts, config), config
    )
    return sampled.select(
        "doc_id", *LEVELS, "epoch", _draw(config, "epoch").alias("draw"), "n_tokens"
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the rows sampled by `select_mixture`, once per occurrence, with their original columns."""
    keyed_docs = docs.select("doc_id", *_leaf_keys(), struct("*").alias("row"))
    return _apply_sampling_plan(
        keyed_docs, _build_sampling_plan(_sizes(docs, tokens), config), config
    ).select("row.*")


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `domain` and an integer token `budget` to a table of `lang`, `source` and `leaf_tokens`."""
    source_to_domain = {
        source: domain
        for domain, sources in config.domains.items()
        for source in sources
    }
    domain = coalesce(
        try_element_at(constant_map(source_to_domain, "string", "string"), "source"),
        lit(UNKNOWN),
    )
    paths = [LEVELS[:depth] for depth in range(1, len(LEVELS) + 1)]
    is_included = least(*(_node_weight(config, path) for path in paths)) > 0
    capacity = when(is_included, col("leaf_tokens") * config.max_epochs).otherwise(0)
    leaves_with_domain = leaves.withColumn("domain", domain)
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
    budgets = None
    for path in paths:
        nodes = (
            leaves_with_domain.groupBy(*path)
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        if budgets is None:
            nodes = nodes.withColumn("shared", lit(total_tokens).cast("bigint"))
        else:
            nodes = nodes.join(
                budgets.withColumnRenamed("budget", "shared"), list(path[:-1])
            )
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", _node_weight(config, path)), path
        )
    return leaves_with_domain.join(budgets, list(LEVELS), "left").fillna(0, "budget")


def _leaf_keys() -> list[Column]:
    return [
        coalesce(col(name).cast("string"), lit(UNKNOWN)).alias(name)
        for name in _LEAF_COLUMNS
    ]


def _sizes(docs: DataFrame, tokens: Column | None) -> DataFrame:
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    return materialize(
        docs.select("doc_id", *_leaf_keys(), n_tokens.alias("n_tokens")), "token-counts"
    )


def _node_weight(config: MixtureConfig, path: Sequence[str]) -> Column:
    weight_map = constant_map(config.weights.get(path[-1], {}), "string", "double")
    by_path = try_element_at(weight_map, concat_ws("/", *path))
    by_name = try_element_at(weight_map, path[-1])
    return coalesce(by_path, by_name, lit(float(config.default_weight)))


def _allocate_sibling_budgets(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split the parent budget `shared` among siblings by water-filling: each gets `min(capacity, weight * rate)`.

    Siblings are exhausted in ascending order of capacity per weight. For each node, assuming that all earlier siblings
    are exhausted gives a lower bound on the rate for the rest, so the true rate is the maximum of these bounds.
    """
    sibling_window = Window.partitionBy(*path[:-1])
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), path[-1])
    desc_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc(path[-1])
    )
    available_budget = (
        col("shared") - F.sum("capacity").over(asc_window) + col("capacity")
    )
    with_rate = nodes.withColumn(
        "rate", available_budget / F.sum("weight").over(desc_window)
    )
    flagged = with_rate.withColumn(
        "exhausted",
        col("capacity") <= col("weight") * F.max("rate").over(sibling_window),
    )
    remaining_budget = col("shared") - F.sum(expr("if(exhausted, capacity, 0)")).over(
        sibling_window
    )
    active_weight = F.sum(expr("if(exhausted, 0, weight)"))
    # Rounding the running total instead of each share keeps the sum exact.
    running_total = F.round(
        remaining_budget
        * try_divide(active_weight.over(asc_window), active_weight.over(sibling_window))
    ).cast("bigint")
    share = col("so_far") - lag("so_far", default=0).over(asc_window)
    budget = when(col("exhausted"), col("capacity")).otherwise(least("capacity", share))
    return flagged.withColumn("so_far", running_total).select(
        *path, budget.alias("budget")
    )


def _draw(config: MixtureConfig, epoch_col: str) -> Column:
    """Return a document's sort key within an epoch. Hashing one integer is injective, so distinct ids never tie."""
    return xxhash64(
        lit(config.seed), col(epoch_col).cast("int"), col("doc_id").cast("bigint")
    )


def _build_sampling_plan(token_counts: DataFrame, config: MixtureConfig) -> SizedTable:
    """Compute each leaf's `domain`, number of `whole_epochs` and `last_draw` cutoff in the partial epoch, if any.

    The cutoff is found in two passes: first across hash ranges of `draw`, then within one range. A leaf with n
    documents has about sqrt(n) ranges, so neither pass sorts more than about sqrt(n) rows per leaf.
    """
    leaves = token_counts.groupBy(*_LEAF_COLUMNS).agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("leaf_tokens")
    )
    allocated = allocate_budgets(materialize(leaves, "leaves"), config).filter(
        "budget > 0"
    )
    epochs = allocated.selectExpr(
        *LEVELS,
        "int(budget DIV leaf_tokens) AS whole_epochs",
        "budget % leaf_tokens AS lacking",
        "63 - int(log2(n_documents) / 2) AS range_bits",
    )
    budgets = store(epochs, "budgets")
    hashed = (
        lookup_join(token_counts, budgets, _LEAF_COLUMNS, ["doc_id"], "inner")
        .withColumn("draw", _draw(config, "whole_epochs"))
        .withColumn("range", expr("shiftright(draw, range_bits)"))
    )
    cutoff_ranges = store(_find_budget_cutoff(hashed, "range"), "last-ranges")
    candidates = lookup_join(
        hashed.drop("lacking"),
        cutoff_ranges,
        [*_LEAF_COLUMNS, "range"],
        salt_by=(),
        how="inner",
    )
    cutoffs = _find_budget_cutoff(candidates, "draw").select(
        *_LEAF_COLUMNS, col("draw").alias("last_draw")
    )
    return store(
        budgets.frame.select(*LEVELS, "whole_epochs").join(
            cutoffs, _LEAF_COLUMNS, "left"
        ),
        "mixture-plan",
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's `order_col` value at which the cumulative token count reaches the remaining budget, `lacking`.

    In the output, `lacking` is the budget still unfilled just before that value.
    """
    totals = df.groupBy(*_LEAF_COLUMNS, "lacking", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*_LEAF_COLUMNS).orderBy(order_col)
    ) - col("n_tokens")
    remaining = totals.withColumn("lacking", col("lacking") - preceding_tokens)
    return remaining.filter("lacking BETWEEN 1 AND n_tokens").drop("n_tokens")


def _apply_sampling_plan(
    df: DataFrame, plan: SizedTable, config: MixtureConfig
) -> DataFrame:
    within_cutoff = coalesce(
        _draw(config, "whole_epochs") <= col("last_draw"), lit(False)
    )
    joined = lookup_join(df, plan, _LEAF_COLUMNS, ["doc_id"], "inner")
    sampled = joined.withColumn(
        "times", col("whole_epochs") + within_cutoff.cast("int")
    ).filter("times > 0")
    return sampled.withColumn("epoch", explode(sequence(lit(0), col("times") - 1)))
