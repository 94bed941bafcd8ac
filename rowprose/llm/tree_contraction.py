"""Subtree totals for an arbitrary forest, computed by parallel tree contraction (Miller and Reif, 1985).

Each round performs two joins. *Rake* merges all leaves into their parents. *Compress* splices single-child nodes out
of their chains, never removing two adjacent nodes in the same round. The forest shrinks geometrically, so a chain of a
million nodes takes about twenty rounds. Expansion then processes the rounds in reverse: a spliced node's total is its
accumulated weight plus the total of its former child.

Each live node tracks two sums per weight. `own` is the node's weight plus everything raked into it. `carried` is the
weight of the nodes spliced out between it and its current parent, so it counts toward the parent but not the node.

Child rows are aggregated before they are joined to the parent, and all other joins have unique keys, so no node can
become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from rowprose.functions.literals import quoted
from rowprose.workspace import materialize, scratch_scope

_RAKED, _SPLICED, _LIVE = range(3)


def subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return each `node` with the integer columns in `weights` summed over the node and all its descendants.

    `nodes` must be a materialized table with a unique integer `node`, a nullable `parent`, `depth` and `n_children`.
    Null weights are treated as zero. Empty input produces empty output.
    """
    sums = range(len(weights))
    live = nodes.selectExpr(
        *("node", "parent", "depth", "n_children"),
        *(
            f"coalesce(bigint({quoted(name)}), 0) AS own_{n}"
            for n, name in enumerate(weights)
        ),
        *_format_per_sum(sums, "0L AS carried_{n}"),
    )
    with scratch_scope(nodes.sparkSession) as outer_scope:
        rounds = list(_contract(live, sums))
        totals = _resolved_totals(rounds[-1], _LIVE, sums)
        for contracted in reversed(rounds):
            totals = _expand(totals, contracted, sums).union(
                _resolved_totals(contracted, _RAKED, sums)
            )
        return outer_scope.materialize(totals, "subtree-totals").toDF("node", *weights)


def _contract(live: DataFrame, sums: range) -> Iterator[DataFrame]:
    """Yield the materialized result of each contraction round until no live node has children.

    Coin flips break symmetry: a node is spliced out if it flips heads and its only child flips tails. Early rounds use
    successive bits of the depth as the flips, which halves every chain in the original forest. Later rounds use hashes
    to handle chains created by raking.
    """
    n_depth_bits = 1
    for round_index in count():
        coin_flip = (
            f"bit_get(bigint(depth), {round_index})"
            if round_index < n_depth_bits
            else f"xxhash64({round_index}, node) & 1"
        )
        observation = Observation()
        metrics = map(
            expr,
            (
                f"count_if(fate = {_LIVE} AND n_children > 0) AS n_parents",
                "max(depth) AS deepest",
            ),
        )
        contracted = materialize(
            _rake(live.withColumn("heads", expr(coin_flip)), sums).observe(
                observation, *metrics
            ),
            "raked",
        )
        yield contracted
        if not observation.get["n_parents"]:
            return
        n_depth_bits = max(n_depth_bits, observation.get["deepest"].bit_length())
        live = _compress(contracted, sums)


def _rake(live: DataFrame, sums: range) -> DataFrame:
    """Merge leaves into their parents and return every input node with its status in `fate`.

    For a node with one remaining `child`, the `between_*` columns hold that child's carried sums.
    """
    child_aggs = (
        "count_if(n_children > 0) AS n_left",
        "max(node) FILTER (WHERE n_children > 0) AS child",
        "max(heads) FILTER (WHERE n_children > 0) AS child_heads",
        *_format_per_sum(
            sums, "sum(carried_{n}) FILTER (WHERE n_children > 0) AS between_{n}"
        ),
        *_format_per_sum(
            sums,
            "sum(own_{n} + carried_{n}) FILTER (WHERE n_children = 0) AS raked_{n}",
        ),
    )
    child_stats = (
        live.groupBy("parent")
        .agg(*map(expr, child_aggs))
        .withColumnRenamed("parent", "node")
    )
    status_cases = f"CASE WHEN n_left IS NULL THEN {_RAKED} WHEN n_left = 1 AND heads > child_heads THEN {_SPLICED}"
    return live.join(child_stats, "node", "left").selectExpr(
        *(
            "node",
            "parent",
            "depth",
            "n_left AS n_children",
            "child",
            f"{status_cases} ELSE {_LIVE} END AS fate",
        ),
        *_format_per_sum(
            sums,
            "own_{n} + coalesce(raked_{n}, 0) AS own_{n}",
            "carried_{n}",
            "between_{n}",
        ),
    )


def _compress(raked: DataFrame, sums: range) -> DataFrame:
    """Return the remaining live nodes. The child of a spliced node inherits that node's parent and carries its sums."""
    spliced = raked.filter(f"fate = {_SPLICED}").selectExpr(
        "child AS node",
        "true AS skips",
        "parent AS grandparent",
        *_format_per_sum(sums, "own_{n} + carried_{n} AS passed_{n}"),
    )
    remaining = raked.filter(f"fate = {_LIVE}").join(spliced, "node", "left")
    return remaining.selectExpr(
        *("node", "if(skips, grandparent, parent) AS parent", "depth", "n_children"),
        *_format_per_sum(
            sums, "own_{n}", "carried_{n} + coalesce(passed_{n}, 0) AS carried_{n}"
        ),
    )


def _resolved_totals(contracted: DataFrame, status: int, sums: range) -> DataFrame:
    """Return the totals of the nodes with the given status, which must have no remaining children."""
    return contracted.filter(f"fate = {status}").selectExpr(
        "node", *_format_per_sum(sums, "own_{n} AS total_{n}")
    )


def _expand(totals: DataFrame, contracted: DataFrame, sums: range) -> DataFrame:
    """Extend the totals of a round's remaining nodes with the totals of the nodes spliced out in that round."""
    spliced = contracted.filter(f"fate = {_SPLICED}")
    spliced_parents = spliced.selectExpr(
        "child AS node",
        "node AS above",
        *_format_per_sum(sums, "own_{n} + between_{n} AS gap_{n}"),
    )
    stack_args = ", ".join(
        [*totals.columns, "above", *_format_per_sum(sums, "total_{n} + gap_{n}")]
    )
    expanded = (
        totals.join(spliced_parents, "node", "left")
        .selectExpr(f"stack(2, {stack_args})")
        .toDF(*totals.columns)
    )
    return expanded.filter("node IS NOT NULL")


def _format_per_sum(sums: range, *templates: str) -> list[str]:
    return [template.format(n=n) for n in sums for template in templates]
