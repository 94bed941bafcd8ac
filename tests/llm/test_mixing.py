"""Test token budget allocation and document sampling against hand-computed values and Python references."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, length, lit, xxhash64

from rowprose.llm.mixing import (
    MixtureConfig,
    allocate_budgets,
    mix_documents,
    select_mixture,
)
from tests.helpers import assert_same_rows, frame, physical_plan
from tests.llm.corpus import documents, edge_case_documents, prose

TREE = MixtureConfig(
    domains={"web": ["a", "b", "c"], "books": ["d"]},
    weights={
        "domain": {"web": 3, "books": 1, "unknown": 0},
        "source": {"c": 2, "web/de/c": 0},
    },
    max_epochs=2,
)
LEAVES = [
    ("en", "a", 10),
    ("en", "b", 100),
    ("en", "c", 200),
    ("de", "a", 500),
    ("de", "c", 9),
    ("en", "d", 5000),
]


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(160, [15, 15, 30, 60, 0, 40], id="no shortage"),
        pytest.param(
            800, [20, 93, 187, 300, 0, 200], id="sources make up for their sibling"
        ),
        pytest.param(
            2000, [20, 200, 400, 880, 0, 500], id="a language makes up for its sibling"
        ),
        pytest.param(
            4000, [20, 200, 400, 1000, 0, 2380], id="a domain makes up for its sibling"
        ),
        pytest.param(
            10**15, [20, 200, 400, 1000, 0, 10_000], id="everything is exhausted"
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, budgets):
    leaves_df = frame(
        spark,
        [*LEAVES, ("en", "unlisted", 70)],
        "lang string, source string, leaf_tokens bigint",
    )
    budgets_df = allocate_budgets(leaves_df, replace(TREE, total_tokens=total)).select(
        "lang", "source", "budget"
    )
    expected = [
        (lang, source, budget)
        for (lang, source, _), budget in zip(LEAVES, budgets, strict=True)
    ]
    assert_same_rows(budgets_df.collect(), [*expected, ("en", "unlisted", 0)])


def reference_budgets(capacities, weights, total, path=()):
    """Recursively allocate `total` by weight, capping each child at its capacity and redistributing the excess."""
    if path in capacities:
        return {path: total}
    child_caps, shares = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_caps[leaf[len(path)]] += capacity
    while pending := child_caps.keys() - shares.keys():
        targets = {
            name: (total - sum(shares.values()))
            * weights[name]
            / sum(map(weights.get, pending))
            for name in pending
        }
        shares |= {
            name: child_caps[name]
            for name in pending
            if targets[name] > child_caps[name]
        } or targets
    child_budgets = (
        reference_budgets(capacities, weights, share, (*path, name))
        for name, share in shares.items()
    )
    return {
        leaf: budget for budgets in child_budgets for leaf, budget in budgets.items()
    }


@pytest.mark.parametrize("fill", [0.1, 0.5, 0.95])
def test_budgets_match_reference_on_random_trees(spark, fill):
    rng = random.Random(fill)
    names = {
        "domain": ["d0", "d1", "d2"],
        "lang": ["en", "de", "fr"],
        "source": [f"s{n}" for n in range(12)],
    }
    domains = {
        domain: names["source"][n::3] for n, domain in enumerate(names["domain"])
    }
    weights = {
        level: {name: rng.uniform(0.1, 9) for name in members}
        for level, members in names.items()
    }
    paths = [
        (domain, lang, source)
        for domain in domains
        for lang in names["lang"]
        for source in domains[domain]
    ]
    sizes = {path: int(10 ** rng.uniform(2, 6)) for path in rng.sample(paths, 28)}
    total = int(fill * sum(sizes.values()))
    leaves_df = frame(
        spark,
        [(*path[1:], n) for path, n in sizes.items()],
        "lang string, source string, leaf_tokens long",
    )
    actual = allocate_budgets(
        leaves_df, MixtureConfig(domains, weights, total_tokens=total, max_epochs=1)
    ).collect()
    expected = reference_budgets(
        sizes, weights["domain"] | weights["lang"] | weights["source"], total
    )
    assert {
        (row.domain, row.lang, row.source): row.budget for row in actual
    } == pytest.approx(expected, abs=3)
    assert sum(row.budget for row in actual) == total


def test_selects_shortest_epoch_ordered_prefix_that_meets_leaf_budget(
    spark, no_broadcasts
):
    rng = random.Random(1)
    rows = [
        (n, prose(n, rng.randrange(30)), "xx", "hot" if n < 900 else "small")
        for n in range(1000)
    ]
    docs_df = documents(spark, rows)
    selected_df = select_mixture(docs_df, MixtureConfig(total_tokens=7000, seed=7))
    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2, 3])))
    expected, tokens_by_source = [], Counter()
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(7), "epoch", "doc_id")
    ).collect():
        if tokens_by_source[row.source] < 3500:
            expected.append((row.doc_id, row.epoch))
            tokens_by_source[row.source] += len(row.text.split())
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(selected_df.select("doc_id", "epoch").collect(), expected)


def test_upsamples_edge_case_rows_unchanged_without_udfs_or_shuffle(spark):
    docs_df = documents(spark, edge_case_documents(0))
    mixed_df = mix_documents(docs_df, MixtureConfig(total_tokens=10**9, max_epochs=2))
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        mixed_df.collect(),
        2 * docs_df.where("lang = 'xx' AND source = 'web'").collect(),
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", physical_plan(mixed_df)
    )


def test_null_lang_and_source_map_to_weighted_unknown_leaf(spark):
    docs_df = documents(spark, [(1, "a b", None, None), (2, "c d", "xx", "web")])
    selected_df = select_mixture(
        docs_df, MixtureConfig(weights={"lang": {"xx": 0}}), tokens=length("text")
    ).drop("draw")
    assert sorted(selected_df.collect()) == [
        (1, "unknown", "unknown", "unknown", epoch, 3) for epoch in (0, 1)
    ]


def test_empty_input_returns_empty_mixture(spark):
    assert select_mixture(documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {"topic": {}}},
        {"default_weight": -1},
        {"domains": {"a": ["x"], "b": ["x"]}},
        {"max_epochs": 0},
    ],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError, match="level|negative|one domain"):
        MixtureConfig(**settings)
