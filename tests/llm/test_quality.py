"""Test quality counts against a pure-Python reference and check per-group adaptive limits."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rowprose.llm import quality, sketch
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import documents, edge_case_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def test_counts_and_base_verdicts_match_reference(spark, no_broadcasts):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "🏠",
        "#",
        "<>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        *(f"{prose(2, n)} " * 2 + prose(3, 100 - 2 * n) for n in (25, 26)),
    ]
    rows = [*enumerate(boundary_texts + texts), *edge_case_documents(1000)]
    actual = quality.evaluate_quality(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(row[0], *reference_counts(row[1] or "")) for row in rows],
    )
    failed_by_id = {row.doc_id: row.base_failed for row in actual}
    assert [failed_by_id[doc_id] for doc_id in (0, 1, 2, 3, 1000, 1001)] == [
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert all(
        row.kept is (not row.base_failed and not row.failed_rules) for row in actual
    )


def test_limits_adapt_to_language_and_source(spark):
    def make_long_words(seed):
        return prose(seed, 80, ("schaft", "lichkeit", "ungen", "bericht", "stelle"))

    def make_code(seed):
        return prose(seed, 80).replace("a", "$")

    text_factories = {
        ("xx", "web"): lambda seed: prose(seed, 80),
        ("de", None): make_long_words,
        ("xx", "code"): make_code,
    }
    rows = [
        (None, make_text(seed), *group)
        for group, make_text in text_factories.items()
        for seed in range(60)
    ]
    rows += [
        (1, make_long_words(1), "xx", "web"),
        (2, make_code(1), "xx", "web"),
        (3, prose(1, 80), "de", None),
    ]
    rows += [
        (4, make_long_words(1), "de", "tiny"),
        (5, prose(1, 80), "de", "tiny"),
        (6, prose(1, 80), None, None),
    ]
    docs_df = documents(spark, rows)
    rejected_df = (
        quality.evaluate_quality(docs_df)
        .where("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert dict(rejected_df.collect()) == {
        1: ["word_length"],
        2: ["symbols"],
        3: ["word_length"],
        5: ["word_length"],
    }
    expected = [row for row in docs_df.collect() if row.doc_id not in (1, 2, 3, 5)]
    assert_same_rows(quality.drop_low_quality(docs_df).collect(), expected)


def reference_limits(rows, rule, error=0.0):
    """Return `(low, high)` limits from exact quantiles of valid rows, widened for the worst-case relative `error`."""
    tail = rule.tail - 2 * math.sqrt(rule.tail * (1 - rule.tail) / len(rows))
    lower, median, upper = np.quantile(
        rows[rule.count] / rows[rule.per], [1 - tail, 0.5, tail], method="inverted_cdf"
    )
    step = np.quantile(1 / rows[rule.per], 0.75, method="inverted_cdf")
    margin = 3 * max(
        upper - median, rule.two_sided * (median - lower), step
    ) + 7 * error * max(upper, step)
    return lower - margin if rule.two_sided else 0, upper + margin


def test_verdicts_match_exact_quantiles_within_sketch_error(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.1/documents.parquet"))
    verdicts_df = quality.evaluate_quality(docs_df).join(docs_df.drop("text"), "doc_id")
    valid_pdf = verdicts_df.where("NOT base_failed").toArrow().to_pandas()
    n_borderline = 0
    for (lang, _), group in valid_pdf.groupby(["lang", "source"]):
        baseline_pdf = next(
            pdf
            for pdf in (group, valid_pdf[valid_pdf.lang == lang], valid_pdf)
            if len(pdf) >= 50
        )
        for rule in quality.RULES:
            ratios = group[rule.count] / group[rule.per]
            passed = [rule.name not in names for names in group.failed_rules]
            within_strict, within_loose = (
                ratios.between(
                    *reference_limits(baseline_pdf, rule, sign * sketch.RELATIVE_ERROR)
                )
                for sign in (-1, 1)
            )
            assert (within_strict <= passed).all() and (within_loose >= passed).all()
            n_borderline += (within_strict != within_loose).sum()
    assert n_borderline < 0.03 * len(valid_pdf)


def test_limits_use_tail_quantiles_when_quartiles_are_zero(spark):
    def make_symbol_text(seed, n_symbols):
        return prose(seed, 100) + "#" * n_symbols

    tails = {"plain": 0, "forum": 4, "code": 12}
    rows = [
        (None, make_symbol_text(n, tail * (n < 22)), "xx", source)
        for source, tail in tails.items()
        for n in range(100)
    ]
    test_rows = [
        (n, make_symbol_text(1, n), "xx", source)
        for source in tails
        for n in (2, 10, 30)
    ]
    docs_df = documents(spark, rows + test_rows)
    limits_df = quality.compute_adaptive_limits(
        quality.sketch_ratios(quality.measure(docs_df))
    )
    upper_limits = dict(
        limits_df.selectExpr("group.source", "limits.symbols.high").collect()
    )
    assert upper_limits == pytest.approx(
        {"plain": 0.03, "forum": 0.16, "code": 0.48}, rel=0.01
    )
    rejected_df = quality.evaluate_quality(docs_df).where(
        "array_contains(failed_rules, 'symbols')"
    )
    assert sorted(row.doc_id for row in rejected_df.collect()) == [10, 30, 30]


def test_merged_sketches_match_single_sketch_and_preserve_error_bound(spark):
    values = [0.0] * 500 + np.random.default_rng(1).lognormal(0, 3, 4500).tolist()
    df = frame(
        spark,
        [(1, n % 7, value) for n, value in enumerate([*values, None])],
        "a int, part int, x double",
    )
    merged_df = sketch.merge(sketch.build(df, ["a", "part"], "x"), ["a"])
    assert_same_rows(merged_df.collect(), sketch.build(df, ["a"], "x").collect())
    probabilities = {"zero": 0.05, "low": 0.25, "high": 0.99}
    _, n, *estimates = sketch.estimate_quantiles(
        merged_df, ["a"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert (n, estimates) == (5000, pytest.approx(exact, rel=sketch.RELATIVE_ERROR))


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
