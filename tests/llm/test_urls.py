"""Test URL rules on hand-written cases and the character models against a Python reference. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from statistics import NormalDist, fmean, pvariance

import pytest

from rowprose.llm.queries import URL_RULES
from rowprose.llm.urls import (
    _CALIBRATION_FOLDS,
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    log_likelihood_ratios,
)
from tests.helpers import assert_same_rows, frame, physical_plan
from tests.llm.corpus import prose, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(frame(spark, rows, "page_id bigint, url string"))


def reference_log_likelihood(url, training_urls, order, min_count):
    next_char_counts = defaultdict(Counter)
    for text in ("\x02" * order + example + "\x03" for example in training_urls):
        for pos in range(order, len(text)):
            for length in range(order + 1):
                next_char_counts[text[pos - length : pos]][text[pos]] += 1
    text, total = "\x02" * order + url + "\x03", 0
    for pos in range(order, len(text)):
        probability = 1 / 256
        for counts in (
            next_char_counts[text[pos - length : pos]] for length in range(order + 1)
        ):
            if counts.total() >= min_count:
                probability = (counts[text[pos]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "é🏠x" * 30_000
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("ftp://org/fr/#top", "org", "/fr/", "org/fr/", ALLOW),
        (
            f"http://É.example.com{long_path}",
            "É.example.com",
            long_path,
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://internet/a://b.net/", "internet", "/a://b.net/", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in rows]), URL_RULES
    )
    actual = classified_df.collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in actual],
        [(n, *case[1:]) for n, case in rows],
    )
    assert {row.verdict for row in actual} == {ALLOW, BLOCK}
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(classified_df)
    )


def test_log_ratios_match_reference_witten_bell_models(spark, no_broadcasts):
    urls_by_label = {
        ALLOW: [f"a.org/{prose(n, 1)}" for n in range(40)],
        BLOCK: [f"b{n}.net/{n * 37}" for n in range(40)],
    }
    urls = [
        (url, label)
        for label, label_urls in urls_by_label.items()
        for url in label_urls
    ] + [("", None), ("🏠.org/7\n", None)]
    urls_df = frame(
        spark,
        [(n, *url) for n, url in enumerate(urls)],
        "url_no bigint, url string, label string",
    )
    block_scores, allow_scores = (
        [reference_log_likelihood(url, urls_by_label[label], 3, 4) for url, _ in urls]
        for label in (BLOCK, ALLOW)
    )
    expected = {
        n: block - allow
        for n, (block, allow) in enumerate(zip(block_scores, allow_scores, strict=True))
    }
    assert dict(log_likelihood_ratios(urls_df, 3, 4).collect()) == pytest.approx(
        expected
    )


def test_unmatched_urls_get_verdict_of_similar_urls(spark):
    def make_benign_url(host, n):
        return f"https://{host}/articles/{prose(n, 3).replace(' ', '-')}"

    def make_spam_url(host, n):
        return f"http://{n * 7919}.{host}/win.php?prize={n * 104729}"

    matched_urls = [
        make_url(host, n)
        for make_url, host in (
            (make_benign_url, "paper.test"),
            (make_spam_url, "lure.test"),
        )
        for n in range(150)
    ]
    unmatched_urls = [
        make_url("other.test", n)
        for make_url in (make_benign_url, make_spam_url)
        for n in range(200, 220)
    ]
    rules = [UrlRule(ALLOW, "paper.test"), UrlRule(BLOCK, "lure.test")]
    classified_df = classify_urls(
        pages(spark, enumerate(unmatched_urls + matched_urls)), rules
    )
    actual = sorted(classified_df.where("rule IS NULL").collect())
    assert [row.verdict for row in actual] == [ALLOW] * 20 + [BLOCK] * 20
    assert [round(row.block_probability, 1) for row in actual] == [0] * 20 + [1] * 20


def test_probabilities_match_gaussian_calibration_on_held_out_urls(spark):
    syllables_by_host = {
        "a": ("ka", "lo", "mi"),
        "b": ("ka", "lo", "tu"),
        "c": ("ka", "mi", "tu"),
    }
    urls = {
        f"x://{host}/{prose(n, 1 + n % 5, syllables)}"
        for host, syllables in syllables_by_host.items()
        for n in range(99)
    }
    classified_df = classify_urls(
        pages(spark, enumerate(sorted(urls))),
        [UrlRule(ALLOW, "a"), UrlRule(BLOCK, "b")],
    )
    rows = classified_df.selectExpr(
        "*", f"pmod(xxhash64('x://' || host || path), {_CALIBRATION_FOLDS}) = 0 AS held"
    ).collect()
    held_out_ratios = [
        [row.log_ratio for row in rows if row.held and row.host == host]
        for host in "ab"
    ]
    allow_pdf, block_pdf = (
        NormalDist(fmean(ratios), math.sqrt(fmean(map(pvariance, held_out_ratios)))).pdf
        for ratios in held_out_ratios
    )
    expected = [
        block_pdf(row.log_ratio) / (block_pdf(row.log_ratio) + allow_pdf(row.log_ratio))
        for row in rows
    ]
    assert [row.block_probability for row in rows] == pytest.approx(expected)
    url = f"x://{rows[0].host}{rows[0].path}"
    training_rows = [row for row in rows if not row.held]
    allow_score, block_score = (
        reference_log_likelihood(
            url, [f"x://{h}{r.path}" for r in training_rows if r.host == h], 4, 5
        )
        for h in "ab"
    )
    assert rows[0].log_ratio == pytest.approx(block_score - allow_score)


def test_block_rule_wins_ties_and_single_class_yields_null_probability(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "A.test")]
    classified_df = classify_urls(
        pages(spark, enumerate(["http://a.test/", "http://aa.test/"])), rules
    )
    assert [
        (row.verdict, row.block_probability) for row in sorted(classified_df.collect())
    ] == [(BLOCK, None), (ALLOW, None)]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(pages(spark, []), []).collect() == []
