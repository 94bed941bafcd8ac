"""URL filtering with host and path rules, falling back to two character-level models for unmatched URLs.

One variable-order Markov model is trained on the URLs that the rules allow, and another on those they block. Each
character is predicted from every context of up to `order` characters that is frequent enough in the class, and the
predictions are interpolated from shortest to longest context with Witten-Bell smoothing. A URL's score is its
per-character log-likelihood ratio. One fifth of the rule-matched URLs are held out from training and used to calibrate
that score into a probability.

The models are tables that grow with the data and are applied with joins. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    rint,
    sort_array,
    struct,
    substring_index,
    translate,
    var_pop,
    when,
    xxhash64,
)

from rowprose.functions.literals import constant_array
from rowprose.operators.joins import lookup_join
from rowprose.workspace import SizedTable, materialize, store

ALLOW, BLOCK = "allow", "block"

_CLASSES = (ALLOW, BLOCK)
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4
# URLs are exploded to one row per byte, so partitions must be much smaller than Spark's default.
_URL_BYTES_PER_TASK = 16 * 1024 * 1024
_UNITS_PER_NAT = 2**30


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in _CLASSES:
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )


def url_host(url: Column | str = "url") -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column | str = "url") -> Column:
    """Extract the path after the host, up to `?` or `#`. Returns an empty string if the URL is null or has no `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    min_context_count: int = 5,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each (`page_id`, `url`) row as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability`. `rule` is the host and
    path of the longest matching rule, which determines the verdict; block rules win ties. A URL that matches no rule is
    blocked if its `block_probability` exceeds `block_threshold`. `log_ratio` is in nats per character of the full URL,
    and is positive when the URL is more likely under the block model.

    If the rules do not yield training examples for both classes, the probability is null and unmatched URLs are
    allowed. Null URLs are treated as empty strings, and URLs are never truncated. URLs are deduplicated for training,
    but every input row is returned. Empty input produces empty output, and extra columns are ignored.
    """
    page_urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    distinct_urls = _match_url_rules(page_urls, rules)
    n_partitions = max(
        distinct_urls.n_bytes // _URL_BYTES_PER_TASK,
        pages.sparkSession.sparkContext.defaultParallelism,
    )
    urls = distinct_urls.frame.repartition(n_partitions, "url_no")
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    examples = urls.select(
        "url_no", "url", when(~is_holdout, col("ruled")).alias("label")
    )
    scored = store(
        urls.join(log_likelihood_ratios(examples, order, min_context_count), "url_no"),
        "scored-urls",
    )
    probability = _calibrated_probability(
        scored.frame.withColumn("calibrates", is_holdout)
    )
    predicted_verdict = when(
        col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    scored_pages = lookup_join(page_urls, scored, ["url"], ["page_id"]).withColumn(
        "block_probability", probability
    )
    return scored_pages.select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        "rule",
        coalesce("ruled", predicted_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def log_likelihood_ratios(
    urls: DataFrame, order: int = 4, min_context_count: int = 5
) -> DataFrame:
    """Train one model per class on the labeled rows and return `url_no` and `log_ratio` for every row.

    `urls` must have a unique `url_no`, a `url` and a nullable `label`.
    """
    padded_url = concat(lit(_START * order), _lower_ascii(col("url")), lit(_END))
    ngram_col = explode(
        regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )
    url_ngrams = urls.select("url_no", "label", ngram_col.alias("gram"))
    counts = (count_if(col("label") == label).alias(label) for label in _CLASSES)
    ngram_counts = materialize(url_ngrams.groupBy("gram").agg(*counts), "url-grams")
    ratios = store(
        _ngram_log_ratios(ngram_counts, order, min_context_count), "url-gram-ratios"
    )
    scored = lookup_join(url_ngrams.drop("label"), ratios, ["gram"], ["url_no"])
    # Use fixed-point integers so that the sum does not depend on row order.
    fixed_point_ratio = rint(coalesce("log_ratio", lit(0.0)) * _UNITS_PER_NAT).cast(
        "bigint"
    )
    return scored.groupBy("url_no").agg(
        (F.sum(fixed_point_ratio) / count("*") / _UNITS_PER_NAT).alias("log_ratio")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_url_rules(page_urls: DataFrame, rules: Sequence[UrlRule]) -> SizedTable:
    """Return each distinct `url` with a unique `url_no`, plus its matching `rule` and verdict (`ruled`), if any.

    Rules are looked up by host suffix, so the cost per URL does not grow with the number of rules.
    """
    rules_array = constant_array(
        map(vars, rules), "struct<verdict: string, host: string, path: string>"
    )
    rules_df = (
        page_urls.sparkSession.range(1)
        .select(inline(rules_array))
        .withColumn("host", _lower_ascii(col("host")))
    )
    rule_name = concat("host", "path")
    rule_struct = struct(
        F.length(rule_name).alias("length"), "verdict", rule_name.alias("rule"), "path"
    )
    rules_by_host = store(
        rules_df.groupBy("host").agg(collect_list(rule_struct).alias("entries")),
        "url-rules",
    )
    max_host_labels = max((rule.host.count(".") + 1 for rule in rules), default=1)
    host_suffixes = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, max_host_labels + 1))
        )
    )
    parsed_urls = (
        page_urls.select("url")
        .distinct()
        .withColumns({"host": url_host(), "path": url_path()})
    )
    candidates = lookup_join(
        parsed_urls.withColumn("host", explode(host_suffixes)),
        rules_by_host,
        ["host"],
        ["url"],
    )
    matching_rules = F.filter(
        "entries", lambda candidate: col("path").startswith(candidate["path"])
    )
    best_matches = candidates.groupBy("url").agg(
        F.max(array_max(matching_rules)).alias("best")
    )
    numbered = best_matches.selectExpr(
        "monotonically_increasing_id() AS url_no",
        "url",
        "best.rule",
        "best.verdict AS ruled",
    )
    return store(numbered, "urls")


def _ngram_log_ratios(
    ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute each `gram`'s block-to-allow `log_ratio` for the probability of its last character given its context."""
    suffix_col = explode(
        array(*(right("gram", lit(length)) for length in range(1, order + 2)))
    )
    suffixes = ngram_counts.withColumn("suffix", suffix_col)
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(label).alias(label) for label in _CLASSES)
    )
    # Window partitions stay small because a context has at most one row per character.
    context_window = Window.partitionBy("context")
    weight_cols = []
    for label in _CLASSES:
        context_count = F.sum(label).over(context_window)
        n_distinct = count_if(col(label) > 0).over(context_window)
        weights = struct(
            (col(label) / (context_count + n_distinct)).alias("own"),
            (n_distinct / (context_count + n_distinct)).alias("inherited"),
        )
        weight_cols.append(
            when(context_count >= max(min_context_count, 1), weights).alias(label)
        )
    with_context = suffix_counts.withColumn(
        "context", left("suffix", F.length("suffix") - 1)
    )
    suffix_weights = with_context.select("suffix", *weight_cols).filter(
        coalesce(*_CLASSES).isNotNull()
    )
    matched = lookup_join(
        suffixes.select("gram", "suffix"),
        store(suffix_weights, "url-contexts"),
        ["suffix"],
        ["gram"],
        "inner",
    )
    weights_by_length = sort_array(collect_list(struct(F.length("suffix"), *_CLASSES)))
    backoff_chains = matched.groupBy("gram").agg(weights_by_length.alias("chain"))
    return backoff_chains.select(
        "gram",
        log(_interpolated_probability(BLOCK) / _interpolated_probability(ALLOW)).alias(
            "log_ratio"
        ),
    )


def _interpolated_probability(label: str) -> Column:
    def interpolate(lower_order_prob: Column, weights: Column) -> Column:
        return coalesce(
            weights["own"] + weights["inherited"] * lower_order_prob, lower_order_prob
        )

    return aggregate(col("chain")[label], lit(_UNSEEN_CHAR_PROBABILITY), interpolate)


def _calibrated_probability(scored: DataFrame) -> Column:
    """Return the block probability given `log_ratio`, assuming Gaussian classes with equal priors and variance.

    The means and variance are estimated from the held-out URLs. If there are too few, `log_ratio` is used directly as
    the log odds.
    """
    summary = scored.groupBy("ruled", "calibrates").agg(
        avg("log_ratio"), var_pop("log_ratio")
    )
    moments = {
        (label, is_holdout): stats
        for label, is_holdout, *stats in summary.filter("ruled IS NOT NULL").collect()
    }
    if any((label, False) not in moments for label in _CLASSES):
        return lit(None).cast("double")
    slope, midpoint = 1.0, 0.0
    if all((label, True) in moments for label in _CLASSES):
        (allow_mean, allow_variance), (block_mean, block_variance) = (
            moments[ALLOW, True],
            moments[BLOCK, True],
        )
        if block_mean > allow_mean:
            slope = (block_mean - allow_mean) / max(
                (allow_variance + block_variance) / 2, _MIN_VARIANCE
            )
            midpoint = (allow_mean + block_mean) / 2
    return 1 / (1 + exp(slope * (midpoint - col("log_ratio"))))
