"""Validate parsed chat records and aggregate the violations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
)

from rowprose.functions.chat import ROLES
from rowprose.functions.leaks import (
    CARD_NUMBER,
    LEAK_RULES,
    LONG_NUMBER,
    REGION_CODE,
    LeakRule,
    find_first_leaks,
)
from rowprose.functions.violations import (
    STRUCTURE_RULES,
    find_leak_violations,
    find_structure_violations,
)
from rowprose.operators.layout import with_columns_no_pushdown
from rowprose.operators.ranking import first_rows
from rowprose.session import built_once

TOKEN_LIMIT = 500


@dataclass(frozen=True)
class Checks:
    """Validation settings: the expected role order, the leak rules and the token threshold for long records."""

    roles: Sequence[str] = ROLES
    leak_rules: tuple[LeakRule, ...] = LEAK_RULES
    token_limit: int = TOKEN_LIMIT

    def __hash__(self) -> int:
        return hash((*self.roles, *self.leak_rules, self.token_limit))

    @property
    def rule_names(self) -> list[str]:
        return [*STRUCTURE_RULES, *(rule.name for rule in self.leak_rules)]

    @property
    @built_once
    def structure(self) -> Column:
        """Column expression for the structure violations of a parsed record."""
        return find_structure_violations(col("is_json"), col("messages"), self.roles)

    @property
    @built_once
    def leaks(self) -> Column:
        """Column expression for the leak violations of a parsed record."""
        return find_leak_violations(col("messages"), self.leak_rules)

    def exempting(self, *prefixes: str) -> Checks:
        """Return a copy that ignores leak matches directly after any of `prefixes`. Useful for scores like 45.67."""
        rules = (
            replace(rule, exempt_prefixes=rule.exempt_prefixes + prefixes)
            for rule in self.leak_rules
        )
        return replace(self, leak_rules=tuple(rules))

    def without_echo(self) -> Checks:
        """Return a copy whose violations omit the leaked value."""
        return replace(
            self,
            leak_rules=tuple(replace(rule, echo=False) for rule in self.leak_rules),
        )


DEFAULT_CHECKS = Checks()


def with_violations(parsed_df: DataFrame, checks: Checks = DEFAULT_CHECKS) -> DataFrame:
    """Add a `violations` array: structure violations, then leaks. It is empty for valid records and blank lines."""
    return with_columns_no_pushdown(
        parsed_df, violations=concat(checks.structure, checks.leaks)
    )


def explode_violations(
    df: DataFrame, keep_cols: Sequence[str], violations: Column | str = "violations"
) -> DataFrame:
    """Return one row per violation: `keep_cols`, `seq` (1-based per record), `rule`, `message_index` and `detail`."""
    exploded_df = df.select(
        *keep_cols, posexplode(violations).alias("index", "violation")
    )
    return exploded_df.select(
        *keep_cols, (col("index") + 1).alias("seq"), "violation.*"
    )


def first_violations(
    df: DataFrame, order_by: Sequence[str], per_record: int = 3, limit: int = 20
) -> DataFrame:
    """Return the first `limit` violations sorted by `order_by`, up to `per_record` per record, ranked in `position`."""
    violations_df = explode_violations(
        df, order_by, F.slice("violations", 1, per_record)
    )
    return first_rows(violations_df, [*order_by, "seq"], limit, "position").select(
        "position", *violations_df.columns
    )


def with_leak_columns(df: DataFrame, text: Column) -> DataFrame:
    """Run the standard leak rules on `text` and add `region_code`, `has_card_number`, `long_number` and `passed`."""
    matches = col("_matches")
    leak_cols = {
        "region_code": matches[0],
        "has_card_number": matches[1].isNotNull(),
        "long_number": matches[2],
        "passed": coalesce(matches[0], matches[1], matches[2]).isNull(),
    }
    first_matches = find_first_leaks(
        col("_text"), (REGION_CODE, CARD_NUMBER, LONG_NUMBER)
    )
    matched_df = with_columns_no_pushdown(
        df.withColumn("_text", text), _matches=first_matches
    )
    return matched_df.withColumns(leak_cols).drop("_text", "_matches")


def corpus_summary(df: DataFrame, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Aggregate lines with `is_json`, `violations` and `tokens` into one row of error and token metrics.

    Only errors fail a corpus. Exceeding the token limit does not, and an empty corpus passes.
    """
    metrics_df = df.agg(
        count("is_json").alias("n_records"),
        _n_errors(),
        *_token_aggregates(),
        count_if(col("tokens") > token_limit).alias("n_over_limit"),
    )
    return metrics_df.select("*", _percent_over_limit(), _passed())


def file_summary(df: DataFrame) -> DataFrame:
    """Count lines, records, errors and invalid records per `file_name`, and flag whether each file passes."""
    metrics_df = df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count("is_json").alias("n_records"),
        _n_errors(),
        count_if(size("violations") > 0).alias("n_bad_records"),
    )
    return metrics_df.select("*", _passed())


def rule_summary(df: DataFrame, checks: Checks = DEFAULT_CHECKS) -> DataFrame:
    """Return error, record and file counts and the first failing line per rule, including rules with no violations."""
    violated_rules = col("violations.rule")
    per_record_df = df.select(
        "line_id", "file_name", violated_rules.alias("fired")
    ).withColumn("rule", explode(array_distinct("fired")))
    per_file_df = per_record_df.groupBy("rule", "file_name").agg(
        F.sum(size("fired") - size(array_remove("fired", col("rule")))).alias(
            "n_errors"
        ),
        count("*").alias("n_records"),
        F.min("line_id").alias("first_line_id"),
    )
    all_rules_df = df.sparkSession.range(1).select(
        explode(lit(checks.rule_names)).alias("rule")
    )
    grouped_by_rule = per_file_df.unionByName(
        all_rules_df, allowMissingColumns=True
    ).groupBy("rule")
    return grouped_by_rule.agg(
        coalesce(F.sum("n_errors"), lit(0)).alias("n_errors"),
        coalesce(F.sum("n_records"), lit(0)).alias("n_records"),
        count("n_records").alias("n_files"),
        F.min("first_line_id").alias("first_line_id"),
    )


def token_stats(df: DataFrame, by: str, limits: Sequence[int]) -> DataFrame:
    """Compute token statistics per group and `token_limit`. All limits are evaluated in a single aggregation."""
    counts = [struct(lit(limit), count_if(col("tokens") > limit)) for limit in limits]
    stats_df = df.groupBy(by).agg(
        count("*").alias("n_records"),
        *_token_aggregates(),
        array(*counts).alias("over"),
    )
    per_limit_df = stats_df.select(
        "*", inline("over").alias("token_limit", "n_over_limit")
    )
    shared_cols = [name for name in stats_df.columns if name not in (by, "over")]
    return per_limit_df.select(
        by, "token_limit", *shared_cols, "n_over_limit", _percent_over_limit()
    )


def _n_errors() -> Column:
    return coalesce(F.sum(size("violations")), lit(0)).alias("n_errors")


def _passed() -> Column:
    return (col("n_errors") == 0).alias("passed")


def _token_aggregates() -> list[Column]:
    return [
        count("tokens").alias("n_measured"),
        avg("tokens").alias("avg_tokens"),
        F.min("tokens").alias("min_tokens"),
        F.max("tokens").alias("max_tokens"),
    ]


def _percent_over_limit() -> Column:
    """Return the percentage of records over the token limit. The denominator includes records with null `tokens`."""
    return try_divide(col("n_over_limit") * 100, "n_records").alias("pct_over_limit")
