"""Profiles stored in four config tables instead of a file. Each row references its profile by `profile_name`.

    profiles  source_table, system_text, user_template, assistant_template, missing_text
    policies  source_column, treatment (drop, hash, mask or redact), policy_text (the prefix or redaction text)
    slots     slot_name, joiner (if null, only the first matching rule is used), fallback_text
    rules     slot_name, rule_no, subject, min_value, max_value, match_text, phrase

The two templates, `fallback_text` and `phrase` support `{name}` placeholders; all other strings are literal. Names
are case-sensitive and resolve to a slot if one exists, otherwise to a column after the policy is applied. A slot used
as a rule's subject evaluates to its number of matching rules.

Strings are rendered trimmed, integers in full and other numbers to two decimal places. A value is *missing* if it is
null, blank, non-finite or the table's no-answer sentinel, or if its column is absent or dropped. Missing values render
as `missing_text` and match no rule. `match_text` must equal the entire trimmed value, ignoring case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from rowprose.operators.clean import ColumnPolicy
from rowprose.profiles.profile import Profile
from rowprose.profiles.slots import (
    COUNT_SUFFIX,
    Decimal,
    Phrase,
    Phrases,
    Slot,
    Template,
    Text,
)

# Config rows are compiled into expressions, so the tables must be small. Larger ones are rejected, never truncated.
MAX_ROWS = 10_000

_POLICY_ACTIONS = ("drop", "hash", "mask", "redact")
_WIDER_TYPES = {
    "tinyint": "int",
    "smallint": "int",
    "float": "double",
    "decimal": "double",
}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class StoredProfile:
    """The rows that define one profile across the four config tables."""

    head: Row
    policies: Sequence[Row]
    slots: Sequence[Row]
    rules: Sequence[Row]

    def __post_init__(self) -> None:
        if unknown_actions := {row.treatment for row in self.policies} - set(
            _POLICY_ACTIONS
        ):
            raise ValueError(
                f"profile {self.name!r} has unknown treatments: {sorted(map(str, unknown_actions))}"
            )
        if undefined_slots := {row.slot_name for row in self.rules} - {
            row.slot_name for row in self.slots
        }:
            raise ValueError(
                f"profile {self.name!r} has rules without a slot: {sorted(map(str, undefined_slots))}"
            )

    @property
    def name(self) -> str:
        return self.head.profile_name

    def for_table(
        self, columns: Mapping[str, str], no_answer: float | None = None
    ) -> Profile:
        """Build a profile for the given columns and Spark SQL types. Raises `ValueError` if slots form a cycle."""
        policy = self._policy(columns, no_answer)
        schema = {
            name: _resolve_read_type(name, dtype, policy)
            for name, dtype in columns.items()
            if name not in policy.drop
        }
        # Use numbered aliases to avoid collisions: Spark names are case-insensitive, and a slot may shadow a column.
        column_aliases = {name: f"_value_{i}" for i, name in enumerate(schema)}
        slot_aliases = {row.slot_name: f"_slot_{i}" for i, row in enumerate(self.slots)}
        resolver = _NameResolver(
            printed=column_aliases | slot_aliases,
            tested={name: name for name in schema}
            | {name: alias + COUNT_SUFFIX for name, alias in slot_aliases.items()},
            missing_text=self.head.missing_text,
        )
        slots = {
            **{
                column_aliases[name]: self._value(name, dtype, policy)
                for name, dtype in schema.items()
            },
            **{
                slot_aliases[row.slot_name]: self._phrases(row, resolver)
                for row in self.slots
            },
            "user_content": Template(text=resolver.template(self.head.user_template)),
            "assistant_content": Template(
                text=resolver.template(self.head.assistant_template)
            ),
        }
        return Profile(schema, slots, self.head.system_text, policy)

    def _policy(
        self, columns: Mapping[str, str], no_answer: float | None
    ) -> ColumnPolicy:
        rows = [row for row in self.policies if row.source_column in columns]
        cols_by_action = {
            action: [row.source_column for row in rows if row.treatment == action]
            for action in _POLICY_ACTIONS
        }
        policy_texts = {row.source_column: row.policy_text for row in rows}
        return ColumnPolicy(**cols_by_action, texts=policy_texts, number_fill=no_answer)

    def _value(self, column: str, kind: str, policy: ColumnPolicy) -> Slot:
        is_fractional = kind == "double" and column.lower() not in policy.anonymised
        return (Decimal if is_fractional else Text)(
            column=column, fallback=self.head.missing_text
        )

    def _phrases(self, slot: Row, resolver: _NameResolver) -> Phrases:
        rules = (
            rule
            for rule in self.rules
            if rule.slot_name == slot.slot_name and rule.subject in resolver.tested
        )
        phrases = [
            Phrase(
                subject=resolver.tested[rule.subject],
                text=resolver.template(rule.phrase),
                minimum=rule.min_value,
                maximum=rule.max_value,
                equals=rule.match_text,
            )
            for rule in sorted(rules, key=lambda rule: rule.rule_no)
        ]
        return Phrases(
            phrases=phrases,
            separator=slot.joiner,
            fallback=resolver.template(slot.fallback_text),
        )


def read_stored_profiles(
    profiles: DataFrame, policies: DataFrame, slots: DataFrame, rules: DataFrame
) -> list[StoredProfile]:
    """Load profiles from the config tables, sorted by name. Raises `ValueError` if a table exceeds `MAX_ROWS` rows."""
    profile_rows, *detail_tables = map(
        _group_by_profile, (profiles, policies, slots, rules)
    )
    if duplicates := sorted(
        name for name, rows in profile_rows.items() if len(rows) > 1
    ):
        raise ValueError(f"profiles that are defined more than once: {duplicates}")
    return [
        StoredProfile(profile_rows[name][0], *(rows[name] for rows in detail_tables))
        for name in sorted(profile_rows)
    ]


@dataclass(frozen=True)
class _NameResolver:
    """Resolves stored names to internal columns, for templates (`printed`) and for rule conditions (`tested`)."""

    printed: Mapping[str, str]
    tested: Mapping[str, str]
    missing_text: str

    def template(self, stored_template: str) -> str:
        escaped_missing_text = self.missing_text.replace("{", "{{").replace("}", "}}")
        placeholders = {name: f"{{{alias}}}" for name, alias in self.printed.items()}
        return _PLACEHOLDER.sub(
            lambda match: placeholders.get(match[1], escaped_missing_text),
            stored_template,
        )


def _resolve_read_type(column: str, kind: str, policy: ColumnPolicy) -> str:
    """Map a numeric type to one that slots support. Anonymised identifiers keep their type to preserve all digits."""
    return (
        kind
        if column.lower() in policy.anonymised
        else _WIDER_TYPES.get(kind.partition("(")[0], kind)
    )


def _group_by_profile(table: DataFrame) -> defaultdict[str, list[Row]]:
    rows = table.take(MAX_ROWS + 1)
    if len(rows) > MAX_ROWS:
        raise ValueError(
            f"a table of profile settings may have at most {MAX_ROWS:,} rows"
        )
    rows_by_profile = defaultdict(list)
    for row in rows:
        rows_by_profile[row.profile_name].append(row)
    return rows_by_profile
