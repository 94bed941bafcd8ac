"""Slot types that a profile can define. A slot is a named value computed from columns and other slots."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit

from rowprose.functions import phrases
from rowprose.functions.literals import quoted
from rowprose.functions.numbers import is_answered
from rowprose.functions.text import (
    extract_placeholders,
    render_template,
    text_or_default,
    title_or_default,
)

if TYPE_CHECKING:
    from rowprose.profiles.profile import Profile

BAND_SUFFIX = "_band"
COUNT_SUFFIX = "_count"

_SQL_NAME = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+\(|`([^`]+)`|(\w+)""")


class Slot:
    """Base class for slots, declaring their input names and output columns."""

    def inputs(self, profile: Profile) -> Iterable[str]:
        """Return the names of the required columns and slots."""
        return ()

    def sql_words(self) -> Iterable[str]:
        """Return the lowercase tokens in the slot's SQL, any of which may reference a column or slot."""
        return ()

    def outputs(self, name: str) -> tuple[str, ...]:
        """Return the output column names for a slot called `name`."""
        return (name,)

    def numeric_outputs(self, name: str) -> tuple[str, ...]:
        """Return the outputs that are known to be numeric."""
        return ()


class ComputedSlot(Slot, ABC):
    """A slot computed by a row-level expression."""

    @abstractmethod
    def expressions(self, profile: Profile) -> Sequence[Column]:
        """Return one expression per output column."""


@dataclass(frozen=True, kw_only=True)
class _ColumnSlot(Slot):
    column: str
    fallback: str = ""

    def inputs(self, profile: Profile) -> Iterable[str]:
        return [self.column]


@dataclass(frozen=True, kw_only=True)
class Code(_ColumnSlot):
    """The codebook label of a coded column."""


@dataclass(frozen=True, kw_only=True)
class Text(_ColumnSlot, ComputedSlot):
    """A column as a trimmed string. Blank strings and missing numeric values use the fallback."""

    def expressions(self, profile: Profile) -> Sequence[Column]:
        value = col(quoted(self.column))
        if profile.is_number(self.column):
            value = F.when(is_answered(value, profile.policy.number_fill), value)
        return [text_or_default(value.cast("string"), self.fallback)]


@dataclass(frozen=True, kw_only=True)
class Title(_ColumnSlot, ComputedSlot):
    """A string column, trimmed and converted to title case."""

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [title_or_default(quoted(self.column), self.fallback)]


@dataclass(frozen=True, kw_only=True)
class Quantity(_ColumnSlot, ComputedSlot):
    """The integer part of a number, with a unit."""

    unit: str = ""
    minimum: float | None = None

    def expressions(self, profile: Profile) -> Sequence[Column]:
        value = col(quoted(self.column))
        return [
            phrases.quantity_phrase(
                value,
                self.unit,
                self.fallback,
                self.minimum,
                profile.policy.number_fill,
            )
        ]


@dataclass(frozen=True, kw_only=True)
class Decimal(_ColumnSlot, ComputedSlot):
    """A number formatted to two decimal places."""

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [
            phrases.decimal_phrase(
                col(quoted(self.column)), self.fallback, profile.policy.number_fill
            )
        ]


@dataclass(frozen=True, kw_only=True)
class _ListSlot(ComputedSlot):
    separator: str = ", "
    sentence: str = phrases.LIST_PLACEHOLDER
    fallback: str = ""

    def __post_init__(self) -> None:
        if self.sentence.count(phrases.LIST_PLACEHOLDER) != 1:
            raise ValueError(
                f"sentence must hold {phrases.LIST_PLACEHOLDER} exactly once"
            )

    @abstractmethod
    def items(self, profile: Profile) -> Column:
        """Return the items joined by the separator, or an empty string if there are none."""

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [
            phrases.list_sentence(self.items(profile), self.sentence, self.fallback)
        ]


@dataclass(frozen=True, kw_only=True)
class _GroupSlot(Slot):
    group: str

    def inputs(self, profile: Profile) -> Iterable[str]:
        return profile.group(self.group)


@dataclass(frozen=True, kw_only=True)
class YesFlags(_ListSlot):
    """The labels of the string columns whose value matches `yes`."""

    labels: Mapping[str, str]
    yes: str

    def inputs(self, profile: Profile) -> Iterable[str]:
        return self.labels

    def items(self, profile: Profile) -> Column:
        return phrases.yes_flag_list(self.labels, self.yes, self.separator)


@dataclass(frozen=True, kw_only=True)
class FlagList(_GroupSlot, _ListSlot):
    """The labels of the columns in a group that equal the `yes` code."""

    yes: int = 1

    def items(self, profile: Profile) -> Column:
        return phrases.flag_list(
            profile.group_labels(self.group), self.yes, self.separator
        )


@dataclass(frozen=True, kw_only=True)
class CountList(_GroupSlot, _ListSlot):
    """The count, unit and label of each column in a group that has a positive value."""

    unit: str = ""

    def items(self, profile: Profile) -> Column:
        return phrases.count_list(
            profile.group_labels(self.group), self.unit, self.separator
        )


@dataclass(frozen=True, kw_only=True)
class FlagCount(_GroupSlot, ComputedSlot):
    """The number of columns in a group that equal the `yes` code."""

    yes: int = 1

    def numeric_outputs(self, name: str) -> tuple[str, ...]:
        return (name,)

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [phrases.flag_count(profile.group(self.group), self.yes)]


@dataclass(frozen=True, kw_only=True)
class Template(ComputedSlot):
    """Text with `{name}` placeholders."""

    text: str

    def inputs(self, profile: Profile) -> Iterable[str]:
        return extract_placeholders(self.text)

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [render_template(self.text)]


@dataclass(frozen=True, kw_only=True)
class Join(ComputedSlot):
    """Several slots concatenated with a separator, skipping nulls."""

    parts: Sequence[str]
    separator: str = " "

    def inputs(self, profile: Profile) -> Iterable[str]:
        return self.parts

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [concat_ws(self.separator, *map(quoted, self.parts))]


@dataclass(frozen=True, kw_only=True)
class Sql(ComputedSlot):
    """An arbitrary Spark SQL expression."""

    expression: str

    def sql_words(self) -> Iterable[str]:
        return _words(self.expression)

    def expressions(self, profile: Profile) -> Sequence[Column]:
        return [expr(self.expression)]


@dataclass(frozen=True, kw_only=True)
class Case:
    """One branch of a rule: a Spark SQL condition, with an optional band name and template for matching rows."""

    when: str = "true"
    band: str | None = None
    text: str | None = None


@dataclass(frozen=True, kw_only=True)
class Rule(ComputedSlot):
    """The text of the first matching case. Also outputs that case's band as `<name>_band`."""

    cases: Sequence[Case]

    def __post_init__(self) -> None:
        if not self.cases:
            raise ValueError("a rule needs at least one case")

    def inputs(self, profile: Profile) -> Iterable[str]:
        return [
            name
            for case in self.cases
            for name in extract_placeholders(case.text or "")
        ]

    def sql_words(self) -> Iterable[str]:
        return [token for case in self.cases for token in _words(case.when)]

    def outputs(self, name: str) -> tuple[str, ...]:
        return (name, name + BAND_SUFFIX)

    def expressions(self, profile: Profile) -> Sequence[Column]:
        conditions = [expr(case.when) for case in self.cases]
        texts = [
            lit(None) if case.text is None else render_template(case.text)
            for case in self.cases
        ]
        bands = [lit(case.band) for case in self.cases]
        return [
            phrases.first_match(list(zip(conditions, values, strict=True)))
            for values in (texts, bands)
        ]


@dataclass(frozen=True, kw_only=True)
class Phrase:
    """A template that applies when its subject (a column or slot) is not missing and meets the conditions.

    The inclusive bounds apply only to numeric subjects, and `equals` only to string subjects.
    """

    subject: str
    text: str
    minimum: float | None = None
    maximum: float | None = None
    equals: str | None = None

    def applies(self, profile: Profile) -> Column:
        value = col(quoted(self.subject))
        if profile.is_number(self.subject):
            return phrases.is_within(
                value, self.minimum, self.maximum, profile.policy.number_fill
            )
        return phrases.matches_text(value.cast("string"), self.equals)


@dataclass(frozen=True, kw_only=True)
class Phrases(ComputedSlot):
    """The first matching phrase, or all matches joined by `separator` if it is set.

    Renders the `fallback` template if no phrase matches. Also outputs the match count as `<name>_count`.
    """

    phrases: Sequence[Phrase] = ()
    separator: str | None = None
    fallback: str = ""

    def inputs(self, profile: Profile) -> Iterable[str]:
        phrase_inputs = (
            name
            for phrase in self.phrases
            for name in (phrase.subject, *extract_placeholders(phrase.text))
        )
        return [*phrase_inputs, *extract_placeholders(self.fallback)]

    def outputs(self, name: str) -> tuple[str, ...]:
        return (name, name + COUNT_SUFFIX)

    def numeric_outputs(self, name: str) -> tuple[str, ...]:
        return (name + COUNT_SUFFIX,)

    def expressions(self, profile: Profile) -> Sequence[Column]:
        conditions = [phrase.applies(profile) for phrase in self.phrases]
        texts = [
            F.when(cond, render_template(phrase.text))
            for cond, phrase in zip(conditions, self.phrases, strict=True)
        ]
        n_matches = phrases.count_true(conditions)
        if self.separator is not None:
            texts = [F.when(n_matches > 0, concat_ws(self.separator, *texts))]
        return [coalesce(*texts, render_template(self.fallback)), n_matches]


_KINDS: Mapping[str, type[Slot]] = {
    "text": Text,
    "title": Title,
    "code": Code,
    "quantity": Quantity,
    "decimal": Decimal,
    "yes_flags": YesFlags,
    "flag_list": FlagList,
    "count_list": CountList,
    "flag_count": FlagCount,
    "template": Template,
    "join": Join,
    "sql": Sql,
    "rule": Rule,
    "phrases": Phrases,
}


def _words(sql: str) -> list[str]:
    """Extract lowercase candidate identifiers from a SQL expression, skipping string literals and function names."""
    return [
        name.lower() for groups in _SQL_NAME.findall(sql) for name in groups if name
    ]


def slot_from_settings(name: str, settings: str | Mapping[str, Any]) -> Slot:
    """Build a slot from its entry in a profile file. A plain string is treated as a template."""
    options = (
        {"kind": "template", "text": settings}
        if isinstance(settings, str)
        else dict(settings)
    )
    kind = options.pop("kind", None)
    if kind not in _KINDS:
        raise ValueError(f"slot {name!r}: kind must be one of {', '.join(_KINDS)}")
    try:
        if "cases" in options:
            options["cases"] = [Case(**case) for case in options["cases"]]
        if "phrases" in options:
            options["phrases"] = [Phrase(**phrase) for phrase in options["phrases"]]
        return _KINDS[kind](**options)
    except (TypeError, ValueError) as error:
        raise ValueError(f"slot {name!r}: {error}") from error
