"""The profile model and its loader."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property
from graphlib import TopologicalSorter
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column

from rowprose.functions.csv_fields import NUMERIC_TYPES
from rowprose.functions.literals import quoted
from rowprose.operators.clean import ColumnPolicy
from rowprose.operators.codes import Codebook
from rowprose.profiles.slots import Code, Slot, slot_from_settings
from rowprose.settings import read_settings, reject_unknown_keys


@dataclass(frozen=True)
class Profile:
    """Configuration for cleaning a table and rendering its rows as text.

    Attributes:
        columns: Column name -> Spark SQL type, in table order. Any column may be missing from the data.
        slots: Named values, each computed from columns and other slots. A chat build requires `user_content` and
            `assistant_content`.
        system_prompt: The system message for every record.
        policy: Drop, anonymisation and fill rules applied before any slot is computed.
        strict: Numeric columns in which an unparseable value quarantines the whole CSV record.
        groups: Named, ordered lists of columns.
        labels: Column name -> display label used in lists.
        codebook: Code-to-label mappings for coded columns.
    """

    columns: Mapping[str, str]
    slots: Mapping[str, Slot]
    system_prompt: str = ""
    policy: ColumnPolicy = field(default_factory=ColumnPolicy)
    strict: Sequence[str] = ()
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)
    codebook: Codebook = field(default_factory=dict)

    def __post_init__(self) -> None:
        if non_numeric := [
            name for name in self.strict if self.columns.get(name) not in NUMERIC_TYPES
        ]:
            raise ValueError(
                f"strict columns must be declared as numeric: {non_numeric}"
            )
        name_counts = Counter(
            output for name, slot in self.slots.items() for output in slot.outputs(name)
        )
        name_counts.update(list(self.columns))
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"names used for more than one column or slot: {duplicates}"
            )
        for name, slot in self.slots.items():
            if unknown := sorted(set(slot.inputs(self)) - set(name_counts)):
                raise ValueError(
                    f"slot {name!r} uses names that are neither columns nor slots: {unknown}"
                )
        TopologicalSorter(self.slot_dependencies(self.slots)).prepare()

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Profile:
        """Build a profile from the parsed contents of a profile file."""
        policy = settings.get("policy", {})
        reject_unknown_keys(
            settings, [item.name for item in fields(cls)], "the profile"
        )
        reject_unknown_keys(
            policy, [item.name for item in fields(ColumnPolicy)], "the profile's policy"
        )
        parsed = {
            "columns": settings.get("columns", {}),
            "policy": ColumnPolicy(**policy),
            "slots": {
                name: slot_from_settings(name, slot)
                for name, slot in settings.get("slots", {}).items()
            },
            "codebook": {
                column: {int(code): label for code, label in labels.items()}
                for column, labels in settings.get("codebook", {}).items()
            },
        }
        return cls(**{**settings, **parsed})

    @property
    def schema(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def coded_columns(self) -> list[str]:
        """The columns decoded by a `Code` slot, in table order."""
        decoded_cols = {
            slot.column for slot in self.slots.values() if isinstance(slot, Code)
        }
        return [name for name in self.columns if name in decoded_cols]

    def is_number(self, name: str) -> bool:
        """Return whether a column (after the policy is applied) or a slot output is numeric."""
        if name in self.columns:
            return (
                self.columns[name] in NUMERIC_TYPES
                and name.lower() not in self.policy.anonymised
            )
        return any(
            name in slot.numeric_outputs(slot_name)
            for slot_name, slot in self.slots.items()
        )

    def group(self, name: str) -> Sequence[str]:
        """Return the columns in a group."""
        if name not in self.groups:
            raise ValueError(f"the profile has no group {name!r}")
        return self.groups[name]

    def group_labels(self, name: str) -> dict[str, str]:
        """Return the column -> label mapping for a group, in group order."""
        if unlabelled := [
            column for column in self.group(name) if column not in self.labels
        ]:
            raise ValueError(f"columns without a label: {unlabelled}")
        return {column: self.labels[column] for column in self.group(name)}

    def slot_expressions(self, name: str) -> Mapping[str, Column]:
        """Return output name -> expression for a computed slot. Cached, as streams reuse it in every micro-batch."""
        cache_key = (SparkContext.getOrCreate(), name)
        if cache_key not in self._expressions:
            slot = self.slots[name]
            self._expressions[cache_key] = dict(
                zip(slot.outputs(name), slot.expressions(self), strict=True)
            )
        return self._expressions[cache_key]

    def slot_dependencies(self, outputs: Collection[str]) -> dict[str, set[str]]:
        """Return the dependency graph for `outputs`, mapping each required slot to the slots it reads."""
        slot_by_output = {
            output: name
            for name, slot in self.slots.items()
            for output in slot.outputs(name)
        }
        if unknown := [output for output in outputs if output not in slot_by_output]:
            raise ValueError(f"the profile has no slots named {unknown}")
        dependencies: dict[str, set[str]] = {}
        pending = {slot_by_output[output] for output in outputs}
        while pending:
            name = pending.pop()
            dependencies[name] = {
                slot_by_output[output] for output in self._read_by(name, slot_by_output)
            }
            pending |= dependencies[name] - dependencies.keys()
        return dependencies

    def columns_behind(self, outputs: Collection[str]) -> list[str]:
        """Return the source columns that `outputs` depend on, in table order."""
        source_cols = {
            column
            for name in self.slot_dependencies(outputs)
            for column in self._read_by(name, self.columns)
        }
        return [column for column in self.columns if column in source_cols]

    def _read_by(self, slot_name: str, names: Collection[str]) -> list[str]:
        """Return the subset of `names` that a slot references."""
        slot = self.slots[slot_name]
        inputs = set(slot.inputs(self))
        sql_identifiers = set(slot.sql_words())
        return [
            name for name in names if name in inputs or name.lower() in sql_identifiers
        ]

    @cached_property
    def _expressions(self) -> dict[tuple[SparkContext, str], Mapping[str, Column]]:
        return {}


def load_profile(source: str | Path, base_dir: Path = Path()) -> Profile:
    """Load a bundled profile by name, such as `household`, or a profile file by its path relative to `base_dir`."""
    return Profile.from_settings(_load_settings(source, base_dir))


def own_wording(source: str | Path, base: str) -> Profile:
    """Load only a profile's `codebook` and `labels`, excluding entries inherited from the bundled `base` profile."""
    settings = _load_settings(source, Path(), without=base)
    return Profile.from_settings(
        {name: settings.get(name, {}) for name in ("codebook", "labels")}
    )


def _load_settings(
    source: str | Path, base_dir: Path, without: str | None = None
) -> dict[str, Any]:
    """Load a profile's settings. If it `extends` a parent profile, merge each section over the parent's by key."""
    if source == without:
        return {}
    if Path(source).suffix:
        settings = read_settings(base_dir / source)
        base_dir = (base_dir / source).parent
    elif (bundled_file := resources.files(__package__) / f"{source}.toml").is_file():
        settings = tomllib.loads(bundled_file.read_text(encoding="utf-8"))
    else:
        raise ValueError(f"there is no bundled profile {str(source)!r}")
    merged = (
        _load_settings(settings.pop("extends"), base_dir, without)
        if "extends" in settings
        else {}
    )
    for key, value in settings.items():
        merged[key] = (
            {**merged.get(key, {}), **value} if isinstance(value, dict) else value
        )
    return merged
