"""Helpers for quoting identifiers and building Spark literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_entries


def quoted(name: str) -> str:
    """Quote and escape any column name for safe use in SQL strings and `F.col`."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable[Any], element_type: str = "string") -> Column:
    """Build a typed, possibly empty array literal. Values are passed as one JSON string, which Spark constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(entries: Mapping[Any, Any], key_type: str, value_type: str) -> Column:
    """Build a typed map literal."""
    pairs = ({"key": key, "value": value} for key, value in entries.items())
    return map_from_entries(
        constant_array(pairs, f"struct<key: {key_type}, value: {value_type}>")
    )
