"""Load settings files: build configurations and profiles."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Collection, Mapping
from pathlib import Path
from typing import Any


def read_settings(path: str | Path) -> dict[str, Any]:
    """Parse a TOML, JSON or YAML file based on its extension. YAML requires PyYAML."""
    path = Path(path)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    text = path.read_text(encoding="utf-8")
    if path.suffix not in parsers:
        raise ValueError(f"{path}: the name must end in one of {', '.join(parsers)}")
    settings = parsers[path.suffix](text)
    if not isinstance(settings, dict):
        raise ValueError(f"{path}: expected keys and values")
    return settings


def reject_unknown_keys(
    settings: Mapping[str, Any], allowed_keys: Collection[str], location: str
) -> None:
    """Raise `ValueError` for unknown keys, so that a typo does not silently leave a default in effect."""
    if unknown_keys := sorted(set(settings) - set(allowed_keys)):
        raise ValueError(f"unknown keys in {location}: {', '.join(unknown_keys)}")


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "reading YAML needs PyYAML; install it, or use TOML or JSON"
        ) from error
    return yaml.safe_load(text)
