"""Load and validate build configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any, Literal, get_args

from rowprose.profiles import Profile, load_profile
from rowprose.settings import read_settings, reject_unknown_keys

InputFormat = Literal["csv", "deliveries", "pieces", "table", "store"]

_INPUT_KEYS: Mapping[str, InputFormat] = {
    f"input_{name}": name for name in get_args(InputFormat)
}
# `chunk_size` is accepted but ignored, because Spark partitioning already bounds memory usage.
_SECTIONS = {
    "paths": (*_INPUT_KEYS, "output_file", "output_dir", "log_dir"),
    "processing": ("csv_encoding", "keep_order", "chunk_size"),
    "pii_columns": ("hash", "mask", "redact"),
    "chatml": ("system_prompt",),
}


@dataclass(frozen=True)
class BuildConfig:
    """Input, output and profile settings for a build.

    Attributes:
        input_path: Path to the input data.
        corpus_path: Output directory for the JSON Lines corpus. Existing contents are overwritten.
        report_dir: Output directory for `missing_report`, `quarantine` and `run_metrics`.
        profile: Column definitions, column policy, text templates and system prompt.
        input_format: One of `csv` (CSV files), `deliveries` (whole CSV files stored in Parquet), `pieces` (chunks of
            one CSV file stored in Parquet), `table` (Parquet rows) or `store` (a table ingested with the same policy).
        encoding: Default encoding for CSV files that do not declare one.
        keep_order: Whether to preserve the CSV input order, at the cost of an extra shuffle. If enabled, the
            `line_index` report maps each output line to its source file, record and physical line.
    """

    input_path: str
    corpus_path: str
    report_dir: str
    profile: Profile
    input_format: InputFormat = "csv"
    encoding: str = "utf-8"
    keep_order: bool = False

    def __post_init__(self) -> None:
        if self.keep_order and self.input_format in ("table", "store"):
            raise ValueError(
                "keep_order needs CSV input; the rows of a table have no order"
            )


def load_config(path: str | Path) -> BuildConfig:
    """Load a config file. Raises `FileNotFoundError` if it is missing and `ValueError` if it is incomplete."""
    settings = read_settings(path)
    reject_unknown_keys(settings, [*_SECTIONS, "profile", "drop_columns"], str(path))
    sections = {name: settings.get(name) or {} for name in _SECTIONS}
    for name, keys in _SECTIONS.items():
        reject_unknown_keys(sections[name], keys, f"section {name!r} of {path}")

    paths = sections["paths"]
    input_keys = [key for key in _INPUT_KEYS if key in paths]
    if len(input_keys) != 1:
        raise ValueError(f"{path}: paths needs exactly one of {', '.join(_INPUT_KEYS)}")
    if "log_dir" not in paths or not paths.keys() & {"output_file", "output_dir"}:
        raise ValueError(f"{path}: paths needs log_dir, and output_file or output_dir")
    return BuildConfig(
        input_path=paths[input_keys[0]],
        corpus_path=paths.get("output_file") or f"{paths['output_dir']}/corpus",
        report_dir=paths["log_dir"],
        profile=_resolve_profile({**settings, **sections}, Path(path).parent),
        input_format=_INPUT_KEYS[input_keys[0]],
        encoding=sections["processing"].get("csv_encoding", "utf-8"),
        keep_order=sections["processing"].get("keep_order", False),
    )


def _resolve_profile(settings: Mapping[str, Any], config_dir: Path) -> Profile:
    """Load the configured profile and apply any column policy and system prompt overrides."""
    profile = load_profile(settings.get("profile", "household"), config_dir)
    policy = replace(
        profile.policy,
        drop=settings.get("drop_columns", profile.policy.drop),
        **settings["pii_columns"],
    )
    return replace(profile, policy=policy, **settings["chatml"])
