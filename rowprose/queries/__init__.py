"""Predefined queries over a directory of Parquet tables (see `rowprose.sources.tables`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Any corpora, reports and models it writes are retained
if the session sets `spark.rowprose.outputDir`; otherwise they are removed when the application ends.
Each module's `_sql` counterpart defines the equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "deliveries",
    "privacy",
    "prose",
    "register",
    "corpus",
    "conversations",
    "validation",
    "sampling",
    "streams",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{module}") for module in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
