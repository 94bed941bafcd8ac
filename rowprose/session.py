"""Spark session helpers. The library runs in any classic session; `get_session` is for the CLI and tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # Capturing the Python call site of every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default codegen cache holds, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the `spark-submit` master, or else to all local cores."""
    builder = SparkSession.builder.appName("rowprose").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder if master is None else builder.master(master)).getOrCreate()


def set_default(spark: SparkSession, key: str, value: str | int | bool) -> None:
    """Set a SQL config value unless it is already set in the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def setting(
    spark: SparkSession, key: str, value: str | int | bool | None
) -> Iterator[None]:
    """Temporarily override a SQL config value, restoring it on exit. `None` leaves it unchanged."""
    previous_value = spark.conf.get(key, None)
    if value is not None:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@lru_cache
def smallest_heap(context: SparkContext) -> int:
    """Return the smaller of the driver and executor heap sizes in bytes, or the driver heap size in local mode."""
    scala_context = context._jsc.sc()
    driver_heap_bytes = context._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap_bytes
        if scala_context.isLocal()
        else min(driver_heap_bytes, scala_context.executorMemory() * 1024 * 1024)
    )


def enable_codegen_method_splitting(spark: SparkSession) -> None:
    """Configure Spark to compile a very wide projection as many short methods rather than one long one.

    The JVM does not JIT-compile methods larger than 8,000 bytes, which halves the speed of a full narration.
    """
    set_default(spark, "spark.sql.codegen.hugeMethodLimit", 8000)


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext. A large expression takes hundreds of JVM calls to build."""

    @lru_cache
    def cached_build(_context: SparkContext, *args) -> T:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
