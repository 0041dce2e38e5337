"""Spark session configuration and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# These options affect only performance on hourly station data and can be set at runtime.
_TUNING_CONF = {
    # The JVM does not JIT-compile larger methods, so Spark must split the code for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Buffer several years of one station's hourly rows in memory during window operations.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
}
_SESSION_CONF = {
    **_TUNING_CONF,
    # Joins rely on runtime statistics to choose broadcasts and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most queries share their first stages. This lets them share the compiled code as well.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Create or get the session. Without ``master``, the choice is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("loadloom").config(
        map=_SESSION_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> None:
    """Apply the tuning options to an existing session without overriding values already set."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group, so cancelling it also cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
