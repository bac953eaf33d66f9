"""Helpers for creating a Spark session, temporarily overriding its config, and running jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These defaults do not affect results; the library works in any session.
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression dominates the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_settings_lock = threading.Lock()
_conf_values_by_scope: dict[tuple[SparkSession, str], dict[object, str | None]] = {}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and, unless given, the master are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillstream").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_width(spark: SparkSession) -> int:
    """Return a partition count for stages Spark cannot size. Core count alone may be too low while a cluster scales up."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block. Scopes may overlap and exit in any order, e.g. across threads."""
    scope = object()
    try:
        with _settings_lock:
            for key, value in conf.items():
                _conf_values_by_scope.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[scope] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in conf:
                _exit_conf_scope(spark, key, scope)


def _exit_conf_scope(spark: SparkSession, key: str, scope: object) -> None:
    """Restore a config key to its value in the most recent active scope, or to its original value if none remain."""
    values = _conf_values_by_scope.get((spark, key), {})
    if values.pop(scope, None) is None:
        return
    latest_value = next(reversed(values.values()))
    if len(values) == 1:
        del _conf_values_by_scope[spark, key]
    if latest_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently for a few items, so one job's final tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
