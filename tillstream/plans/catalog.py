"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    ad_streams,
    ads,
    baskets,
    live_reads,
    models,
    retail,
    retail_csv,
    retail_streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    retail_csv,
    retail,
    retail_streams,
    ads,
    ad_streams,
    live_reads,
    baskets,
    models,
)


def named_queries() -> dict[str, Query]:
    """Discover this package's public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
