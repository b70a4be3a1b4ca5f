"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rulescope.queries import (
    assistant,
    companies,
    dashboard,
    enrichment,
    layers,
    metrics,
    questions,
    search,
    sources,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sources,
    layers,
    steps,
    enrichment,
    companies,
    streams,
    search,
    assistant,
    questions,
    metrics,
    dashboard,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
