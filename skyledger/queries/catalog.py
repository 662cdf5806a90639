"""Discovery of built-in queries for lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    carriers,
    estimates,
    flights,
    landing,
    models,
    registry,
    reports,
    states,
    streams,
    utilization,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    landing,
    states,
    warehouse,
    registry,
    utilization,
    carriers,
    flights,
    estimates,
    models,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
