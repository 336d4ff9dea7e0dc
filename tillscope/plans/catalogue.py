"""Registry of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillscope.plans import (
    baskets,
    customers,
    features,
    ingest,
    preprocessing,
    segments,
    statistics,
    streams,
)

_QUERY_MODULES = (
    ingest,
    customers,
    segments,
    baskets,
    statistics,
    preprocessing,
    features,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
