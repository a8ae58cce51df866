"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opslens.plans import (
    calls,
    events,
    logs,
    metrics,
    monitoring,
    orders,
    scores,
    services,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in (
            monitoring,
            metrics,
            logs,
            services,
            calls,
            events,
            orders,
            scores,
        )
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
