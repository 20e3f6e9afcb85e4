"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citelake.queries import (
    changes,
    dashboard,
    harvest,
    landing,
    marts,
    measures,
    models,
    network,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def queries_by_name() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            harvest,
            landing,
            marts,
            dashboard,
            changes,
            measures,
            network,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
