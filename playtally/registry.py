"""Registry of named queries, which take a session and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "plans.churn.queries",
    "plans.gameplay.queries",
    "plans.items.queries",
    "plans.balances.queries",
    "plans.audience.queries",
    "plans.levels.queries",
    "plans.sessions.queries",
    "plans.abuse.queries",
    "plans.quality.queries",
    "plans.maintenance.queries",
    "plans.sketches.queries",
    "plans.models.queries",
    "streaming.queries",
    "plans.churn.steps",
    "plans.gameplay.steps",
    "plans.items.steps",
    "plans.balances.steps",
    "plans.maintenance.steps",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"playtally.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
