"""Registry of named queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("operators", "plans", "jobs", "audits", "streaming", "analytics", "models")


def get_named_queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in the given areas (all areas by default), keyed by name."""
    modules = [import_module(f"searchperf.{area}.queries") for area in areas or AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
