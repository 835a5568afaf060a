"""Registry of built-in queries. Each takes a session and a folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "ingest",
    "history",
    "fraud",
    "activity",
    "identity",
    "models",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the ``(spark, folder)`` functions defined in an area's ``queries`` module."""
    module = import_module(f"cardwarden.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def describe_queries() -> str:
    """List the queries by area, with the first line of each docstring."""
    lines = []
    for area in AREAS:
        lines.append(area)
        for name, query in get_area_queries(area).items():
            lines.append(f"  {name:30}{query.__doc__.splitlines()[0]}")
    return "\n".join(lines)
