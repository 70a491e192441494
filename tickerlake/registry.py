"""Finding the ready-made queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans quality reports analytics models streaming sources sinks operators".split()
)


def discover_queries() -> dict[str, Query]:
    """Every public function of a `queries` module. Each takes a session and a data folder."""
    modules = (
        importlib.import_module(f"tickerlake.{package}.queries")
        for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
