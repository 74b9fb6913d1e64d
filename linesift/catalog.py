"""Catalog of named queries: functions that take a Spark session and a folder of loaded tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "linesift.plans",
    "linesift.jobs",
    "linesift.streaming",
    "linesift.learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose first parameters are `spark, data_dir`, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))
