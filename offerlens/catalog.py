"""Registry of named queries: the public functions in each package's `queries` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "collection",
    "sources",
    "report",
    "briefing",
    "promotions",
    "quality",
    "competition",
    "history",
    "panel",
    "estimates",
    "models",
    "streaming",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a data directory; some take options."""
    modules = [
        importlib.import_module(f"offerlens.{package}.queries") for package in PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
