"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from spanpanel import queries


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name and ordered by topic package."""
    topics = (
        entry.name for entry in pkgutil.iter_modules(queries.__path__) if entry.ispkg
    )
    modules = [
        importlib.import_module(f"{queries.__name__}.{topic}") for topic in topics
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
