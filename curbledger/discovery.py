"""Discover query functions by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "quality",
    "reports",
    "revisions",
    "streaming",
    "network",
    "models",
    "plans",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``queries`` modules' public functions. Each takes a session and a data directory."""
    modules = (
        importlib.import_module(f"curbledger.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
