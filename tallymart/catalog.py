"""Registry of named queries: jobs that run on a data directory as ``query(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# Packages that define query functions in a ``queries`` module.
PACKAGES = (
    "plans",
    "marts",
    "incremental",
    "streaming",
    "quality",
    "monitoring",
    "reports",
    "models",
    "metadata",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's queries keyed by name, in definition order."""
    module = import_module(f"tallymart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
