"""Catalog of game log queries, discovered from the public functions of ``queries`` modules."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from daypart import plans, streaming


def discover_queries(
    packages: Iterable[ModuleType] = (plans, streaming)
) -> dict[str, Callable[..., DataFrame]]:
    """Return query functions by name. Each takes a SparkSession, an input directory and any optional settings."""
    package_walks = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    module_names = (module_info.name for walk in package_walks for module_info in walk)
    modules = (
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
