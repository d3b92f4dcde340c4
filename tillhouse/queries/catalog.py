"""Catalog of the predefined queries, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = {"catalog", "inputs", "shared_sql"}


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name not in _SUPPORT_MODULES
    ]
    modules = [
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no plain SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
