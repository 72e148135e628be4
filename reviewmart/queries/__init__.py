"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new directory
under ``spark.checkpoint.dir``; use the jobs in :mod:`reviewmart.plans` to choose the output location.
Queries that can be expressed in plain SQL have a DuckDB equivalent, ``<query>.sql``, in the ``sql`` directory.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions in this package's modules that return a DataFrame."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
