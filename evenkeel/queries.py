"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenkeel import plans, streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the job modules' public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in functions
                if _is_query(query, module.name)
            }
    return dict(sorted(queries.items()))


def _is_query(function: Callable, module_name: str) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, arg in signature.parameters.items() if arg.default is arg.empty
    ]
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
